"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside their operators.

Each ``.sql`` file in this folder reads the input tables as views named after them and is
named for what it computes, optionally after its module (``marts_category_summary``
states ``category_summary``). A file whose first line is ``-- uses: clean_orders`` reads
the clean orders of ``clean_orders.sql`` as a common table expression.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent
MODULE_PREFIXES = ("marts_", "topk_", "cleanse_", "dedup_", "reports_", "telemetry_", "profiles_")


def _job_name(stem: str) -> str:
    for prefix in MODULE_PREFIXES:
        if stem.startswith(prefix):
            return stem[len(prefix):]
    return stem


def reference_sql() -> dict[str, str]:
    """Reference SQL text by job name."""
    texts = {path.stem: path.read_text() for path in sorted(FOLDER.glob("*.sql"))}
    clean = texts["clean_orders"]
    out = {}
    for stem, text in texts.items():
        if text.startswith("-- uses: clean_orders"):
            text = f"WITH clean_orders AS (\n{clean}\n)\n{text}"
        out[_job_name(stem)] = text
    out["clean_orders_refresh"] = out.pop("clean_orders")
    return out
