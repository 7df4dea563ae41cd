"""Customer masking: an irreversible digest that keeps customers distinguishable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_customer_id(col: Column | str) -> Column:
    """Unsalted SHA-256 of the id's UTF-8 bytes as 64 lower-case hex digits.

    NULL and the empty string give NULL; nothing is trimmed or case-folded, so a padded
    id and the bare id give different digests.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(F.nullif(c, F.lit("")), 256)


def mask_customer_id_sql(arg: str) -> str:
    return f"sha2(nullif({arg}, ''), 256)"
