"""Bronze to clean orders: fill, normalise, mask, score, gate, validate and deduplicate.

The keep rule is applied *before* deduplication, so a rejected later version never
replaces a kept one. Every step is a native column expression, so the whole staging
runs inside one code-generated stage and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import (
    CLEAN_COLUMNS,
    EVENT_COLUMNS,
    ORDER_KEY,
    QUALITY_THRESHOLD,
    RULE_EVENT_TIMESTAMP,
    RULE_NAMES,
    RULE_ORDER_ID,
    RULE_PRICE,
    RULE_QUALITY_GATE,
    RULE_QUANTITY,
)
from orderpulse.functions import mask_customer_id, normalize_category, quality_score, utc_date
from orderpulse.operators.dedup import gather_days, latest_by_key


# Which version of a key wins: the latest arrival, then the greatest row by the other columns.
VERSION_ORDER = ["processing_time"] + [
    c for c in CLEAN_COLUMNS if c not in ORDER_KEY and c not in ("processing_time", "event_date")
]


def bronze_from_events(events: DataFrame, *more: Column) -> DataFrame:
    """Typed order events as bronze rows: the ten fields, their file, ingest metadata and ``more`` columns.

    ``processing_time`` is the file's arrival time, so versions of a key order by delivery.
    """
    return events.select(
        *EVENT_COLUMNS,
        "source_file",
        "arrived_at",
        F.col("arrived_at").alias("processing_time"),
        utc_date("event_timestamp").alias("event_date"),
        *more,
    )


def staged_quality_score(df: DataFrame | None = None) -> Column:
    """Score as cleansing computes it: of the masked customer and the zero-filled discount.

    The masked id is NULL exactly when the raw id is NULL or empty, and a digest is never
    empty, so the customer penalty is read from the raw id: the same score without hashing
    every row once more.
    """
    return quality_score(
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        F.coalesce(F.col("discount"), F.lit(0.0)),
    )


def rule_failures() -> dict[str, Column]:
    """For each cleansing rule, a condition that is true when a bronze row fails it."""
    score = staged_quality_score()
    return {
        RULE_QUALITY_GATE: ~(score > F.lit(QUALITY_THRESHOLD)),
        RULE_ORDER_ID: F.col("order_id").isNull(),
        RULE_QUANTITY: F.col("quantity").isNull() | (F.col("quantity") <= 0),
        RULE_PRICE: F.col("unit_price").isNull() | (F.col("unit_price") < 0),
        RULE_EVENT_TIMESTAMP: F.col("event_timestamp").isNull(),
    }


def keep_condition() -> Column:
    """True for a bronze row that passes the gate and every expectation."""
    failures = rule_failures()
    failed = None
    for cond in failures.values():
        failed = cond if failed is None else failed | cond
    return ~failed


def stage(bronze: DataFrame, *more: Column | str) -> DataFrame:
    """Apply the per-row cleansing: zero-fill discount, normalise category, mask, score. ``more`` columns are kept."""
    return bronze.select(
        "order_id",
        mask_customer_id("customer_id").alias("customer_id"),
        "product_id",
        normalize_category("category").alias("category"),
        "quantity",
        "unit_price",
        F.coalesce(F.col("discount"), F.lit(0.0)).alias("discount"),
        "payment_method",
        "device_type",
        "event_timestamp",
        "processing_time",
        "event_date",
        staged_quality_score().alias("quality_score"),
        *more,
    )


def accepted_rows(bronze: DataFrame) -> DataFrame:
    """Staged rows that pass the gate and all expectations, before deduplication."""
    return stage(bronze.where(keep_condition()))


def clean_orders(bronze: DataFrame, by_day: bool = False) -> DataFrame:
    """One current row per (order_id, event_timestamp) among accepted rows.

    The greatest ``processing_time`` wins with all its values, NULLs included; remaining
    ties go to the greatest row by the other columns, NULLs lowest. Exact copies count once.
    With ``by_day`` few tasks hold each day, so that a table of days is written without another shuffle.
    """
    accepted, places = bronze.where(keep_condition()).withColumn("event_date", utc_date("event_timestamp")), []
    if by_day:
        # Customer ids take less space than their digests, so rows are masked after their shuffle.
        accepted, places = gather_days(accepted.select(*EVENT_COLUMNS, "processing_time", "event_date"), "order_id")
    # Shuffled digests take half the space as bytes, and compare as their hex digits do.
    rows = stage(accepted, *[x for x in places if x != "event_date"]).withColumn("customer_id", F.unhex("customer_id"))
    winners = latest_by_key(rows, keys=[*places, *ORDER_KEY], order_by=VERSION_ORDER)
    return winners.withColumn("customer_id", F.lower(F.hex("customer_id"))).select(*CLEAN_COLUMNS)


def orders_changed_without(bronze: DataFrame, taken: Column) -> DataFrame:
    """The clean orders that would be gone or replaced by another version without the ``taken`` bronze rows.

    ``change`` is 'removed' if the key has no other accepted row, else 'restored'.
    """
    accepted = bronze.where(keep_condition()).select(*EVENT_COLUMNS, "processing_time", "event_date", taken.alias("_taken"))
    rows = stage(accepted.repartition(*ORDER_KEY), "_taken")
    version = F.struct(*VERSION_ORDER)
    newest = rows.groupBy(*ORDER_KEY).agg(F.max(F.when(F.col("_taken"), version)).alias("before"), F.max(F.when(~F.col("_taken"), version)).alias("after"))
    removed = F.col("after").isNull()
    return newest.where(F.col("before").isNotNull() & (removed | (F.col("before") > F.col("after")))).select(
        *ORDER_KEY,
        F.when(removed, "removed").otherwise("restored").alias("change"),
        *[(F.col(f"{x}.quantity") * F.col(f"{x}.unit_price")).alias(f"revenue_{x}") for x in ("before", "after")],
    )


def expectation_failure_counts(bronze: DataFrame) -> DataFrame:
    """Rows rejected by the gate, by each expectation among gate-passing rows, and in all.

    One pass over bronze with a global partial aggregate; six rows out, zeros included.
    """
    failures = rule_failures()
    gate = failures[RULE_QUALITY_GATE]
    aggs = [F.count_if(gate).alias(RULE_QUALITY_GATE)]
    for rule in (RULE_ORDER_ID, RULE_QUANTITY, RULE_PRICE, RULE_EVENT_TIMESTAMP):
        aggs.append(F.count_if(~gate & failures[rule]).alias(rule))
    aggs.append(F.count_if(~keep_condition()).alias("any"))
    totals = bronze.agg(*aggs)
    rules = [RULE_QUALITY_GATE, RULE_ORDER_ID, RULE_QUANTITY, RULE_PRICE, RULE_EVENT_TIMESTAMP, "any"]
    return totals.unpivot([], rules, "rule", "failed_rows").select(
        "rule", F.col("failed_rows").cast("bigint").alias("failed_rows")
    )


def failed_rule_names() -> Column:
    """Sorted array of every rule a row fails, all rules evaluated."""
    failures = rule_failures()
    names = F.array(*[F.when(failures[name], F.lit(name)) for name in RULE_NAMES])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def quarantine(bronze: DataFrame) -> DataFrame:
    """Every rejected bronze row with raw values (customer masked), its score and reasons."""
    rejected = bronze.where(~keep_condition())
    return rejected.select(
        "order_id",
        mask_customer_id("customer_id").alias("customer_id"),
        "product_id",
        "category",
        "quantity",
        "unit_price",
        "discount",
        "payment_method",
        "device_type",
        "event_timestamp",
        "source_file",
        "arrived_at",
        staged_quality_score().alias("quality_score"),
        failed_rule_names().alias("reasons"),
    )


def row_fate_counts(bronze: DataFrame) -> DataFrame:
    """Rows rejected, superseded and kept; the three sum to the bronze row count.

    Rows are first combined per key (map-side, so a hot key or a flood of copies is
    reduced before the shuffle); a key with any accepted row keeps exactly one of them.
    """
    per_key = bronze.groupBy(*ORDER_KEY).agg(
        F.count_if(~keep_condition()).alias("rejected"),
        F.count_if(keep_condition()).alias("accepted"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        F.count_if(F.col("accepted") > 0).cast("bigint").alias("kept"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
    )
    totals = totals.select(
        "rejected", (F.col("accepted") - F.col("kept")).alias("superseded"), "kept"
    )
    return totals.unpivot([], ["rejected", "superseded", "kept"], "fate", "row_count").select(
        "fate", F.col("row_count").cast("bigint").alias("row_count")
    )


def quarantine_summary(bronze: DataFrame) -> DataFrame:
    """Rejected rows per landing file and failed rule (a row counts under each rule it fails).

    A delivery from a broken producer stands out here before it skews any summary.
    """
    rejected = quarantine(bronze).select("source_file", "arrived_at", F.explode("reasons").alias("rule"))
    return rejected.groupBy("source_file", "arrived_at", "rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected_rows")
    )
