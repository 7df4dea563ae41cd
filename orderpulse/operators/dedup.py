"""Deduplication: latest version per key, and per-file duplicate accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import EVENT_COLUMNS, ORDER_KEY

#: So many tasks at most share a day's rows, and so many files hold them.
DAY_SHARES = 16


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` compared left to right.

    NULL compares lowest. This is an aggregate of ``max(struct(...))`` rather than a
    ranked window, so rows of one key are combined map-side before the shuffle: a key
    holding a large share of all rows never lands whole in one task's sort buffer.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, "_winner.*").select(*df.columns)


def gather_days(df: DataFrame, column: str, day: str = "event_date") -> tuple[DataFrame, list[str]]:
    """Shuffle rows so that few tasks hold each day, spread by ``column``; also returns the columns they are placed by.

    Rows grouped by these and further columns, ``column`` among them, need no other shuffle, neither
    to be grouped nor to be written into a table with a partition for each day.
    """
    placed = df.withColumn("_share", F.pmod(F.xxhash64(column), F.lit(DAY_SHARES)))
    return placed.repartition(day, "_share"), [day, "_share"]


def duplicate_summary(events: DataFrame) -> DataFrame:
    """Per landing file: rows, repeats inside the file, replays and corrections of earlier files.

    Rows compare on the ten event columns with NULL equal to NULL. Identical rows of a
    file are first counted together (a group of copies is combined map-side), then each
    distinct row learns the earliest arrival of its content and of its key.
    """
    per_file = events.groupBy("source_file", "arrived_at", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    content_first = per_file.groupBy(*EVENT_COLUMNS).agg(F.min("arrived_at").alias("content_first"))
    content_first = content_first.select(
        *[F.col(c).alias(f"_first_{c}") for c in EVENT_COLUMNS], "content_first"
    )
    key_first = (
        per_file.where(F.col("order_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(F.min("arrived_at").alias("key_first"))
    )
    content_match = None
    for c in EVENT_COLUMNS:
        cond = F.col(c).eqNullSafe(F.col(f"_first_{c}"))
        content_match = cond if content_match is None else content_match & cond
    with_content = per_file.join(content_first, content_match, "left").select(
        "source_file", "arrived_at", *EVENT_COLUMNS, "n", "content_first"
    )
    # Rows without a full key (NULL ids) share one join partition; adaptive execution's skew
    # handling splits that partition, so they need no second pass over the data.
    with_key = with_content.join(key_first, ORDER_KEY, "left")

    replayed = F.col("content_first") < F.col("arrived_at")
    corrected = (F.col("key_first") < F.col("arrived_at")) & ~replayed
    return with_key.groupBy("source_file", "arrived_at").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(replayed, F.col("n"))), F.lit(0)).cast("bigint").alias("replayed_rows"),
        F.coalesce(F.sum(F.when(corrected, F.col("n"))), F.lit(0)).cast("bigint").alias("corrected_rows"),
    )
