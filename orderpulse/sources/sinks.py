"""Table sinks: Parquet writes that return the table as read back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: For lasting tables and what is staged for them: files are a third smaller than by default.
COMPRESSION = "zstd"


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table (lineage cut at the files)."""
    df.write.mode(mode).parquet(path)
    return read_back(df, path)


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``written``, which an empty table's files cannot tell."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*written.columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: list[str],
    spread_cols: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` with rows sorted by ``sort_cols`` per date.

    Rows are rebalanced on the partition column (``REBALANCE``): adaptive execution
    coalesces small dates into one task and splits a date that holds a large share of the
    rows over several, so file sizes stay even without a hot task. Rows are then sorted
    within each file, which keeps Parquet min/max statistics selective for lookups by key.
    """
    keys = [partition_col] + sort_cols + (spread_cols or [])
    laid_out = df.hint("rebalance", partition_col).sortWithinPartitions(*keys)
    (
        laid_out.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return read_back(df, path)


def table_exists(spark, path: str) -> bool:
    """True if ``path`` exists in its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def merge_partitions(
    changes: DataFrame,
    path: str,
    staging_path: str,
    keys: list[str],
    partition_col: str,
    winner_order: list[str] | None = None,
    prefer_changes: bool = False,
    sort_cols: list[str] | None = None,
) -> DataFrame:
    """Merge ``changes`` into a date-partitioned table by key, rewriting only touched partitions.

    Rows of one key must share their partition. They are shuffled once.
    Existing rows of the touched partitions are read back (the semi-join lets Spark prune
    partitions at run time), unioned with the changes and reduced to one row per key: the
    greatest by ``winner_order``, or always the incoming row when ``prefer_changes``. The
    merged partitions are first written complete to ``staging_path`` and only then swapped
    into the table with dynamic partition overwrite. A swap that was stopped midway has already
    deleted old partitions, so a retry that finds a complete staged result only repeats the swap.
    ``staging_path`` must therefore be this batch's own, named for its number and its input; it is
    removed after the swap, as merging the same changes again gives the same table.
    """
    spark = changes.sparkSession
    resumed = table_exists(spark, f"{staging_path}/_SUCCESS")
    if not resumed:
        _stage_merge(changes, path, staging_path, keys, partition_col, winner_order, prefer_changes, sort_cols)
    (
        read_back(changes, staging_path)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(partition_col)
        .parquet(path)
    )
    if not resumed:
        remove_own_folder(spark, staging_path)
    return read_back(changes, path)


def _stage_merge(changes, path, staging_path, keys, partition_col, winner_order, prefer_changes, sort_cols) -> None:
    spark = changes.sparkSession
    incoming = changes.withColumn("_incoming", F.lit(True))
    if table_exists(spark, path):
        existing = read_back(changes, path).withColumn("_incoming", F.lit(False))
        touched = changes.select(partition_col).distinct()
        combined = existing.join(touched, partition_col, "left_semi").unionByName(incoming)
    else:
        combined = incoming
    order = list(winner_order or [])
    order = ["_incoming"] + order if prefer_changes else order + ["_incoming"]
    layout = [partition_col] + (sort_cols or keys)
    (
        latest_in_partitions(combined, keys, partition_col, order)
        .select(*changes.columns)
        .sortWithinPartitions(*layout)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .partitionBy(partition_col)
        .parquet(staging_path)
    )


def latest_in_partitions(rows: DataFrame, keys: list[str], partition_col: str, order: list[str]) -> DataFrame:
    """The greatest row of each key by ``order``, placed for a partitioned write by the same shuffle that brings keys together."""
    from orderpulse.operators.dedup import gather_days, latest_by_key

    others = [x for x in keys if x != partition_col]
    placed, places = gather_days(rows, others[0] if others else partition_col, partition_col)
    return latest_by_key(placed, [*places, *others], order)
