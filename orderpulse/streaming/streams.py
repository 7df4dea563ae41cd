"""Checkpointed streams over landing folders.

Sources are file streams: each landing file is one Parquet file of typed order events (or
of raw landing lines), and micro-batches follow the files' arrival order. Every stream runs with ``trigger(availableNow=True)``: it processes what is
there, then stops; a restart resumes from the checkpoint and never re-reads a committed file.

Sinks are idempotent so a replayed micro-batch neither loses nor double-counts: a batch's
output goes to a partition or version named by its batch id and is overwritten on replay,
or into Spark's own exactly-once file sink.

Streams that keep state take ``state_partitions``. By default it follows from the size of the
landing files at the first start; name it where far more data will arrive later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from orderpulse.config import CLEAN_COLUMNS, ORDER_KEY
from orderpulse.operators import cleanse, marts
from orderpulse.sources.landing import BRONZE_COLUMNS, EVENT_SCHEMA, parse_landing_lines
from orderpulse.sources.sinks import merge_partitions, setting, table_exists
from orderpulse.functions.timeutil import utc_hour_start

ORDER_FILE_SCHEMA = StructType(
    list(EVENT_SCHEMA.fields)
    + [StructField("source_file", StringType()), StructField("arrived_at", TimestampType())]
)
LANDING_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_number", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)
WATERMARK_DELAY = "1 hour"
# File streams pass over files much older than the newest one; a backfill must not be lost that way.
OLDEST_FILE = "36500d"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
#: About a million order events.
STATE_BYTES = 32 << 20
#: Where batches may hold any number of files, many small files share one.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, schema: StructType, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """Landing files, oldest first: so many in a micro-batch, or by default ``BATCH_BYTES`` of them."""
    reader = spark.readStream.schema(schema).option("maxFileAge", OLDEST_FILE)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing_dir)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def order_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Typed order events, oldest files first."""
    return _file_stream(spark, ORDER_FILE_SCHEMA, landing_dir, files_per_batch)


def state_partitions_for(spark: SparkSession, landing_dir: str) -> int:
    """One state partition for each ``STATE_BYTES`` of landing files, at most the session's shuffle partitions.

    Every micro-batch commits every state partition, however few rows it has, so more of them than
    the state needs only cost time.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = sum(store.getContentSummary(x.getPath()).getLength() for x in store.globStatus(folder) or [])
    return max(1, min(int(spark.conf.get(STATE_PARTITIONS)), -(-size // STATE_BYTES)))


def _run_with_state(spark: SparkSession, landing_dir: str, writer, checkpoint: str, partitions: int | None) -> None:
    """Run a stream that keeps state. Its first start fixes the number of state partitions for good."""
    with setting(spark, STATE_PARTITIONS, partitions or state_partitions_for(spark, landing_dir)):
        _run(writer, checkpoint)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def first_arrivals(events: DataFrame) -> DataFrame:
    """Accepted rows of a stream whose key was not seen before (first arrival wins).

    Deduplication runs before the watermark, with no expiry: a late row whose hour is
    still open is kept, at the cost of key state that grows with the distinct keys.
    """
    accepted = cleanse.accepted_rows(cleanse.bronze_from_events(events))
    return accepted.dropDuplicates(ORDER_KEY)


# ---------------------------------------------------------------------------------------
# Hourly windows with a watermark.

HOURLY_COLUMNS = "hour_start timestamp, total_orders bigint, total_revenue double, avg_discount double"
ARRIVALS = "source_file string, arrived_at timestamp, hour_start timestamp, arrived bigint, newest timestamp, batch_id bigint"
# With this off, a micro-batch is judged by the watermark that all earlier ones have set; with it
# on, Spark judges it by the watermark before that.
CHAINED_STATE = "spark.sql.streaming.statefulOperator.allowMultiple"


def _partition_write(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _earlier(session: SparkSession, path: str, column: str, batch_id: int, schema: StructType | str) -> DataFrame | None:
    if not table_exists(session, path):
        return None
    return session.read.schema(schema).parquet(path).where(F.col(column) < batch_id)


def stream_hourly_window(spark: SparkSession, landing_dir: str, work_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Hourly order metrics over 1-hour event-time windows with a 1-hour watermark.

    Each hour is emitted once, when the watermark passes its end; rows of an hour already
    closed when their batch starts are dropped as late. Returns the emitted hours.
    """
    hours = (
        first_arrivals(order_file_stream(spark, landing_dir))
        .withWatermark("event_timestamp", WATERMARK_DELAY)
        .groupBy(F.window("event_timestamp", "1 hour"))
        .agg(F.count("order_id").alias("total_orders"), F.sum(marts.revenue()).alias("total_revenue"), F.avg("discount").alias("avg_discount"))
        .select(F.col("window.start").alias("hour_start"), "total_orders", "total_revenue", "avg_discount")
    )
    path = f"{work_dir}/hourly_order_metrics"
    writer = hours.writeStream.format("parquet").outputMode("append").option("path", path)
    with setting(spark, CHAINED_STATE, "false"):
        _run_with_state(spark, landing_dir, writer, f"{work_dir}/_checkpoint", state_partitions)
    return spark.read.schema(HOURLY_COLUMNS).parquet(path)


def stream_late_rows(spark: SparkSession, landing_dir: str, work_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Per landing file: the watermark in force for its batch and the rows the hourly windows drop as late.

    The stream counts each file's first arrivals by hour. The watermark of a file is an hour before
    the newest of the arrivals counted for earlier files.
    """
    bronze = cleanse.bronze_from_events(order_file_stream(spark, landing_dir))
    accepted = bronze.where(cleanse.keep_condition()).select("source_file", "arrived_at", *ORDER_KEY)
    # One row without a key for each file, so that a file with no accepted row is reported too.
    files = bronze.select("source_file", "arrived_at", *[F.lit(None).cast(bronze.schema[c].dataType).alias(c) for c in ORDER_KEY])
    marker = F.when(F.col("order_id").isNull(), F.col("source_file"))
    arrivals = accepted.unionByName(files).withColumn("marker", marker).dropDuplicates([*ORDER_KEY, "marker"])
    path = f"{work_dir}/arrivals"

    def count(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("source_file", "arrived_at", utc_hour_start("event_timestamp").alias("hour_start")).agg(
            F.count("event_timestamp").alias("arrived"), F.max("event_timestamp").alias("newest")
        )
        _partition_write(counted.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")

    _run_with_state(spark, landing_dir, arrivals.writeStream.foreachBatch(count), f"{work_dir}/_checkpoint", state_partitions)
    counted = spark.read.schema(ARRIVALS).parquet(path)
    # One row for each landing file.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = counted.groupBy("batch_id").agg(F.max("newest").alias("newest")).select(
        "batch_id", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {WATERMARK_DELAY}")).alias("watermark")
    )
    late = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark")
    return counted.join(marks, "batch_id").groupBy("source_file", "arrived_at").agg(
        F.max("watermark").alias("watermark"), F.coalesce(F.sum(F.when(late, F.col("arrived"))), F.lit(0)).alias("late_rows")
    )


# ---------------------------------------------------------------------------------------
# Running summaries with no watermark.


def _versioned_snapshot(path: str):
    """A ``foreachBatch`` sink for complete-mode summaries: batch N's result is version N.

    Complete mode hands each batch the whole current summary (one row per category or day,
    a small table), so the sink only writes it; a replayed batch rewrites the same version
    and readers take the newest one.
    """

    def write(result: DataFrame, batch_id: int) -> None:
        _partition_write(result.withColumn("version", F.lit(batch_id).cast("long")), path, "version")

    return write


def _versioned_merge(path: str, keys: list[str]):
    """A ``foreachBatch`` sink for update-mode summaries: version N = version N-1 with the
    groups updated by batch N replaced. Keys compare NULL-safe (a NULL customer or product
    is a group of its own); a replayed batch rewrites the same version."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        session = updates.sparkSession
        current = updates
        schema = StructType([*updates.schema.fields, StructField("version", LongType())])
        previous = _earlier(session, path, "version", batch_id, schema)
        if previous is not None:
            last = previous.agg(F.max("version")).first()[0]
            if last is not None:
                old = previous.where(F.col("version") == last).drop("version")
                match = None
                for key in keys:
                    cond = old[key].eqNullSafe(updates[key])
                    match = cond if match is None else match & cond
                current = old.join(updates, match, "left_anti").unionByName(updates)
        _partition_write(current.withColumn("version", F.lit(batch_id).cast("long")), path, "version")

    return merge


def _merge_by_day(path: str, work_dir: str, keys: list[str]):
    """A ``foreachBatch`` sink for day-keyed summaries: replace the updated groups inside the
    touched day partitions only."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        merge_partitions(updates, path, f"{work_dir}/_staging/batch={batch_id}", keys, "event_date", prefer_changes=True)

    return merge


# How each summary is kept: complete mode for summaries with one row per category or day,
# update mode with a keyed merge for those whose groups grow with products and customers.
RUNNING_SUMMARY_KEYS = {
    "daily_business_metrics": ("complete", ["event_date"]),
    "category_summary": ("complete", ["category"]),
    "category_daily_metrics": ("by_day", ["event_date", "category"]),
    "product_daily_metrics": ("by_day", ["event_date", "product_id", "category"]),
    "product_performance": ("versioned", ["product_id", "category"]),
    "customer_360": ("versioned", ["customer_id"]),
}


def stream_running_summary(
    spark: SparkSession, landing_dir: str, work_dir: str, name: str, files_per_batch: int = 1, state_partitions: int | None = None
) -> DataFrame:
    """Keep one summary current from a stream of order events with no watermark.

    First arrivals of each key count (later corrections of a key are ignored), late rows
    always count, and the summary is updated after every micro-batch.
    """
    style, keys = RUNNING_SUMMARY_KEYS[name]
    summary = marts.SUMMARY_BUILDERS[name](first_arrivals(order_file_stream(spark, landing_dir, files_per_batch)))
    path = f"{work_dir}/{name}"
    if style == "complete":
        writer = summary.writeStream.outputMode("complete").foreachBatch(_versioned_snapshot(path))
    elif style == "by_day":
        writer = summary.writeStream.outputMode("update").foreachBatch(_merge_by_day(path, work_dir, keys))
    else:
        writer = summary.writeStream.outputMode("update").foreachBatch(_versioned_merge(path, keys))
    _run_with_state(spark, landing_dir, writer, f"{work_dir}/_checkpoint", state_partitions)
    if style == "by_day":
        return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)
    return _latest_version(spark, path, summary.schema).select(*summary.columns)


def _latest_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    versions = spark.read.schema(StructType([*schema.fields, StructField("version", LongType())])).parquet(path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


def stream_category_summary(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Lifetime category summary kept current batch by batch; late rows always count."""
    return stream_running_summary(spark, landing_dir, work_dir, "category_summary")


def stream_daily_business_metrics(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Daily business summary kept current batch by batch, sketch-based order counts included."""
    return stream_running_summary(spark, landing_dir, work_dir, "daily_business_metrics")


# ---------------------------------------------------------------------------------------
# Bronze ingest and the clean-orders upsert.


def bronze_ingest_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest landing-line files into bronze, partitioned by batch and event date.

    Each micro-batch is parsed and rescued as in batch ingest; ``processing_time`` is the
    micro-batch time. A replayed batch overwrites its own ``ingest_batch`` partitions.
    """
    lines = _file_stream(spark, LANDING_LINE_SCHEMA, landing_dir, files_per_batch)
    path = f"{work_dir}/bronze_orders"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parse_landing_lines(batch).withColumn("ingest_batch", F.lit(batch_id).cast("long"))
        (
            rows.hint("rebalance", "event_date")
            .sortWithinPartitions("event_date", "order_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_batch", "event_date")
            .parquet(path)
        )

    _run(lines.writeStream.foreachBatch(write), f"{work_dir}/_checkpoint")
    known = parse_landing_lines(spark.createDataFrame([], LANDING_LINE_SCHEMA))
    return spark.read.schema(known.schema).parquet(path).select(*BRONZE_COLUMNS)


def clean_orders_upsert_stream(
    spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert each micro-batch of order events into clean orders by (order_id, event_timestamp).

    A newer arrival replaces the whole stored row, NULLs included; an older version or a
    replay changes nothing. Only the event dates a batch touches are rewritten.
    """
    path = f"{work_dir}/clean_orders"
    order = cleanse.VERSION_ORDER

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changes = cleanse.clean_orders(cleanse.bronze_from_events(batch))
        merge_partitions(
            changes, path, f"{work_dir}/_staging/batch={batch_id}", ORDER_KEY, "event_date", winner_order=order
        )

    _run(order_file_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(upsert), f"{work_dir}/_checkpoint")
    empty = cleanse.clean_orders(cleanse.bronze_from_events(spark.createDataFrame([], ORDER_FILE_SCHEMA)))
    return spark.read.schema(empty.schema).parquet(path).select(*CLEAN_COLUMNS)

