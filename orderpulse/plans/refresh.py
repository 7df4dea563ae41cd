"""Full and incremental refresh of bronze, clean orders and the seven summaries.

A pipeline lives in one folder:

  bronze_orders/            partitioned by ingest_batch and delivery (a digest of the landing folder)
  clean_orders/             partitioned by event_date, one row per (order_id, event_timestamp)
  <summary>/                the seven summaries; day-keyed ones partitioned by event_date
  _processed_files/         which landing files each committed batch ingested
  _withdrawn_files/         landing files taken back out, which no refresh ingests again
  _withdrawals/             which clean orders each withdrawal changed
  _audit/                   one row per table write
  _run_log/                 one row per run state change
  _rollup_*/                per-day rollups behind the lifetime summaries, by event_date

Incremental runs ingest only files not yet processed. Every step is idempotent, so a run
stopped anywhere and started again ends with the same tables:

* bronze rows of batch N are written with dynamic overwrite of the ``ingest_batch=N``
  partitions, so a repeated write replaces instead of duplicating;
* clean orders are merged by key into the touched dates only (staged first, then swapped);
* summaries keyed by day, and per-day rollups of the lifetime summaries, are recomputed for
  the touched dates only; the lifetime summaries (category, product, customer) are then
  aggregated from the rollups, whose measures all add or merge across days;
* the batch is recorded as processed last, so an unfinished batch is simply redone.

What a run stages is named for the last recorded run as well as for its input. So a retry finds it,
and a run after any other one never does.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from orderpulse.config import (
    BRONZE_TABLE,
    CLEAN_COLUMNS,
    CLEAN_TABLE,
    EVENT_COLUMNS,
    ORDER_KEY,
    SUMMARY_TABLES,
)
from orderpulse.operators import cleanse, marts, rollups
from orderpulse.operators.runs import RUN_LOG_SCHEMA, append_run_state
from orderpulse.sources import landing
from orderpulse.sources.landing import EVENT_SCHEMA
from orderpulse.sources.sinks import COMPRESSION, merge_partitions, remove_own_folder, setting, table_exists, write_table
from orderpulse.functions.timeutil import utc_date

AUDIT_SCHEMA = (
    "table_name string, written_at timestamp, operation string, rows_written bigint, "
    "rows_updated bigint, rows_deleted bigint, rows_dropped bigint"
)

PROCESSED_SCHEMA = "source_file string, update_id string, ingest_batch bigint"
WITHDRAWAL_SCHEMA = "order_id string, event_timestamp timestamp, change string, revenue_before double, revenue_after double"
EVENT_FILE_SCHEMA = StructType(
    [*EVENT_SCHEMA.fields, StructField("source_file", StringType()), StructField("arrived_at", TimestampType())]
)

# Summaries whose rows belong to one day, and the column that names the day.
DAY_KEYED = {
    "hourly_order_metrics": "hour_start",
    "daily_business_metrics": "event_date",
    "category_daily_metrics": "event_date",
    "product_daily_metrics": "event_date",
}

BRONZE_COLUMNS = EVENT_COLUMNS + ["source_file", "arrived_at", "processing_time", "event_date", "_rescued_data"]

# So many deliveries a task writes without sorting its rows by them.
OPEN_FILES, DELIVERIES_AT_ONCE = "spark.sql.maxConcurrentOutputFileWriters", 64


def _bronze(events: DataFrame, batch: int) -> DataFrame:
    """Bronze rows of one batch; events that come typed have nothing rescued."""
    rescued = F.col("_rescued_data") if "_rescued_data" in events.columns else F.lit(None).cast("string").alias("_rescued_data")
    delivery = F.sha2(landing.delivery_folder("source_file"), 256).alias("delivery")
    return cleanse.bronze_from_events(events, rescued, F.lit(batch).cast("long").alias("ingest_batch"), delivery)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Pipeline:
    """Bronze, clean orders and summaries kept in one folder, refreshed fully or incrementally."""

    def __init__(self, spark: SparkSession, root: str, pipeline_id: str = "orders-pipeline"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pipeline_id = pipeline_id
        self._schemas: dict[str, StructType] = {}

    # -- paths and readers -------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, name: str) -> DataFrame:
        """A pipeline table as its query defines it (partition helper columns dropped)."""
        df = self._read(name)
        if name == BRONZE_TABLE:
            return df.select(*BRONZE_COLUMNS)
        if name == CLEAN_TABLE:
            return df.select(*CLEAN_COLUMNS)
        if name == "hourly_order_metrics":
            return df.drop("event_date")
        return df

    def _read(self, name: str) -> DataFrame:
        """A table with its known columns, which the files of an empty table cannot tell."""
        if name not in self._schemas:
            bronze = _bronze(self.spark.createDataFrame([], EVENT_FILE_SCHEMA), 0)
            if name == BRONZE_TABLE:
                empty = bronze
            elif name == CLEAN_TABLE:
                empty = cleanse.clean_orders(bronze)
            else:
                empty = {**marts.SUMMARY_BUILDERS, **rollups.ROLLUP_BUILDERS}[name](cleanse.clean_orders(bronze))
                if name == "hourly_order_metrics":
                    empty = empty.withColumn("event_date", utc_date("hour_start"))
            self._schemas[name] = empty.schema
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path("_run_log"))

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path("_audit"))

    def processed_files(self) -> DataFrame:
        """The landing files ingested so far, with their batch and the run that recorded it."""
        return self._processed().where("source_file is not null")

    def _processed(self) -> DataFrame:
        if not table_exists(self.spark, self.path("_processed_files")):
            return self.spark.createDataFrame([], PROCESSED_SCHEMA)
        return self.spark.read.schema(PROCESSED_SCHEMA).parquet(self.path("_processed_files"))

    # -- runs ----------------------------------------------------------------------------

    def _logged(self, run_type: str, work):
        update_id = uuid.uuid4().hex
        start = _now()
        log = self.path("_run_log")
        append_run_state(self.spark, log, self.pipeline_id, update_id, run_type, "RUNNING", start)
        try:
            audit_rows = work(update_id)
        except Exception as exc:
            append_run_state(
                self.spark, log, self.pipeline_id, update_id, run_type, "FAILED", start, _now(), str(exc)
            )
            raise
        append_run_state(self.spark, log, self.pipeline_id, update_id, run_type, "COMPLETED", start, _now(), "")
        return self.spark.createDataFrame(audit_rows, AUDIT_SCHEMA)

    def _record(self, audit: list[tuple], *rows: tuple) -> None:
        """Append the audit rows of writes that have just committed."""
        self.spark.createDataFrame(list(rows), AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("_audit"))
        audit.extend(rows)

    def full_refresh(self, events: DataFrame) -> DataFrame:
        """Recompute every table from all of ``events``; returns this run's nine audit rows."""
        return self._logged("FULL_REFRESH", lambda update_id: self._full(events, update_id))

    def incremental_refresh(self, events: DataFrame) -> DataFrame:
        """Ingest only files of ``events`` not yet processed; returns this run's audit rows."""
        return self._logged("INCREMENTAL", lambda update_id: self._incremental(events, update_id))

    def refresh_json_folder(self, folder: str) -> DataFrame:
        """Ingest the JSON files of a landing folder not yet processed; returns this run's audit rows.

        Files are told apart by name, however old they are; only new ones are opened.
        """
        files = landing.json_files(self.spark, folder)
        new = files.join(self._new_files(files), "source_file", "left_semi").collect()

        def ingest(update_id: str) -> list[tuple]:
            events = landing.read_json_files(self.spark, [x["path"] for x in new])
            return self._incremental(events, update_id, [x["source_file"] for x in new])

        return self._logged("INCREMENTAL", ingest if new else lambda update_id: [])

    def _new_files(self, events: DataFrame) -> DataFrame:
        """The files of events that are neither processed nor withdrawn."""
        files = self._admitted(events.select("source_file").distinct())
        return files.join(self.processed_files().select("source_file"), "source_file", "left_anti")

    def _admitted(self, events: DataFrame) -> DataFrame:
        """events without the files that were withdrawn."""
        if not table_exists(self.spark, self.path("_withdrawn_files")):
            return events
        withdrawn = self.spark.read.schema("source_file string").parquet(self.path("_withdrawn_files"))
        return events.join(withdrawn, "source_file", "left_anti")

    # -- full refresh ----------------------------------------------------------------------

    def _full(self, events: DataFrame, update_id: str, files: list[str] | None = None) -> list[tuple]:
        audit: list[tuple] = []
        # Forget what was ingested before bronze is replaced: if this run stops, the next one starts afresh.
        self._write_processed(self.spark.createDataFrame([(None, update_id, -1)], PROCESSED_SCHEMA), "static")
        events = self._admitted(events)
        written = self._write_bronze(_bronze(events, 0), mode="static")
        self._record(audit, (BRONZE_TABLE, _now(), "WRITE", written, 0, 0, 0))

        staged = self.table(BRONZE_TABLE)
        dropped = staged.where(~cleanse.keep_condition()).count()
        clean = cleanse.clean_orders(staged, by_day=True)
        count = Observation("clean_rows")
        (
            clean.observe(count, F.count(F.lit(1)).alias("n"))
            .sortWithinPartitions("event_date", *ORDER_KEY)
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .partitionBy("event_date")
            .parquet(self.path(CLEAN_TABLE))
        )
        self._record(audit, (CLEAN_TABLE, _now(), "WRITE", count.get["n"], 0, 0, dropped))

        self._record(audit, *self._refresh_summaries(lambda table: table, "static"))

        self._write_processed(self._batch_files(events.select("source_file").distinct() if files is None else files, update_id, 0), "static")
        return audit

    def _batch_files(self, files: DataFrame | list[str], update_id: str, batch: int) -> DataFrame:
        if isinstance(files, list):
            files = self.spark.createDataFrame([(x,) for x in files], "source_file string")
        return files.select("source_file", F.lit(update_id).alias("update_id"), F.lit(batch).cast("long").alias("ingest_batch"))

    def _write_processed(self, files: DataFrame, mode: str) -> None:
        writer = files.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy("ingest_batch").parquet(self.path("_processed_files"))

    # -- incremental refresh -----------------------------------------------------------------

    def _last_batch(self):
        """The newest recorded batch and its run; nothing, or a batch below 0, if there are no complete tables."""
        return self._processed().agg(F.max(F.struct("ingest_batch", "update_id")).alias("last")).first()["last"]

    def _incremental(self, events: DataFrame, update_id: str, files: list[str] | None = None) -> list[tuple]:
        """Ingest the given files of events, by default all new ones."""
        last = self._last_batch()
        if last is None or last["ingest_batch"] < 0:
            return self._full(events, update_id, files)
        if files is None:
            files = [x["source_file"] for x in self._new_files(events).collect()]
            events = events.where(F.col("source_file").isin(files))
        if not files:
            return []
        batch = last["ingest_batch"] + 1
        staging = self._staging(last["update_id"], *sorted(files))
        audit: list[tuple] = []
        written = self._write_bronze(_bronze(events, batch), mode="dynamic")
        self._record(audit, (BRONZE_TABLE, _now(), "WRITE", written, 0, 0, 0))

        batch_rows = self._read(BRONZE_TABLE).where(F.col("ingest_batch") == batch).select(*BRONZE_COLUMNS)
        dropped = batch_rows.where(~cleanse.keep_condition()).count()
        changes = write_table(cleanse.clean_orders(batch_rows), f"{staging}/changes")
        # A key's event date is part of the key, so only the batch's days can hold it.
        per_day = changes.groupBy("event_date").count().collect()
        change_rows, touched = sum(x["count"] for x in per_day), F.col("event_date").isin([x["event_date"] for x in per_day])
        rows_before = self.table(CLEAN_TABLE).where(touched).count()
        order = cleanse.VERSION_ORDER
        merged = merge_partitions(
            changes,
            self.path(CLEAN_TABLE),
            f"{staging}/clean_orders",
            ORDER_KEY,
            "event_date",
            winner_order=order,
        )
        # Both hold a key once, so what the merge did not add it updated. A stopped swap may have left fewer rows before.
        updated = max(0, rows_before + change_rows - merged.where(touched).count())
        self._record(audit, (CLEAN_TABLE, _now(), "MERGE", change_rows, updated, 0, dropped))

        self._record(audit, *self._refresh_summaries(lambda table: table.where(touched), "dynamic"))

        self._write_processed(self._batch_files(files, update_id, batch), "dynamic")
        remove_own_folder(self.spark, f"{staging}/changes")
        return audit

    def _staging(self, last_update: str, *names: str) -> str:
        return f"{self.root}/_staging/{last_update}-{hashlib.sha256(chr(10).join(names).encode()).hexdigest()[:16]}"

    # -- withdrawing a delivery ----------------------------------------------------------------

    def withdraw_delivery(self, folder: str) -> DataFrame:
        """Take a delivery folder's files out of all tables; returns the clean orders that changed.

        ``change`` is 'removed' if the key has no row left, 'restored' if an earlier or other version
        took its place. Only the days that the delivery has rows in are rebuilt, from bronze. Files
        stay withdrawn: no later refresh ingests them. Withdrawing a folder again changes nothing.
        """
        last = self._last_batch()
        bronze = self._read(BRONZE_TABLE)
        delivery = hashlib.sha256(folder.encode()).hexdigest()
        own = F.col("delivery") == delivery
        staging = self._staging(last["update_id"], "withdrawal", folder)
        parts_path, changed = f"{staging}/partitions", f"{self.path('_withdrawals')}/{staging.rpartition('/')[2]}"
        if table_exists(self.spark, f"{changed}/_SUCCESS") and bronze.where(own).isEmpty():
            return self.spark.createDataFrame([], WITHDRAWAL_SCHEMA)
        if not table_exists(self.spark, f"{parts_path}/_SUCCESS"):
            write_table(bronze.where(own).groupBy("ingest_batch", "event_date").count(), parts_path)
        # One row for each day and batch that the delivery has rows in.
        parts = self.spark.read.schema("ingest_batch bigint, event_date date, count bigint").parquet(parts_path).collect()
        if parts:
            self._logged("WITHDRAWAL", lambda update_id: self._withdraw(bronze, delivery, parts, changed))
            remove_own_folder(self.spark, staging)
            return self.spark.read.schema(WITHDRAWAL_SCHEMA).parquet(changed)
        return self.spark.createDataFrame([], WITHDRAWAL_SCHEMA)

    def _withdraw(self, bronze: DataFrame, delivery: str, parts: list, changed: str) -> list[tuple]:
        """Correct clean orders and summaries from bronze first, and bronze last, so that a stopped run can start again."""
        audit: list[tuple] = []
        own = F.col("delivery") == delivery
        bronze.where(own).select("source_file").distinct().write.mode("append").parquet(self.path("_withdrawn_files"))
        days = sorted({x["event_date"] for x in parts if x["event_date"]})
        touched = F.col("event_date").isin(days)
        # Once this is complete, parts of the delivery may be gone from bronze.
        if not table_exists(self.spark, f"{changed}/_SUCCESS"):
            write_table(cleanse.orders_changed_without(bronze.where(touched), own), changed)
        rest = bronze.where(touched & ~own)
        clean = cleanse.clean_orders(rest, by_day=True)
        clean.sortWithinPartitions("event_date", *ORDER_KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy("event_date").parquet(self.path(CLEAN_TABLE))
        left = {x["event_date"] for x in rest.where(cleanse.keep_condition()).select("event_date").distinct().collect()}
        for name in [CLEAN_TABLE, *DAY_KEYED, *rollups.ROLLUP_BUILDERS]:
            self._empty_days(name, [x for x in days if x not in left])
        changes = self.spark.read.schema(WITHDRAWAL_SCHEMA).parquet(changed)
        counts = changes.agg(F.count_if(F.col("change") == "restored").alias("restored"), F.count_if(F.col("change") == "removed").alias("removed")).first()
        self._record(audit, (CLEAN_TABLE, _now(), "MERGE", counts["restored"], counts["restored"], counts["removed"], 0))
        self._record(audit, *self._refresh_summaries(lambda table: table.where(touched), "dynamic"))
        for batch in sorted({x["ingest_batch"] for x in parts}):
            self._empty_partition(BRONZE_TABLE, {"ingest_batch": batch, "delivery": delivery})
        self._record(audit, (BRONZE_TABLE, _now(), "DELETE", 0, 0, sum(x["count"] for x in parts), 0))
        return audit

    def _empty_days(self, name: str, days: list) -> None:
        for day in days:
            self._empty_partition(name, {"event_date": day})

    def _empty_partition(self, name: str, values: dict) -> None:
        """Replace a partition by one without rows, which a dynamic overwrite cannot do."""
        folder = "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in values.items())
        empty = self.spark.createDataFrame([], self._read(name).drop(*values).schema)
        empty.write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    # -- writers ----------------------------------------------------------------------------

    def _write_bronze(self, bronze: DataFrame, mode: str) -> int:
        """Write rows where they are read: a delivery's rows lie together in its files, so they are not shuffled."""
        count = Observation("bronze_rows")
        with setting(self.spark, OPEN_FILES, DELIVERIES_AT_ONCE):
            (
                bronze.observe(count, F.count(F.lit(1)).alias("n"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", mode)
                .option("compression", COMPRESSION)
                .partitionBy("ingest_batch", "delivery")
                .parquet(self.path(BRONZE_TABLE))
            )
        return int(count.get["n"])

    def _refresh_summaries(self, affected: Callable[[DataFrame], DataFrame], mode: str) -> list[tuple]:
        """Rewrite the day-keyed summaries and rollups of the affected days, then the lifetime ones.

        ``affected`` takes from a table the rows of the days to rebuild (all of them in a full refresh).
        The daily product summary and the lifetime summaries are aggregated from the per-day rollups, never from all clean
        orders, so an incremental run reads only what its delivery touched plus the rollups.
        """
        clean = affected(self.table(CLEAN_TABLE))
        first = {name: (marts.SUMMARY_BUILDERS[name](clean), mode) for name in DAY_KEYED if name != "product_daily_metrics"}
        first.update({name: (build(clean), mode) for name, build in rollups.ROLLUP_BUILDERS.items()})
        done = self._write_concurrently(first)
        products = self._read("_rollup_product_day")
        customers = self._read("_rollup_customer_day")
        preferences = self._read("_rollup_customer_preferences_day")
        second = {
            "product_daily_metrics": (rollups.product_daily_metrics(affected(products)), mode),
            "category_summary": (rollups.category_summary(products), "static"),
            "product_performance": (rollups.product_performance(products), "static"),
            "customer_360": (rollups.customer_360(customers, preferences), "static"),
        }
        done.update(self._write_concurrently(second))
        return [(name, done[name][1], "WRITE", done[name][0], 0, 0, 0) for name in SUMMARY_TABLES]

    def _write_concurrently(self, plans: dict[str, tuple[DataFrame, str]]) -> dict[str, tuple[int, dt.datetime]]:
        """Write independent tables as concurrent Spark jobs: (rows, commit time) per table.

        Each is a small job; submitting them together lets the scheduler fill idle executor
        slots instead of running them one after another.
        """
        with ThreadPoolExecutor(max_workers=len(plans)) as pool:
            futures = {name: pool.submit(self._write_summary, name, df, mode) for name, (df, mode) in plans.items()}
            return {name: future.result() for name, future in futures.items()}

    def _write_summary(self, name: str, df: DataFrame, mode: str) -> tuple[int, dt.datetime]:
        count = Observation(f"{name}_rows")
        if name in DAY_KEYED or name in rollups.ROLLUP_BUILDERS:
            if name == "hourly_order_metrics":
                df = df.withColumn("event_date", utc_date("hour_start"))
            if name not in rollups.GATHERED:
                df = df.hint("rebalance", "event_date")
            observed = df.observe(count, F.count(F.lit(1)).alias("n"))
            writer = observed.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("event_date")
        else:
            writer = df.observe(count, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
        writer.option("compression", COMPRESSION).parquet(self.path(name))
        return int(count.get["n"]), _now()

    # -- summary of the tables -------------------------------------------------------------------

    def table_counts(self) -> DataFrame:
        """Row count of each of the nine tables."""
        return self.table_totals().select("table_name", "total_rows")

    def table_totals(self) -> DataFrame:
        """For each of the nine tables its rows, bronze's rows with rescued values, and the revenue it adds up to."""
        frames = []
        for name in [BRONZE_TABLE, CLEAN_TABLE] + SUMMARY_TABLES:
            rescued, revenue = F.lit(0), F.lit(None).cast("double")
            if name == BRONZE_TABLE:
                rescued = F.count("_rescued_data")
            elif name == CLEAN_TABLE:
                revenue = F.sum(marts.revenue())
            elif name in marts.REVENUE_COLUMNS:
                revenue = F.sum(marts.REVENUE_COLUMNS[name])
            frames.append(self.table(name).agg(F.count(F.lit(1)).alias("total_rows"), rescued.cast("bigint").alias("rescued_rows"), revenue.alias("total_revenue"))
                          .select(F.lit(name).alias("table_name"), "total_rows", "rescued_rows", "total_revenue"))
        result = frames[0]
        for frame in frames[1:]:
            result = result.unionByName(frame)
        return result


def newest_delivery(events: DataFrame) -> str:
    """The delivery folder that arrived last; of several, the one with the greatest name."""
    folders = events.groupBy(landing.delivery_folder("source_file").alias("folder")).agg(F.max("arrived_at").alias("arrived_at"))
    return folders.agg(F.max(F.struct("arrived_at", "folder")).alias("newest")).first()["newest"]["folder"]


def deliveries(events: DataFrame) -> list[str]:
    """Delivery folders (the part of ``source_file`` before the last '/'), oldest first."""
    folders = events.groupBy(F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("folder")).agg(
        F.min("arrived_at").alias("first_arrival")
    )
    return [row["folder"] for row in folders.orderBy("first_arrival", "folder").collect()]


def delivery_files(events: DataFrame, folders: list[str]) -> DataFrame:
    """The rows of the given delivery folders."""
    folder = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    return events.where(folder.isin(folders))
