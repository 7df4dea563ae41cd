"""Named jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the input tables (``order_events``,
``landing_json``, ``health_hours`` ...) and returns its result as a DataFrame. Jobs that
maintain a table write it below the shared folder (``spark.checkpoint.dir``) and return
the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import EVENT_COLUMNS, ORDER_KEY
from orderpulse.detector import model as detector_model
from orderpulse.detector.model import DetectorModel
from orderpulse.detector.registry import DetectorRegistry
from orderpulse.functions import mask_customer_id, normalize_category, quality_score
from orderpulse.functions.timeutil import utc_date
from orderpulse.functions.sqlfunctions import register_sql_functions
from orderpulse.operators import cleanse, dedup, freshness, marts, profiles, reports, runs, topk, trends
from orderpulse.operators import telemetry as telemetry_ops
from orderpulse.plans import refresh
from orderpulse.plans.monitoring import Monitor, watch_raw_feed
from orderpulse.sources import landing
from orderpulse.sources.sinks import merge_partitions, table_exists, write_partitioned, write_table
from orderpulse.sources.tables import new_run_dir, read_table


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.bronze_from_events(order_events(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders as a plan (not written): the input of every summary."""
    return cleanse.clean_orders(bronze(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Column rules, callable by name in SQL.


def normalize_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw category (NULL included) with its canonical name, via SQL."""
    register_sql_functions(spark)
    raw = order_events(spark, tables_dir).select(F.col("category").alias("category_raw")).distinct()
    return raw.select("category_raw", F.call_function("normalize_category", F.col("category_raw")).alias("category"))


def mask_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct customer id (NULL included) with its SHA-256 digest, via SQL."""
    register_sql_functions(spark)
    raw = order_events(spark, tables_dir).select("customer_id").distinct()
    return raw.select("customer_id", F.call_function("mask_customer_id", F.col("customer_id")).alias("masked_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every raw event row as given (no masking, no filling), via SQL."""
    register_sql_functions(spark)
    events = order_events(spark, tables_dir)
    args = [F.col(c) for c in ("customer_id", "product_id", "quantity", "unit_price", "discount")]
    return events.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        F.call_function("quality_score", *args).alias("quality_score"),
    )


# ---------------------------------------------------------------------------------------
# Cleansing and its accounting.


def clean_orders_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean orders table from bronze, partitioned by event date."""
    out = new_run_dir(spark, "clean_orders")
    return write_partitioned(
        clean(spark, tables_dir), f"{out}/clean_orders", "event_date", ["order_id", "event_timestamp"]
    )


def expectation_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.expectation_failure_counts(bronze(spark, tables_dir))


def rejected_orders_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected bronze row, with its reasons, partitioned by arrival date."""
    out = new_run_dir(spark, "quarantine")
    rejected = cleanse.quarantine(bronze(spark, tables_dir)).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    written = write_partitioned(
        rejected, f"{out}/rejected_orders", "arrival_date", ["source_file"], ["order_id", "event_timestamp"]
    )
    return written.drop("arrival_date")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected bronze rows per landing file and failed rule."""
    return cleanse.quarantine_summary(bronze(spark, tables_dir))


def row_fate_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.row_fate_counts(bronze(spark, tables_dir))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.duplicate_summary(order_events(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Summary tables.


def _write_summary(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    out = new_run_dir(spark, name)
    return write_table(df, f"{out}/{name}")


def hourly_order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "hourly_order_metrics", marts.hourly_order_metrics(clean(spark, tables_dir)))


def daily_business_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "daily_business_metrics", marts.daily_business_metrics(clean(spark, tables_dir)))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "category_summary", marts.category_summary(clean(spark, tables_dir)))


def category_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "category_daily_metrics", marts.category_daily_metrics(clean(spark, tables_dir)))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "product_performance", marts.product_performance(clean(spark, tables_dir)))


def product_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "product_daily_metrics", marts.product_daily_metrics(clean(spark, tables_dir)))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_summary(spark, "customer_360", marts.customer_360(clean(spark, tables_dir)))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.total_revenue(clean(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_reconciliation(clean(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reports over the summaries.


def hourly_metrics_tool(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Metrics for the last N hours: the newest N hourly rows, newest first."""
    rows = bronze(spark, tables_dir)
    recent = topk.newest_hours(rows, rows.where(cleanse.keep_condition()), hours)
    return topk.last_n_hours(marts.hourly_order_metrics(cleanse.clean_orders(recent)), hours)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return topk.top_customers(marts.customer_360(clean(spark, tables_dir)), k)


def top_categories_by_day(spark: SparkSession, tables_dir: str, k: int = 3, day=None) -> DataFrame:
    return topk.top_categories_by_day(marts.category_daily_metrics(clean(spark, tables_dir)), k, day)


def top_products_by_day(spark: SparkSession, tables_dir: str, k: int = 5, day=None) -> DataFrame:
    return topk.top_products_by_day(marts.product_daily_metrics(clean(spark, tables_dir)), k, day)


# ---------------------------------------------------------------------------------------
# Changes over time.


def category_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_revenue_trend(marts.category_daily_metrics(clean(spark, tables_dir)))


def revenue_forecast(spark: SparkSession, tables_dir: str, origin: dt.date | None = None) -> DataFrame:
    """Forecast each category's daily revenue for two weeks, by default the last two with known revenue.

    Orders dated after the newest delivery don't move the last day.
    """
    daily = category_daily_metrics(spark, tables_dir)
    newest = order_events(spark, tables_dir).agg(utc_date(F.max("arrived_at")).alias("day")).first()["day"]
    last_day = daily.where(F.col("event_date") <= F.lit(newest)).agg(F.max("event_date").alias("day")).first()["day"]
    return trends.revenue_forecast(daily, last_day or newest or dt.date.today(), origin)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.late_arrival_profile(bronze(spark, tables_dir))


def order_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all accepted order versions, partitioned by event date."""
    history = trends.order_change_history(bronze(spark, tables_dir))
    path = f"{new_run_dir(spark, 'order_history')}/order_change_history"
    return write_partitioned(history, path, "event_date", ["order_id", "event_timestamp"]).drop("event_date")


# ---------------------------------------------------------------------------------------
# Profiles of raw events.


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.dataset_profile(order_events(spark, tables_dir))


def violation_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.violation_scan(order_events(spark, tables_dir))


def null_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.null_column_count(order_events(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Write history, run log and lineage.


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.write_metrics(read_table(spark, tables_dir, "write_history"))


def latest_write(spark: SparkSession, tables_dir: str, operations: list[str] | None = None) -> DataFrame:
    return reports.latest_write(read_table(spark, tables_dir, "write_history"), operations)


def current_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(short_name, current_rows)`` for bronze, clean orders and the seven summaries, in one plan."""
    events = order_events(spark, tables_dir)
    out = new_run_dir(spark, "table_rows")
    # Clean orders feed eight of the nine counts: write them once instead of rebuilding each time.
    clean_rows = write_table(cleanse.clean_orders(cleanse.bronze_from_events(events)), f"{out}/clean_orders")
    counted = [("bronze_orders", events), ("clean_orders", clean_rows)] + [
        (name, build(clean_rows)) for name, build in marts.SUMMARY_BUILDERS.items()
    ]
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("current_rows")).select(
            F.lit(name).alias("short_name"), "current_rows"
        )
        for name, df in counted
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.layer_row_counts(
        read_table(spark, tables_dir, "table_layers"),
        current_table_rows(spark, tables_dir),
        read_table(spark, tables_dir, "write_history"),
    )


def data_quality_report(
    spark: SparkSession, tables_dir: str, table_name: str = "lake.shop.clean_orders"
) -> DataFrame:
    """Quality report of the clean orders table with its latest write from the history."""
    bronze_rows = bronze(spark, tables_dir)
    rejected = bronze_rows.agg(F.count_if(~cleanse.keep_condition()).cast("bigint").alias("rows_dropped"))
    total = bronze_rows.agg(F.count(F.lit(1)).cast("bigint").alias("bronze_rows"))
    return reports.data_quality_report(
        cleanse.clean_orders(bronze_rows), rejected, total, read_table(spark, tables_dir, "write_history"), table_name
    )


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_history(read_table(spark, tables_dir, "pipeline_runs"))


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_health(read_table(spark, tables_dir, "pipeline_runs"))


def table_lineage(spark: SparkSession, tables_dir: str, lookup: list[str] | None = None) -> DataFrame:
    return reports.table_lineage(
        read_table(spark, tables_dir, "lineage_edges"), read_table(spark, tables_dir, "table_layers"), lookup
    )


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and source: the newest source write that has flowed through to it, and how many wait."""
    history, edges = read_table(spark, tables_dir, "write_history"), read_table(spark, tables_dir, "lineage_edges")
    return freshness.data_freshness(history, edges, new_run_dir(spark, "freshness"))


# ---------------------------------------------------------------------------------------
# Monitoring telemetry and the detector's features.


def telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring telemetry as a plan over bronze and clean orders."""
    return telemetry_of(bronze(spark, tables_dir))


def telemetry_of(bronze_rows: DataFrame) -> DataFrame:
    return telemetry_ops.monitoring_telemetry(bronze_rows, cleanse.clean_orders(bronze_rows))


def write_telemetry(telemetry_rows: DataFrame, path: str, staging_path: str) -> DataFrame:
    """Merge telemetry into its table: a recomputed hour replaces that hour's earlier row.

    ``staging_path`` is a folder of this run's own.
    """
    dated = telemetry_rows.withColumn("run_month", F.trunc(utc_date("run_timestamp"), "month"))
    merged = merge_partitions(dated, path, staging_path, ["run_timestamp"], "run_month", prefer_changes=True)
    return merged.drop("run_month")


def monitoring_telemetry(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Build the hourly monitoring table and merge it into the lasting ``table`` (by default a new one)."""
    run = new_run_dir(spark, "telemetry")
    return write_telemetry(telemetry(spark, tables_dir), table or f"{run}/pipeline_monitoring_metrics", f"{run}/_staging")


def latest_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest telemetry hour; its rolling features reach back six hours more."""
    rows = bronze(spark, tables_dir)
    return telemetry_ops.latest_telemetry(telemetry_of(topk.newest_hours(rows, rows, 7)))


def series_telemetry_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_ops.series_telemetry_features(read_table(spark, tables_dir, "health_hours"))


def telemetry_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_ops.telemetry_gap_fill(read_table(spark, tables_dir, "health_hours"))


# ---------------------------------------------------------------------------------------
# The anomaly detector.

SERIES_KEY = ["series_id", "run_hour"]


def _training_features(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Series features of the health table, written once so every training pass reads files."""
    features = telemetry_ops.series_telemetry_features(read_table(spark, tables_dir, "health_hours"))
    return write_table(features, f"{out}/training_features")


def _train_detector(spark: SparkSession, tables_dir: str, out: str | None = None):
    """Fit the detector on every store series and save it; returns (model, features, folder)."""
    out = out or new_run_dir(spark, "detector")
    train = _training_features(spark, tables_dir, out)
    model = DetectorModel.fit(train, SERIES_KEY)
    model.save(spark, f"{out}/model")
    return model, train, out


def detector_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the detector; returns its per-feature medians, baseline and weights."""
    model, _, _ = _train_detector(spark, tables_dir)
    return model.feature_table(spark)


def detector_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every hour of every store series with the trained forest."""
    model, train, _ = _train_detector(spark, tables_dir)
    return model.score(train).select(
        "series_id",
        "run_hour",
        "anomaly_detected",
        "severity_score",
        "volume_spike_probability",
        "schema_quality_probability",
    )


def feature_baseline_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the detector's baseline moved between the older and the newer half of the health table."""
    out = new_run_dir(spark, "baseline_drift")
    return detector_model.feature_baseline_drift(_training_features(spark, tables_dir, out))


def cause_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each scenario vector to volume or schema quality by its weighted deviation."""
    train = _training_features(spark, tables_dir, new_run_dir(spark, "baseline"))
    return detector_model.cause_attribution(DetectorModel.fit_baseline(train), read_table(spark, tables_dir, "scenario_vectors"))


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one alert record per flagged hour and return the alert table."""
    model, train, out = _train_detector(spark, tables_dir)
    alerts = detector_model.alert_records(model.score(train), SERIES_KEY, model.features)
    return write_table(alerts, f"{out}/anomaly_alerts")


def latest_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the newest hour of each store series with the saved detector."""
    _, train, out = _train_detector(spark, tables_dir)
    model = DetectorModel.load(spark, f"{out}/model")
    newest = train.groupBy("series_id").agg(F.max("run_hour").alias("run_hour"))
    latest_rows = train.join(newest, SERIES_KEY, "left_semi")
    return model.score(latest_rows).select(
        "series_id",
        "run_hour",
        F.lit("success").alias("status"),
        "anomaly_detected",
        "severity_score",
        "volume_spike_probability",
        "schema_quality_probability",
    )


def incident_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled incident kind of the health table: how often the detector flags it, and why."""
    model, train, _ = _train_detector(spark, tables_dir)
    return detector_model.incident_recall(model, train)


def scenario_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = _train_detector(spark, tables_dir)
    return detector_model.scenario_evaluation(model, read_table(spark, tables_dir, "scenario_vectors"))


def detector_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the older half of the hours, then on all; the second version takes over only if it passes a normal hour."""
    out = new_run_dir(spark, "promotion")
    rows, vectors = _training_features(spark, tables_dir, out), read_table(spark, tables_dir, "scenario_vectors")
    DetectorRegistry(spark, out).submit(DetectorModel.fit(rows.where(F.col("run_hour") < detector_model.first_new_hour(rows)), SERIES_KEY), 1)
    registry = DetectorRegistry(spark, out)
    registry.submit(DetectorModel.fit(rows, SERIES_KEY), 2)
    champion, report = registry.champion(), []
    for version in (1, 2):
        model = registry.load(version)
        passed = detector_model.scenario_evaluation(model, vectors).first()["passed"]
        report.append((version, model.training_rows, passed, registry.normal_verdict(model), version == champion))
    return spark.createDataFrame(report, "version int, training_rows bigint, scenarios_passed bigint, normal_verdict string, is_champion boolean")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save, reload and compare: the reloaded model must score every scenario identically."""
    trained, _, out = _train_detector(spark, tables_dir)
    reloaded = DetectorModel.load(spark, f"{out}/model", trained.features)
    vectors = read_table(spark, tables_dir, "scenario_vectors")
    first = trained.score(vectors).select(
        "scenario_id", F.col("severity").alias("severity_trained"), F.col("anomaly_detected").alias("verdict_trained")
    )
    second = reloaded.score(vectors).select(
        "scenario_id", F.col("severity").alias("severity_reloaded"), F.col("anomaly_detected").alias("verdict_reloaded")
    )
    return first.join(second, "scenario_id").select(
        "scenario_id",
        "severity_trained",
        "severity_reloaded",
        (F.col("verdict_trained") == F.col("verdict_reloaded")).alias("same_verdict"),
    )


# ---------------------------------------------------------------------------------------
# Landing JSON.


def json_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.infer_json_schema(read_table(spark, tables_dir, "landing_json"))


def delivery_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.delivery_schema_check(read_table(spark, tables_dir, "landing_json"))


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw landing lines into bronze and write it partitioned by event date."""
    out = new_run_dir(spark, "bronze")
    rows = landing.parse_landing_lines(read_table(spark, tables_dir, "landing_json"))
    return write_partitioned(rows, f"{out}/bronze_orders", "event_date", ["order_id"], ["source_file", "line_number"])


def landing_json_write(
    spark: SparkSession, tables_dir: str, mode: str = "overwrite", folder: str | None = None
) -> DataFrame:
    """Write order events as JSON lines into a landing folder (by default a new one) and read them back."""
    folder = folder or f"{new_run_dir(spark, 'landing')}/orders"
    landing.write_json_lines(order_events(spark, tables_dir), folder, mode)
    return landing.read_json_events(spark, folder)


# ---------------------------------------------------------------------------------------
# Pipeline refresh.


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute bronze, clean orders and the seven summaries; returns the nine audit rows."""
    pipeline = refresh.Pipeline(spark, new_run_dir(spark, "pipeline"))
    return pipeline.full_refresh(order_events(spark, tables_dir))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run once per delivery folder, oldest first, ingesting only new files; returns table sizes."""
    events = order_events(spark, tables_dir)
    pipeline = refresh.Pipeline(spark, new_run_dir(spark, "pipeline"))
    folders = refresh.deliveries(events)
    for i in range(len(folders)):
        pipeline.incremental_refresh(refresh.delivery_files(events, folders[: i + 1]))
    return pipeline.table_counts()


def delivery_withdrawal(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Take a delivery (by default the newest) back out of refreshed tables; returns the clean orders that changed."""
    events = order_events(spark, tables_dir)
    pipeline = refresh.Pipeline(spark, new_run_dir(spark, "pipeline"))
    pipeline.full_refresh(events)
    return pipeline.withdraw_delivery(folder or refresh.newest_delivery(events))


def stored_table_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the standing questions from tables that were refreshed before the newest delivery landed."""
    events = order_events(spark, tables_dir)
    pipeline = refresh.Pipeline(spark, new_run_dir(spark, "pipeline"))
    pipeline.full_refresh(events.where(landing.delivery_folder("source_file") != refresh.newest_delivery(events)))
    return topk.standing_answers(pipeline.table)


def monitoring_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the newest delivery with telemetry and a detector from before it; returns the hours it touched, scored."""
    events = order_events(spark, tables_dir)
    newest = refresh.newest_delivery(events)
    root = new_run_dir(spark, "monitor")
    Monitor(spark, root).start(events.where(landing.delivery_folder("source_file") != newest))
    return Monitor(spark, root).deliver(events, newest)


def schema_incident_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch a raw feed whose producers drop or rename fields: hourly telemetry, missing fields, verdict and cause."""
    return watch_raw_feed(spark, read_table(spark, tables_dir, "drift_json"), new_run_dir(spark, "raw-feed"))
