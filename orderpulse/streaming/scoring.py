"""Score store hours as they arrive, with a detector that was trained and saved beforehand.

A series' lags and rolling values need its six rows before. These are all that is kept between
micro-batches: at most six rows for each series, in two slots that batches overwrite in turn. So a
batch that is replayed finds what the one before it left, and nothing piles up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.detector.model import DetectorModel
from orderpulse.operators.telemetry import series_telemetry_features
from orderpulse.streaming.streams import OLDEST_FILE, _partition_write, _run

ROWS_BEFORE = 6
SCORED_HOUR = {
    "series_id": "string", "run_hour": "timestamp", "volume_deviation": "double", "schema_deviation": "double", "anomaly_detected": "string",
    "severity_score": "double", "volume_spike_probability": "double", "schema_quality_probability": "double",
}


def _keep_recent(rows: DataFrame, work_dir: str, batch_id: int) -> None:
    """Store the newest rows of each series for the batch after ``batch_id``."""
    place = F.dense_rank().over(Window.partitionBy("series_id").orderBy(F.desc("run_hour")))
    recent = rows.withColumn("_place", place).where(F.col("_place") <= ROWS_BEFORE).drop("_place")
    recent.write.mode("overwrite").parquet(f"{work_dir}/recent/{batch_id % 2}")


def start_live_scoring(history: DataFrame, work_dir: str) -> None:
    """Let the lags of the first hours to come reach back into ``history`` (rows of the hourly health table)."""
    _keep_recent(history, work_dir, -1)


def score_live_hours(spark: SparkSession, landing_dir: str, work_dir: str, model_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Score all hours that have landed since the last call, each once, and return all scored hours.

    Landing files are Parquet files of the hourly health table (``schema``), in the order of their hours; an
    hour is never split over two of them. The detector is loaded from ``model_dir``, never trained.
    A series' very first row has no row before it and is not scored.
    """
    model = DetectorModel.load(spark, model_dir)
    path = f"{work_dir}/scored"

    def score(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, batch.select(*schema.names)
        before = session.read.schema(schema).parquet(f"{work_dir}/recent/{(batch_id - 1) % 2}")
        known = before.unionByName(rows)
        new = rows.select("series_id", "run_hour").distinct()
        scored = model.score(series_telemetry_features(known).join(new, ["series_id", "run_hour"], "left_semi"))
        _partition_write(scored.select(*SCORED_HOUR, F.lit(batch_id).cast("long").alias("batch_id")), path, "batch_id")
        _keep_recent(known, work_dir, batch_id)

    hours = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", OLDEST_FILE).parquet(landing_dir)
    _run(hours.writeStream.foreachBatch(score), f"{work_dir}/_checkpoint")
    return spark.read.schema(", ".join(map(" ".join, SCORED_HOUR.items()))).parquet(path).select(*SCORED_HOUR)
