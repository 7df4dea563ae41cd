"""Versions of the detector in one folder, one of which, the champion, does the scoring.

Versions are never changed. Promotions are appended, so whoever loads the champion sees either
the old or the new one, and the one before stays known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import FEATURES
from orderpulse.detector.model import DetectorModel
from orderpulse.sources.sinks import table_exists

#: An hour without anything unusual, in model order: any detector fit for use must answer NO.
NORMAL_HOUR = [5000.0, 0.01, 4990.0, 4980.0, 4970.0, 4980.0, 4980.0, 5.0, 0.5, 0.8, 0.0, 0.0, 0.0, 0.0, 0.0]


class DetectorRegistry:
    """Saved detectors by version number, and the champion among them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def load(self, version: int | None = None) -> DetectorModel:
        """A saved version, by default the champion."""
        return DetectorModel.load(self.spark, f"{self.root}/versions/{version or self.champion()}")

    def champion(self) -> int | None:
        """The version promoted last, if any."""
        if not table_exists(self.spark, f"{self.root}/promotions"):
            return None
        promotions = self.spark.read.schema("version int").parquet(f"{self.root}/promotions")
        return promotions.agg(F.max("version").alias("version")).first()["version"]

    def submit(self, model: DetectorModel, version: int) -> bool:
        """Save a new version and promote it if there is no champion yet or it passes the normal hour.

        Submitting a version again, as a stopped run does, gives the same champion.
        """
        model.save(self.spark, f"{self.root}/versions/{version}")
        champion = self.champion()
        promoted = champion is None or champion == version or (version > champion and self.normal_verdict(model) == "NO")
        if promoted and champion != version:
            self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{self.root}/promotions")
        return promoted

    def normal_verdict(self, model: DetectorModel) -> str:
        return model.score(self._normal_hour()).first()["anomaly_detected"]

    def _normal_hour(self) -> DataFrame:
        return self.spark.createDataFrame([tuple(NORMAL_HOUR)], ", ".join(f"{f} double" for f in FEATURES))
