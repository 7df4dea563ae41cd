"""The hourly anomaly detector: median imputation, feature baseline, forest and attribution.

``fit`` reads a training DataFrame of any size and returns a small model (15 medians,
means and deviations, a bounded node table and a score threshold); no training row is
collected to the driver. ``score`` appends severity, verdict and cause probabilities to
any DataFrame holding the 15 features.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse import config
from orderpulse.detector.forest import Forest, fit_nodes, score_frame, tree_samples
from orderpulse.detector.quantile import exact_quantile
from orderpulse.functions.numeric import round_half_up


class DetectorError(ValueError):
    """Raised when training data or a saved model cannot be used."""


def check_features(df: DataFrame, features: list[str]) -> None:
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise DetectorError(f"missing feature columns: {missing}")


def impute(df: DataFrame, medians: dict[str, float], features: list[str]) -> DataFrame:
    """Replace NULL and NaN in each feature by its median; features become doubles."""
    filled = {}
    for f in features:
        value = F.col(f).cast("double")
        filled[f] = F.when(value.isNull() | F.isnan(value), F.lit(float(medians[f]))).otherwise(value)
    return df.withColumns(filled)


def usable_stddev(value: float | None) -> float:
    """A deviation to divide by: the smallest one allowed if there is none or it is 0."""
    return config.ZERO_STDDEV if value is None or value == 0 or math.isnan(value) else float(value)


@dataclass
class DetectorModel:
    features: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stddevs: dict[str, float]
    training_rows: int
    forest: Forest | None = None
    nodes: pd.DataFrame | None = None
    threshold: float = math.nan
    psi: int = 0
    contamination: float = config.CONTAMINATION
    temperature: float = config.TEMPERATURE
    trees: int = config.FOREST_TREES
    seed: int = config.FOREST_SEED
    groups: dict[str, str] = field(default_factory=lambda: dict(config.FEATURE_GROUPS))
    weights: dict[str, float] = field(default_factory=lambda: dict(config.FEATURE_WEIGHTS))

    # -- training ---------------------------------------------------------------------

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key_cols: list[str],
        features: list[str] | None = None,
        trees: int = config.FOREST_TREES,
        seed: int = config.FOREST_SEED,
        contamination: float = config.CONTAMINATION,
        temperature: float = config.TEMPERATURE,
        max_samples: int = config.FOREST_MAX_SAMPLES,
    ) -> "DetectorModel":
        """Fit on ``train``; ``key_cols`` identify a row and seed its sampling hash."""
        baseline = cls.fit_baseline(train, features, contamination=contamination, temperature=temperature, trees=trees, seed=seed)
        features, n = baseline.features, baseline.training_rows
        filled = impute(train, baseline.medians, features)
        psi = min(max_samples, n)
        samples = tree_samples(filled, key_cols, features, trees, seed, psi, n)
        nodes = fit_nodes(samples, features, seed, psi).toPandas()
        forest = Forest.from_nodes(nodes, psi)
        # The quantile makes several passes; score the training rows once and keep the result.
        scored = score_frame(filled.select(*features), forest, features).select("severity")
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            threshold = exact_quantile(
                scored.select(F.lit("all").alias("g"), "severity"), "g", "severity", 1.0 - contamination
            )["all"]
        finally:
            scored.unpersist()
        return replace(baseline, forest=forest, nodes=nodes, threshold=float(threshold), psi=psi)

    @classmethod
    def fit_baseline(cls, train: DataFrame, features: list[str] | None = None, **settings) -> "DetectorModel":
        """Medians, means and deviations only: enough to attribute causes, but not to score."""
        features = list(features or config.FEATURES)
        check_features(train, features)
        n = train.count()
        if n < config.MIN_TRAINING_ROWS:
            raise DetectorError(f"need at least {config.MIN_TRAINING_ROWS} training rows, got {n}")
        long = train.select(
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
            ).alias("kv")
        ).select("kv.feature", "kv.value")
        medians = exact_quantile(long, "feature", "value", 0.5)
        empty = [f for f in features if medians.get(f) is None]
        if empty:
            raise DetectorError(f"features with no values to train on: {empty}")
        filled = impute(train, medians, features)
        stats = filled.agg(
            *[F.avg(f).alias(f"mean_{f}") for f in features],
            *[F.stddev_samp(f).alias(f"std_{f}") for f in features],
        ).first()
        means = {f: float(stats[f"mean_{f}"]) for f in features}
        stddevs = {f: usable_stddev(stats[f"std_{f}"]) for f in features}
        return cls(features=features, medians=medians, means=means, stddevs=stddevs, training_rows=int(n), **settings)

    # -- scoring ------------------------------------------------------------------------

    def group_deviation(self, group: str) -> Column:
        """Σ weight · |(x − mean) / stddev| over the features of one group."""
        total = F.lit(0.0)
        for f in self.features:
            if self.groups[f] != group:
                continue
            z = F.abs((F.col(f) - F.lit(self.means[f])) / F.lit(self.stddevs[f]))
            total = total + F.lit(self.weights[f]) * z
        return total

    def attribute(self, df: DataFrame) -> DataFrame:
        """Append both group deviations and the softmax cause probabilities (unrounded)."""
        t = F.lit(self.temperature)
        a_volume = F.log1p(F.col("volume_deviation")) / t
        a_schema = F.log1p(F.col("schema_deviation")) / t
        with_dev = df.withColumns(
            {"volume_deviation": self.group_deviation("volume"), "schema_deviation": self.group_deviation("schema")}
        )
        # Subtracting the larger exponent keeps the softmax finite for huge deviations.
        top = F.greatest(a_volume, a_schema)
        e_volume = F.exp(a_volume - top)
        e_schema = F.exp(a_schema - top)
        return with_dev.withColumns(
            {
                "volume_spike_probability": e_volume / (e_volume + e_schema),
                "schema_quality_probability": F.lit(1.0) - e_volume / (e_volume + e_schema),
            }
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Severity (unrounded ``severity``), verdict and rounded outputs for every row.

        Adds ``severity``, ``anomaly_detected``, ``severity_score`` (4 places) and the cause
        probabilities: 3 places on anomalies, 0.0 on normal rows.
        """
        check_features(df, self.features)
        filled = impute(df, self.medians, self.features)
        scored = score_frame(filled, self.forest, self.features)
        attributed = self.attribute(scored)
        yes = F.col("severity") > F.lit(self.threshold)
        return attributed.withColumns(
            {
                "anomaly_detected": F.when(yes, F.lit("YES")).otherwise(F.lit("NO")),
                "severity_score": round_half_up(F.col("severity"), 4),
                "volume_spike_probability": F.when(yes, round_half_up(F.col("volume_spike_probability"), 3)).otherwise(
                    F.lit(0.0)
                ),
                "schema_quality_probability": F.when(
                    yes, round_half_up(F.col("schema_quality_probability"), 3)
                ).otherwise(F.lit(0.0)),
            }
        )

    # -- description and persistence ------------------------------------------------------

    def feature_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i + 1, f, self.groups[f], float(self.weights[f]), self.medians[f], self.means[f], self.stddevs[f])
            for i, f in enumerate(self.features)
        ]
        schema = (
            "position int, feature string, feature_group string, weight double, "
            "median double, mean double, stddev double"
        )
        return spark.createDataFrame(rows, schema)

    def params(self) -> dict:
        return {
            "features": self.features,
            "contamination": self.contamination,
            "temperature": self.temperature,
            "trees": self.trees,
            "seed": self.seed,
            "psi": self.psi,
            "threshold": self.threshold,
            "training_rows": self.training_rows,
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature table, the node table and the parameters as Parquet."""
        self.feature_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/features")
        spark.createDataFrame(self.nodes).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        params = spark.createDataFrame([(json.dumps(self.params()),)], "params string")
        params.coalesce(1).write.mode("overwrite").parquet(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str, expected_features: list[str] | None = None) -> "DetectorModel":
        """Read a saved model; raise if its feature list differs from ``expected_features``."""
        params = json.loads(spark.read.parquet(f"{path}/params").first()["params"])
        expected = list(expected_features or config.FEATURES)
        if params["features"] != expected:
            raise DetectorError(f"saved model features {params['features']} differ from {expected}")
        table = spark.read.parquet(f"{path}/features").orderBy("position").collect()
        nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values(["tree_id", "node_id"])
        return cls(
            features=params["features"],
            medians={r["feature"]: r["median"] for r in table},
            means={r["feature"]: r["mean"] for r in table},
            stddevs={r["feature"]: r["stddev"] for r in table},
            forest=Forest.from_nodes(nodes, params["psi"]),
            nodes=nodes,
            threshold=params["threshold"],
            training_rows=params["training_rows"],
            psi=params["psi"],
            contamination=params["contamination"],
            temperature=params["temperature"],
            trees=params["trees"],
            seed=params["seed"],
            groups={r["feature"]: r["feature_group"] for r in table},
            weights={r["feature"]: r["weight"] for r in table},
        )


def likely_cause(volume_pct: Column, schema_pct: Column) -> Column:
    return F.when(volume_pct >= schema_pct, F.lit(config.CAUSE_VOLUME)).otherwise(F.lit(config.CAUSE_SCHEMA))


def cause_attribution(model: DetectorModel, vectors: DataFrame) -> DataFrame:
    """Deviation-based cause of each vector (no forest involved)."""
    attributed = model.attribute(impute(vectors, model.medians, model.features))
    vp = round_half_up(F.lit(100.0) * F.col("volume_spike_probability"), 1)
    sp = round_half_up(F.lit(100.0) * F.col("schema_quality_probability"), 1)
    return attributed.select(
        "scenario_id",
        "volume_deviation",
        "schema_deviation",
        "volume_spike_probability",
        "schema_quality_probability",
        likely_cause(vp, sp).alias("likely_cause"),
    )


def first_new_hour(rows: DataFrame) -> Column:
    """The first hour of the newer half of the distinct hours; the middle one belongs to the older half."""
    hours = rows.select(F.unix_micros("run_hour").alias("hour")).distinct()
    first_new = hours.orderBy("hour").offset((hours.count() + 1) // 2).limit(1).first()
    return F.timestamp_micros(F.lit(first_new.hour)) if first_new else F.lit(None).cast("timestamp")


def feature_baseline_drift(rows: DataFrame, boundary: Column | None = None) -> DataFrame:
    """Per feature the median, mean and deviation before and from ``boundary`` on, and their changes.

    By default the boundary splits the distinct hours in half, the middle one in the old window.
    Missing values count as their window's median. A feature without any value in a window has NULLs.
    """
    spark = rows.sparkSession
    if boundary is None:
        boundary = first_new_hour(rows)
    window = F.when(F.col("run_hour") >= boundary, "new").otherwise("old")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in config.FEATURES])
    long = rows.select(window.alias("window"), F.inline(pairs)).withColumn("part", F.concat_ws(" ", "window", "feature"))
    medians = exact_quantile(long, "part", "value", 0.5)
    known = F.broadcast(spark.createDataFrame([(k, v) for k, v in medians.items() if v is not None], "part string, median double"))
    value = F.when(F.col("value").isNull() | F.isnan("value"), F.col("median")).otherwise(F.col("value"))
    # At most one row for each feature and window.
    stats = {r.part: r for r in long.join(known, "part").groupBy("part").agg(
        F.first("median").alias("median"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev")).collect()}
    table = []
    for position, feature in enumerate(config.FEATURES, 1):
        line = [position, feature]
        found = [stats.get(f"{name} {feature}") for name in ("old", "new")]
        for measure in ("median", "mean", "stddev"):
            old, new = [None if r is None else usable_stddev(r[measure]) if measure == "stddev" else r[measure] for r in found]
            line += [old, new, None if old is None or new is None else new - old]
        table.append(line)
    columns = [f"{measure}_{side}" for measure in ("median", "mean", "stddev") for side in ("old", "new", "change")]
    drift = spark.createDataFrame(table, "position int, feature string, " + ", ".join(f"{c} double" for c in columns))
    return drift.select("position", "feature", *[round_half_up(F.col(c), 6).alias(c) for c in columns])


def alert_records(scored: DataFrame, key_cols: list[str], features: list[str]) -> DataFrame:
    """One alert per anomaly: severity, cause percentages, likely cause and the filled features."""
    flagged = scored.where(F.col("anomaly_detected") == "YES")
    volume_pct = round_half_up(F.lit(100.0) * F.col("volume_spike_probability"), 1)
    schema_pct = round_half_up(F.lit(100.0) * F.col("schema_quality_probability"), 1)
    return flagged.select(
        *key_cols,
        "severity_score",
        volume_pct.alias("volume_pct"),
        schema_pct.alias("schema_pct"),
        likely_cause(volume_pct, schema_pct).alias("cause"),
        F.to_json(F.struct(*[F.col(f) for f in features])).alias("features"),
    )


def scenario_evaluation(model: DetectorModel, vectors: DataFrame) -> DataFrame:
    """Pass when the verdict matches and, where one is expected, so does the cause."""
    scored = model.score(vectors)
    volume_pct = round_half_up(F.lit(100.0) * F.col("volume_spike_probability"), 1)
    schema_pct = round_half_up(F.lit(100.0) * F.col("schema_quality_probability"), 1)
    passed = (F.col("anomaly_detected") == F.col("expected_anomaly")) & (
        F.col("expected_cause").isNull() | (likely_cause(volume_pct, schema_pct) == F.col("expected_cause"))
    )
    totals = scored.agg(F.count(F.lit(1)).alias("total"), F.count_if(passed).alias("passed"))
    return totals.select(
        F.col("total").cast("bigint").alias("total_scenarios"),
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("total") - F.col("passed")).cast("bigint").alias("failed"),
        F.when(F.col("total") > 0, round_half_up(F.lit(100.0) * F.col("passed") / F.col("total"), 1))
        .otherwise(F.lit(0.0))
        .alias("pass_rate_pct"),
    )


def incident_recall(model: DetectorModel, labelled: DataFrame, label_col: str = "incident") -> DataFrame:
    """Per incident label: hours, share flagged, and share flagged with the expected cause.

    Labels other than ``volume`` and ``schema`` have no expected cause; for them the last
    share is NULL. Used to compare detectors across retrains on the same labelled hours.
    """
    scored = model.score(labelled)
    volume_pct = round_half_up(F.lit(100.0) * F.col("volume_spike_probability"), 1)
    schema_pct = round_half_up(F.lit(100.0) * F.col("schema_quality_probability"), 1)
    cause = likely_cause(volume_pct, schema_pct)
    expected = (
        F.when(F.col(label_col) == "volume", F.lit(config.CAUSE_VOLUME))
        .when(F.col(label_col) == "schema", F.lit(config.CAUSE_SCHEMA))
    )
    flagged = F.col("anomaly_detected") == "YES"
    per_label = scored.groupBy(F.col(label_col).alias("incident")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.count_if(flagged).cast("bigint").alias("flagged_hours"),
        F.count_if(flagged & (cause == expected)).cast("bigint").alias("right_cause_hours"),
        F.max(expected.isNotNull()).alias("has_cause"),
    )
    return per_label.select(
        "incident",
        "hours",
        "flagged_hours",
        round_half_up(F.lit(100.0) * F.col("flagged_hours") / F.col("hours"), 1).alias("flagged_pct"),
        F.when(
            F.col("has_cause"), round_half_up(F.lit(100.0) * F.col("right_cause_hours") / F.col("hours"), 1)
        ).alias("right_cause_pct"),
    )
