"""Exact quantiles without gathering a column into one task.

``percentile`` would hold every distinct value of a group in one task's memory. Instead,
a HyperLogLog-sized sketch (``percentile_approx``) first brackets the wanted rank; only the
distinct values inside the bracket are then counted exactly, together with the number of
values below it. The bracket is a tiny fraction of the data, so memory stays bounded
while the answer is exact (linear interpolation between the two nearest ranks, as
``numpy.percentile``; the median of an even count is the mean of the middle two).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_quantile(long: DataFrame, group_col: str, value_col: str, prob: float) -> dict:
    """Exact ``prob`` quantile of ``value_col`` per ``group_col``; NULL and NaN values are ignored.

    Returns ``{group: value}``; a group with no values maps to ``None``. The result is one
    number per group, so it is returned to the driver.
    """
    values = long.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col))).select(
        F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v")
    )
    counts = {row["g"]: row["n"] for row in values.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    result: dict = {}
    pending = {g: n for g, n in counts.items() if n > 0}
    margin = 4.0 / SKETCH_ACCURACY
    while pending:
        found = _quantile_in_bracket(values, pending, prob, margin)
        for g, value in found.items():
            if value is not None:
                result[g] = value
                pending.pop(g)
        if margin >= 1.0:
            break
        margin = min(1.0, margin * 16)
    for g in counts:
        result.setdefault(g, None)
    return result


def _quantile_in_bracket(values: DataFrame, counts: dict, prob: float, margin: float) -> dict:
    spark = values.sparkSession
    low_p, high_p = max(0.0, prob - margin), min(1.0, prob + margin)
    groups = values.where(F.col("g").isin(list(counts)))
    if margin >= 1.0:
        bounds = groups.groupBy("g").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    else:
        approx = F.percentile_approx("v", F.array(F.lit(low_p), F.lit(high_p)), SKETCH_ACCURACY)
        bounds = groups.groupBy("g").agg(approx.alias("b")).select(
            "g", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi")
        )
    bounds = F.broadcast(bounds)
    joined = groups.join(bounds, "g")
    below = joined.groupBy("g").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    inside = (
        joined.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy("g", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    running = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(F.broadcast(below), "g").select(
        "g", "v", (F.col("below") + F.sum("c").over(running)).alias("end"), "c"
    )
    wanted = []
    for g, n in counts.items():
        h = (n - 1) * prob
        wanted.append((g, int(math.floor(h)), int(math.ceil(h)), h - math.floor(h)))
    targets = spark.createDataFrame(wanted, "g string, lo_rank long, hi_rank long, frac double")
    hits = ranked.join(F.broadcast(targets), "g").where(
        ((F.col("end") - F.col("c") <= F.col("lo_rank")) & (F.col("lo_rank") < F.col("end")))
        | ((F.col("end") - F.col("c") <= F.col("hi_rank")) & (F.col("hi_rank") < F.col("end")))
    )
    rows = hits.select(
        "g",
        "v",
        ((F.col("end") - F.col("c") <= F.col("lo_rank")) & (F.col("lo_rank") < F.col("end"))).alias("is_lo"),
        ((F.col("end") - F.col("c") <= F.col("hi_rank")) & (F.col("hi_rank") < F.col("end"))).alias("is_hi"),
        "frac",
    ).collect()
    picked: dict = {}
    for row in rows:
        entry = picked.setdefault(row["g"], {"frac": row["frac"]})
        if row["is_lo"]:
            entry["lo"] = row["v"]
        if row["is_hi"]:
            entry["hi"] = row["v"]
    found = {}
    for g in counts:
        entry = picked.get(g)
        if entry is None or "lo" not in entry or "hi" not in entry:
            found[g] = None
            continue
        lo, hi, frac = entry["lo"], entry["hi"], entry["frac"]
        if frac == 0.5:
            found[g] = (lo + hi) / 2.0
        else:
            found[g] = lo + frac * (hi - lo) if frac else lo
    return found
