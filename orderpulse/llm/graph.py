"""Group things that pairs link: in memory for one task's share, with Spark for all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def united(classes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """classes after those of a[i] and b[i] are one; a class is named by the smallest place in it."""
    a, b = classes[a], classes[b]
    while (a != b).any():
        names = np.arange(len(classes))
        np.minimum.at(names, np.maximum(a, b), np.minimum(a, b))
        while (names[names] != names).any():
            names = names[names]
        classes, a, b = names[classes], names[a], names[b]
    return classes


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write df to the shared folder and read it back, so that no later step depends on executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def connected(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """The smallest node (class) of each node's component, for all nodes that have an edge (a, b).

    Each round links every neighbour of a node to the smallest of them, first the larger neighbours,
    then the smaller ones, until nothing changes. The joins are sort-merge joins: broadcast tables of
    all rounds would gather in the driver's memory.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = stored(edges, folder, f"{name}-0"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least.hint("merge"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        turn += 1
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), folder, f"{name}-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("class"))).distinct()
        before = now


def in_blocks(members: DataFrame, most: int) -> DataFrame:
    """Deal buckets that hold several classes to blocks of about `most` units of weight.

    members: bucket, node, class, weight and what else a task needs. Every node outside its bucket's
    largest class seeks: it meets all blocks of the bucket, whatever the bucket's size, and no task
    holds more than two blocks. Adds block, seekers (together with bucket they name a task) and seeks.
    """
    sizes = members.groupBy("bucket", "class").agg(F.sum("weight").alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("size", "class")).alias("largest"), F.sum("size").alias("size"), F.count("*").alias("classes")).where("classes > 1")

    def blocks_for(n):
        return F.ceil(n / most).cast("int")

    def own(n):
        return F.pmod(F.xxhash64("node"), n).cast("int")

    others, seekers = blocks_for(F.col("size")), blocks_for(F.col("size") - F.col("largest.size"))
    met = F.transform(F.sequence(F.lit(0), seekers - 1), lambda k: F.struct(F.lit(False).alias("seeks"), own(others).alias("block"), k.alias("seekers")))
    sought = F.transform(F.sequence(F.lit(0), others - 1), lambda k: F.struct(F.lit(True).alias("seeks"), k.alias("block"), own(seekers).alias("seekers")))
    places = F.when(F.col("class") == F.col("largest.class"), met).otherwise(F.concat(met, sought))
    return members.join(mixed.hint("merge"), "bucket").select(*(members[x] for x in members.columns), F.inline(places))
