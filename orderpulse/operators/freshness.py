"""How old the data in each table really is, from the write history and the lineage of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import DATA_CHANGE_OPERATIONS
from orderpulse.sources.sinks import write_table

PAIR = ["table_name", "upstream"]


def data_freshness(history: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """Per table and source above it: the newest source write that has flowed through, and how many still wait.

    A source is a table that others read and that reads none. Its write has reached a table if, along
    some path of edges, every later table was written no earlier than the one before. So the search goes
    upwards from each table's latest write and takes, at each step, the latest write that was in time for
    the table below. ``work`` is a folder of this run's own; each step is written there.

    Only writes that change data count. Repeated edges and cycles change nothing; edges without a name
    and writes without a time are left out.
    """
    writes = history.where(F.col("operation").isin(DATA_CHANGE_OPERATIONS) & F.col("written_at").isNotNull()).select("table_name", "written_at")
    edges = edges.where("src is not null and dst is not null").select("src", "dst").distinct()
    last = writes.groupBy("table_name").agg(F.max("written_at").alias("last_written_at"))
    readers = edges.select(F.col("dst").alias("table_name")).distinct().join(last, "table_name", "left")
    news = write_table(readers.select("table_name", F.col("table_name").alias("upstream"), F.col("last_written_at").alias("reached_at")), f"{work}/0")
    known, step = news, 0
    while not news.isEmpty():
        step += 1
        before = known.groupBy(*PAIR).agg(F.max("reached_at").alias("before"), F.lit(True).alias("seen"))
        later = F.col("seen").isNull() | (F.col("reached_at") > F.col("before")) | (F.col("reached_at").isNotNull() & F.col("before").isNull())
        news = write_table(_one_step_up(news, edges, writes).join(before, PAIR, "left").where(later).select(*PAIR, "reached_at"), f"{work}/{step}")
        known = known.unionByName(news)

    sources = edges.select(F.col("src").alias("upstream")).join(edges.select(F.col("dst").alias("upstream")), "upstream", "left_anti").distinct()
    pairs = known.join(sources, "upstream", "left_semi").groupBy(*PAIR).agg(F.max("reached_at").alias("source_written_at"))
    waits = F.col("source_written_at").isNull() | (F.col("written_at") > F.col("source_written_at"))
    waiting = writes.withColumnRenamed("table_name", "upstream").join(pairs, "upstream").where(waits).groupBy(*PAIR).agg(F.count("*").alias("pending_writes"))
    return pairs.join(waiting, PAIR, "left").join(last, "table_name", "left").select(
        "table_name",
        F.col("upstream").alias("source_table"),
        "last_written_at",
        "source_written_at",
        F.coalesce("pending_writes", F.lit(0)).cast("bigint").alias("pending_writes"),
        F.col("pending_writes").isNotNull().alias("is_stale"),
    )


def _one_step_up(reached: DataFrame, edges: DataFrame, writes: DataFrame) -> DataFrame:
    """For the tables that ``upstream`` reads: their latest write that was in time for it, if any."""
    asked = (
        reached.join(edges, F.col("upstream") == F.col("dst"))
        .groupBy("table_name", F.col("src").alias("upstream"))
        .agg(F.max("reached_at").alias("until"))
    )
    in_time = writes.withColumnRenamed("table_name", "upstream").join(asked, "upstream").where("written_at <= until")
    return asked.join(in_time.groupBy(*PAIR).agg(F.max("written_at").alias("reached_at")), PAIR, "left").select(*PAIR, "reached_at")
