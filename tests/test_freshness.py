"""Freshness along table lineage, against a search that follows each source write downwards."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderpulse.operators.freshness import data_freshness

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hour):
    return START + dt.timedelta(hours=hour)


def followed(writes, edges):
    """The same answer, for each source write by itself: when does it first arrive in every table?"""
    sources = {s for s, _ in edges} - {d for _, d in edges}
    times = {t: sorted(h for n, h in writes if n == t) for t in {x for e in edges for x in e}}
    answer = {}
    for source in sources:
        below = {source}
        while more := {d for s, d in edges if s in below} - below:
            below |= more
        for table in below - {source}:
            answer[table, source] = None
        for hour in times[source]:
            arrival, waiting = {source: hour}, [source]
            while waiting:
                table = waiting.pop()
                for reader in [d for s, d in edges if s == table]:
                    first = next((h for h in times[reader] if h >= arrival[table]), None)
                    if first is not None and first < arrival.get(reader, 10**9):
                        arrival[reader] = first
                        waiting.append(reader)
            for table in arrival.keys() - {source}:
                answer[table, source] = max(hour, answer[table, source] or 0)
    return {(t, s, at(times[t][-1]) if times[t] else None, None if h is None else at(h), n := sum(h is None or x > h for x in times[s]), n > 0)
            for (t, s), h in answer.items()}


def test_freshness_equals_following_every_write(spark, tmp_path):
    for seed in range(3):
        rng = random.Random(seed)
        tables = [f"t{k}" for k in range(8)]
        edges = [tuple(rng.sample(tables[2:], 2)) for _ in range(6)] + [(rng.choice(tables[:2]), x) for x in rng.sample(tables[2:], 3)]
        writes = [(t, rng.randrange(1, 60)) for t in tables[:-1] for _ in range(rng.randrange(6))]
        history = spark.createDataFrame([(t, at(h), "MERGE") for t, h in writes] + [(t, at(99), "OPTIMIZE") for t in tables], "table_name string, written_at timestamp, operation string")
        links = spark.createDataFrame(edges + edges[:2], "src string, dst string")
        got = data_freshness(history, links, str(tmp_path / str(seed))).withColumns({c: F.unix_seconds(c) for c in ("last_written_at", "source_written_at")})
        seconds = lambda x: None if x is None else int(x.timestamp())
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((t, s, seconds(a), seconds(b), n, stale)) for t, s, a, b, n, stale in followed(writes, edges))


def test_no_edges_give_no_rows(spark, tmp_path):
    history = spark.createDataFrame([("a", at(1), "WRITE")], "table_name string, written_at timestamp, operation string")
    assert data_freshness(history, spark.createDataFrame([], "src string, dst string"), str(tmp_path / "x")).count() == 0
