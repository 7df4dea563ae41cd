"""Find passages of benchmark questions and answers in training documents.

Every window of ten consecutive words of a benchmark item is a pattern of one Aho-Corasick
automaton. Texts are normalised block by block (lower case, one space between words) and run
through the automaton once; places are mapped back to words and characters of the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.llm.text import FOLD, blocks

WINDOW_WORDS = 10
#: Items whose texts have more bytes than this together are dealt to several automata.
AUTOMATON_BYTES = 16 << 20

#: spans: longest runs of hit words, as words (first, last) and characters (start, stop) of the text.
FOUND = "struct<n_words:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint,start:bigint,stop:bigint>>>"


def normalised_words(text: str) -> list[bytes]:
    return FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes().split()


def build_automaton(items: list[tuple[str | None, str]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """Patterns are ` word word ... word `; each has its number of words and the ids of its items."""
    patterns: dict[bytes, set] = defaultdict(set)
    for item, text in items:
        found = normalised_words(text)
        for at in range(max(1, len(found) - window + 1) if found else 0):
            patterns[b" " + b" ".join(found[at : at + window]) + b" "].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, owners in patterns.items():
        automaton.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, frozenset(owners)))
    automaton.make_automaton()
    return automaton


def scan(column: pa.Array, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, list[tuple[int, int, frozenset]]]]:
    """For each text its number of words and the matches: first word, one after the last, items."""
    for block in blocks(column):
        texts = len(block.offsets) - 1
        # Between two texts stands " \0 ", which no pattern holds.
        joined = np.insert(FOLD[block.data], np.repeat(block.offsets, 3), np.tile(np.array([32, 0, 32], np.uint8), texts + 1))
        joined = joined[np.append(True, (joined[1:] != 32) | (joined[:-1] != 32))]
        # FOLD leaves no byte below 32, so a zero is always a border.
        borders = np.flatnonzero(joined == 0)
        begins = np.flatnonzero((joined[:-1] == 32) & (joined[1:] > 32))
        before = np.searchsorted(begins, borders)
        matches: dict[int, list] = defaultdict(list)
        if len(automaton):
            for end, (n, owners) in automaton.iter(joined.tobytes().decode("latin-1")):
                last = int(np.searchsorted(begins, end))
                text = int(np.searchsorted(borders, end)) - 1
                matches[text].append((last - n - int(before[text]), last - int(before[text]), owners))
        for text in range(texts):
            yield int(before[text + 1] - before[text]), matches.get(text, [])


def character_bounds(text: str, first: list[int], last: list[int]) -> tuple[list[int], list[int]]:
    """Where the words first[i] to last[i] (exclusive) start and stop in the original text."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], FOLD[data] != 32, [False]])
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    return characters[starts[first]].tolist(), characters[stops[np.array(last) - 1]].tolist()


def merge_spans(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: (x["first"], x["last"])):
        if out and span["first"] <= out[-1]["last"]:
            if span["last"] > out[-1]["last"]:
                out[-1] |= {"last": span["last"], "stop": span["stop"]}
        else:
            out.append(dict(span))
    return out


def benchmark_shards(spark: SparkSession, items: DataFrame) -> list:
    """The items' ids and texts as broadcasts, each of about AUTOMATON_BYTES at most."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    shards = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(shards))
    return [spark.sparkContext.broadcast([(r.item_id, r.text) for r in items.where(part == k).collect()]) for k in range(shards)]


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """All columns of docs and `found`: number of words, ids of the items found, spans of the passages.

    Uses text of docs, item_id and text of items. An item of fewer than ten words is one window;
    one without words is none. A null text has no words. Passages of an item without id count as
    hits, but name no item; items that share an id count once. Repeated rows are scanned one by
    one. A column `found` that docs brings is replaced.
    """
    docs = docs.drop("found")
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(f"found {FOUND}").fields])
    for shard in benchmark_shards(spark, items):
        docs = docs.mapInArrow(_scanner(shard), schema)
    return docs


def _scanner(shard):
    """A batch function that adds what one automaton finds to what earlier ones have found."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shard.value)
        for batch in batches:
            earlier = batch["found"].to_pylist() if "found" in batch.schema.names else None
            found = []
            for row, (n_words, matches) in enumerate(scan(batch["text"], automaton)):
                items, spans = set(), []
                if matches:
                    spans = merge_spans([{"first": first, "last": last, "stop": 0} for first, last, _ in matches])
                    bounds = character_bounds(batch["text"][row].as_py(), [x["first"] for x in spans], [x["last"] for x in spans])
                    spans = [span | {"start": start, "stop": stop} for span, start, stop in zip(spans, *bounds)]
                    items = set().union(*(owners for _, _, owners in matches)) - {None}
                if earlier:
                    items, spans = items | set(earlier[row]["items"]), merge_spans(spans + earlier[row]["spans"])
                found.append({"n_words": n_words, "items": sorted(items), "spans": spans})
            columns = {name: batch[name] for name in batch.schema.names if name != "found"}
            kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([(x, pa.int64()) for x in ("first", "last", "start", "stop")])))])
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(found, kind)], names=[*columns, "found"])

    return look


def hit_words(found: Column) -> Column:
    """Number of words inside any passage."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs without any passage of a benchmark item."""
    found = find_benchmark_passages(spark, docs, items)
    return found.where(F.size("found.spans") == 0).drop("found")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, those inside benchmark passages, and which items they come from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    hits = hit_words(F.col("found"))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"), F.col("found.spans").alias("spans"))
