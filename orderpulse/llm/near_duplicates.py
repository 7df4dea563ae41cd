"""Find documents that are nearly the same, at any scale of copying.

A document is the set of its five-word shingles, however often it repeats one. ProbMinHash draws a
signature from it: each shingle's arrivals are a Poisson process, all with the same rate, every arrival
falls in a random register, and each register keeps the shingle that came first; a document is done
when no later arrival can come first anywhere. The share of registers on which two documents agree
estimates the Jaccard similarity of their sets, by which their texts verify the candidates that bands
of registers give.

Documents with the same shingles are one node from the start. In each band's bucket all nodes are
compared with one of them, so the work is linear in the bucket however large it is. That links
most. In buckets that hold several classes afterwards, every node outside the largest class is
compared with all others, block by block: products of matrices that say which node has which
shingle count what each two have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.graph import connected, in_blocks, stored, united
from orderpulse.llm.text import blocks, mix, runs, span_hashes, words
from orderpulse.sources.tables import new_run_dir

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: At a similarity of 0.8 one pair in 12,000 shares no band; at 0.85 one in 900,000.
BANDS, BAND_REGISTERS = 40, 7
REGISTERS = BANDS * BAND_REGISTERS
#: A bucket whose nodes have more shingles than this together is compared in several tasks.
BLOCK_SHINGLES = 2_000_000
#: What a node counts besides its shingles, so that a block of short texts is not too large either.
NODE_WEIGHT = 200
SEEKERS_AT_ONCE, SHINGLES_AT_ONCE = 256, 1024


def shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Of each block: first row, number of texts; text and hash of each text's distinct shingles.

    A text of fewer than five words, but not none, is one shingle.
    """
    for block in blocks(column):
        folded, starts, stops, before = words(block)
        each, n_words = span_hashes(folded, starts, stops), np.diff(before)
        text, place = runs(np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0))
        at, hashes = before[text] + place, np.zeros(len(text), np.uint64)
        for k in range(SHINGLE_WORDS):
            inside = at + k < before[text + 1]
            hashes = mix(hashes * np.uint64(3) + np.where(inside, each[np.minimum(at + k, len(each) - 1)], np.uint64(0))) if len(each) else hashes
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
        yield block.first, len(n_words), text[new], hashes[new]


def signatures(texts: int, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each text and register the element that arrives first."""
    first, winner = np.full(texts * REGISTERS, np.inf), np.zeros(texts * REGISTERS, np.uint64)
    time, done = np.zeros(len(hashes)), 0
    while len(hashes):
        # Texts with few elements need many arrivals of each; these are drawn several at a time.
        steps = 1 if done < 3 else int(min(64, max(1, 200_000 // len(hashes))))
        draws = mix(hashes[:, None] + np.arange(done + 1, done + steps + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        times = time[:, None] + np.cumsum(-np.log1p((draws >> np.uint64(11)) * -(2.0**-53)), axis=1)
        cells = text[:, None] * REGISTERS + (mix(draws ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, cells.ravel(), times.ravel())
        came_first = times == first[cells]
        winner[cells[came_first]] = np.broadcast_to(hashes[:, None], cells.shape)[came_first]
        time, done = times[:, -1], done + steps
        live = np.unique(text)
        latest = np.zeros(texts)
        latest[live] = first.reshape(texts, REGISTERS)[live].max(1)
        going_on = time < latest[text]
        text, hashes, time = text[going_on], hashes[going_on], time[going_on]
    return winner.reshape(texts, REGISTERS)


def digests(texts: int, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each text's set of shingles."""
    sums = np.zeros(texts, np.uint64)
    np.add.at(sums, text, mix(hashes))
    return mix(sums).view(np.int64)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, node (digest of the shingles; null without words) and bands."""
    for batch in batches:
        for at, texts, text, hashes in shingles(batch["text"]):
            winner = signatures(texts, text, hashes)
            bands = np.zeros((texts, BANDS), np.uint64)
            for k in range(BAND_REGISTERS):
                bands = mix(bands * np.uint64(3) + winner[:, k::BAND_REGISTERS])
            bands += np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][at : at + texts], "node": pa.array(digests(texts, text, hashes), mask=np.bincount(text, minlength=texts) == 0),
                "bands": pa.ListArray.from_arrays(np.arange(0, texts * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.ravel().view(np.int64)))})


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and its shingles, sorted, for every text with words."""
    for batch in batches:
        for _, texts, text, hashes in shingles(batch["text"]):
            own, nodes = np.split(hashes, np.searchsorted(text, np.arange(1, texts))), digests(texts, text, hashes)
            some = [k for k, x in enumerate(own) if len(x)]
            yield pa.RecordBatch.from_pydict({"node": nodes[some], "shingles": pa.array([own[k].tobytes() for k in some], pa.binary())})


def similar(common: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Whether sets with so many common elements, and so many in both together, are similar enough."""
    return common >= LEAST_SIMILARITY * (both - common) - 1e-9


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs a, b whose shingle sets have a Jaccard similarity of LEAST_SIMILARITY or more."""
    for batch in batches:
        sets = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch[column]] for column in ("shingles_a", "shingles_b")]
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
        both = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(similar(common, both)))


def common_elements(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The number of elements that a[i] and b[j] have in common, for all i and j."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    counts, sides = np.zeros((len(a), len(b)), np.float32), []
    for sets in (a, b):
        owner, elements = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
        place = np.minimum(np.searchsorted(shared, elements), max(0, len(shared) - 1))
        kept = np.flatnonzero(shared[place] == elements) if len(shared) else place[:0]
        kept = kept[np.argsort(place[kept], kind="stable")]
        sides.append((owner[kept], place[kept], len(sets)))
    for first in range(0, len(shared), SHINGLES_AT_ONCE):
        present = []
        for owner, place, n in sides:
            part = slice(*np.searchsorted(place, [first, first + SHINGLES_AT_ONCE]))
            has = np.zeros((n, SHINGLES_AT_ONCE), np.float32)
            has[owner[part], place[part] - first] = 1
            present.append(has)
        counts += present[0] @ present[1].T
    return counts.astype(np.int64)


def links_between_classes(table: pa.Table) -> pa.Table:
    """Links a, b that join all classes of which a seeking node and another node are similar enough."""
    nodes, seeks = table["node"].to_numpy(), table["seeks"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    _, first, own = np.unique(table["class"].to_numpy(), return_index=True, return_inverse=True)
    classes, others = np.arange(len(first)), np.flatnonzero(~seeks)
    seekers = np.flatnonzero(seeks)
    sizes = np.array([len(x) for x in sets])
    for start in range(0, len(seekers) if len(others) else 0, SEEKERS_AT_ONCE):
        some = seekers[start : start + SEEKERS_AT_ONCE]
        common = common_elements([sets[k] for k in some], [sets[k] for k in others])
        a, b = np.nonzero(similar(common, sizes[some][:, None] + sizes[others]))
        classes = united(classes, own[some[a]], own[others[b]])
    moved = np.flatnonzero(classes != np.arange(len(first)))
    return pa.table({"a": nodes[first[moved]], "b": nodes[first[classes[moved]]]})


def group_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every row: rows of one class are linked by texts with a similarity of 0.8.

    class_id is the smallest doc_id of the class. Similarity is the Jaccard similarity of the sets of
    five-word shingles. A text without words (a null one too) is a class of its own. Repeated rows
    are copies of one another. Rows without doc_id are compared with exact copies only. Writes its
    steps below spark.checkpoint.dir.
    """
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(sign, f"doc_id {kind}, node bigint, bands array<bigint>"), folder, "signed")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    buckets = signed.where("node is not null").dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(centres, "bucket"), folder, "buckets")
    texts = docs.join(shared.select("node").distinct().join(nodes, "node").select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(texts.select("text").mapInArrow(shingle_sets, "node bigint, shingles binary").dropDuplicates(["node"]), folder, "sets")

    pairs = shared.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    for node in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(node), F.col("shingles").alias(f"shingles_{node}")), node)
    links = stored(pairs.mapInArrow(verify, "a bigint, b bigint"), folder, "links")
    classes = connected(links, folder, "classes")
    members = (shared.where("n > 2").join(classes, "node", "left").join(sets.select("node", F.length("shingles").alias("bytes")), "node")
               .select("bucket", "node", F.coalesce("class", "node").alias("class"), (F.col("bytes") / 8 + NODE_WEIGHT).alias("weight")))
    tasks = in_blocks(members, BLOCK_SHINGLES).join(sets, "node").groupBy("bucket", "block", "seekers")
    more = stored(tasks.applyInArrow(links_between_classes, "a bigint, b bigint"), folder, "more-links")
    classes = connected(links.unionByName(more), folder, "all-classes")

    grouped = nodes.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = grouped.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return (signed.select("doc_id", "node").join(grouped.select("node", "class").join(names, "class").select("node", "class_id"), "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of docs, with one document of each class: the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    dropped = group_near_duplicates(spark, docs).where("doc_id != class_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return group_near_duplicates(spark, spark.read.parquet(f"{tables}/documents.parquet"))
