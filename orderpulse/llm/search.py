"""Rank documents for many queries by the words they share, leaving out what cannot reach the top.

The index holds every document's terms and their counts, and serves any number of searches. A search
reads it twice: once to count the documents of each query term, once to rank. Ranking turns some
thousand documents at a time into lists, one for each term, of what the term adds to each document's
score. Before any query runs, frequent terms of a query are paired, and the intersection of each two
lists gives the most that both add to one document. That is less than the sum of their single
maxima. So a query can leave out more pairs of frequent terms when it looks for documents that could
still reach its ten best, and completes only those documents' scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.graph import stored
from orderpulse.llm.text import blocks, runs, span_hashes, words
from orderpulse.sources.tables import new_run_dir

BEST = 10
#: Share of the document's length in its score, in percent.
LENGTH_PERCENT = 90
#: Documents whose lists are in memory at once.
DOCUMENTS_AT_ONCE = 2048
#: Queries are searched in groups of about this many characters, so that none is too large to send to the tasks.
CHARS_AT_ONCE = 4_000_000
_NO_ID = np.iinfo(np.int64).max


def term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: first row, terms of each text with repeats; text, hash and count of its different terms."""
    for block in blocks(column):
        folded, starts, stops, before = words(block)
        text, hashes = np.repeat(np.arange(len(before) - 1), np.diff(before)), span_hashes(folded, starts, stops)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
        yield block.first, np.diff(before), text[new], hashes[new], np.diff(np.append(new, len(text)))


def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, lengths, text, hashes, counts in term_counts(batch["text"]):
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(lengths)))).astype(np.int64)
            binary = lambda data, width: pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends * width), pa.py_buffer(data)]).cast(pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][first : first + len(lengths)], "length": lengths,
                                              "terms": binary(hashes.astype("<u8"), 8), "counts": binary(counts.astype("<u4"), 4)})


def index_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of docs (doc_id and text) to a new folder: length, terms and counts of every row."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    return stored(docs.mapInArrow(index_batches, "doc_id bigint, length bigint, terms binary, counts binary"), folder, "index")


def flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(x) for x in rows], np.int64) // np.dtype(kind).itemsize


def count_documents(vocabulary: np.ndarray) -> Callable:
    """For each term of the vocabulary, the documents of a batch that have it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            terms, _ = flat(batch["terms"], "<u8")
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            n += np.bincount(place[vocabulary[place] == terms], minlength=len(vocabulary))
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"term": found, "n": n[found]})
    return task


class Lists:
    """What each term adds to the score of each of some documents."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, terms: np.ndarray, counts: np.ndarray, doc: np.ndarray, norm: np.ndarray) -> None:
        place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[place] == terms)
        known = known[np.argsort(place[known], kind="stable")]
        term, self.docs, tf = place[known], doc[known], counts[known].astype(np.int64)
        self.adds = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        self.most = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(self.most, term, self.adds)
        self.keys, self.size = term * len(norm) + self.docs, len(norm)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.adds[part]

    def most_of_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most that terms a[i] and b[i] add to one document, together or alone."""
        pair, k = runs(self.starts[a + 1] - self.starts[a])
        entry = self.starts[a][pair] + k
        sought = b[pair] * self.size + self.docs[entry]
        other = np.minimum(np.searchsorted(self.keys, sought), max(0, len(self.keys) - 1))
        both = np.flatnonzero(self.keys[other] == sought) if len(self.keys) else other
        most = np.maximum(self.most[a], self.most[b])
        np.maximum.at(most, pair[both], self.adds[entry[both]] + self.adds[other[both]])
        return most


def candidates(lists: Lists, terms: np.ndarray, most: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score `least` or more (and above 0), with their scores.

    terms come two by two; most[i] is the most that pair i adds to a document. The first pairs cannot
    make up `least` by themselves: only documents with a later term are looked at.
    """
    reach = np.append(0, np.cumsum(most))
    left_out = max(0, int(np.searchsorted(reach, least, "left")) - 1)
    scores = np.zeros(lists.size, np.int64)
    for term in terms[2 * left_out :]:
        docs, adds = lists.of(term)
        scores[docs] += adds
    alive = np.flatnonzero((scores > 0) & (scores + reach[left_out] >= least))
    for pair in range(left_out - 1, -1, -1):
        for term in terms[2 * pair : 2 * pair + 2]:
            docs, adds = lists.of(term)
            if len(docs):
                place = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                scores[alive] += np.where(docs[place] == alive, adds[place], 0)
        alive = alive[scores[alive] + reach[pair] >= least]
    return alive, scores[alive]


def rank_batches(queries: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, documents: int, total: int) -> Callable:
    """The best documents of a partition for each query; a query is places in the vocabulary, frequent terms first."""
    ends = np.append(0, np.cumsum([(len(x) + 1) // 2 for x in queries]))
    a = np.concatenate([x[::2] for x in queries])
    b = np.concatenate([np.append(x[1::2], x[-1:] if len(x) % 2 else x[:0]) for x in queries])
    # A pair's shorter list is looked up in the longer one; a term without partner is its own partner.
    a, b = np.where(weights[a] > weights[b], a, b), np.where(weights[a] > weights[b], b, a)
    pairs, place = np.unique(np.stack([a, b]), axis=1, return_inverse=True)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for whole in batches:
            for first in range(0, len(whole), DOCUMENTS_AT_ONCE):
                batch = whole.slice(first, DOCUMENTS_AT_ONCE)
                ids, lengths = batch["doc_id"].fill_null(_NO_ID).to_numpy(), batch["length"].to_numpy()
                terms, each = flat(batch["terms"], "<u8")
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // total
                lists = Lists(vocabulary, weights, terms, flat(batch["counts"], "<u4")[0], np.repeat(np.arange(len(ids)), each), norm)
                most = lists.most_of_pairs(*pairs)
                most = np.where(pairs[0] == pairs[1], lists.most[pairs[0]], most)[place]
                for k, query in enumerate(queries):
                    scores, docs = best[k]
                    new, new_scores = candidates(lists, query, most[ends[k] : ends[k + 1]], scores[-1] if len(scores) == BEST else 0)
                    if len(new):
                        scores, docs = np.append(scores, new_scores), np.append(docs, ids[new])
                        order = np.lexsort((docs, -scores))[:BEST]
                        best[k] = scores[order], docs[order]
        docs = np.concatenate([x[1] for x in best])
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(best)), [len(x[0]) for x in best]),
                                          "doc_id": pa.array(docs, mask=docs == _NO_ID), "score": np.concatenate([x[0] for x in best])})
    return task


def search(spark: SparkSession, index: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best documents of an index for each item: item_id, rank, doc_id, score.

    items has item_id and text; rows that share an item_id (or have none) are one item. Terms are runs
    of letters, digits and non-ASCII characters, with A-Z in lower case. Rare terms, repeated terms and short
    documents score higher. Equal scores rank by doc_id; documents without one come last.
    Items without a term that a document has get no rows; null texts have no terms, and repeated
    documents rank one by one.
    """
    documents, total = index.agg(F.count(F.when(F.col("length") > 0, 1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups, results = size // CHARS_AT_ONCE + 1, []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).collect()
        sets = [terms for _, lengths, text, hashes, _ in term_counts(pa.array([x.text for x in rows], pa.string())) for terms in np.split(hashes, np.searchsorted(text, np.arange(1, len(lengths))))]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
        if not len(vocabulary) or not documents:
            continue
        holding = np.zeros(len(vocabulary), np.int64)
        for x in index.select("terms").mapInArrow(count_documents(vocabulary), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
            holding[x.term] = x.n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        queries, names = [], []
        for row, terms in zip(rows, sets):
            terms = np.searchsorted(vocabulary, terms)
            terms = terms[holding[terms] > 0]
            if len(terms):
                queries.append(terms[np.argsort(weights[terms], kind="stable")])
                names.append((len(names), row.item_id))
        if queries:
            found = index.mapInArrow(rank_batches(queries, vocabulary, weights, documents, int(total)), "query bigint, doc_id bigint, score bigint")
            named = spark.createDataFrame(names, f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
            results.append(found.withColumn("rank", rank).where(F.col("rank") <= BEST).join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    while len(results) > 1:
        results = [x.unionByName(y) for x, y in zip(results[::2], results[1::2])] + results[len(results) // 2 * 2 :]
    return results[0]


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents closest to each benchmark item, to see what a corpus holds on its subject."""
    index = index_documents(spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "search"))
    return search(spark, index, spark.read.parquet(f"{tables}/benchmark.parquet"))
