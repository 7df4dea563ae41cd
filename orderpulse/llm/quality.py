"""Score the quality of documents by their nearest labelled neighbours.

A text's terms are hashed: its words, short n-grams of its character shapes (`Aa a!!`), and how much
of it repeats. Weighted by rarity over all documents and projected on the leading singular vectors of
the labelled texts, they give latent-semantic vectors. Every document is compared with all labelled
vectors by blocked cosine products; the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.text import blocks, in_held_out_third, mix, span_hashes, words

SHAPE_BINS, WORD_BINS, REPEAT_BINS = 1536, 448, 64
BINS = SHAPE_BINS + WORD_BINS + REPEAT_BINS
ROWS_AT_ONCE = 512

#: Lower-case letters and other non-ASCII bytes count as `a`, capitals as `A`, digits as `0`.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123], SHAPE[128:], SHAPE[65:91], SHAPE[48:58] = 97, 97, 65, 48


def distinct_share(texts: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """For each of n texts, which share of its items is distinct (1 without items)."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.append(True, (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1]))[: len(texts)]
    total = np.bincount(texts, minlength=n)
    return np.where(total > 0, np.bincount(texts, new, minlength=n) / np.maximum(total, 1), 1.0)


def term_weights(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and matrix of dampened term counts of every few texts."""
    for block in blocks(column):
        texts = len(block.offsets) - 1
        owner = np.repeat(np.arange(texts), np.diff(block.offsets))
        shape = SHAPE[block.data]
        # A run of small letters is one symbol, so that an n-gram spans words.
        kept = np.append(True, (shape[1:] != shape[:-1]) | (shape[1:] != 97) | (owner[1:] != owner[:-1]))[: len(shape)]
        shape, shape_owner = shape[kept].astype(np.uint64), owner[kept]
        cells, gram = [], np.zeros(len(shape), np.uint64)
        for n in range(1, 5):
            gram = gram[: max(0, len(shape) - n + 1)] * np.uint64(257) + shape[n - 1 :] + np.uint64(1)
            same = shape_owner[: len(gram)] == shape_owner[n - 1 :]
            cells.append(shape_owner[: len(gram)][same] * BINS + (mix(gram[same]) % np.uint64(SHAPE_BINS)).astype(np.int64))
        folded, starts, stops, _ = words(block)
        hashes = span_hashes(folded, starts, stops)
        cells.append(owner[starts] * BINS + SHAPE_BINS + (hashes % np.uint64(WORD_BINS)).astype(np.int64))
        borders = np.unique(np.concatenate([block.offsets[:-1][np.diff(block.offsets) > 0], np.flatnonzero(block.data == 10)]))
        lines = span_hashes(block.data, borders, np.append(borders[1:], len(block.data))[: len(borders)])
        repeats = np.zeros((texts, REPEAT_BINS), np.float32)
        for first, share in ((0, distinct_share(owner[starts], hashes, texts)), (32, distinct_share(owner[borders], lines, texts))):
            repeats[np.arange(texts), first + np.minimum((share * 12).astype(int), 11)] = 8
        counts = np.concatenate(cells)
        counts = counts[np.argsort(counts // (BINS * ROWS_AT_ONCE), kind="stable")] if texts > ROWS_AT_ONCE else counts
        for at in range(0, texts, ROWS_AT_ONCE):
            rows = min(ROWS_AT_ONCE, texts - at)
            low, high = np.searchsorted(counts // (BINS * ROWS_AT_ONCE), [at // ROWS_AT_ONCE, at // ROWS_AT_ONCE + 1])
            found = np.bincount(counts[low:high] - at * BINS, minlength=rows * BINS).reshape(rows, BINS).astype(np.float32)
            found[:, SHAPE_BINS + WORD_BINS :] += repeats[at : at + rows]
            yield block.first + at, np.log1p(found)


@dataclass
class QualityModel:
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, weights: np.ndarray) -> np.ndarray:
        """Latent-semantic vectors of unit length."""
        weights = weights * self.rarity
        weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
        vectors = weights @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of the nearest labelled texts that are good, between 0 and 1."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        likeness = self.latent(weights) @ self.vectors.T
        nearest = np.argpartition(-likeness, min(self.neighbours, len(self.labels)) - 1, axis=1)[:, : self.neighbours]
        votes = np.exp(20 * (np.take_along_axis(likeness, nearest, 1) - 1)).astype(np.float64)
        return np.clip((votes * self.labels[nearest]).sum(1) / votes.sum(1), 0, 1)


def term_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each term bin over all rows of docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BINS, np.int64), 0
        for batch in batches:
            for _, weights in term_weights(batch["text"]):
                found, rows = found + (weights > 0).sum(0), rows + len(weights)
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, BINS), "n": np.append(rows, found)})

    counts = dict(docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    return np.array([np.log((1 + counts.get(-1, 0)) / (1 + counts.get(k, 0))) + 0.1 for k in range(BINS)], np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, rarity: np.ndarray, training_rows: int = 4000,
                      dimensions: int = 96, neighbours: int = 15) -> QualityModel:
    """Fit on at most training_rows labelled texts, those with the smallest hash of doc_id.

    Uses doc_id and text of docs, doc_id and quality (1 good, 0 bad) of labels; other values and nulls
    teach nothing. Without any labelled text every score is 0.5.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, weights in term_weights(batch["text"]):
                rows = [x.tobytes() for x in weights.astype(np.float16)]
                yield pa.RecordBatch.from_pydict({"quality": batch["quality"][at : at + len(rows)], "weights": rows})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
            .mapInArrow(gather, "quality int, weights binary").limit(training_rows).collect())
    rows.sort(key=lambda r: (r.weights, r.quality))
    weights = np.frombuffer(b"".join(r.weights for r in rows), np.float16).reshape(len(rows), BINS).astype(np.float32)
    model = QualityModel(rarity, np.zeros((BINS, 0), np.float32), np.zeros((0, 0)), np.array([r.quality for r in rows], np.float64), neighbours)
    if rows:
        scaled = weights * rarity
        scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
        values, vectors = np.linalg.eigh(scaled.T @ scaled)
        # The first direction is what all texts share.
        model.projection = np.ascontiguousarray(vectors[:, ::-1][:, 1 : dimensions + 1])
        model.vectors = model.latent(weights)
    return model


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; a null counts as empty.

    Repeated rows are scored one by one.
    """
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, weights in term_weights(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][at : at + len(weights)], "score": shared.value.score(weights)})

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a third of the documents is kept out of training."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality_model(docs, labels.where(~in_held_out_third(F.col("doc_id"))), term_rarity(docs))
    return score_quality(spark, docs, model).select(
        "doc_id", in_held_out_third(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
