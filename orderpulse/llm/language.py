"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (one to four bytes long) that occur in both,
whatever their number: a blended-spectrum presence kernel. A few labelled texts are the landmarks
of a Nystroem approximation; one ridge regression for each language against the rest is fitted on
the landmark features. Scoring is a product of each batch's presence matrix with the landmarks'
and one with the regressions' weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.text import FOLD, blocks, in_held_out_third, mix

BINS = 8192
ROWS_AT_ONCE = 128


def presence(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and presence matrix (rows by hashed n-grams) of every few texts, of unit length."""
    for block in blocks(column):
        codes, texts = FOLD[block.data].astype(np.uint64), len(block.offsets) - 1
        gram, bins = np.zeros(len(codes), np.uint64), []
        for n in range(1, 5):
            gram = gram[: len(codes) - n + 1] * np.uint64(257) + codes[n - 1 :] + np.uint64(1)
            bins.append((mix(gram) % np.uint64(BINS)).astype(np.int32))
        for at in range(0, texts, ROWS_AT_ONCE):
            part = block.offsets[at : at + ROWS_AT_ONCE + 1]
            seen = np.zeros((len(part) - 1, BINS), np.float32)
            for n, found in enumerate(bins):
                lengths = np.maximum(np.diff(part) - n, 0)
                rows = np.repeat(np.arange(len(lengths)), np.diff(part))[: max(0, len(found) - part[0])]
                inside = np.arange(part[0], part[0] + len(rows)) < np.repeat(part[:-1] + lengths, np.diff(part))[: len(rows)]
                seen[rows[inside], found[part[0] : part[0] + len(rows)][inside]] = 1
            yield block.first + at, seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """For each text and language a share between 0 and 1; a text's shares add up to 1."""
        margin = np.exp(4 * ((seen @ self.landmarks.T) @ self.weights))
        return margin / margin.sum(1, keepdims=True)


def fit_language_model(docs: DataFrame, training_rows: int = 3000, landmarks: int = 192, ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most training_rows labelled texts, those with the smallest hash of doc_id.

    Uses columns doc_id, text and lang. Rows without a text or a language teach nothing. Languages
    too rare for the sample are never predicted; without any labelled row the model has none.
    """
    labelled = docs.where("lang is not null and text is not null")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).distinct()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, seen in presence(batch["text"]):
                packed = [x.tobytes() for x in np.packbits(seen > 0, axis=1)]
                yield pa.RecordBatch.from_pydict({"lang": batch["lang"][at : at + len(packed)], "seen": packed})

    rows = (labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")
            .mapInArrow(gather, "lang string, seen binary").limit(training_rows).collect())
    rows.sort(key=lambda r: (r.seen, r.lang))
    if not rows:
        return LanguageModel([], np.zeros((0, BINS), np.float32), np.zeros((0, 0), np.float32))
    seen = np.unpackbits(np.frombuffer(b"".join(r.seen for r in rows), np.uint8).reshape(len(rows), -1), axis=1)[:, :BINS].astype(np.float32)
    seen /= np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
    languages = sorted({r.lang for r in rows})
    target = np.array([[r.lang == x for x in languages] for r in rows], np.float64) * 2 - 1
    each = -(-landmarks // len(languages))
    marks = seen[np.concatenate([np.flatnonzero(target[:, k] > 0)[:: max(1, int((target[:, k] > 0).sum()) // each)][:each] for k in range(len(languages))])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > values.max() * 1e-4
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = (seen @ marks.T) @ root
    balance = 1 / np.maximum((target > 0).sum(0), 1)
    weight = (target > 0) @ balance
    gram = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
    return LanguageModel(languages, marks, (root @ np.linalg.solve(gram, features.T @ (target * weight[:, None]))).astype(np.float32))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, keep_all_columns: bool = False) -> DataFrame:
    """Language and score of every whole text: doc_id, lang_pred, score.

    A null text and one without a letter get `und` with score 0, as does any text if the model has
    no language. Repeated rows are judged one by one. keep_all_columns returns the rows of docs
    whose text has a letter instead, even if the model has no language. In these a null `lang` becomes
    the predicted language; all else stays as it is.
    """
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            letters = np.array([has_letter(x) for x in batch["text"].to_pylist()], bool)
            known = letters & bool(model.languages)
            best, score = np.zeros(len(known), np.int64), np.zeros(len(known))
            for at, seen in presence(batch["text"]) if model.languages else ():
                shares = model.scores(seen)
                best[at : at + len(seen)], score[at : at + len(seen)] = shares.argmax(1), shares.max(1)
            names = pc.take(pa.array([*model.languages, "und"]), pa.array(np.where(known, best, len(model.languages))))
            if keep_all_columns:
                if "lang" in batch.schema.names and model.languages:
                    place = batch.schema.get_field_index("lang")
                    batch = batch.set_column(place, batch.schema.field(place), pc.coalesce(batch["lang"], names.cast(batch["lang"].type)))
                yield batch.filter(pa.array(letters))
                continue
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": names, "score": np.where(known, score, 0.0)})

    if keep_all_columns:
        return docs.mapInArrow(judge, docs.schema)
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is kept out of training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_language_model(docs.where(~in_held_out_third(F.col("doc_id"))))
    return identify_languages(spark, docs, model).select("doc_id", in_held_out_third(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
