"""Fingerprint documents by the phrases of a Lempel-Ziv dictionary.

A text is parsed into phrases, each the longest one met before plus one character. Texts that would
compress well together share many phrases. The phrase set is summed up by its minimum hashes under
many permutations; the share of equal minima estimates the share of common phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.text import mix, span_hashes

PERMUTATIONS = 64
FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


class Parse:
    """A parse that can be forked and continued with more text."""

    def __init__(self) -> None:
        self.text, self.seen, self.open, self.ends = "", set(), "", []

    def fork(self) -> Parse:
        other = Parse()
        other.text, other.seen, other.open, other.ends = self.text, self.seen.copy(), self.open, self.ends.copy()
        return other

    def add(self, text: str) -> Parse:
        seen, phrase, end = self.seen, self.open, self.ends.append
        learn = seen.add
        for at, character in enumerate(text, len(self.text) + 1):
            phrase += character
            if phrase not in seen:
                learn(phrase)
                end(at)
                phrase = ""
        self.text, self.open = self.text + text, phrase
        return self

    def signature(self) -> np.ndarray:
        """16 bits of the smallest phrase hash under each permutation; all 0 for an empty text."""
        if not self.ends:
            return np.zeros(PERMUTATIONS, np.uint16)
        symbols = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        ends = np.array(self.ends)
        hashes = span_hashes(symbols, np.append(0, ends[:-1]), ends)
        least = np.full(PERMUTATIONS, np.uint64(2**64 - 1))
        for at in range(0, len(hashes), 4096):
            least = np.minimum(least, (hashes[at : at + 4096] * FACTORS[:, None]).min(1))
        return (mix(least) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    return float((one == other).mean())


def with_following(docs: DataFrame) -> DataFrame:
    """Rows in partitions, ordered by doc_id; after a partition's rows the one that follows them.

    Columns doc_id, text and following, which is true for that last row. After the largest doc_id
    follows the smallest. Split points are quantiles of doc_id, one for each shuffle partition. A null
    doc_id comes first; rows with one doc_id are ordered by the hash of their text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    docs = docs.select("doc_id", "text", at.alias("at"))
    borders = sorted(set(docs.agg(F.percentile_approx("at", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, borders)), lambda x: x < F.col("at"))) if borders else F.lit(0)
    docs = docs.withColumn("bucket", bucket)
    firsts = sorted((r.first, r.bucket) for r in docs.groupBy("bucket").agg(F.min("at").alias("first")).collect())
    # The first row of each bucket also follows the last row of the bucket before.
    before = {first: firsts[k - 1][1] for k, (first, _) in enumerate(firsts)}
    also = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("at")) if before else F.lit(None).cast("int")
    places = F.filter(F.array(F.struct("bucket", F.lit(False).alias("following")), F.struct(also.alias("bucket"), F.lit(True).alias("following"))), lambda x: x["bucket"].isNotNull())
    return (docs.select("doc_id", "text", "at", F.explode(places).alias("place"))
            .select("doc_id", "text", "at", F.col("place.bucket").alias("bucket"), F.col("place.following").alias("following"))
            .repartitionById(len(borders) + 1, "bucket")
            .sortWithinPartitions("following", "at", F.xxhash64("text")).select("doc_id", "text", "following"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and what becomes of it under an edit.

    The edited text has its last quarter replaced by as much of the start of the next document (by
    doc_id; after the last comes the first). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness of the two) and near_next (likeness to the next
    document). A null text counts as empty; two empty texts have likeness 1. Repeated rows follow
    one another.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["following"].to_pylist()):
                text = text or ""
                cut = len(text) - len(text) // 4
                kept = Parse().add(text[:cut])
                signature = kept.fork().add(text[cut:]).signature()
                if last:
                    earlier, n_chars, own, start = last
                    edited = start.add(text[: n_chars // 4])
                    changed = edited.signature()
                    rows.append((earlier, n_chars, hashlib.sha256(edited.text.encode()).hexdigest(), own.astype(">u2").tobytes().hex(),
                                 changed.astype(">u2").tobytes().hex(), likeness(own, changed), likeness(own, signature)))
                if following:
                    last = None
                    break
                last = doc_id, len(text), signature, kept
            names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))
            if batch["following"][-1].as_py():
                return

    return with_following(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(
        fingerprint, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
