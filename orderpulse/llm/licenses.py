"""Find licence notices in documents by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the pairs of a small table of
notices. A match votes for the place where its notice would begin: the diagonal, word position in
the text less position in the notice. Votes on neighbouring diagonals are merged, so that a notice
with a word added or left out is still found. A place with enough votes is then verified: the word pairs
that tell a licence from its relatives (version 3, not 2) must be there, those of a relative must not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.text import blocks, mix, runs, span_hashes, words

#: Phrases that count wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    """A text that may differ a little, and the label it gives.

    telling: word pairs of the text that must be found. other: pairs that make it another licence; each
    begins with a word of the text.
    """

    label: str
    text: str
    telling: tuple[str, ...] = ()
    other: tuple[str, ...] = ()


NOTICES = [
    Notice("mit", "Released under the MIT License", ("MIT License",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License", "Version 2")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Notice("gpl-2.0", "GNU General Public License, version 2", ("GNU General", "version 2")),
    Notice("gpl-3.0", "GNU General Public License, version 3", ("GNU General", "version 3")),
    Notice("gpl-2.0", "GNU General Public License as published by the Free Software Foundation, either version 2", ("GNU General", "version 2")),
    Notice("gpl-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3", ("GNU General", "version 3")),
    Notice("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", ("GNU General",)),
    Notice("lgpl", "GNU Lesser General Public License", ("Lesser General",)),
    Notice("agpl", "GNU Affero General Public License", ("Affero General",)),
    Notice("cc-by-nc", "CC BY-NC", ("BY-NC",), ("NC-SA", "NC-ND")),
    Notice("cc-by-sa", "CC BY-SA", ("BY-SA",)),
    Notice("cc-by-nd", "CC BY-ND", ("BY-ND",)),
    Notice("cc-by-nc-sa", "CC BY-NC-SA", ("BY-NC", "NC-SA")),
    Notice("cc-by-nc-nd", "CC BY-NC-ND", ("BY-NC", "NC-ND")),
    Notice("cc-by-4.0", "Creative Commons Attribution 4.0 International License", ("Commons Attribution", "Attribution 4")),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", ("Attribution-ShareAlike",)),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", ("Attribution-NonCommercial",), ("NonCommercial-ShareAlike", "NonCommercial-NoDerivatives")),
    Notice("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike", ("Attribution-NonCommercial", "NonCommercial-ShareAlike")),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("Mozilla Public", "v. 2")),
]

#: How many neighbouring diagonals are merged, and which share of a notice's word pairs must be found.
SLACK = 3
LEAST_SHARE = 0.75

#: The pair hash under which each text reports its number of words.
END_OF_TEXT = 0


def pair_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of each block: first row, number of words of each text, hashes of all word pairs in order."""
    for block in blocks(column):
        folded, starts, stops, before = words(block)
        each = span_hashes(folded, starts, stops)
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        same = text[1:] == text[:-1]
        yield block.first, np.diff(before), mix(each[:-1] * np.uint64(3) + each[1:])[same].astype(np.int64)


def notice_table(spark: SparkSession, phrases: dict[str, str], notices: list[Notice]) -> DataFrame:
    """Every word pair of every notice: pair, notice, label, position, number of pairs, whether it is a phrase.

    vote has the pair's own bit, or none for a pair of another licence; telling has the bits of all pairs that
    must be found, which for a phrase are all of its pairs. A notice has 2 to 64 words.
    """

    def hashes(text: str) -> list[int]:
        (_, _, pairs), = pair_hashes(pa.array([text]))
        return pairs.tolist()

    def word_list(text: str) -> list[bytes]:
        block, = blocks(pa.array([text]))
        folded, starts, stops, _ = words(block)
        return [folded[a:b].tobytes() for a, b in zip(starts, stops)]

    rows = [(END_OF_TEXT, -1, "", 0, 1, False, 0, 0)]
    known = [*((Notice(label, text, (text,)), True) for text, label in phrases.items()), *((notice, False) for notice in notices)]
    for number, (notice, phrase) in enumerate(known):
        pairs = hashes(notice.text)
        bits = [1 << k for k in range(len(pairs))]
        telling = sum(bits[pairs.index(pair)] for text in notice.telling for pair in hashes(text))
        rows += [(pair, number, notice.label, k, len(pairs), phrase, bits[k], telling) for k, pair in enumerate(pairs)]
        rows += [(hashes(text)[0], number, notice.label, word_list(notice.text).index(word_list(text)[0]), len(pairs), phrase, 0, telling) for text in notice.other]
    return spark.createDataFrame(rows, "pair bigint, notice int, label string, position int, pairs int, phrase boolean, vote bigint, telling bigint")


def scan_licenses(spark: SparkSession, docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every whole text.

    Returns doc_id, n_words, n_base (all places of phrases), first_word and last_word (the smallest and
    largest word position where one starts, else null), base_labels, labels (those of notices too;
    both distinct, sorted, comma-joined) and score: the largest share of a notice found, 0 to 1. A null
    text has no words. Repeated rows are scanned one by one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, n_words, hashes in pair_hashes(batch["text"]):
                ids = batch["doc_id"][first : first + len(n_words)]
                text, at = runs(np.maximum(n_words - 1, 0))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.concat_arrays([ids.take(pa.array(text)), ids]), "row": np.append(text, np.arange(len(n_words))) + row + first,
                    "at": np.append(at, n_words).astype(np.int32), "pair": np.append(hashes, np.full(len(n_words), END_OF_TEXT))})
            row += len(batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(pairs, f"doc_id {kind}, row bigint, at int, pair bigint")
    same = Window.partitionBy("row", "notice").orderBy("diagonal")
    merged, near = same.rangeBetween(0, SLACK - 1), same.rangeBetween(1 - SLACK, SLACK - 1)
    places = (
        # The table of notices is a few hundred rows, whatever the documents.
        found.join(F.broadcast(notice_table(spark, phrases, notices)), "pair")
        .groupBy("row", "notice", (F.col("at") - F.col("position")).cast("long").alias("diagonal"))
        .agg(F.first("doc_id").alias("doc_id"), F.first("label").alias("label"), F.first("phrase").alias("phrase"), F.first("pairs").alias("pairs"),
             F.first("telling").alias("telling"), F.bit_or("vote").alias("votes"), F.bool_or((F.col("vote") == 0) & (F.col("notice") >= 0)).alias("other"))
        .withColumns({"votes": F.when(F.col("phrase"), F.col("votes")).otherwise(F.bit_or("votes").over(merged)), "other": F.bool_or("other").over(near)})
        .withColumn("share", F.bit_count("votes") / F.col("pairs")))
    verified = (F.col("votes").bitwiseAND(F.col("telling")) == F.col("telling")) & ~F.col("other")
    base = F.col("phrase") & (F.col("share") == 1)
    known = base | ~F.col("phrase") & (F.col("notice") >= 0) & (F.col("share") >= LEAST_SHARE) & verified

    def labels(which):
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return places.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max(F.when(F.col("notice") == -1, F.col("diagonal"))).alias("n_words"),
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("diagonal"))).alias("first_word"), F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(known).alias("labels"),
        F.coalesce(F.max(F.when(F.col("notice") >= 0, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(spark, spark.read.parquet(f"{tables}/documents.parquet"))
