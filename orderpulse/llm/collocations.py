"""Mine each language's collocations: phrases whose words occur together far more often than apart.

Every phrase is counted exactly. Words get numbers of up to 32 bits, a phrase is its words' numbers packed together,
and a counting quotient filter holds the counts: an invertible permutation spreads the packed
phrases evenly, its first bits (the quotient) say where in the filter an entry belongs, and all other
bits (the remainder) are kept. So nothing is lost, entries are small, and sorted filters of several
shards merge quotient by quotient, each range of quotients in a task of its own.

Words that occur too seldom to be part of a result get no number. Numbers reach the texts by a join with each
block's own words, so no task and no broadcast holds the vocabulary of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.graph import stored
from orderpulse.llm.text import mix
from orderpulse.sources.tables import new_run_dir

LEAST_COUNT = 10
MOST_WORDS = 3
PHRASES_A_LANGUAGE = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
COVERED_PERCENT = 50
#: A block ends with the text that brings it to so many bytes; a filter takes the phrases of one block.
BLOCK_BYTES = 1 << 22
#: Words that a merging task's range of quotients stands for, on average.
WORDS_A_RANGE = 500_000

#: Piece separators become line feeds and tabs become spaces; A-Z become lower case.
_FOLD = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of their own words: block, words (lang, word, place, n), width and sequence.

    In sequence, places from 1 stand for words and 0 for the end of a piece; each takes `width` bytes.
    """
    def block() -> pa.RecordBatch:
        ids = np.concatenate(sequence)
        n = np.bincount(ids, minlength=next(numbers))
        words = [{"lang": lang, "word": word.decode(), "place": k, "n": int(n[k])} for lang, own in places.items() for word, k in own.items() if k > 0]
        width = (len(n).bit_length() + 7) // 8
        return pa.RecordBatch.from_pylist([{"block": next(names), "words": words, "width": width, "sequence": low_bytes(ids, width).tobytes()}], pa.schema([
            ("block", pa.int64()), ("words", pa.list_(pa.struct([("lang", pa.string()), ("word", pa.string()), ("place", pa.int32()), ("n", pa.int64())]))), ("width", pa.int32()), ("sequence", pa.binary())]))

    def empty() -> tuple:
        numbers = count(1)
        return numbers, defaultdict(lambda: defaultdict(numbers.__next__, {b"": -1, b"\n": 0})), [np.zeros(1, np.int64)], 0

    names = count(TaskContext.get().partitionId() << 32)
    numbers, places, sequence, size = empty()
    for batch in batches:
        for text, lang in zip(batch["text"].cast(pa.large_binary()), batch["lang"].to_pylist()):
            text = text.as_py() or b""
            number = places["und" if lang is None else lang].__getitem__
            ids = np.fromiter(map(number, text.translate(_FOLD).replace(b"\n", b" \n ").split(b" ")), np.int64)
            sequence += [ids[ids >= 0], np.zeros(1, np.int64)]
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                numbers, places, sequence, size = empty()
    if size:
        yield block()


def permuted(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread packed phrases of `bits` and twice as many bits evenly; no two have the same result."""
    first = first ^ (mix(rest + np.uint64(1)) >> np.uint64(64 - bits))
    return first, rest ^ (mix(first + np.uint64(2)) >> np.uint64(64 - 2 * bits))


def restored(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """What permuted() was given."""
    rest = rest ^ (mix(first + np.uint64(2)) >> np.uint64(64 - 2 * bits))
    return first ^ (mix(rest + np.uint64(1)) >> np.uint64(64 - bits)), rest


def widths(bits: int, range_bits: int) -> tuple[int, int]:
    """Bytes of an entry's two parts. The quotient is the same for a whole range and takes none."""
    return (bits - range_bits + 7) // 8, (2 * bits + 7) // 8


def low_bytes(numbers: np.ndarray, width: int) -> np.ndarray:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def from_low_bytes(data: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(data), 8), np.uint8)
    whole[:, : data.shape[1]] = data
    return whole.view("<u8").ravel().astype(np.uint64)


def summed(first: np.ndarray, rest: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries and add up the counts of equal ones."""
    order = np.lexsort((rest, first))
    first, rest, n = first[order], rest[order], n[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))[: len(first)])
    return first[new], rest[new], np.add.reduceat(n, new) if len(new) else n


def phrases(ids: np.ndarray, words: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every `words` neighbours of ids that all have a number, packed: the first word (0 if there are two only) and the last two."""
    parts = [ids[k : len(ids) - words + 1 + k] for k in range(words)]
    whole = np.all([x > 0 for x in parts], axis=0)
    parts = [np.zeros(int(whole.sum()), np.uint64)] * (MOST_WORDS - words) + [x[whole].astype(np.uint64) for x in parts]
    return parts[0], parts[1] << np.uint64(bits) | parts[2]


def count_phrases(bits: int, range_bits: int) -> Callable:
    """Blocks to filters, cut at range_bits bits of the quotient: range, remainders and counts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequence, width, known in zip(batch["sequence"], batch["width"].to_pylist(), batch["known"]):
                local = from_low_bytes(np.frombuffer(sequence.as_buffer(), np.uint8).reshape(-1, width)).astype(np.int64)
                numbers = np.zeros(int(local.max(initial=0)) + 1, np.int64)
                if known.is_valid:
                    numbers[known.values.field("place").to_numpy()] = known.values.field("id").to_numpy()
                ids = numbers[local]
                found = [phrases(ids, words, bits) for words in range(2, MOST_WORDS + 1)]
                first, rest = permuted(*(np.concatenate(x) for x in zip(*found)), bits)
                first, rest, n = summed(first, rest, np.ones(len(first), np.int64))
                cuts = np.searchsorted(first, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(bits - range_bits))
                ranges = np.flatnonzero(cuts[1:] > cuts[:-1])
                parts = [slice(cuts[k], cuts[k + 1]) for k in ranges]
                first &= np.uint64((1 << bits - range_bits) - 1)
                entries = np.concatenate([low_bytes(x, width) for x, width in zip((first, rest), widths(bits, range_bits))], axis=1)
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(ranges, pa.int64()), "remainders": pa.array([entries[x].tobytes() for x in parts], pa.binary()),
                    "counts": pa.array([n[x].astype("<u4").tobytes() for x in parts], pa.binary())})
    return task


def merge_filters(bits: int, range_bits: int) -> Callable:
    """The phrases of one range of quotients that occur often enough in all filters together."""
    def merge(table: pa.Table) -> pa.Table:
        split, width = widths(bits, range_bits)
        entries = np.frombuffer(b"".join(table["remainders"].to_pylist()), np.uint8).reshape(-1, split + width)
        n = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").astype(np.int64)
        first, rest, n = summed(from_low_bytes(entries[:, :split]), from_low_bytes(entries[:, split:]), n)
        often = n >= LEAST_COUNT
        quotient = np.uint64(table["range"][0].as_py() << bits - range_bits)
        first, rest = restored(first[often] | quotient, rest[often], bits)
        return pa.table({"w1": first.astype(np.int64), "w2": (rest >> np.uint64(bits)).astype(np.int64), "w3": (rest & np.uint64((1 << bits) - 1)).astype(np.int64), "a": n[often]})
    return merge


def numbered(words: DataFrame, buckets: int) -> DataFrame:
    """Give every row a number from 1 that fits into 32 bits, without sorting all rows in one task."""
    dealt = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return dealt.select(*words.columns, ((place - 1) * F.lit(buckets).cast("bigint") + F.col("bucket") + 1).alias("id"))


def mine_collocations(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each language's 2,000 best phrases of 2 or 3 words: lang, rank, phrase, a, l, r, n, score.

    Words are what spaces and tabs separate, with A-Z in lower case; a phrase does not cross one of
    . , ; : ! ? or a line end. a counts the phrase, n all words of the language. The phrase is cut in
    two where score = floor(1000000 a a / (l r)) is least, l and r being the counts of the parts (the
    first such place). Phrases of fewer than ten occurrences don't count, nor do those that a longer
    phrase holds in half of their occurrences. Documents without a language have `und`; null and
    empty texts have no words; repeated rows count each time. Writes its steps below
    spark.checkpoint.dir.
    """
    folder = new_run_dir(spark, "collocations")
    encoded = stored(docs.select("text", "lang").mapInArrow(encode_blocks, "block bigint, words array<struct<lang:string,word:string,place:int,n:bigint>>, width int, sequence binary"), folder, "blocks")
    found = encoded.select("block", F.inline("words"))
    totals = found.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    all_words = stored(totals.groupBy("lang").agg(F.sum("n").alias("n")), folder, "languages")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = stored(numbered(totals.where(F.col("n") >= LEAST_COUNT), tasks), folder, "known-words")
    own = found.join(known.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    size = all_words.agg(F.sum("n")).first()[0] or 0
    range_bits = max(int(size // WORDS_A_RANGE), tasks).bit_length()
    bits = max(range_bits, int(known.agg(F.max("id")).first()[0] or 0).bit_length())
    filters = encoded.select("block", "width", "sequence").join(own, "block", "left").select("width", "sequence", "known").mapInArrow(count_phrases(bits, range_bits), "range bigint, remainders binary, counts binary")
    counted = stored(filters.groupBy("range").applyInArrow(merge_filters(bits, range_bits), "w1 bigint, w2 bigint, w3 bigint, a bigint"), folder, "phrases")
    return best_phrases(counted, known, all_words)


def best_phrases(counted: DataFrame, known: DataFrame, all_words: DataFrame) -> DataFrame:
    """Score the counted phrases (w1 is 0 for two words) and rank the best of each language."""
    pairs = counted.where("w1 = 0").select("w2", "w3", "a")
    triples = counted.where("w1 > 0")
    around = triples.select("a", F.inline(F.array(F.struct(F.col("w1").alias("w2"), F.col("w2").alias("w3")), F.struct("w2", "w3")))).groupBy("w2", "w3").agg(F.max("a").alias("longer"))
    kept = pairs.join(around, ["w2", "w3"], "left").where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    def word(k: int) -> DataFrame:
        return known.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"), *([F.col("lang")] if k == 3 else []))

    two = kept.join(word(2), "w2").join(word(3), "w3").select("lang", F.concat_ws(" ", "word2", "word3").alias("phrase"), "a", F.array(F.struct(F.col("n2").alias("l"), F.col("n3").alias("r"))).alias("cuts"))
    head = pairs.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), F.col("a").alias("head"))
    tail = pairs.select("w2", "w3", F.col("a").alias("tail"))
    three = (triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                     F.array(F.struct(F.col("n1").alias("l"), F.col("tail").alias("r")), F.struct(F.col("head").alias("l"), F.col("n3").alias("r"))).alias("cuts")))
    score = "(cast(1000000 as decimal(38,0)) * a * a) div (cast(x.l as decimal(38,0)) * x.r)"
    best = F.expr(f"array_min(transform(cuts, (x, k) -> struct({score} as score, k, x.l as l, x.r as r)))")
    scored = two.unionByName(three).withColumn("best", best).select("lang", "phrase", "a", "best.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    top = scored.withColumn("rank", rank).where(F.col("rank") <= PHRASES_A_LANGUAGE)
    return top.join(all_words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The best collocations of every language of the documents."""
    return mine_collocations(spark, spark.read.parquet(f"{tables}/documents.parquet"))
