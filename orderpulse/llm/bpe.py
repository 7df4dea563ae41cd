"""Byte-pair encoding and decoding with a public word-end vocabulary.

Texts are split into words as the vocabulary's file prescribes. The words a block has not met
before are encoded together: their symbols stand in one flat array, each round finds every word's
lowest-ranked pair by binary search over the sorted pair keys, and merges it in all words at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Encoded words that a task remembers; beyond this many it forgets them all and starts again.
REMEMBERED_WORDS = 300_000
NO_PAIR = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


@dataclass
class Vocabulary:
    """tokens: by id. inner, final: ids of a byte inside and at the end of a word. keys: sorted pairs
    as left id * size + right id; ranks and made: their rank and the id they merge to. alone: by rank,
    whether merging all places of a pair at once is the same as one after the other. split: the pattern
    of words; latin_split: the same for Latin-1 texts; later: characters that only regex takes for
    letters or numbers."""

    tokens: list[str]
    special: dict[str, int]
    inner: np.ndarray
    final: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    alone: np.ndarray
    split: str
    latin_split: str
    later: frozenset[str]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        stored = json.load(file)
    ids, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"]
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    tokens = [""] * (max(*ids.values(), *special.values()) + 1)
    for token, at in [*ids.items(), *special.items()]:
        tokens[at] = token
    pairs = [(ids[a], ids[b], ids[a + b]) for a, b in stored["model"]["merges"]]
    left, right, made = np.array(pairs, np.int64).T
    first_use = np.full(len(tokens), NO_PAIR)
    np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(pairs), dtype=np.int32), 2))
    split = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    # Characters assigned after Unicode 15 are letters or numbers to regex, but not to the vocabulary.
    later = regex.findall(r"[\p{L}\p{N}]", "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn"))
    latin_split = split
    # Latin-1 texts are split by the faster re module, with the characters of each class written out.
    latin = {kind: "".join(map(re.escape, regex.findall(kind, "".join(map(chr, range(256)))))) for kind in (r"\p{L}", r"\p{N}", r"\s")}
    for kind, characters in latin.items():
        latin_split = latin_split.replace(kind, characters)
    keys = left * len(tokens) + right
    order = np.argsort(keys)
    return Vocabulary(
        tokens, special,
        np.array([ids[c] for c in byte_symbols()], np.int32), np.array([ids[c + end] for c in byte_symbols()], np.int32),
        keys[order], order.astype(np.int32), made[order].astype(np.int32), first_use[made] > np.arange(len(pairs)), split, latin_split, frozenset(later))


def encode_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after the other, and each word's number of tokens."""
    size = len(vocabulary.tokens)
    data = [w.encode() for w in words]
    lengths = np.array([len(x) for x in data], np.int64)
    flat = np.frombuffer(b"".join(data), np.uint8)
    symbols, word = vocabulary.inner[flat], np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths) - 1
    symbols[ends] = vocabulary.final[flat[ends]]

    def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pairs that begin at these places."""
        inside = at[at + 1 < len(symbols)]
        pairs = symbols[inside].astype(np.int64) * size + symbols[inside + 1]
        found = np.minimum(np.searchsorted(vocabulary.keys, pairs), len(vocabulary.keys) - 1)
        known = (vocabulary.keys[found] == pairs) & (word[inside] == word[inside + 1])
        rank, made = np.full(len(at), NO_PAIR), np.zeros(len(at), np.int32)
        rank[: len(inside)] = np.where(known, vocabulary.ranks[found], NO_PAIR)
        made[: len(inside)] = vocabulary.made[found]
        return rank, made

    rank, made = look_up(np.arange(len(symbols)))
    done_symbols, done_words = [], []
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.minimum.reduceat(rank, starts)
        sizes = np.diff(starts, append=len(symbols))
        best = np.repeat(lowest, sizes)
        open_ = best != NO_PAIR
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, rank, made, best = symbols[open_], word[open_], rank[open_], made[open_], best[open_]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        # Of places that overlap, as in "aaa", every second one is merged; of a pair whose product
        # can take part in an earlier merge, only the word's first place.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        at = at[vocabulary.alone[rank[at]] | (np.diff(word[at], prepend=-1) != 0)]
        symbols[at] = made[at]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        at -= np.arange(len(at))
        symbols, word, rank, made = symbols[kept], word[kept], rank[kept], made[kept]
        beside = np.zeros(len(symbols), bool)
        beside[at] = beside[at[at > 0] - 1] = True
        changed = np.flatnonzero(beside)
        rank[changed], made[changed] = look_up(changed)
    symbols, word = np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word])
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Encoder:
    """Encodes and decodes whole texts; keeps the words it has met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokens = [x.encode() for x in vocabulary.tokens]
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.word = regex.compile(vocabulary.split)
        self.latin_word = re.compile(vocabulary.latin_split)
        self.as_symbols = dict.fromkeys(map(ord, vocabulary.later), "\ufffe")
        self.forget()

    def forget(self) -> None:
        self.ids = {x: np.uint32(k).astype("<u4").tobytes() for x, k in self.vocabulary.special.items()}
        self.texts = {x: x.encode() for x in self.vocabulary.special}

    def words(self, text: str) -> list[str]:
        out = []
        for k, part in enumerate(self.special.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(part)
            else:
                # Lower case character by character, without the special form of a final sigma.
                out += self.split(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def split(self, text: str) -> list[str]:
        if is_latin(text):
            return self.latin_word.findall(text)
        if self.vocabulary.later.isdisjoint(text):
            return self.word.findall(text)
        return [text[slice(*m.span())] for m in self.word.finditer(text.translate(self.as_symbols))]

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.ids]
        if len(self.ids) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = [w for w in words if w not in self.ids]
        ids, lengths = encode_words(self.vocabulary, new)
        tokens, data, start = [self.tokens[k] for k in ids.tolist()], ids.astype("<u4").tobytes(), 0
        for w, stop in zip(new, np.cumsum(lengths).tolist()):
            self.ids[w], self.texts[w] = data[4 * start : 4 * stop], b" ".join(tokens[start:stop])
            start = stop

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Each text's ids as little-endian 32-bit integers, and the UTF-8 text these decode to."""
        at = 0
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < 1 << 20:
                split.append(self.words(texts[at]))
                size, at = size + len(texts[at]), at + 1
            self.learn(set().union(*split))
            for words in split:
                yield b"".join([self.ids[w] for w in words]), b" ".join([self.texts[w] for w in words])


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = True) -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns doc_id, n_tokens, ids (unless with_ids is false), ids_sha256 and decoded_sha256. A null
    text and one of white space only have no tokens. Repeated rows are encoded one by one.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [(ids, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest())
                        for ids, text in encoder.encode([x or "" for x in part["text"].to_pylist()])]
                columns = {"doc_id": part["doc_id"], "n_tokens": pa.array([len(ids) // 4 for ids, _, _ in rows], pa.int64())}
                if with_ids:
                    offsets = np.cumsum([0, *(len(ids) // 4 for ids, _, _ in rows)], dtype=np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids for ids, _, _ in rows), "<u4").astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns | {"ids_sha256": [x for _, x, _ in rows], "decoded_sha256": [x for _, _, x in rows]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, {'ids array<int>, ' * with_ids}ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    return encode_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"), read_vocabulary(), with_ids=False)
