"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderpulse.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, word string"


def expected(rows):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang, text = "und" if lang is None else lang, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    candidates = {x: a for x, a in f.items() if len(x[1]) > 1 and a >= 10}
    result = {}
    for (lang, words), a in candidates.items():
        if any(len(w) > len(words) and other == lang and words in (w[:2], w[1:]) and 100 * b >= 50 * a for (other, w), b in candidates.items()):
            continue
        score, _, l, r = min((10**6 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k, f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words)))
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], n[lang], -x[0]) for lang in sorted(result) for i, x in enumerate(sorted(result[lang])[:2000])]


def made_up_rows():
    """Invented texts with set phrases, ties, odd separators and characters, and missing values."""
    draw = random.Random(2)
    common = ["New York city", "at\tthe end", "one two", "ñu  Ñu ü", "a a a a", "x\x00y z", "the", "of"]
    rows = [(None, "en"), ("", None), (" . ,\n", "en"), ("end", "")]
    for _ in range(300):
        text = "".join(draw.choice(common) + draw.choice([" ", " ", " ", ". ", ",", "\x0b", "\r\n", "\t"]) for _ in range(draw.randrange(1, 40)))
        rows.append((text, draw.choice(["en", "en", "de", None, ""])))
    return rows


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k % 50, text, lang, "kept out") for k, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = sorted(tuple(x) for x in collocations.mine_collocations(spark, docs).collect())
    assert found == expected(rows) and len(found) > 50


def test_limit_for_each_language(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PHRASES_A_LANGUAGE", 3)
    docs = spark.createDataFrame([(k, text, lang, "") for k, (text, lang) in enumerate(made_up_rows())], SCHEMA)
    found = collocations.mine_collocations(spark, docs).collect()
    assert Counter(x.lang for x in found) == {"en": 3, "de": 3, "und": 3, "": 3}


def test_empty_table(spark):
    assert collocations.mine_collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [3, 20, 32])
def test_permutation_is_invertible(bits):
    draw = np.random.default_rng(1)
    first, rest = (draw.integers(0, 1 << n, 1000, np.uint64) if n < 64 else draw.integers(0, (1 << 64) - 1, 1000, np.uint64) for n in (bits, 2 * bits))
    spread = collocations.permuted(first, rest, bits)
    assert (spread[0] < 1 << bits).all() and (spread[1] <= (1 << 2 * bits) - 1).all()
    again = collocations.restored(*spread, bits)
    assert (again[0] == first).all() and (again[1] == rest).all()


def test_many_blocks_give_the_same_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, text, lang, "") for k, (text, lang) in enumerate(rows)], SCHEMA).repartition(40)
    assert sorted(tuple(x) for x in collocations.mine_collocations(spark, docs).collect()) == expected(rows)
