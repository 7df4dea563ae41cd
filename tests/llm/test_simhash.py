"""SimHash components against a comparison of all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from orderpulse.llm import graph, simhash

SCHEMA = "doc_id bigint, text string"


def expected(rows):
    """Fingerprint and smallest reachable doc_id, by comparing every pair."""
    codes = {}
    for doc_id, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        codes.setdefault(doc_id, []).append(sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes)))
    least = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if least[j] < least[i] and any((x ^ y).bit_count() <= 3 for x in codes[i] for y in codes[j]):
                    least[i], changed = least[j], True
    return sorted((i, f"{x:016x}", least[i]) for i, found in codes.items() for x in found)


def made_up_texts():
    """Invented texts: chains of small edits, exact copies, odd white space, and texts without words."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\r\n", "One", "one", "one two", "\x0bone\x0ctwo ", "Ärger x Ä", "a b c", "A  b\tc", "x " * 5000]
    for _ in range(12):
        words = [draw.choice(vocabulary) for _ in range(300)]
        for _ in range(12):
            texts.append(" ".join(words))
            words[draw.randrange(300)] = draw.choice(vocabulary)
    return [(i * 7 % 1009, x) for i, x in enumerate(texts)]


@pytest.mark.parametrize("most_leaves", [simhash.MOST_LEAVES, 3])
def test_components_equal_those_of_all_pairs(spark, most_leaves):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*x, "kept out") for x in rows], SCHEMA + ", node string")
    found = simhash.group_by_fingerprint(spark, docs, most_leaves)
    result = sorted(tuple(x) for x in found.select("doc_id", "fingerprint", "component_id").collect())
    assert result == expected(rows)
    assert len({x[2] for x in result}) > 5


def test_dense_subtrees_equal_all_pairs():
    draw = np.random.default_rng(3)
    for bits, n in ((8, 100), (14, 600), (33, 500)):
        rest = np.unique(draw.integers(0, 1 << bits, n))
        leaf, bucket = np.arange(len(rest)), draw.integers(0, 2, len(rest))
        classes = simhash.join_tries(bucket, rest, leaf, leaf)
        near = (np.bitwise_count(rest[:, None] ^ rest) <= 3) & (bucket[:, None] == bucket)
        a, b = np.nonzero(near)
        assert (classes == simhash.united(leaf, a, b)).all()


def test_empty_table_and_missing_ids(spark):
    assert simhash.group_by_fingerprint(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "z"), (4, "z")], SCHEMA)
    found = simhash.group_by_fingerprint(spark, docs).collect()
    assert sorted(str(x.component_id) for x in found) == ["4", "4", "None", "None"]


def test_no_join_passes_a_table_through_the_driver(spark, monkeypatch, capsys):
    def shown_and_stored(df, folder, name):
        df.explain()
        return stored(df, folder, name)

    stored = graph.stored
    monkeypatch.setattr(graph, "stored", shown_and_stored)
    monkeypatch.setattr(simhash, "stored", shown_and_stored)
    simhash.group_by_fingerprint(spark, spark.createDataFrame(made_up_texts(), SCHEMA), 3).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    assert "Broadcast" not in plans
