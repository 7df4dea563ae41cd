"""Ranked search against the score of every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from orderpulse.llm import search

DOCS, ITEMS = "doc_id bigint, text string, length string, item_id int", "item_id bigint, text string, query string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents, total = sum(bool(x) for _, x in counted), sum(x.total() for _, x in counted)
    holding = Counter(t for _, x in counted for t in x)
    result = []
    for item_id, text in items:
        found = []
        for doc_id, tf in counted:
            m = 10 + 90 * tf.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in set(terms(text)) if tf[t])
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        result += [(item_id, k + 1, x[2], -x[0]) for k, x in enumerate(sorted(found)[:10])]
    return sorted(result, key=str)


def found(spark, tmp_path, docs, items):
    index = search.index_documents(spark.createDataFrame([(*x, "kept out", 1) for x in docs], DOCS).repartition(3), str(tmp_path / "search"))
    return sorted((tuple(x) for x in search.search(spark, index, spark.createDataFrame([(*x, "kept out") for x in items], ITEMS)).collect()), key=str)


def made_up(seed, n):
    """Invented texts in which some words are far more frequent than others, with copies and odd rows."""
    draw = random.Random(seed)
    vocabulary, chances = [f"Wort{i}" for i in range(300)] + ["ñu", "été"], [1 / (i + 1) for i in range(302)]
    return [" ".join(draw.choices(vocabulary, chances, k=draw.randrange(1, 80))) for _ in range(n)]


def test_ranks_equal_those_of_all_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "DOCUMENTS_AT_ONCE", 50)
    texts = made_up(1, 900)
    docs = list(enumerate(texts + texts[:40] + [None, "", "?!", texts[3] * 50])) + [(5, texts[5]), (None, texts[7])]
    items = list(enumerate(made_up(2, 30) + ["", None, "absent", "Wort0", "Wort200 wort200; WORT1"]))
    result = found(spark, tmp_path, docs, items)
    assert result == expected(docs, items) and len(result) > 300
    monkeypatch.setattr(search, "CHARS_AT_ONCE", 2000)
    assert found(spark, tmp_path / "groups", docs, items) == result


def test_rows_of_one_item_and_empty_tables(spark, tmp_path):
    docs = list(enumerate(made_up(3, 30)))
    assert found(spark, tmp_path / "a", docs, [(1, "wort1"), (1, "wort2"), (None, "wort3")]) == expected(docs, [(1, "wort1 wort2"), (None, "wort3")])
    assert found(spark, tmp_path / "b", [], [(1, "wort1")]) == found(spark, tmp_path / "c", docs, []) == []


def test_pairs_bound_more_tightly_than_single_terms():
    """Two terms that never meet in a document: the bound of the pair is that of the stronger one."""
    vocabulary, weights = np.array([3, 7], np.uint64), np.array([5, 6])
    lists = search.Lists(vocabulary, weights, np.array([3, 7, 7], np.uint64), np.array([2, 1, 3]), np.array([0, 1, 2]), np.full(3, 100))
    most = lists.most_of_pairs(np.array([1]), np.array([0]))
    assert most[0] == max(lists.most) < lists.most.sum()
    docs, scores = search.candidates(lists, np.array([0, 1]), most, int(most[0]) + 1)
    assert len(docs) == 0
