"""Repeated passages, near duplicates and benchmark passages against brute force."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from orderpulse.llm import repeats
from orderpulse.llm.decontaminate import drop_contaminated, find_benchmark_passages
from orderpulse.llm.graph import in_blocks
from orderpulse.llm.near_duplicates import common_elements, drop_near_duplicates, group_near_duplicates
from orderpulse.llm.repeats import remove_repeats, sorted_ranks

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_spans_of_earlier_documents_are_removed(spark, made_up_docs, made_up_texts):
    got = {r.doc_id: r for r in remove_repeats(spark, made_up_docs, report=True).collect()}
    first = {}
    for doc_id, text in enumerate(made_up_texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(data), gone.sum(), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_cut_documents_keep_their_other_columns(spark, made_up_docs, made_up_texts):
    cut = remove_repeats(spark, made_up_docs)
    assert cut.columns == made_up_docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    assert len(rows) == len(made_up_texts) and rows[0].text is None and rows[6].text == "" and rows[6].found == "s6"
    assert remove_repeats(spark, made_up_docs.limit(0)).count() == 0


def test_suffixes_are_ranked_by_their_bytes():
    rng = np.random.default_rng(3)
    rows = rng.integers(97, 99, (400, 50), dtype=np.uint8)
    rows[:200, :40] = rows[0, :40]
    distinct = sorted({r.tobytes() for r in rows})
    assert [distinct[k] for k in sorted_ranks(rows)] == [r.tobytes() for r in rows]


def common_line(documents):
    """Made-up surroundings of one line that all documents have; some share further text on one side of it."""
    rng = np.random.default_rng(documents)
    around = rng.integers(97, 123, (documents, repeats.AROUND), np.uint8)
    around[:, repeats.BEFORE : repeats.BEFORE + 30] = np.frombuffer(b"subscribe to our news letter..", np.uint8)
    around[::3, repeats.BEFORE - 25 : repeats.BEFORE] = 65 + rng.integers(0, 3, (len(around[::3]), 1))
    sides = {"left": rng.integers(0, repeats.BEFORE + 1, documents).astype("u1"), "right": rng.integers(30, repeats.SPAN + 1, documents).astype("u1")}
    ids = np.arange(documents)
    columns = {"around": around, "ids": ids, "texts": ids, "at": np.full(documents, 40, "i4"), **sides}
    return around, sides, pa.table({"part": pa.array([0], pa.int32())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})


def test_a_line_of_many_documents_is_sorted_in_shares(monkeypatch):
    around, sides, table = common_line(200)
    first, expected = {}, set()
    for k, row in enumerate(around):
        for start in range(repeats.BEFORE - sides["left"][k], repeats.BEFORE + int(sides["right"][k]) - repeats.SPAN + 1):
            if first.setdefault(row[start : start + repeats.SPAN].tobytes(), k) < k:
                expected |= {(k, 40 + start - repeats.BEFORE + x) for x in range(repeats.SPAN)}
    assert len(expected) > 1000
    for rows_at_once in (7, 60, 10_000):
        monkeypatch.setattr(repeats, "ROWS_AT_ONCE", rows_at_once)
        found = repeats.earlier_copies(table, 1)
        owners, starts, stops = (repeats.joined(found[x], t) for x, t in (("texts", "i8"), ("starts", "i4"), ("stops", "i4")))
        assert {(int(k), x) for k, low, high in zip(owners, starts, stops) for x in range(low, high)} == expected


def test_near_duplicates_are_linked_as_by_comparing_all_pairs(spark, made_up_docs, made_up_texts):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in made_up_texts]
    class_of = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            class_of = [class_of[a] if x == class_of[b] else x for x in class_of]
    got = {r.doc_id: r.class_id for r in group_near_duplicates(spark, made_up_docs).collect()}
    assert got == dict(enumerate(class_of))
    kept = drop_near_duplicates(spark, made_up_docs)
    assert kept.columns == made_up_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(class_of)
    assert group_near_duplicates(spark, made_up_docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_and_mapped_to_the_original(spark, made_up_docs, made_up_texts):
    question = " ".join(words(made_up_texts[11])[500:530]).upper()
    rows = [(1, question), (1, question), (2, "Two, words!"), (None, question), (3, None), (4, "!?")]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    found = {r.doc_id: r.found for r in find_benchmark_passages(spark, made_up_docs, items).collect()}
    assert found[4]["items"] == ["2"] and found[4].n_words == 2 and found[0].n_words == 0
    (span,), item = found[11].spans, found[11]["items"]
    assert item == ["1"] and (span["first"], span["last"]) == (500, 530)
    assert words(made_up_texts[11][span["start"] : span["stop"]]) == words(question)
    clean = {r.doc_id for r in drop_contaminated(spark, made_up_docs, items).collect()}
    assert clean == set(range(len(made_up_texts))) - {4, 11}
    assert drop_contaminated(spark, made_up_docs, items.limit(0)).count() == made_up_docs.count()


def test_every_seeking_node_meets_all_others_of_its_bucket(spark):
    rows = [(bucket, node, 1 if node % 3 else node, 1) for bucket in (7, 8) for node in range(40)] + [(9, 1, 5, 1), (9, 2, 5, 1)]
    met, tasks = set(), {}
    for r in in_blocks(spark.createDataFrame(rows, "bucket int, node int, class int, weight int"), 4).collect():
        tasks.setdefault((r.bucket, r.block, r.seekers), []).append(r)
    for (bucket, _, _), members in tasks.items():
        met |= {(bucket, a.node, b.node) for a in members if a.seeks for b in members if not b.seeks}
    assert met == {(bucket, a, b) for bucket in (7, 8) for a in range(0, 40, 3) for b in range(40)}
    assert max(map(len, tasks.values())) < 40


def test_common_elements_of_all_pairs():
    draw = np.random.default_rng(4)
    a, b = ([np.unique(draw.integers(0, 4000, n).astype(np.uint64)) for n in sizes] for sizes in ((0, 5, 900, 3000), (3000, 0, 40)))
    assert common_elements(a, b).tolist() == [[len(np.intersect1d(x, y)) for y in b] for x in a]
    assert common_elements(a[:1], b).tolist() == [[0, 0, 0]]


def test_texts_that_repeat_a_passage_often_are_still_linked(spark):
    # Made-up words; the second text of each pair repeats a third of the first one twenty times.
    texts = []
    for pair in range(16):
        made_up = [f"w{pair}x{k}" for k in range(200)]
        texts += [" ".join(made_up), " ".join(made_up + made_up[:60] * 20)]
    got = {r.doc_id: r.class_id for r in group_near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert got == {k: k - k % 2 for k in range(32)}
