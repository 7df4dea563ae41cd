"""The whole pipeline over a small made-up corpus."""

import corpus_pipeline
from orderpulse.llm import decontaminate


def test_stages_run_from_documents_to_tokens(spark, made_up_texts, tmp_path):
    labels = ["xx", None]
    rows = [(k, text, labels[k % 2], "made up", len(text or "")) for k, text in enumerate(made_up_texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    question = " ".join(made_up_texts[11].split(" ")[500:530])
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Gone: texts without a letter, copies of 5, a benchmark passage, and a text that only repeats itself from 8.
    assert tokens == {3, 4, 5, 8, 9, 10, 12, 13, 14}


def test_unlabelled_documents_get_a_language(spark, made_up_texts):
    rows = [(k, text, None if k % 2 else "xx") for k, text in enumerate(made_up_texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {r.lang for r in kept} == {"xx"} and {r.doc_id for r in kept} == set(range(len(rows))) - {0, 1, 2, 15}


def test_many_passages_of_one_text_are_placed_at_once():
    text = "Éa b! " * 50_000
    start, stop = decontaminate.character_bounds(text, list(range(0, 90_000, 3)), list(range(2, 90_002, 3)))
    assert [text[a:b] for a, b in list(zip(start, stop))[:2]] == ["Éa b", "b! Éa"]
