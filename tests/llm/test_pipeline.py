"""The corpus pipeline on small invented documents with nulls, copies and clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, scratch):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("ka lo mi ten ra shu".split(), k=3)) for _ in range(90)) for _ in range(60)]
    rows = [(i, t, "aa", f"s{i % 2}", len(t or ""), 1) for i, t in enumerate([*texts, texts[0], None, "", "123"])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int"
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), schema)
    kept = {r["doc_id"] for r in docs.collect()}
    assert kept and kept <= set(range(60))
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_stages_return_the_values_of_extra_columns(spark, scratch):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("ka lo mi ten ra shu".split(), k=3)) for _ in range(80)) for _ in range(40)]
    extra = ["score", "size", "uses", "sources", "row", "lang_pred", "fingerprint", "component_id", "col"]
    rows = [(i, t, "aa", f"s{i % 2}", len(t), *[100 * i + k for k in range(len(extra))]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), schema)
        found = docs.collect()
        assert found and {tuple(r) for r in found} <= set(rows)


def test_documents_without_labels_stay(spark, scratch):
    rows = [(1, "kalo miten", None), (2, "\u4e2d\u6587", None), (3, None, None), (4, "", None), (5, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, scratch).collect()) == [1, 2]


def test_one_row_stays_of_rows_that_share_an_id(spark, scratch):
    rng = random.Random(5)
    a, b, c = (" ".join("".join(rng.choices("ka lo mi ten ra shu".split(), k=3)) for _ in range(60)) for _ in range(3))
    rows = [(1, a, "s0"), (1, a, "s0"), (1, a, "s1"), (2, b, None), (2, b, None), (2, a, None), (3, b, "s0"),
            (None, c, None), (None, c, None), (None, a, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.one_of_each(spark, docs, scratch).collect()]
    assert len(kept) == 3 and set(kept) == {(1, a), (2, b), (None, c)}


def test_run_returns_token_ids(spark, tiny):
    out = corpus_pipeline.run(spark, tiny)
    assert out.where(F.size("token_ids") != F.col("n_tokens")).count() == 0
    assert out.count() > 0
