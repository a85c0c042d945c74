from collections import Counter

import corpus_pipeline


def test_stages_keep_one_clean_copy_of_each_text(spark):
    long = " ".join(f"word{chr(97 + i % 26)}{i // 26}" for i in range(4000))
    rows = [(1, long, "en", "a"), (2, long, "en", "b"), (3, long.replace("worda3 ", "wordz "), "en", "a"), (4, "the quick brown fox", "en", "b"),
            (5, None, None, None), (6, "12 34", "en", "a"), (7, "le chat noir", "fr", None), (7, "le chat blanc", "fr", None), (7, "le chat noir", "fr", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "").checkpoint()
        assert out.columns == docs.columns
        docs = out
        sizes.append(Counter(r.doc_id for r in docs.collect()))
    language, exact, near, mixed = sizes
    assert language == {1: 1, 2: 1, 3: 1, 4: 1, 7: 3}
    assert exact == {2: 1, 3: 1, 4: 1, 7: 2}
    assert near == {2: 1, 4: 1, 7: 2}
    assert set(mixed) <= {2, 4, 7} and max(mixed.values()) <= 4
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == mixed


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.known_languages(spark, docs, "").collect()] == [(1, "some words", None)]
    labelled = docs.union(spark.createDataFrame([(4, "some other words", "en")], docs.schema))
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.known_languages(spark, labelled, "").collect()} == {(1, "en"), (4, "en")}


def test_further_columns_come_through(spark):
    rows = [(i, f"text number {i} of many", "en", "a", f"own {i}", i, 7 * i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, near_key string, mix_size long, size long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() and {tuple(r) for r in docs.collect()} <= set(rows)
