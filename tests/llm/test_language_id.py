from telemetra.llm.language_id import UNDETERMINED, count_ngrams, detect_language, fit_language_model, score_texts


def test_scores_of_a_batch_equal_those_of_single_texts():
    import numpy as np
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1 << 16, 2)).astype(np.float32)
    texts = ["Hello, world", "", "été 12", "x" * 300_000, "a  b--c", "日本語"]
    together, n = score_texts(texts, matrix)
    for i, text in enumerate(texts):
        alone, m = score_texts([text], matrix)
        assert np.allclose(together[i], alone[0], rtol=1e-4) and n[i] == m[0]
        assert np.allclose(alone[0], count_ngrams([text]) @ matrix, rtol=1e-3, atol=1e-2)


def test_odd_rows_have_a_defined_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None), (5, "123 ...", "de"),
            (6, "the dog", None), (7, "die Katze", None), (7, "die Katze", None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, lang string, score string")
    got = [(r.doc_id, r.lang_pred) for r in detect_language(docs, fit_language_model(docs)).collect()]
    assert sorted(got) == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (7, "de"), (7, "de")]
    unlabelled = detect_language(docs, fit_language_model(docs.where("lang is null")))
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {(UNDETERMINED, 0.0)}
    assert detect_language(docs.limit(0), fit_language_model(docs)).count() == 0


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    model = fit_language_model(docs.where("doc_id % 4 <> 2"))
    found = detect_language(docs.where("doc_id % 4 = 2"), model).where("lang_pred <> 'und'").selectExpr("avg(int(lang = lang_pred)) as right").first()
    assert found["right"] > 0.95
