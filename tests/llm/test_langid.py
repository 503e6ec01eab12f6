from refinery.llm.langid import document_languages, identify, train


def test_held_out_accuracy(spark, data_root):
    got = document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = got.join(docs, "doc_id").filter("held_out and lang is not null").collect()
    assert len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_rows(spark, documents):
    found = {r.doc_id: r for r in identify(documents, train(documents)).collect()}
    assert len(found) == documents.count()
    for r in documents.collect():
        assert (found[r.doc_id].lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")), r.doc_id
    blind = identify(documents, train(documents.filter("false")))
    assert {(r.lang_pred, r.score) for r in blind.collect()} == {("und", 0.0)}
    assert identify(documents.filter("false"), train(documents)).count() == 0
