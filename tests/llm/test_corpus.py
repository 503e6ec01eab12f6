import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as corpus


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of random words, and a key, all made up for the test; each of the ids NULL and 7 has three texts, one of them twice."""
    rng = random.Random(5)
    words = "the of and house river green walks under bright morning people water stone while never again".split()
    texts = [" ".join(rng.choice(words) for _ in range(200)) + f' token = "Zk3vQ9xLw2RtY7u{i}" end' for i in range(6)]
    rows = [(None if i < 3 else 7, t) for i, t in enumerate(texts)] + [(None, texts[0]), (7, texts[3])]
    rows += [(100 + i, f"order 49291234123412{i} " + " ".join(rng.choice(words) for _ in range(50))) for i in range(10, 20)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'en' lang", "'a' source", "cast(length(text) as long) n_chars")


def by_text(frame):
    return sorted((r.doc_id or 0, r.text) for r in frame.collect())


def test_each_row_is_a_document_in_every_stage(spark, docs):
    assert by_text(corpus.known_language(spark, docs, "")) == by_text(docs)
    assert by_text(corpus.without_near_copies(spark, docs, "")) == by_text(docs.distinct())
    clean = corpus.without_secrets(spark, docs, "")
    assert clean.count() == docs.count() and clean.filter("text like '%Zk3v%'").count() == 0
    mixed = corpus.mixed_sources(spark, docs, "")
    assert mixed.count() == docs.count() and mixed.columns == docs.columns
    taken = mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(taken - docs.agg(F.sum(F.size(F.split("text", " ")))).first()[0]) <= 256
    assert corpus.sampled_pieces(spark, docs, "").count() == docs.count()
