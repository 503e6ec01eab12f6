"""The training-corpus pipeline: from raw documents to sampled pieces, each stage written before the next.

Every row counts as a document of its own, also where ``doc_id`` is NULL or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import langid, mixture, neardup, pieces, secrets
from refinery.runtime import new_workspace


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without any letter, or alike to no one language, go."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = langid.identify(rows, langid.train(docs), id_col="row").filter(f"lang_pred <> '{langid.UNKNOWN}' and score >= 0.4")
    return found.select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    folder = new_workspace(spark, "near-copies")
    row = max(docs.columns, key=len) + "_row"  # longer than any column's name, so it clashes with none
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    order = rows.select(row, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row).alias("order"))
    kept = neardup.near_duplicates(rows, id_col=row).join(order, row).groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(kept.select(f"first.{row}"), row, "left_semi").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts redacted."""
    return secrets.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts as often as the mix of sources takes them."""
    return mixture.mixed_texts(docs)


def sampled_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each document, ready for training."""
    encoded = pieces.encode(docs, pieces.load_vocabulary())
    return encoded.withColumn("n_pieces", F.coalesce(F.size("pieces"), F.lit(0)))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_copies),
    ("secret redaction", without_secrets),
    ("source mixture", mixed_sources),
    ("piece sampling", sampled_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of a folder."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
