"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes all documents that the one before kept and returns a table of documents; the
last returns the tokens to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from arrears.llm import bpe, jaccard_join, languages, mixing, secrets
from arrears.llm.staging import staged


def known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents in a language that the corpus declares; textless and foreign ones go."""
    found = languages.identify(languages.document_evidence(docs))
    rejected = staged(found.where(~F.col("accepted")).select(F.col("id").alias("doc_id")), "rejected")
    return docs.join(rejected, "doc_id", "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles: the smallest id."""
    classes = jaccard_join.shingle_classes(docs, words=5, percent=80)
    copies = staged(classes.where("component_id <> doc_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti")


def hidden_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with their secrets replaced in the text."""
    clean = secrets.without_secrets(docs, secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents as often, and as much of them, as the mix of all sources takes."""
    mixed = mixing.mixed_texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of every document: doc_id, source, n_tokens and token_ids (joined by spaces)."""
    return bpe.encoded(docs, decode=False).select(
        "doc_id", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("secrets", hidden_secrets),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet before the next."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
