"""The corpus jobs, each over the tables of one folder, as (spark, source) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from arrears.llm import (
    bpe, fingerprints, jaccard_join, languages, main_text, mixing, neighbours, repeats, scoring, secrets, toxicity,
)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def shingle_links(spark: SparkSession, source: str) -> DataFrame:
    """Documents that share 90 % of their three-word shingles, directly or through others."""
    return jaccard_join.shingle_classes(_table(spark, source, "documents"), words=3, percent=90)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mixture(_table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    found = languages.identify(languages.document_evidence(_table(spark, source, "documents")))
    return found.withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every web page, from its text, its language attribute, host and suffix."""
    found = languages.identify(languages.page_evidence(_table(spark, source, "pages")))
    return found.withColumnRenamed("id", "page_id")


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one has."""
    out = repeats.without_repeats(_table(spark, source, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Every secret in the documents that the forest takes for a real one."""
    return secrets.find_secrets(_table(spark, source, "documents"))


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of their decoding."""
    return bpe.digests(_table(spark, source, "documents"))


def text_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log probability of every document by the language model and by word counts alone."""
    return scoring.score_texts(_table(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(_table(spark, source, "pages"))


def edit_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.edit_report(_table(spark, source, "documents"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest(_table(spark, source, "embeddings"), k=20, query_step=20)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """How likely every document is toxic, and its offending sentences.

    A fifth of the documents, by a checksum of their ids, never teaches the model, so that its scores can be
    held against their labels.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, source, "documents")
    model = toxicity.fitted(toxicity.sample_of(_table(spark, source, "labels").where(~held_out), docs))
    scores = toxicity.scored(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"), "offending")
