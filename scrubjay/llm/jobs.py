"""One function per operator that applies it to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubjay.llm import bpe, html_text, near_duplicates, packing, secret_spans, severity, source_mixing, token_attribution, vector_search


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def count_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_attribution.count_section_tokens(_table(spark, root, "documents"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents after encoding and decoding."""
    return bpe.round_trip_digests(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return vector_search.nearest_neighbours(_table(spark, root, "embeddings"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mix in which sources are more alike in size."""
    return source_mixing.mix_sources(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, root, "pages"))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document."""
    docs = _table(spark, root, "documents")
    return severity.score_severity(docs, severity.fit_severity(docs, _table(spark, root, "labels")))


def secret_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document."""
    return secret_spans.secret_digests(secret_spans.find_secrets(_table(spark, root, "documents")))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return packing.pack_documents(_table(spark, root, "documents"))
