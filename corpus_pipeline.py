"""Prepares a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of the tables, and returns documents with
their columns; the last returns token ids.  :func:`run` applies them all and
writes the result of each to shared storage.

NULL and empty texts are clean, equal to no other text, and have no tokens.  Of repeated
rows and of documents with equal texts the one with the smallest id stays, once.  A NULL
source is a source of its own.  An empty table gives an empty result at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from scrubjay.llm import bpe, near_duplicates, secret_spans, severity, source_mixing
from scrubjay.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose expected severity is that of toxic text."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return severity.drop_toxic(docs, severity.fit_severity(docs, labels))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside texts by a mark."""
    return secret_spans.hide_secrets(docs, secret_spans.fit_secret_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources and leaves out some of large ones, up to target weights."""
    plan = source_mixing.plan_mix(source_mixing.document_sizes(docs))
    return source_mixing.apply_mix(docs, plan).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_per_class),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
