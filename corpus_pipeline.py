"""Turns raw documents into packed training sequences.

Stages, in order: drop documents of low quality, keep one of each class of near copies,
mask secrets, mix sources to target weights, and pack what is left into sequences. Each is a
function of (spark, documents, tables folder); all but the last return the columns of
documents. ``run`` writes each stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmograph.llm import histogram_packing, line_crf, queries, secret_ledger, shingle_join
from firmograph.session import fresh_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, fitted on the folder's labels, scores high enough."""
    scored = line_crf.score(docs, queries.quality_model(spark, sf_dir), name="__quality")
    return scored.where(F.col("__quality") >= queries.QUALITY_THRESHOLD).drop("__quality")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; rows with a null id stay."""
    found = shingle_join.classes(docs)
    copies = found.where("doc_id <> component_id").select("doc_id")
    same_row = Window.partitionBy("doc_id", "__text").orderBy("__text")
    left = docs.join(copies, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
    first = left.withColumn("__copy", F.row_number().over(same_row)).where("__copy = 1 or doc_id is null")
    return first.select(docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    found = secret_ledger.findings(docs, f"{fresh_dir(spark, 'secrets')}/ledger", name="__findings")
    clean = found.withColumn("text", secret_ledger.redact(F.col("text"), F.col("__findings")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix in which small domains, languages and sources weigh more; a row for each use."""
    return queries.balanced_mix(docs, "__epoch").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document and their places in sequences of 2048 tokens."""
    return histogram_packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("secrets", masked_secrets),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    folder = fresh_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
