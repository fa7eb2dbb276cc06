"""Corpus preparation from raw documents to training batches.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
columns of the documents table; the last one returns each document's place in the batches.

    poor or toxic documents go -> documents unlike trusted text go -> one of each group of near
    duplicates stays -> personal data is replaced -> documents are packed into batches
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm import length_buckets, ordinal_quality, pii, queries, simhash, target_ratio
from easel.session import cut_lineage
from easel.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good and clean.

    Without ratings that reach the best grade there is nothing to tell good documents by: all stay.
    """
    model = queries.quality_model(docs, queries.grades(spark, sf_dir))
    if len(model.thresholds) < 2:
        return docs
    chance = ordinal_quality.score(model, F.col("text"), wanted=2)["tail_probability"]
    return docs.filter(chance >= queries.KEEP_FROM)


def keep_like_trusted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, compared with the raw documents as a whole."""
    raw = spark.read.parquet(table_path(sf_dir, "documents"))
    ratios = target_ratio.fit_ratios(raw, queries.grades(spark, sf_dir).filter("grade = 2"))
    return docs.filter(target_ratio.verdict(F.col("text"), ratios)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_distance=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    clean = docs.withColumn("text", pii.redact(pii.Detector.fit(), F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token count, length bucket and batch."""
    return length_buckets.pack(queries.with_token_counts(docs.select("doc_id", "text")), "n_tokens")


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_like_trusted),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
