"""The corpus operators run over a folder of tables; each job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm import (
    alignment,
    interpolation,
    language_id,
    length_buckets,
    lexicon_bpe,
    ordinal_quality,
    pii,
    simhash,
    target_ratio,
    token_counts,
    warc,
    whitening,
)
from easel.llm.columns import without
from easel.session import cut_lineage, work_dir
from easel.sources.tables import table_path

# Least chance of the best grade with which a document is kept.
KEEP_FROM = 0.5


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select(*columns)


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return vocabulary_bytes(name, folder).decode()


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """As ``vocabulary_text``, undecoded."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    An empty or NULL text has no tokens; its digests are those of the empty text.
    """
    encoded = lexicon_bpe.encode(_documents(spark, folder, "doc_id", "text"), vocabulary_text("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and the smallest document it links to.

    Fingerprints link at two differing bits or fewer.
    """
    found = simhash.near_duplicates(_documents(spark, folder, "doc_id", "text"), words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told from its text alone.

    The classifiers learn from the labelled documents outside the held-out third, which is
    picked by a checksum of the id.
    """
    docs = _documents(spark, folder, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def grades(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from 0 to 2: toxic text, poor text, good text."""
    labels = spark.read.parquet(table_path(folder, "labels")).filter("quality IS NOT NULL AND toxic IS NOT NULL")
    return labels.select("doc_id", F.expr("IF(toxic = 1, 0, 1 + quality)").alias("grade"))


def quality_model(docs: DataFrame, grades: DataFrame) -> ordinal_quality.CumulativeLink:
    """The ordinal model fitted on a bounded share of the rated documents, picked by their id's hash."""
    picked = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(ordinal_quality.RATED_LIMIT)
    return ordinal_quality.fit(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, the chance that it is good and clean, and whether to keep it."""
    docs = _documents(spark, folder, "doc_id", "text")
    model = quality_model(docs, grades(spark, folder))
    found = docs.select("doc_id", ordinal_quality.score(model, F.col("text"), wanted=2).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.tail_probability") >= KEEP_FROM).alias("kept"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of what the strict rules find, and all spans."""
    docs = _documents(spark, folder, "doc_id", "text")
    found = docs.select("doc_id", pii.find(pii.Detector.fit(), F.col("text")).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("found", lambda s: s["strict"] & (s["kind"] == k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to deduplicated web archives and read back from them."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    path = work_dir(spark, "archives")
    warc.write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    return warc.describe_archives(spark, path).withColumnRenamed("id", "page_id")


def with_token_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text, stored so that texts are read once."""
    ranks = vocabulary_bytes("byte_bpe_50k.tiktoken")
    counted = without(docs, "n_tokens").withColumn("n_tokens", token_counts.count_tokens(F.col("text"), ranks))
    return cut_lineage(counted.drop("text"), "token-counts")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, length bucket and batch."""
    return length_buckets.pack(with_token_counts(_documents(spark, folder, "doc_id", "text")), "n_tokens")


def documents_like_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, its likeness to trusted text and whether it is kept."""
    docs = _documents(spark, folder, "doc_id", "text")
    ratios = target_ratio.fit_ratios(docs, grades(spark, folder).filter("grade = 2"))
    found = docs.select("doc_id", target_ratio.verdict(F.col("text"), ratios).alias("found"))
    return found.select("doc_id", "found.*")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to eight whitened components, a row for each.

    Entries become whole numbers, so that counts, sums and deviations are exact. Embeddings that are
    NULL or hold an entry that is NULL, infinite or undefined are left out.
    """
    vectors = spark.read.parquet(table_path(folder, "embeddings")).filter(whitening.usable("embedding"))
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    rows = vectors.select("vec_id", whole.alias("whole"))
    model = whitening.fit(rows.select("whole"))
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    found = whitening.whiten(model, rows, "whole").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a bigram model that has not seen the held-out seventh."""
    docs = _documents(spark, folder, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = interpolation.score(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *[c for c in found.columns if c != "doc_id"])


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = _documents(spark, folder, "doc_id", "text")
    return alignment.align(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model"))
