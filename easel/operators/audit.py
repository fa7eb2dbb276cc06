"""Data-quality audits of raw rows, landing headers and processed versions.

Every audit is an aggregation with partial (map-side) combine, so a code, file or key that
holds a large share of all rows costs one partial row per task, never one giant group.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.functions import codes
from easel.functions.text import title_key
from easel.operators.segments import next_in_order
from easel.operators.versions import KEY
from easel.session import cut_lineage


def invalid_flag_values(raw: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per (file, flag, value): rows holding a flag value other than 0, 1 or NULL."""
    cells = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("bad_value")) for f in flags])
    bad = F.filter(cells, lambda s: ~s["bad_value"].isin(0, 1))
    return (
        raw.select("file_id", F.inline(bad))
        .groupBy("file_id", "flag", "bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Rows repeated exactly (every column, NULL equal to NULL) with their number of copies."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("file_id", "episode", "title", "copies")
    )


def header_names(header: str = "header"):
    """Lower-cased, trimmed column names of a comma-separated header; empty for NULL/blank."""
    h = F.col(header)
    names = F.transform(F.split(h, ",", -1), lambda n: F.lower(F.trim(n)))
    return F.when(h.isNull() | (F.trim(h) == ""), F.array().cast("array<string>")).otherwise(names)


def header_drift_report(spark: SparkSession, landing: DataFrame) -> DataFrame:
    """Per landing file: its column count and the union names its header lacks, sorted.

    The union of header names is schema-level metadata (a few dozen names), so it is the only
    thing brought to the Spark driver; the per-file comparison runs as one projection.
    """
    names = landing.select(F.explode(header_names()).alias("name")).distinct()
    union = sorted(r["name"] for r in names.collect())
    union_col = F.array(*[F.lit(n) for n in union]).cast("array<string>")
    return landing.select(
        "file_id",
        "path",
        F.size(header_names()).cast("int").alias("n_columns"),
        F.array_sort(F.array_except(union_col, header_names())).alias("missing"),
    )


def quarantine_bad_codes(raw: DataFrame, code: str = "episode") -> DataFrame:
    """Rows whose code cannot be parsed, with the reason (``missing``, ``no_match``, ``out_of_range``)."""
    return raw.filter(~codes.is_valid(code)).select(
        "file_id", F.col(code).alias("episode"), "title", codes.invalid_reason(code).alias("reason")
    )


def split_by_code(raw: DataFrame, code: str = "episode") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: valid rows unchanged, and the quarantine rows with reasons."""
    return raw.filter(codes.is_valid(code)), quarantine_bad_codes(raw, code)


def key_version_counts(processed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per key: versions, distinct source files, first and last ingestion stamp."""
    return processed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("source_file_name").alias("files"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def approx_distinct_keys(raw: DataFrame, rsd: float = 0.01, code: str = "episode") -> DataFrame:
    """HyperLogLog++ estimate of distinct valid keys per file, plus a whole-table row.

    ``rsd`` 0.01 keeps estimates well inside 5% of the exact count; an all-invalid file
    counts exactly 0. The rollup adds the total row with ``file_id`` NULL.
    """
    k = F.when(codes.is_valid(code), key_number_of_code(code))
    return raw.rollup("file_id").agg(F.approx_count_distinct(k, rsd).alias("approx_keys"))


def key_number_of_code(code: str = "episode"):
    """One BIGINT per valid (season, episode) code: cheap to hash and count."""
    return codes.season_number(code).cast("bigint") * F.lit(1 << 32) + codes.episode_number(code).cast("bigint")


def hot_codes(raw: DataFrame, min_share: float = 0.0075, code: str = "episode") -> DataFrame:
    """Raw codes (exact text, NULL left out) holding at least ``min_share`` of all rows.

    Counts are exact: a grouped count with map-side combine, so even a code holding a third of
    all rows is reduced on every task before the shuffle. The threshold sits between the
    shares that must and must not be reported.
    """
    total = raw.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = raw.filter(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.filter(F.col("approx_rows") >= F.lit(min_share * total)).select(
        F.col(code).alias("episode"), "approx_rows"
    )


def versions_quantiles(
    processed: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of versions per key; rank error about ``1/accuracy`` of the keys.

    The maximum (q = 1.0) is exact.
    """
    per_key = processed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    stats = per_key.agg(
        F.percentile_approx("versions", list(qs), accuracy).alias("approx"),
        F.max("versions").alias("top"),
    )
    rows = [
        F.struct(
            F.lit(float(q)).alias("q"),
            (F.col("top") if q >= 1.0 else F.col("approx")[i]).cast("bigint").alias("versions"),
        )
        for i, q in enumerate(qs)
    ]
    return stats.select(F.inline(F.array(*rows)))


def batch_date(source_file_name: str = "source_file_name"):
    """The export day of a landing file: its ``batch=YYYY-MM-DD`` folder as a DATE."""
    d = F.regexp_extract(F.col(source_file_name), r"batch=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(d != "", F.try_to_date(d, "yyyy-MM-dd"))


def stale_wins(processed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys whose newest row came from a file exported earlier than another file of the key.

    The winner's file is decided by stamp then file name alone, so one partial aggregate per
    key finds both the winner and the key's latest batch date.
    """
    per_key = processed.groupBy(*key).agg(
        F.max(F.struct("ingestion_timestamp", "source_file_name")).alias("win"),
        F.max(batch_date()).alias("newest_batch"),
    )
    winners = per_key.select(
        *key,
        F.col("win.source_file_name").alias("winning_file"),
        F.col("newest_batch"),
    ).withColumn("winning_batch", batch_date("winning_file"))
    return winners.filter(F.col("winning_batch") < F.col("newest_batch")).select(
        *key, "winning_file", "winning_batch", "newest_batch"
    )


def shared_titles(latest: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Titles (quotes and outer spaces removed) that two or more keys hold in their newest rows."""
    k = title_key("title")
    return (
        latest.select(k.alias("t"), codes.format_code(*key).alias("code"))
        .filter(F.col("t").isNotNull())
        .groupBy(F.col("t").alias("title"))
        .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("code")).alias("keys"))
        .filter(F.col("n_keys") >= 2)
    )


def missing_episodes(processed: DataFrame) -> DataFrame:
    """Unbroken runs of episode numbers, from 1 to a season's greatest, that no row has.

    The gap before each present episode is found by an ordered scan that splits large seasons.
    """
    present = processed.select("season", "episode").filter("episode >= 1").distinct()
    placed = next_in_order(present, ["season"], [F.col("episode").desc()], ["episode"])
    before = F.coalesce("__next_episode", F.lit(0))
    return placed.filter(F.col("episode") - before > 1).select(
        "season", (before + 1).alias("first_missing"), (F.col("episode") - 1).alias("last_missing")
    )


def file_contradictions(raw: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per file, how many flag values it gives and how many of them other files contradict.

    A value counts (``n_compared``) where the other files' rows of the same painting have a majority
    for that flag, and is contrary if it differs from it. Rows are first summed by painting and file,
    so one often resent painting costs a row for each file. A file without a valid code has zeros.
    """
    keyed = raw.withColumns({"__season": codes.season_number("episode"), "__episode": codes.episode_number("episode")})
    sides = [F.count_if(test).alias(f"{side}_{f}") for f in flags for side, test in (("yes", F.col(f) != 0), ("no", F.col(f) == 0))]
    key = ["__season", "__episode"]
    own = cut_lineage(keyed.dropna(subset=key).groupBy(*key, "file_id").agg(*sides), "by-file")
    names = [c for c in own.columns if c not in (*key, "file_id")]
    both = own.join(own.groupBy(*key).agg(*[F.sum(c).alias(f"all_{c}") for c in names]), key)

    def judged(flag: str) -> tuple[Column, Column]:
        yes, no = F.col(f"yes_{flag}"), F.col(f"no_{flag}")
        lead = (F.col(f"all_yes_{flag}") - yes) - (F.col(f"all_no_{flag}") - no)
        return F.when(lead != 0, yes + no).otherwise(0), F.when(lead > 0, no).when(lead < 0, yes).otherwise(0)

    compared, contrary = (reduce(operator.add, column) for column in zip(*map(judged, flags)))
    found = both.groupBy("file_id").agg(F.sum(compared).alias("n_compared"), F.sum(contrary).alias("n_contrary"))
    found = raw.select("file_id").distinct().join(found, "file_id", "left").fillna(0, ["n_compared", "n_contrary"])
    return found.withColumn("share", F.when(F.col("n_compared") > 0, F.col("n_contrary") / F.col("n_compared")))
