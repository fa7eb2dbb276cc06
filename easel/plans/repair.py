"""Repairs of the processed table: copies that unsuccessful runs left, and rows set aside too strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.functions import codes
from easel.operators.clean import clean_records
from easel.plans.processed import stamp_writes
from easel.plans.runs import committed_files, succeeded_runs
from easel.session import cut_lineage
from easel.sources.catalog import register_parquet
from easel.sources.parquet import append_parquet


def without_uncommitted_copies(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """The ledger less the writes of unsuccessful runs for files that a successful run also wrote.

    A file that no successful run wrote keeps all its writes, so no file disappears.
    """
    committed = ledger.join(succeeded_runs(runs), "run_id", "left_semi")
    others = ledger.join(committed_files(ledger, runs), "file_id", "left_anti")
    return committed.unionByName(others)


def replace_content(spark: SparkSession, table: str, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path``, then point ``table`` at it.

    Readers see the old content until the write has succeeded, and keep it if the write fails.
    A table that does not exist yet is registered.
    """
    rows.write.mode("errorifexists").parquet(path)
    return spark.table(register_parquet(spark, path, table))


def remove_uncommitted(spark: SparkSession, table: str, ledger: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Take the copies that unsuccessful runs left of committed files out of ``table``.

    The table's rows carry ``file_id`` and ``run_id``. What stays is written to the new folder
    ``path``; until that has succeeded the table keeps its content.
    """
    write = ["file_id", "run_id"]
    kept = without_uncommitted_copies(ledger, runs).select(*write)
    left = cut_lineage(ledger.select(*write).distinct().join(kept, write, "left_anti"), "left-copies")
    return replace_content(spark, table, spark.table(table).join(left, write, "left_anti"), path)


def repaired_code(code: str = "episode") -> Column:
    """An episode code without outer spaces and with ASCII letters in upper case."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.trim(code), letters, letters.upper())


def recovered_rows(rejected: DataFrame, writes: DataFrame) -> DataFrame:
    """Rejected raw rows whose repaired code is valid, cleaned and stamped as their file was written.

    They keep the old stamp, so a row recovered late never becomes the newest version.
    """
    repaired = rejected.select("*", F.col("episode").alias("__raw_code")).withColumn("episode", repaired_code())
    cleaned = clean_records(repaired, on_error="drop").withColumn("season_episode_text", F.col("__raw_code"))
    return stamp_writes(cleaned, writes)


def recover_rejected(spark: SparkSession, quarantine: str, writes: DataFrame, processed: str, rest: str) -> DataFrame:
    """Append the recoverable rows of the ``quarantine`` table to the ``processed`` folder.

    The rows that stay set aside, among them those of files not written yet, go to the new folder
    ``rest``, where the quarantine table then points; a second recovery finds nothing.
    """
    rejected = spark.table(quarantine)
    recovered = cut_lineage(recovered_rows(rejected, writes), "recovered")
    append_parquet(recovered, processed)
    written = writes.select("file_id").distinct().withColumn("__written", F.lit(True))
    done = F.col("__written").isNotNull() & codes.is_valid(repaired_code())
    replace_content(spark, quarantine, rejected.join(written, "file_id", "left").filter(~done).drop("__written"), rest)
    return recovered
