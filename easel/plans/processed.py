"""The processed table, rebuilt from the raw rows and the ingest ledger.

Each ledger row records that a run appended one landing file's rows to the processed table,
stamped with the run's ingestion time. Replaying the ledger over the raw rows therefore gives
back the processed table exactly, including the duplicate copies that failed runs left
behind. This is how the catalogue is audited or rebuilt after the Parquet folder is lost, and
it is the input of every version and feature query.

Plan: the cleaned raw rows are joined to one row per distinct ``(file_id, run_id)`` write. The
write list is tiny next to the rows (one row per file and run), so Spark's size-checked
automatic broadcast normally applies and the rows are never shuffled; if the list outgrows the
broadcast threshold the planner falls back to a sort-merge join, and adaptive execution splits
a file that holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.operators.clean import clean_records
from easel.operators.lineage import uri_of_path
from easel.schema import DEFAULT_EXCLUDE, PROCESSED_HEAD, PROCESSED_TAIL, clean_flag_columns


def ledger_writes(ledger: DataFrame) -> DataFrame:
    """One row per distinct ``(file_id, run_id)``: the run's stamp and the file's URI.

    Ledger rows equal in ``(file_id, run_id)`` are copies, so any of them carries the values.
    """
    return ledger.groupBy("file_id", "run_id").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        F.max(uri_of_path("path")).alias("source_file_name"),
    )


def stamp_writes(cleaned: DataFrame, writes: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Join cleaned rows (with ``file_id``) to writes, in processed-table column order.

    ``extra`` names write columns to keep after the processed columns (such as ``run_id``).
    """
    flags = clean_flag_columns(cleaned)
    joined = cleaned.join(writes, "file_id")
    tail = [c for c in PROCESSED_TAIL if c in joined.columns]
    return joined.select(*PROCESSED_HEAD, *flags, *tail, *extra)


def replay_processed(
    raw: DataFrame,
    ledger: DataFrame,
    exclude: Iterable[str] = DEFAULT_EXCLUDE,
    extra: Iterable[str] = (),
) -> DataFrame:
    """The processed table: every valid raw row of each written file, once per write."""
    cleaned = clean_records(raw, exclude=exclude, on_error="drop")
    return stamp_writes(cleaned, ledger_writes(ledger), extra)
