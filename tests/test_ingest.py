"""Incremental ingest over a small catalogue: pending rules, reruns, replacements, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from easel.plans import ingest, jobs
from easel.plans.processed import replay_processed
from easel.sources.tables import read_table

from catalogue import write_catalogue


@pytest.fixture
def folder(spark, tmp_folder):
    write_catalogue(spark, tmp_folder)
    return tmp_folder


def tables(spark, folder):
    return [read_table(spark, folder, n) for n in ("painting_rows", "landing_files", "ingest_ledger", "ingest_runs")]


def test_replayed_table_has_one_copy_per_write(spark, folder):
    raw, _, ledger, _ = tables(spark, folder)
    p = replay_processed(raw, ledger)
    per_file = {r["source_file_name"]: r["count"] for r in p.groupBy("source_file_name").count().collect()}
    assert per_file["s3://b/raw/batch=2024-01-02/b%20b.csv"] == 2
    assert per_file["s3://b/raw/batch=2024-01-03/c.csv"] == 2
    assert per_file["s3://b/raw/batch=2024-01-01/a.csv"] == 3


def test_ingest_then_rerun_appends_nothing(spark, folder, tmp_folder):
    raw, landing, ledger, run_log = tables(spark, folder)
    target = ingest.IngestTarget(f"{tmp_folder}/p", f"{tmp_folder}/q", f"{tmp_folder}/l", f"{tmp_folder}/r")
    at = dt.datetime(2024, 2, 1)
    first = ingest.run_ingest(spark, raw, ingest.uncommitted(landing, ledger, run_log), target, 14, at)
    assert sorted(r["season_episode_text"] for r in first.collect()) == ["S01E01", "S01E03", "S02E01"]
    assert {r["ingestion_timestamp"] for r in first.collect()} == {at}
    new_ledger = ledger.unionByName(spark.read.parquet(target.ledger))
    new_runs = run_log.unionByName(spark.read.parquet(target.runs), allowMissingColumns=True)
    again = ingest.run_ingest(
        spark, raw, ingest.uncommitted(landing, new_ledger, new_runs), target, 15, dt.datetime(2024, 2, 2)
    )
    assert again.count() == 0
    assert spark.read.parquet(target.processed).count() == 3
    assert not os.path.exists(target.quarantine)


def test_changed_files_take_replaced_versions(spark, folder):
    _, landing, ledger, _ = tables(spark, folder)
    assert sorted(r["file_id"] for r in ingest.changed(landing, ledger).collect()) == [4, 5]


def test_left_over_files_of_a_stopped_run(spark, folder):
    _, landing, ledger, run_log = tables(spark, folder)
    assert ingest.stopped_run(run_log) == 13
    assert [r["file_id"] for r in ingest.left_over(landing, ledger, run_log, 13).collect()] == [3]


def test_jobs_over_the_catalogue(spark, folder):
    lag = {r["file_id"]: r for r in jobs.ingest_lag(spark, folder).collect()}
    assert set(lag) == {1, 2}
    assert lag[1]["lag_seconds"] == 6 * 3600 and lag[1]["attempts"] == 1
    counts = {r["run_id"]: (r["files"], r["rows_written"]) for r in jobs.run_row_counts(spark, folder).collect()}
    assert counts == {10: (1, 3), 11: (1, 2), 12: (1, 1), 13: (1, 1)}
    unc = {(r["run_id"], r["file_id"]): r["committed_run_id"] for r in jobs.uncommitted_writes(spark, folder).collect()}
    assert unc == {(12, 3): None, (13, 3): None}
    stale = jobs.stale_wins(spark, folder).collect()
    assert stale == []
    quarantined = jobs.quarantine_bad_codes(spark, folder).collect()
    assert [(r["episode"], r["reason"]) for r in quarantined] == [("xS01E02", "no_match")]


def test_resume_after_stop_rewrites_left_over_files(spark, folder):
    out = jobs.resume_after_stop(spark, folder, at=dt.datetime(2024, 3, 1))
    assert [r["season_episode_text"] for r in out.collect()] == ["S01E03"]


def test_refresh_table_adds_pending_rows(spark, folder):
    table = jobs.refresh_table(spark, folder, at=dt.datetime(2024, 3, 1))
    stamps = table.groupBy("ingestion_timestamp").count().collect()
    assert {r["ingestion_timestamp"]: r["count"] for r in stamps}[dt.datetime(2024, 3, 1)] == 3
    assert table.filter(F.col("notes") == "late fix").count() == 3


def test_merge_latest_versions_equals_latest(spark, folder):
    merged = sorted(jobs.merge_latest_versions(spark, folder).collect())
    assert merged == sorted(jobs.latest_per_key(spark, folder).collect())
