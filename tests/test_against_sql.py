"""Jobs over the sf0.001 catalogue compared with their reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from easel.plans import jobs
from easel.plans import reference_sql as sql

TABLES = ("painting_rows", "landing_files", "ingest_ledger", "ingest_runs")
CASES = {
    "latest_feature_matches": (jobs.latest_feature_matches, sql.LATEST_FEATURE_MATCHES),
    "cte_projection": (jobs.cte_projection, sql.LATEST_FEATURE_MATCHES),
    "extract_code_parts": (jobs.extract_code_parts, sql.EXTRACT_CODE_PARTS),
    "string_to_int": (jobs.string_to_int, sql.STRING_TO_INT),
    "add_constant": (jobs.add_constant, sql.ADD_CONSTANT),
    "headline_case": (jobs.headline_case_titles, sql.HEADLINE_CASE),
    "quarantine_bad_codes": (jobs.quarantine_bad_codes, sql.QUARANTINE_BAD_CODES),
    "pending_files": (jobs.pending_files, sql.PENDING_FILES),
    "run_row_counts": (jobs.run_row_counts, sql.RUN_ROW_COUNTS),
    "uncommitted_writes": (jobs.uncommitted_writes, sql.UNCOMMITTED_WRITES),
    "key_version_counts": (jobs.key_version_counts, sql.KEY_VERSION_COUNTS),
    "version_number": (jobs.version_number, sql.VERSION_NUMBER),
    "flag_frequencies": (jobs.flag_frequencies, sql.FLAG_FREQUENCIES),
    "top_matches_per_season": (jobs.top_matches_per_season, sql.TOP_MATCHES_PER_SEASON),
    "new_keys_per_run": (jobs.new_keys_per_run, sql.NEW_KEYS_PER_RUN),
    "ingest_lag": (jobs.ingest_lag, sql.INGEST_LAG),
    "match_count": (jobs.match_count_rows, sql.MATCH_COUNT),
    "format_label": (jobs.format_label, sql.FORMAT_LABEL),
    "duplicate_raw_rows": (jobs.duplicate_raw_rows, sql.DUPLICATE_RAW_ROWS),
    "file_contradictions": (jobs.file_contradictions, sql.FILE_CONTRADICTIONS),
    "row_count": (jobs.row_count, sql.ROW_COUNT),
    "stale_wins": (jobs.stale_wins, sql.STALE_WINS),
    "invalid_flag_values": (jobs.invalid_flag_values, sql.INVALID_FLAG_VALUES),
    "header_drift_report": (jobs.header_drift_report, sql.HEADER_DRIFT_REPORT),
    "preview": (jobs.preview, sql.PREVIEW),
    "strip_title_quotes": (jobs.strip_title_quotes, sql.STRIP_TITLE_QUOTES),
    "shared_titles": (jobs.shared_titles, sql.SHARED_TITLES),
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows):
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, folder, name):
    job, query = CASES[name]
    got = bag(job(spark, folder).collect())
    want = bag(duck.sql(query).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_flagship_order(spark, duck, folder):
    got = [(r["waterfall"], r["mountain"], r["clouds"]) for r in jobs.latest_feature_matches(spark, folder).collect()]

    def rank(flags):
        w, m, c = flags
        score = None if None in flags else w + m + c
        return (score is None, -(score or 0), m is None, -int(m or 0), w is None, -int(w or 0))

    assert got == sorted(got, key=rank)
