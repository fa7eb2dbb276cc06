"""Approximate answers stay inside their stated error bounds (checked against exact counts)."""

from __future__ import annotations

import duckdb
import pytest

from easel.plans import jobs
from easel.plans import reference_sql as sql

VALID = (
    "regexp_matches(episode, '^S[0-9]+E[0-9]+') "
    "AND try_cast(regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 1) AS INTEGER) IS NOT NULL "
    "AND try_cast(regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 2) AS INTEGER) IS NOT NULL"
)
KEY = (
    "try_cast(regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 1) AS INTEGER), "
    "try_cast(regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 2) AS INTEGER)"
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("painting_rows", "landing_files", "ingest_ledger", "ingest_runs"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_distinct_keys_within_five_percent(spark, duck, folder):
    got = {r["file_id"]: r["approx_keys"] for r in jobs.approx_distinct_keys(spark, folder).collect()}
    exact = dict(
        duck.sql(
            f"SELECT file_id, count(DISTINCT ({KEY})) FILTER (WHERE {VALID}) FROM painting_rows GROUP BY file_id"
        ).fetchall()
    )
    exact[None] = duck.sql(f"SELECT count(DISTINCT ({KEY})) FROM painting_rows WHERE {VALID}").fetchall()[0][0]
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert got[f] == 0 if n == 0 else abs(got[f] - n) <= 0.05 * n


def test_hot_codes_thresholds(spark, duck, folder):
    got = {r["episode"]: r["approx_rows"] for r in jobs.approx_hot_codes(spark, folder).collect()}
    total = duck.sql("SELECT count(*) FROM painting_rows").fetchall()[0][0]
    counts = dict(
        duck.sql("SELECT episode, count(*) FROM painting_rows WHERE episode IS NOT NULL GROUP BY 1").fetchall()
    )
    must = {c for c, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[c] >= 0.005 * total for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * total for c in got)


def test_version_quantiles_rank_error(spark, duck, folder):
    got = {r["q"]: r["versions"] for r in jobs.approx_versions_quantiles(spark, folder).collect()}
    counts = sorted(n for (n,) in duck.sql(f"SELECT versions FROM ({sql.KEY_VERSION_COUNTS})").fetchall())
    k = len(counts)
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        v = got[q]
        lo = sum(1 for c in counts if c < v)
        hi = sum(1 for c in counts if c <= v)
        assert lo - 0.01 * k <= q * k <= hi + 0.01 * k
