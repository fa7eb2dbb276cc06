"""Version resolution over an append-only table.

Every painting key ``(season, episode)`` has many rows, one per time a file holding it was
ingested. The newest row wins: greatest ``ingestion_timestamp``, then greatest
``source_file_name``, then the remaining columns descending in table order, with NULL below
every value (so for flags true > false > NULL). That total order makes the winner independent
of file and partition layout.

Top-1 per key is a ``row_number() = 1`` filter, which Catalyst turns into a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row per key, so a
hot key cannot flood one reducer. Scans that need every row in order (numbering, forward
fill, consecutive pairs) use segmented scans that split hot keys over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.operators.segments import fill_forward, next_in_order, number_in_order

KEY = ("season", "episode")
RECENCY = ("ingestion_timestamp", "source_file_name")


def newest_first(
    df: DataFrame,
    key: Sequence[str] = KEY,
    lead: Sequence[str] = RECENCY,
    rest: Sequence[str] | None = None,
) -> list[Column]:
    """Sort expressions, newest first: ``lead`` then ``rest`` (default: all other columns)."""
    if rest is None:
        rest = [c for c in df.columns if c not in key and c not in lead]
    return [F.col(c).desc_nulls_last() for c in (*lead, *rest)]


def oldest_first(
    df: DataFrame,
    key: Sequence[str] = KEY,
    lead: Sequence[str] = RECENCY,
    rest: Sequence[str] | None = None,
) -> list[Column]:
    """The exact reverse of :func:`newest_first`."""
    if rest is None:
        rest = [c for c in df.columns if c not in key and c not in lead]
    return [F.col(c).asc_nulls_first() for c in (*lead, *rest)]


def number_versions(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order: Sequence[Column] | None = None,
    name: str = "version_num",
) -> DataFrame:
    """Add ``name``: 1 for each key's newest row, counting up without gaps.

    Exact repeats take consecutive numbers in either order. The numbering is a segmented
    scan (:mod:`easel.operators.segments`), so a hot key is numbered by many tasks.
    """
    order = list(order) if order is not None else newest_first(df, key)
    return number_in_order(df, key, order, name)


def latest_per_key(
    df: DataFrame, key: Sequence[str] = KEY, order: Sequence[Column] | None = None
) -> DataFrame:
    """The newest whole row of each key."""
    order = list(order) if order is not None else newest_first(df, key)
    rn = "__version_rank"
    return (
        df.withColumn(rn, F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
        .filter(F.col(rn) == 1)
        .drop(rn)
    )


def table_as_of(
    df: DataFrame,
    at: dt.datetime,
    key: Sequence[str] = KEY,
    ts: str = "ingestion_timestamp",
) -> DataFrame:
    """The current table as it stood at ``at``: newest row per key among rows stamped by then."""
    order = newest_first(df, key)
    return latest_per_key(df.filter(F.col(ts) <= F.lit(at).cast("timestamp")), key, order)


def fill_missing_flags(
    df: DataFrame, flags: Sequence[str], key: Sequence[str] = KEY
) -> DataFrame:
    """Fill each NULL flag from the nearest older version of the same key that has a value.

    Non-NULL values never change and newer versions never feed older ones: values only flow
    forward along the key's oldest-first order, through a segmented scan.
    """
    return fill_forward(df, key, oldest_first(df, key), flags)


def flag_corrections(
    df: DataFrame,
    flags: Sequence[str],
    key: Sequence[str] = KEY,
    ts: str = "ingestion_timestamp",
) -> DataFrame:
    """One row per flag that differs between a row and the next older row of its key.

    NULL differs from true and from false. Output: key, ``flag``, the newer row's ``ts``,
    ``old_value`` and ``new_value``. A key's oldest row yields nothing.
    """
    paired = next_in_order(df, key, newest_first(df, key), flags)
    changes = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("flag"),
                    F.col(f"__next_{f}").alias("old_value"),
                    F.col(f).alias("new_value"),
                )
                for f in flags
            ]
        ),
        lambda s: ~s["old_value"].eqNullSafe(s["new_value"]),
    )
    stepped = paired.filter("__has_next").select(*key, F.col(ts), changes.alias("__changes"))
    return stepped.select(*key, F.inline("__changes"), ts).select(*key, "flag", ts, "old_value", "new_value")


def summarise_corrections(corrections: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per flag and direction (old value, new value): corrections and distinct keys affected.

    A partial aggregate over the corrections, so a flag corrected in most keys still costs one
    partial row per task; the distinct-key count is planned as a two-level aggregate.
    """
    return corrections.groupBy("flag", "old_value", "new_value").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct(*key).alias("keys"),
    )


def validity_periods(
    df: DataFrame, columns: Sequence[str], key: Sequence[str] = KEY, ts: str = "ingestion_timestamp"
) -> DataFrame:
    """What each key showed, from when until when: ``valid_from``, ``valid_to`` and ``columns``.

    A key's state at a time is the newest of its rows with that ``ts``. Consecutive states with
    equal ``columns`` (NULL equals NULL) are one period; the last one's ``valid_to`` is NULL. Only
    one row for each key and time is shuffled to the key's task, however often it was written.
    """
    states = latest_per_key(df, (*key, ts), newest_first(df, key)).select(*key, ts, F.struct(*columns).alias("__state"))
    in_time = Window.partitionBy(*key).orderBy(ts)
    started = states.withColumn("__before", F.lag("__state").over(in_time))
    started = started.filter(~F.col("__state").eqNullSafe(F.col("__before")))
    return started.select(*key, F.col(ts).alias("valid_from"), F.lead(ts).over(in_time).alias("valid_to"), "__state.*")


def merge_versions(current: DataFrame | None, batch: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Upsert ``batch`` into ``current``: insert missing keys, replace a key when the row is newer.

    Because the winner is chosen by a total order, re-merging a batch changes nothing and the
    merge order does not matter.
    """
    if current is None:
        return latest_per_key(batch, key)
    combined = current.unionByName(batch.select(*current.columns))
    return latest_per_key(combined, key)
