"""Cleaning of raw rows: flag casts, code parsing and title casing.

All steps are single projections over the whole table (one ``select``, never a ``withColumn``
loop), so a clean is a map-only stage inside whole-stage code generation with no Python
worker involved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions import codes
from easel.functions.flags import to_boolean
from easel.functions.text import headline_case
from easel.schema import DEFAULT_EXCLUDE, flag_map, raw_flag_columns

ON_ERROR = ("fail", "null", "drop")


def select_by_type(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """One column, ``flags``: a map of every BIGINT column not excluded to its value."""
    return df.select(flag_map(raw_flag_columns(df, exclude)).alias("flags"))


def cast_flags(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """Cast every raw flag column (BIGINT, not excluded) to BOOLEAN; other columns untouched."""
    flags = set(raw_flag_columns(df, exclude))
    if not flags:
        return df
    return df.select(
        *[to_boolean(c).alias(c) if c in flags else F.col(c) for c in df.columns]
    )


def keep_raw_code(df: DataFrame, code: str = "episode", into: str = "season_episode_text") -> DataFrame:
    """Copy the raw code column to ``into`` so that parsing can overwrite the original."""
    return df.withColumn(into, F.col(code))


def parse_episode(
    df: DataFrame,
    on_error: str = "fail",
    casing: Callable[[Column], Column] = headline_case,
    code: str = "episode",
    title: str = "title",
) -> DataFrame:
    """Keep the raw code, split it into INT season and episode, and recase the title.

    ``on_error`` decides what happens to a row whose code is invalid: ``fail`` raises,
    ``null`` keeps the row with NULL numbers, ``drop`` removes it.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    raw = F.col(code)
    season, episode = codes.season_number(raw), codes.episode_number(raw)
    if on_error == "fail":
        bad = F.raise_error(F.concat(F.lit("invalid episode code: "), F.coalesce(raw, F.lit("NULL"))))
        season = F.when(codes.is_valid(raw), season).otherwise(bad)
    if on_error == "drop":
        df = df.filter(codes.is_valid(raw))
    projection: list[Column] = []
    for c in df.columns:
        if c == code:
            projection += [
                season.alias("season"),
                episode.alias(code),
                raw.alias("season_episode_text"),
            ]
        elif c == title:
            projection.append(casing(F.col(c)).alias(c))
        elif c not in ("season", "season_episode_text"):
            projection.append(F.col(c))
    return df.select(*projection)


def clean_records(
    df: DataFrame,
    exclude: Iterable[str] = DEFAULT_EXCLUDE,
    on_error: str = "drop",
    casing: Callable[[Column], Column] = headline_case,
    guard: bool = True,
) -> DataFrame:
    """Flags to booleans, codes to INT season and episode, titles recased.

    With ``guard`` (the default) a table without flag columns comes back unchanged: no code is
    parsed and no title recased. That also makes cleaning idempotent, because a cleaned table
    has boolean flags and INT numbers only.
    """
    if guard and not raw_flag_columns(df, exclude):
        return df
    return parse_episode(cast_flags(df, exclude), on_error=on_error, casing=casing)
