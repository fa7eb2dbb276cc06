"""Column conventions shared by the whole library.

Flags are chosen by type, never by value: in a raw table every 64-bit integer column that is
not on an exclusion list is a feature flag; in a cleaned table every boolean column is one.
Tables are kept flat (one column per flag) so that Parquet scans prune unused flags; the
``flags`` map that reports show is built only in the final projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a raw table that are never flags even when they are 64-bit integers.
DEFAULT_EXCLUDE = ("episode", "title", "file_id")

# Column order of the processed (cleaned, stamped) table, with the flag columns between
# ``title`` and ``notes``.
PROCESSED_HEAD = ("season", "episode", "season_episode_text", "title")
PROCESSED_TAIL = ("notes", "ingestion_timestamp", "source_file_name")

# The features the flagship query looks for.
WANTED_FLAGS = ("waterfall", "mountain", "clouds")


def columns_of_type(df: DataFrame, data_type: type, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the columns of ``df`` whose type is ``data_type``, in schema order."""
    skip = {c.lower() for c in exclude}
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, data_type) and f.name.lower() not in skip
    ]


def raw_flag_columns(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> list[str]:
    """Flag columns of a raw table: every BIGINT column not excluded."""
    return columns_of_type(df, T.LongType, exclude)


def clean_flag_columns(df: DataFrame) -> list[str]:
    """Flag columns of a cleaned table: every BOOLEAN column."""
    return columns_of_type(df, T.BooleanType)


def flag_map(flags: Sequence[str], cast: str | None = None) -> Column:
    """A map from each flag name to its column value, keys in the given order."""
    pairs: list[Column] = []
    for name in flags:
        value = F.col(name) if cast is None else F.col(name).cast(cast)
        pairs.extend((F.lit(name), value))
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*pairs)


def with_flag_map(
    df: DataFrame,
    flags: Sequence[str],
    head: Sequence[str],
    tail: Sequence[str],
    name: str = "flags",
    cast: str | None = None,
) -> DataFrame:
    """Project ``head``, then the flag map under ``name``, then ``tail``."""
    return df.select(*head, flag_map(flags, cast).alias(name), *tail)


def processed_columns(flags: Sequence[str]) -> list[str]:
    """Flat column order of a processed table with the given flags."""
    return [*PROCESSED_HEAD, *flags, *PROCESSED_TAIL]


def processed_report(df: DataFrame, flags: Sequence[str] | None = None) -> DataFrame:
    """The reporting shape of a processed table: flags folded into one map column."""
    flags = list(flags) if flags is not None else clean_flag_columns(df)
    return with_flag_map(df, flags, PROCESSED_HEAD, PROCESSED_TAIL)
