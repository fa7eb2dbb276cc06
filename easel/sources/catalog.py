"""Catalog registration of source and output tables.

A table is named after its folder with hyphens replaced by underscores (database names too,
since Spark's session catalog rejects hyphens). Registration reads the merged Parquet schema,
so a column that a later batch adds becomes visible; ``REFRESH TABLE`` alone would only pick
up new files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def table_name_for(path: str) -> str:
    """Catalog name of a folder: its last path segment, hyphens (and other symbols) to ``_``."""
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return re.sub(r"[^0-9A-Za-z_]", "_", leaf.replace("-", "_")).lower()


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str) -> str:
    db = table_name_for(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(db)}")
    return db


def register_parquet(
    spark: SparkSession, path: str, name: str | None = None, database: str | None = None
) -> str:
    """Register (or re-register) the Parquet folder ``path`` as an external table.

    A registered table gets the columns that the folder has beyond its own and is then pointed at
    the folder, so readers find a table at any time. It is only re-created where the folder lacks
    one of its columns or has it in another type. Returns the qualified table name.
    """
    table = name or table_name_for(path)
    qualified = quoted(table)
    if database is not None:
        qualified = f"{quoted(ensure_database(spark, database))}.{qualified}"
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    if spark.catalog.tableExists(qualified.replace("`", "")):
        known = {f.name.lower(): f.dataType for f in spark.table(qualified).schema}
        found = {f.name.lower(): f.dataType for f in merged}
        if known.items() <= found.items():
            added = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in merged if f.name.lower() not in known]
            if added:
                spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({', '.join(added)})")
            move_table(spark, qualified, path)
            return qualified
        spark.sql(f"DROP TABLE {qualified}")
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {qualified} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{location}'"
    )
    return qualified


def register_view(df: DataFrame, name: str) -> str:
    """Register a DataFrame under ``name`` for SQL (a session-scoped view)."""
    df.createOrReplaceTempView(name)
    return name


def move_table(spark: SparkSession, qualified: str, new_path: str) -> None:
    """Point an external table at a new folder in one catalog operation."""
    location = new_path.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {qualified}")
