"""Ready-to-run jobs over a catalogue folder.

Each job takes ``(spark, folder)``, where ``folder`` holds the catalogue's Parquet tables (see
:mod:`easel.sources.tables`), and returns a DataFrame. Jobs that write (ingest, export,
compaction, merges) write under a fresh folder inside the session's shared checkpoint folder.

Most jobs over versions start from the processed table, rebuilt by replaying the ingest ledger
over the raw rows (:mod:`easel.plans.processed`). Reports show the 67 flag columns folded into
one ``flags`` map column; tables stay flat underneath so that scans prune unused flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from easel.functions import codes
from easel.functions import text
from easel.functions.flags import match_count
from easel.operators import audit, clean, clusters, compose, features, lineage, similarity, versions
from easel.operators.graph import linked_by_value
from easel.operators.ordering import with_position
from easel.plans import ingest as ingest_plan
from easel.plans import merge as merge_plan
from easel.plans import repair
from easel.plans import retyped
from easel.plans import runs as run_plan
from easel.plans.processed import ledger_writes, replay_processed
from easel.schema import (
    DEFAULT_EXCLUDE,
    PROCESSED_HEAD,
    PROCESSED_TAIL,
    WANTED_FLAGS,
    clean_flag_columns,
    flag_map,
    processed_report,
    raw_flag_columns,
    with_flag_map,
)
from easel.session import work_dir
from easel.sources import catalog, export, layout, parquet
from easel.sources.published import PublishedTable
from easel.sources.tables import LANDING_FILES, LEDGER, RAW_ROWS, RETYPED_ROWS, RUNS, read_table, table_path

UTC = dt.timezone.utc
# The default "as of" time of the historical view.
AS_OF_DEFAULT = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_ROWS)


def _processed(spark: SparkSession, folder: str) -> DataFrame:
    return replay_processed(_raw(spark, folder), read_table(spark, folder, LEDGER))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_per_key(_processed(spark, folder))


def _raw_report(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows as reports show them: file_id, episode, title, flags map, notes, extras."""
    flags = raw_flag_columns(df)
    return with_flag_map(df, flags, ("file_id", "episode", "title"), ("notes", *extra))


def _cleaned_report(df: DataFrame) -> DataFrame:
    flags = clean_flag_columns(df)
    return with_flag_map(
        df, flags, ("file_id", "season", "episode", "season_episode_text", "title"), ("notes",)
    )


def _now() -> dt.datetime:
    return dt.datetime.now(UTC)


# Raw-row operators -------------------------------------------------------------------------


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Flag columns chosen by type (BIGINT not excluded), as one map per row."""
    return clean.select_by_type(_raw(spark, folder), DEFAULT_EXCLUDE)


def cast_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with every flag cast to BOOLEAN, everything else untouched."""
    df = clean.cast_flags(_raw(spark, folder))
    flags = clean_flag_columns(df)
    return with_flag_map(df, flags, ("file_id", "episode", "title"), ("notes",))


def keep_raw_code(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows plus ``season_episode_text``, an exact copy of the raw code."""
    return _raw_report(clean.keep_raw_code(_raw(spark, folder)), ("season_episode_text",))


def parse_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with parsed season/episode and headline-cased titles; bad codes give NULLs."""
    df = clean.parse_episode(_raw(spark, folder), on_error="null")
    flags = raw_flag_columns(df, ("file_id", "season", "episode"))
    return with_flag_map(
        df, flags, ("file_id", "season", "episode", "season_episode_text", "title"), ("notes",)
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned raw rows: boolean flags, INT season/episode, headline-cased titles."""
    return _cleaned_report(clean.clean_records(_raw(spark, folder)))


def clean_adhoc(spark: SparkSession, folder: str) -> DataFrame:
    """One-off cleaning with word casing for titles and no empty-input guard."""
    df = clean.clean_records(_raw(spark, folder), casing=text.word_case, guard=False)
    return _cleaned_report(df)


def extract_code_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The season and episode digit groups of each raw code, leading zeros kept."""
    return _raw(spark, folder).select(
        "file_id",
        F.col("episode").alias("episode_code"),
        codes.season_digits("episode").alias("season_digits"),
        codes.episode_digits("episode").alias("episode_digits"),
    )


def string_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Season and episode of each raw code as INT; NULL for bad codes."""
    raw = _raw(spark, folder)
    valid = codes.is_valid("episode")
    return raw.select(
        "file_id",
        F.col("episode").alias("episode_code"),
        F.when(valid, codes.season_number("episode")).alias("season"),
        F.when(valid, codes.episode_number("episode")).alias("episode"),
    )


def headline_case_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw titles next to their headline-cased form."""
    return _raw(spark, folder).select(
        F.col("title").alias("raw_title"), text.headline_case("title").alias("title")
    )


def word_case_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw titles next to their word-cased form."""
    return _raw(spark, folder).select(F.col("title").alias("raw_title"), text.word_case("title").alias("title"))


def strip_title_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw titles next to their form without enclosing quotes and outer spaces."""
    return _raw(spark, folder).select(
        F.col("title").alias("raw_title"), text.strip_title_quotes("title").alias("title")
    )


def add_constant(spark: SparkSession, folder: str) -> DataFrame:
    """The code's season number plus 2 (NULL for bad codes)."""
    valid = codes.is_valid("episode")
    return _raw(spark, folder).select(
        "episode",
        F.when(valid, codes.season_number("episode").cast("bigint") + F.lit(2)).alias("season_plus_2"),
    )


def format_label(spark: SparkSession, folder: str) -> DataFrame:
    """``Season <s>, episode <e>: <title>`` for each cleaned row (NULL when title is NULL)."""
    df = clean.clean_records(_raw(spark, folder))
    label = F.concat(
        F.lit("Season "), F.col("season").cast("string"),
        F.lit(", episode "), F.col("episode").cast("string"),
        F.lit(": "), F.col("title"),
    )
    return df.select("season", "episode", label.alias("label"))


def flag_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned flags turned back into 0/1 TINYINT numbers."""
    df = clean.clean_records(_raw(spark, folder))
    flags = clean_flag_columns(df)
    return df.select("season", "episode", flag_map(flags, cast="tinyint").alias("flags"))


def match_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many wanted flags each cleaned row has (NULL when one of them is NULL)."""
    df = clean.clean_records(_raw(spark, folder))
    return df.select("season", "episode", match_count(WANTED_FLAGS).alias("match_count"))


def filter_equals(spark: SparkSession, folder: str, column: str = "episode", value: str = "S01E01") -> DataFrame:
    """Raw rows whose column equals ``value`` exactly (NULL never matches)."""
    raw = _raw(spark, folder)
    return _raw_report(raw.filter(F.col(column) == F.lit(value)))


def _long_text(record: dict) -> bool:
    title, notes = record.get("title"), record.get("notes")
    return (title is not None and len(title) > 200) or (notes is not None and len(notes) > 200)


def filter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows kept by a Python predicate over the whole record (long title or notes)."""
    return _raw_report(compose.filter_records(_raw(spark, folder), _long_text))


def map_records(spark: SparkSession, folder: str) -> DataFrame:
    """A Python record function: trim the title and add ``flag_total`` (NULL counted as 0)."""
    raw = _raw(spark, folder)
    flags = raw_flag_columns(raw)

    def trim_and_total(record: dict) -> dict:
        out = dict(record)
        if out.get("title") is not None:
            out["title"] = out["title"].strip(" ")
        out["flag_total"] = sum(record[f] or 0 for f in flags)
        return out

    schema = T.StructType([*raw.schema.fields, T.StructField("flag_total", T.LongType())])
    mapped = compose.map_records(raw, trim_and_total, schema)
    return _raw_report(mapped, ("flag_total",))


def chain_transforms(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Stamp time, cast flags, parse codes (dropping bad ones), applied as one chain."""
    at = at or _now()
    df = compose.chain(
        _raw(spark, folder),
        lambda d: lineage.stamp_ingestion_time(d, at=at),
        clean.cast_flags,
        lambda d: clean.parse_episode(d, on_error="drop"),
    )
    flags = clean_flag_columns(df)
    return with_flag_map(
        df,
        flags,
        ("file_id", "season", "episode", "season_episode_text", "title"),
        ("notes", "ingestion_timestamp"),
    )


def stamp_ingestion_time(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Raw rows stamped with the run's ingestion time."""
    stamped = lineage.stamp_ingestion_time(_raw(spark, folder), at=at)
    return _raw_report(stamped, ("ingestion_timestamp",))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each catalogue table."""
    return layout.footer_counts(spark, {name: table_path(folder, name) for name in (RAW_ROWS, LANDING_FILES, LEDGER, RUNS)})


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table read through its catalog name."""
    name = catalog.register_view(_raw(spark, folder), "raw_paintings")
    return _raw_report(spark.table(name))


# Audits --------------------------------------------------------------------------------------


def invalid_flag_values(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return audit.invalid_flag_values(raw, raw_flag_columns(raw))


def file_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each landing file's features contradict what other files say."""
    raw = _raw(spark, folder)
    return audit.file_contradictions(raw, raw_flag_columns(raw))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_raw_rows(_raw(spark, folder))


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.header_drift_report(spark, read_table(spark, folder, LANDING_FILES))


def quarantine_bad_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with unparseable codes, written to a quarantine folder and read back."""
    out = work_dir(spark, "quarantine")
    rejected = audit.quarantine_bad_codes(_raw(spark, folder))
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_distinct_keys(_raw(spark, folder))


def approx_hot_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.hot_codes(_raw(spark, folder))


def approx_versions_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.versions_quantiles(_processed(spark, folder))


def key_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.key_version_counts(_processed(spark, folder))


def stale_wins(spark: SparkSession, folder: str) -> DataFrame:
    return audit.stale_wins(_processed(spark, folder))


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.shared_titles(_latest(spark, folder))


# Runs and files ------------------------------------------------------------------------------


def _bookkeeping(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, LANDING_FILES),
        read_table(spark, folder, LEDGER),
        read_table(spark, folder, RUNS),
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.pending_files(*_bookkeeping(spark, folder))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.ingest_lag(*_bookkeeping(spark, folder))


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, ledger, runs = _bookkeeping(spark, folder)
    return run_plan.run_row_counts(_raw(spark, folder), ledger, runs)


def uncommitted_writes(spark: SparkSession, folder: str) -> DataFrame:
    _, ledger, runs = _bookkeeping(spark, folder)
    return run_plan.uncommitted_writes(ledger, runs)


def new_keys_per_run(spark: SparkSession, folder: str) -> DataFrame:
    raw, ledger = _raw(spark, folder), read_table(spark, folder, LEDGER)
    cleaned = clean.clean_records(raw)
    writes = ledger_writes(ledger)
    rows = cleaned.select("file_id", "season", "episode").join(writes, "file_id")
    return run_plan.new_keys_per_run(rows)


# Versions ------------------------------------------------------------------------------------


def processed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table in report shape."""
    return processed_report(_processed(spark, folder))


def version_number(spark: SparkSession, folder: str) -> DataFrame:
    numbered = versions.number_versions(_processed(spark, folder))
    return numbered.select(
        "season", "episode", "ingestion_timestamp", "source_file_name", "title", "version_num"
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return processed_report(_latest(spark, folder))


def table_as_of(spark: SparkSession, folder: str, at: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    return processed_report(versions.table_as_of(_processed(spark, folder), at))


def fill_missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    p = _processed(spark, folder)
    flags = clean_flag_columns(p)
    filled = versions.fill_missing_flags(p, flags)
    return with_flag_map(
        filled, flags, ("season", "episode", "ingestion_timestamp", "source_file_name"), ()
    )


def flag_corrections(spark: SparkSession, folder: str) -> DataFrame:
    p = _processed(spark, folder)
    return versions.flag_corrections(p, clean_flag_columns(p))


def flag_corrections_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per flag and direction, how often consecutive versions corrected it and in how many keys."""
    p = _processed(spark, folder)
    return versions.summarise_corrections(versions.flag_corrections(p, clean_flag_columns(p)))


def painting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each painting's history as validity periods of its title, flags and notes."""
    p = _processed(spark, folder)
    flags = clean_flag_columns(p)
    periods = versions.validity_periods(p, ["title", *flags, "notes"])
    return with_flag_map(periods, flags, ("season", "episode", "valid_from", "valid_to", "title"), ("notes",))


def missing_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of episode numbers that no ingested file has delivered."""
    return audit.missing_episodes(_processed(spark, folder))


def merge_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each ingestion batch, in time order, into a current table kept on disk."""
    p = _processed(spark, folder)
    current = merge_plan.merge_history(spark, p, work_dir(spark, "current"))
    return processed_report(current)


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    latest = _latest(spark, folder)
    first = latest.orderBy("season", "episode").limit(n)
    return first.select("season", "episode", "title", "ingestion_timestamp")


def sql_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table written to Parquet, registered, and scanned from SQL."""
    path = f"{work_dir(spark, 'processed')}/processed-paintings"
    _processed(spark, folder).write.mode("errorifexists").parquet(path)
    name = catalog.register_parquet(spark, path)
    return processed_report(spark.sql(f"SELECT * FROM {name}"))


# Feature matches -----------------------------------------------------------------------------


def filter_any_flag(spark: SparkSession, folder: str) -> DataFrame:
    return processed_report(features.filter_any_flag(_processed(spark, folder)))


def latest_feature_matches(spark: SparkSession, folder: str, result_dir: str | None = None) -> DataFrame:
    """Flagship: newest version of each painting with a wanted feature, best matches first.

    The ordered result is also saved to a result folder (CSV with a header and a position
    column); the returned rows are read back from it in that order.
    """
    ranked = _ranked_matches(spark, folder)
    out = result_dir or work_dir(spark, "results")
    export.export_csv(ranked, out)
    saved = export.read_export(spark, out, ranked.schema)
    return saved.orderBy("position").select("title", "season", "episode", *WANTED_FLAGS)


# Newest state of each painting by one grouped maximum (fields compare from left to right), then
# the wanted features as an array, so that a list of any length reads the same.
FEATURE_MATCHES_SQL = """
WITH newest AS (
  SELECT season, episode,
         max(struct(ingestion_timestamp, source_file_name, title, waterfall, mountain, clouds)) AS seen
  FROM {table}
  GROUP BY ALL
),
shown AS (
  SELECT *, array(seen.waterfall, seen.mountain, seen.clouds) AS wanted FROM newest
)
SELECT seen.title, season, episode, seen.waterfall, seen.mountain, seen.clouds
FROM shown
WHERE exists(wanted, flag -> flag)
ORDER BY aggregate(wanted, 0, (n, flag) -> n + int(flag)) DESC, seen.mountain DESC, seen.waterfall DESC
"""


def cte_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship as Spark SQL: CTEs with ``*``, column lists and aliased expressions."""
    name = catalog.register_view(_processed(spark, folder), "processed_replay")
    return spark.sql(FEATURE_MATCHES_SQL.format(table=name))


def _ranked_matches(spark: SparkSession, folder: str) -> DataFrame:
    result = features.latest_feature_matches(_processed(spark, folder))
    return with_position(features.with_match_count(result), features.match_order()).select(
        "position", "title", "season", "episode", *WANTED_FLAGS
    )


def order_by_matches(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest(spark, folder)
    scored = features.with_match_count(features.filter_any_flag(latest))
    placed = with_position(
        scored.select("title", "season", "episode", *WANTED_FLAGS, "match_count"),
        features.match_order(),
    )
    return placed.select("position", "title", "season", "episode", *WANTED_FLAGS)


def result_export(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship result with positions, saved as CSV with a header and read back."""
    placed = _ranked_matches(spark, folder)
    out = work_dir(spark, "results")
    export.export_csv(placed, out)
    return export.read_export(spark, out, placed.schema).orderBy("position")


def top_matches_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return features.top_matches_per_season(_latest(spark, folder))


def flag_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest(spark, folder)
    return features.flag_frequencies(latest, clean_flag_columns(latest))


def feature_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Of the paintings with one feature, how many also have another."""
    latest = _latest(spark, folder)
    return features.cooccurrence(latest, clean_flag_columns(latest))


# Ingest --------------------------------------------------------------------------------------


def _target(spark: SparkSession, purpose: str) -> ingest_plan.IngestTarget:
    base = work_dir(spark, purpose)
    return ingest_plan.IngestTarget(
        processed=f"{base}/processed-paintings",
        quarantine=f"{base}/quarantine",
        ledger=f"{base}/ledger",
        runs=f"{base}/runs",
        table=catalog.table_name_for(f"{base}-processed-paintings"),
    )


def ingest_job(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """One run of the ingest job over every file not committed by a SUCCEEDED run."""
    landing, ledger, runs = _bookkeeping(spark, folder)
    files = ingest_plan.uncommitted(landing, ledger, runs)
    appended = ingest_plan.run_ingest(
        spark, _raw(spark, folder), files, _target(spark, "ingest"),
        ingest_plan.next_run_id(runs), at or _now(),
    )
    return processed_report(appended)


def ingest_changed_files(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """One incremental run over listing entries the ledger has not seen (new or replaced)."""
    landing, ledger, runs = _bookkeeping(spark, folder)
    files = ingest_plan.changed(landing, ledger)
    appended = ingest_plan.run_ingest(
        spark, _raw(spark, folder), files, _target(spark, "ingest-changed"),
        ingest_plan.next_run_id(runs), at or _now(),
    )
    return processed_report(appended)


def resume_after_stop(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Restart the stopped run: rewrite the files it left uncommitted with a new stamp."""
    landing, ledger, runs = _bookkeeping(spark, folder)
    stopped = ingest_plan.stopped_run(runs)
    files = ingest_plan.left_over(landing, ledger, runs, stopped)
    appended = ingest_plan.run_ingest(
        spark, _raw(spark, folder), files, _target(spark, "resume"),
        ingest_plan.next_run_id(runs), at or _now(),
    )
    return processed_report(appended)


def parquet_append(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every SUCCEEDED run's batch as its own append to one Parquet folder."""
    path = f"{work_dir(spark, 'append')}/processed-paintings"
    raw, (_, ledger, runs) = _raw(spark, folder), _bookkeeping(spark, folder)
    merge_plan.replay_appends(spark, raw, ledger, runs, path, notes_from_header=None)
    return processed_report(parquet.read_parquet_folder(spark, path))


def parquet_discover(spark: SparkSession, folder: str) -> DataFrame:
    """Replay runs, writing notes only when a batch's headers have it; register after each."""
    path = f"{work_dir(spark, 'discover')}/processed-paintings"
    raw, (landing, ledger, runs) = _raw(spark, folder), _bookkeeping(spark, folder)
    name = merge_plan.replay_appends(spark, raw, ledger, runs, path, notes_from_header=landing)
    table = spark.table(name)
    flags = clean_flag_columns(table)
    if "notes" not in table.columns:
        table = table.withColumn("notes", F.lit(None).cast("string"))
    return with_flag_map(table, flags, PROCESSED_HEAD, PROCESSED_TAIL)


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed table as many small files, then compact it into ~512 MiB files."""
    base = work_dir(spark, "compact")
    path = f"{base}/processed-paintings"
    p = _processed(spark, folder)
    p.write.mode("errorifexists").option("maxRecordsPerFile", 1000).parquet(path)
    name = catalog.register_parquet(spark, path)
    new_path = parquet.compact_parquet(spark, path, base)
    catalog.move_table(spark, name, new_path)
    return processed_report(spark.table(name))


def refresh_table(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Discover, ingest pending files, register: the processed table after the run."""
    landing, ledger, runs = _bookkeeping(spark, folder)
    base, raw = work_dir(spark, "refresh"), _raw(spark, folder)
    processed, quarantine = (
        PublishedTable(spark, f"{base}/{name}", catalog.table_name_for(f"{base}-{name}")) for name in ("processed", "quarantine")
    )
    processed.append(replay_processed(raw, ledger))
    return processed_report(merge_plan.refresh(spark, raw, landing, ledger, runs, processed, quarantine, at or _now()))


# Links between paintings ---------------------------------------------------------------------


def title_linked_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys linked, directly or through others, by sharing a title in any version."""
    p = _processed(spark, folder)
    node = (F.col("season").cast("bigint") * F.lit(1 << 32) + F.col("episode").cast("bigint")).alias("node")
    title = text.title_key("title", fold_case=True).alias("value")
    labels = linked_by_value(p.select(node, title))
    return labels.select(
        (F.col("node") / F.lit(1 << 32)).cast("int").alias("season"),
        (F.col("node") % F.lit(1 << 32)).cast("int").alias("episode"),
        (F.col("label") / F.lit(1 << 32)).cast("int").alias("group_season"),
        (F.col("label") % F.lit(1 << 32)).cast("int").alias("group_episode"),
    ).orderBy("season", "episode")


def near_duplicate_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Different keys whose newest versions differ in a letter of the title and two flags at most."""
    latest = _latest(spark, folder)
    return similarity.near_duplicates(latest, clean_flag_columns(latest))


def match_retyped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines typed again by hand, each with the catalogue's painting that it was copied from."""
    latest = _latest(spark, folder)
    typed = clean.cast_flags(read_table(spark, folder, RETYPED_ROWS), (*DEFAULT_EXCLUDE, "line_id"))
    return similarity.best_match(typed, "line_id", latest, clean_flag_columns(latest))


def import_retyped_rows(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Add the hand-typed paintings that the processed table lacks; the outcome of every line."""
    base = work_dir(spark, "import-retyped")
    processed, aside = (PublishedTable(spark, f"{base}/{name}", catalog.table_name_for(f"{base}-{name}")) for name in ("processed", "aside"))
    processed.append(_processed(spark, folder), spark.createDataFrame([], retyped.OUTCOMES))
    return retyped.import_lines(read_table(spark, folder, RETYPED_ROWS), processed, aside, at or _now(), table_path(folder, RETYPED_ROWS))


def painting_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All paintings in ten groups with similar features; the groups' own features are written beside."""
    latest = _latest(spark, folder)
    return clusters.cluster(latest, clean_flag_columns(latest), f"{work_dir(spark, 'painting-clusters')}/groups")


# Repairs -------------------------------------------------------------------------------------


def remove_uncommitted_rows(spark: SparkSession, folder: str, table: str = "repaired_paintings") -> DataFrame:
    """Remove the copies that unsuccessful runs left from the processed table, here named ``table``."""
    _, ledger, runs = _bookkeeping(spark, folder)
    rows = replay_processed(_raw(spark, folder), ledger, extra=("file_id", "run_id"))
    repair.replace_content(spark, table, rows, work_dir(spark, "processed"))
    return processed_report(repair.remove_uncommitted(spark, table, ledger, runs, work_dir(spark, "repaired")))


def recover_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside only for a lower-case or padded code, as the processed table holds them afterwards."""
    base = work_dir(spark, "recover")
    raw, ledger = _raw(spark, folder), read_table(spark, folder, LEDGER)
    quarantine, path = "rejected_paintings", f"{base}/processed-paintings"
    repair.replace_content(spark, quarantine, raw.filter(~codes.is_valid("episode")), f"{base}/quarantine")
    replay_processed(raw, ledger).write.parquet(path)
    repair.recover_rejected(spark, quarantine, ledger_writes(ledger), path, f"{base}/quarantine-rest")
    return processed_report(parquet.read_parquet_folder(spark, path).filter(~codes.is_valid("season_episode_text")))
