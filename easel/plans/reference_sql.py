"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each constant is one SELECT over the catalogue tables registered as views under their own
names (``painting_rows``, ``landing_files``, ``ingest_ledger``, ``ingest_runs``). The title
casing rule is spelled out once as a template and substituted where a query needs it.
"""

from __future__ import annotations

# Headline casing of {t} in DuckDB SQL (same rule as easel.functions.text.headline_case).
_HEADLINE = """CASE WHEN {t} IS NULL THEN NULL ELSE array_to_string(list_transform(
  string_split(lower({t}), ' '),
  lambda w, i: CASE
    WHEN regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') IN
         ('a','an','and','as','at','but','by','for','if','in','of','on','or','the','to','via','vs')
     AND i > 1 AND i < len(string_split(lower({t}), ' '))
     AND NOT (CASE WHEN i > 1 THEN regexp_matches(string_split(lower({t}), ' ')[i - 1], '[:?!]$') ELSE false END)
    THEN w
    ELSE array_to_string(list_transform(string_split(w, '-'), lambda p: CASE
      WHEN starts_with(substr(p, length(regexp_extract(p, '^([[:punct:]]*)', 1)) + 1), 'mc')
       AND length(substr(p, length(regexp_extract(p, '^([[:punct:]]*)', 1)) + 1)) >= 3
      THEN regexp_extract(p, '^([[:punct:]]*)', 1) || 'Mc'
        || upper(substr(p, length(regexp_extract(p, '^([[:punct:]]*)', 1)) + 3, 1))
        || substr(p, length(regexp_extract(p, '^([[:punct:]]*)', 1)) + 4)
      ELSE regexp_extract(p, '^([[:punct:]]*)', 1)
        || upper(substr(p, length(regexp_extract(p, '^([[:punct:]]*)', 1)) + 1, 1))
        || substr(p, length(regexp_extract(p, '^([[:punct:]]*)', 1)) + 2)
    END), '-')
  END), ' ') END"""

# Season/episode of a valid code, NULL otherwise.
_SEASON = "try_cast(regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 1) AS INTEGER)"
_EPISODE = "try_cast(regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 2) AS INTEGER)"
_VALID = f"(regexp_matches(episode, '^S[0-9]+E[0-9]+') AND {_SEASON} IS NOT NULL AND {_EPISODE} IS NOT NULL)"

# One row per distinct (file_id, run_id) write of the ledger.
_WRITES = """SELECT file_id, run_id, max(ingestion_timestamp) AS ingestion_timestamp,
         max(replace(path, ' ', '%20')) AS source_file_name
  FROM ingest_ledger GROUP BY file_id, run_id"""

# The flagship: newest version per key, kept when a wanted flag is set, best matches first.
LATEST_FEATURE_MATCHES = f"""
WITH writes AS ({_WRITES}),
cleaned AS (
  SELECT file_id, {_SEASON} AS season, {_EPISODE} AS episode,
         {_HEADLINE.format(t="title")} AS title,
         waterfall <> 0 AS waterfall, mountain <> 0 AS mountain, clouds <> 0 AS clouds
  FROM painting_rows WHERE {_VALID}
),
ranked AS (
  SELECT c.*, row_number() OVER (
    PARTITION BY season, episode
    ORDER BY w.ingestion_timestamp DESC NULLS LAST, w.source_file_name DESC NULLS LAST,
             title DESC NULLS LAST, waterfall DESC NULLS LAST, mountain DESC NULLS LAST,
             clouds DESC NULLS LAST) AS rn
  FROM cleaned c JOIN writes w USING (file_id)
)
SELECT title, season, episode, waterfall, mountain, clouds
FROM ranked
WHERE rn = 1 AND (waterfall OR mountain OR clouds)
ORDER BY (CAST(waterfall AS INTEGER) + CAST(mountain AS INTEGER) + CAST(clouds AS INTEGER)) DESC NULLS LAST,
         mountain DESC NULLS LAST, waterfall DESC NULLS LAST
"""

# Season and episode digit groups of each raw code.
EXTRACT_CODE_PARTS = f"""
SELECT file_id, episode AS episode_code,
       CASE WHEN {_VALID} THEN regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 1) END AS season_digits,
       CASE WHEN {_VALID} THEN regexp_extract(episode, '^S([0-9]+)E([0-9]+)', 2) END AS episode_digits
FROM painting_rows
"""

# Season and episode of each raw code as INT.
STRING_TO_INT = f"""
SELECT file_id, episode AS episode_code,
       CASE WHEN {_VALID} THEN {_SEASON} END AS season,
       CASE WHEN {_VALID} THEN {_EPISODE} END AS episode
FROM painting_rows
"""

# The season number plus 2.
ADD_CONSTANT = f"""
SELECT episode, CAST(CASE WHEN {_VALID} THEN {_SEASON} END AS BIGINT) + 2 AS season_plus_2
FROM painting_rows
"""

# Raw titles and their headline case.
HEADLINE_CASE = f"""
SELECT title AS raw_title, {_HEADLINE.format(t="title")} AS title FROM painting_rows
"""

# Rows with unparseable codes and why.
QUARANTINE_BAD_CODES = f"""
SELECT file_id, episode, title,
       CASE WHEN episode IS NULL THEN 'missing'
            WHEN NOT regexp_matches(episode, '^S[0-9]+E[0-9]+') THEN 'no_match'
            ELSE 'out_of_range' END AS reason
FROM painting_rows WHERE NOT coalesce({_VALID}, false)
"""

# Files the next run must read.
PENDING_FILES = """
WITH committed AS (
  SELECT DISTINCT l.file_id FROM ingest_ledger l JOIN ingest_runs r USING (run_id)
  WHERE r.status = 'SUCCEEDED'
)
SELECT f.file_id, f.path, f.landed_at,
       CASE WHEN f.file_id IN (SELECT file_id FROM ingest_ledger) THEN 'written_uncommitted' ELSE 'new' END AS reason
FROM landing_files f WHERE f.file_id NOT IN (SELECT file_id FROM committed)
"""

# Distinct files and valid rows written by each run.
RUN_ROW_COUNTS = f"""
WITH writes AS (SELECT DISTINCT run_id, file_id FROM ingest_ledger),
per_file AS (SELECT file_id, count(*) AS n FROM painting_rows WHERE {_VALID} GROUP BY file_id)
SELECT r.run_id, r.status,
       CAST(count(w.file_id) AS BIGINT) AS files,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS rows_written
FROM ingest_runs r LEFT JOIN writes w USING (run_id) LEFT JOIN per_file p USING (file_id)
GROUP BY r.run_id, r.status
"""

# Writes by runs that did not succeed, with the run that later committed the file.
UNCOMMITTED_WRITES = """
WITH writes AS (SELECT file_id, run_id, max(path) AS path FROM ingest_ledger GROUP BY file_id, run_id),
committed AS (
  SELECT l.file_id, min(l.run_id) AS committed_run_id
  FROM ingest_ledger l JOIN ingest_runs r USING (run_id) WHERE r.status = 'SUCCEEDED' GROUP BY l.file_id
)
SELECT w.run_id, r.status, w.file_id, w.path, c.committed_run_id
FROM writes w JOIN ingest_runs r USING (run_id) LEFT JOIN committed c USING (file_id)
WHERE r.status <> 'SUCCEEDED'
"""

# Versions, files and ingestion span per key.
KEY_VERSION_COUNTS = f"""
WITH writes AS ({_WRITES}),
rows AS (SELECT file_id, {_SEASON} AS season, {_EPISODE} AS episode FROM painting_rows WHERE {_VALID})
SELECT season, episode, count(*) AS versions, count(DISTINCT source_file_name) AS files,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM rows JOIN writes USING (file_id)
GROUP BY season, episode
"""

# The 67 feature flag columns of painting_rows, in header order.
_FLAGS = (
    "apple_frame aurora_borealis barn beach boat bridge building bushes cabin cactus circle_frame "
    "cirrus cliff clouds conifer cumulus deciduous guest_painter_a dock double_oval_frame farm fence "
    "fire florida_frame flowers fog framed grass guest half_circle_frame half_oval_frame hills lake "
    "lakes lighthouse mill moon mountain mountains night ocean oval_frame palm_trees path person "
    "portrait rectangle_3d_frame rectangular_frame river rocks seashell_frame snow snowy_mountain "
    "split_frame guest_painter_b structure sun tomb_frame tree trees triple_frame waterfall waves "
    "windmill window_frame winter wood_framed"
).split()

# The processed table: valid raw rows cleaned and stamped once per (file_id, run_id) write.
_PROCESSED = f"""
SELECT {_SEASON} AS season, {_EPISODE} AS episode, episode AS season_episode_text,
       {_HEADLINE.format(t="title")} AS title,
       {", ".join(f'"{f}" <> 0 AS "{f}"' for f in _FLAGS)},
       notes, w.ingestion_timestamp, w.source_file_name, w.run_id
FROM painting_rows JOIN ({_WRITES}) w USING (file_id)
WHERE {_VALID}
"""

_NEWEST_FIRST = ", ".join(
    f'"{c}" DESC NULLS LAST'
    for c in ("ingestion_timestamp", "source_file_name", "season_episode_text", "title", *_FLAGS, "notes")
)

# Version numbers, newest first within each key.
VERSION_NUMBER = f"""
SELECT season, episode, ingestion_timestamp, source_file_name, title,
       CAST(row_number() OVER (PARTITION BY season, episode ORDER BY {_NEWEST_FIRST}) AS INTEGER) AS version_num
FROM ({_PROCESSED})
"""

_LATEST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY season, episode ORDER BY {_NEWEST_FIRST}) AS rn
  FROM ({_PROCESSED})
) WHERE rn = 1
"""

# How common each flag is among the newest versions.
FLAG_FREQUENCIES = " UNION ALL ".join(
    f"""SELECT '{f}' AS flag, count(*) FILTER (WHERE "{f}") AS n_true,
       count(*) FILTER (WHERE NOT "{f}") AS n_false, count(*) FILTER (WHERE "{f}" IS NULL) AS n_null,
       CASE WHEN count("{f}") > 0 THEN count(*) FILTER (WHERE "{f}") / count("{f}") END AS share_true
FROM latest"""
    for f in _FLAGS
)
FLAG_FREQUENCIES = f"WITH latest AS ({_LATEST}) " + FLAG_FREQUENCIES

# The three best-matching newest versions per season.
TOP_MATCHES_PER_SEASON = f"""
SELECT season, episode, title, match_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT season, episode, title, match_count,
         row_number() OVER (PARTITION BY season ORDER BY match_count DESC NULLS LAST, episode) AS rank
  FROM (
    SELECT *, CAST(waterfall AS INTEGER) + CAST(mountain AS INTEGER) + CAST(clouds AS INTEGER) AS match_count
    FROM ({_LATEST}) WHERE waterfall OR mountain OR clouds
  )
) WHERE rank <= 3
"""

# Keys first seen in each run, with the running total.
NEW_KEYS_PER_RUN = f"""
WITH firsts AS (
  SELECT season, episode, arg_min(run_id, (ingestion_timestamp, run_id)) AS run_id,
         min(ingestion_timestamp) AS ts
  FROM ({_PROCESSED}) GROUP BY season, episode
),
per_run AS (SELECT run_id, min(ts) AS ts, count(*) AS new_keys FROM firsts GROUP BY run_id)
SELECT run_id, new_keys,
       CAST(sum(new_keys) OVER (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_keys
FROM per_run
"""

# Delay from landing to the first committed ingestion, and the runs it took.
INGEST_LAG = """
WITH ok AS (
  SELECT l.* FROM ingest_ledger l JOIN ingest_runs r USING (run_id) WHERE r.status = 'SUCCEEDED'
),
first AS (SELECT file_id, min(ingestion_timestamp) AS committed_at FROM ok GROUP BY file_id)
SELECT f.file_id, f.landed_at, c.committed_at,
       (epoch_us(c.committed_at) - epoch_us(f.landed_at)) / 1000000.0 AS lag_seconds,
       CAST((SELECT count(DISTINCT l.run_id) FROM ingest_ledger l
             WHERE l.file_id = f.file_id AND l.ingestion_timestamp <= c.committed_at) AS INTEGER) AS attempts
FROM landing_files f JOIN first c USING (file_id)
"""

# Wanted flags set in each cleaned row.
MATCH_COUNT = f"""
SELECT {_SEASON} AS season, {_EPISODE} AS episode,
       CAST(waterfall <> 0 AS INTEGER) + CAST(mountain <> 0 AS INTEGER) + CAST(clouds <> 0 AS INTEGER) AS match_count
FROM painting_rows WHERE {_VALID}
"""

# Cleaned values in a text template.
FORMAT_LABEL = f"""
SELECT {_SEASON} AS season, {_EPISODE} AS episode,
       'Season ' || {_SEASON} || ', episode ' || {_EPISODE} || ': ' || {_HEADLINE.format(t="title")} AS label
FROM painting_rows WHERE {_VALID}
"""

# Raw rows repeated exactly within the table.
DUPLICATE_RAW_ROWS = """
SELECT file_id, episode, title, copies FROM (
  SELECT *, count(*) AS copies FROM painting_rows GROUP BY ALL
) WHERE copies > 1
"""

# Rows of each catalogue table.
ROW_COUNT = """
SELECT 'painting_rows' AS table_name, count(*) AS row_count FROM painting_rows
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
UNION ALL SELECT 'ingest_ledger', count(*) FROM ingest_ledger
UNION ALL SELECT 'ingest_runs', count(*) FROM ingest_runs
"""

# Keys whose newest version came from a file exported earlier than another of the key's files.
STALE_WINS = f"""
WITH p AS (
  SELECT season, episode, ingestion_timestamp, source_file_name,
         try_strptime(regexp_extract(source_file_name, 'batch=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d')::DATE AS batch
  FROM ({_PROCESSED})
),
k AS (
  SELECT season, episode, arg_max(source_file_name, (ingestion_timestamp, source_file_name)) AS winning_file,
         max(batch) AS newest_batch
  FROM p GROUP BY season, episode
)
SELECT season, episode, winning_file,
       try_strptime(regexp_extract(winning_file, 'batch=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d')::DATE AS winning_batch,
       newest_batch
FROM k WHERE winning_batch < newest_batch
"""

# Raw flag values other than 0, 1 and NULL, per file.
INVALID_FLAG_VALUES = "SELECT file_id, flag, bad_value, count(*) AS row_count FROM (" + " UNION ALL ".join(
    f"""SELECT file_id, '{f}' AS flag, "{f}" AS bad_value FROM painting_rows WHERE "{f}" NOT IN (0, 1)"""
    for f in _FLAGS
) + ") GROUP BY file_id, flag, bad_value"

# How each landing file's header differs from the union of all headers.
HEADER_DRIFT_REPORT = """
WITH named AS (
  SELECT file_id, path,
         CASE WHEN header IS NULL OR trim(header) = '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(header, ','), lambda n: lower(trim(n))) END AS names
  FROM landing_files
),
all_names AS (SELECT list_distinct(flatten(list(names))) AS u FROM named)
SELECT file_id, path, CAST(len(names) AS INTEGER) AS n_columns,
       list_sort(list_filter(u, lambda x: NOT list_contains(names, x))) AS missing
FROM named, all_names
"""

# The first rows of the current table by season and episode.
PREVIEW = f"""
SELECT season, episode, title, ingestion_timestamp FROM ({_LATEST}) ORDER BY season, episode LIMIT 20
"""


def _strip_quotes(t: str) -> str:
    """Quote peeling of the expression ``t`` (same rule as easel.functions.text)."""
    t0 = f"trim({t})"
    n = f"length({t0})"
    lead_len = f"({n} - length(ltrim({t0}, ' \"')))"
    trail_len = f"({n} - length(rtrim({t0}, ' \"')))"
    lead = f"substr({t0}, 1, {lead_len})"
    trail = f"substr({t0}, {n} - {trail_len} + 1, {trail_len})"
    q_lead = f"(length({lead}) - length(replace({lead}, '\"', '')))"
    q_trail = f"(length({trail}) - length(replace({trail}, '\"', '')))"
    k = f"least({q_lead}, {q_trail})"
    kept_lead = (
        f"CASE WHEN {q_lead} > {k} THEN '\"' || array_to_string(string_split({lead}, '\"')[{k} + 2:], '\"') "
        "ELSE '' END"
    )
    kept_trail = (
        f"CASE WHEN {q_trail} > {k} THEN array_to_string(string_split({trail}, '\"')[1:{q_trail} - {k}], '\"') || '\"' "
        "ELSE '' END"
    )
    middle = f"substr({t0}, {lead_len} + 1, {n} - {lead_len} - {trail_len})"
    odd = f"CASE WHEN ({n} - length(replace({t0}, '\"', ''))) % 2 = 1 THEN '\"' ELSE '' END"
    return (
        f"CASE WHEN {t} IS NULL THEN NULL WHEN {lead_len} = {n} THEN {odd} "
        f"ELSE {kept_lead} || {middle} || {kept_trail} END"
    )


# Raw titles without enclosing quote marks and outer spaces.
STRIP_TITLE_QUOTES = f"SELECT title AS raw_title, {_strip_quotes('title')} AS title FROM painting_rows"

# Titles (quotes and outer spaces removed) that several keys hold in their newest versions.
SHARED_TITLES = f"""
SELECT title, count(*) AS n_keys, list_sort(list(printf('S%02dE%02d', season, episode))) AS keys
FROM (SELECT {_strip_quotes('title')} AS title, season, episode FROM ({_LATEST}))
WHERE title IS NOT NULL AND title <> ''
GROUP BY title HAVING count(*) >= 2
"""

# Per file, its flag values and those that differ from the majority of other files.
FILE_CONTRADICTIONS = f"""
WITH keyed AS (
    SELECT * EXCLUDE (episode, title, notes), {_SEASON} AS season, {_EPISODE} AS number
    FROM painting_rows WHERE {_VALID}
),
cells AS (UNPIVOT keyed ON COLUMNS(* EXCLUDE (file_id, season, number)) INTO NAME flag VALUE given),
own AS (
    SELECT file_id, season, number, flag, count(*) FILTER (given <> 0) AS yes, count(*) FILTER (given = 0) AS no
    FROM cells GROUP BY ALL
),
judged AS (
    SELECT *, (sum(yes) OVER same - yes) - (sum(no) OVER same - no) AS lead
    FROM own WINDOW same AS (PARTITION BY season, number, flag)
),
counted AS (
    SELECT file_id, sum(yes + no) AS compared, sum(CASE WHEN lead > 0 THEN no ELSE yes END) AS contrary
    FROM judged WHERE lead <> 0 GROUP BY file_id
)
SELECT file_id, coalesce(compared, 0)::BIGINT AS n_compared, coalesce(contrary, 0)::BIGINT AS n_contrary,
       contrary / compared AS share
FROM (SELECT DISTINCT file_id FROM painting_rows) LEFT JOIN counted USING (file_id)
"""
