"""DuckDB SQL stating what the log jobs return."""

from fleetlake.plans.events_sql import TIME_PATTERN, ZONE_PATTERN

# Log lines parsed with their instant, normalised level and the reason a line is dropped.
LOG_CTE = r"""
WITH raw AS (
  SELECT line_id, path, line, coalesce(regexp_full_match(line, '\s*'), true) AS is_blank,
         CASE WHEN regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$') AND json_valid(line)
              THEN line::JSON END AS j
  FROM log_lines
), f AS (
  SELECT *, j IS NOT NULL AS is_object, json_type(j, '$.timestamp') AS t_type, j->>'$.timestamp' AS t,
         j->>'$.level' AS raw_level, j->>'$.message' AS message, j->>'$.component' AS source,
         CASE WHEN json_type(j, '$.metadata') IS NULL OR json_type(j, '$.metadata') = 'NULL' THEN '{}'
              WHEN json_type(j, '$.metadata') = 'VARCHAR' THEN j->>'$.metadata'
              ELSE CAST(j->'$.metadata' AS VARCHAR) END AS context,
         j->>'$.run_id' AS run_id
  FROM raw
), p AS (
  SELECT *,
    CASE WHEN t_type = 'VARCHAR' AND regexp_full_match(t, '""" + TIME_PATTERN + r"""')
         THEN try_cast(CASE WHEN regexp_matches(t, '""" + ZONE_PATTERN + r"""') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
    END AS ts
  FROM f
), logs AS (
  SELECT *,
    CASE WHEN is_blank THEN 'blank' WHEN NOT is_object THEN 'unparseable_json'
         WHEN t_type IS NULL OR t_type = 'NULL' THEN 'missing_timestamp' WHEN ts IS NULL THEN 'bad_timestamp' END
      AS drop_reason,
    CASE WHEN raw_level IS NULL THEN 'none' WHEN upper(raw_level) IN ('WARN', 'WARNING') THEN 'warning'
         ELSE lower(raw_level) END AS level
  FROM p
), entries AS (SELECT * FROM logs WHERE drop_reason IS NULL)"""

NORMALIZE_LOGS_SQL = LOG_CTE + """
SELECT line_id, ts, raw_level, level, message, source, context FROM entries
"""

DROPPED_LOG_LINES_SQL = LOG_CTE + """
SELECT line_id, path, drop_reason AS reason FROM logs WHERE drop_reason IS NOT NULL
"""

QUERY_LOGS_SQL = LOG_CTE + """
, page AS (
  SELECT * FROM entries WHERE ts > TIMESTAMPTZ '2024-01-02 00:00:00+00' AND raw_level = 'ERROR'
  ORDER BY ts DESC, line_id DESC LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, line_id DESC) AS INTEGER) AS rank, line_id, ts, level, message, source,
       CASE WHEN count(*) OVER () = 50 THEN min(ts) OVER () END AS cursor
FROM page
"""

LOG_PAGES_BEFORE_SQL = LOG_CTE + """
, r AS (SELECT line_id, ts, row_number() OVER (ORDER BY ts DESC, line_id DESC) - 1 AS i FROM entries)
SELECT line_id, ts, CAST(i // 1000 + 1 AS INTEGER) AS page, CAST(i % 1000 + 1 AS INTEGER) AS pos FROM r
"""

LOG_LEVEL_SUMMARY_SQL = LOG_CTE + """
SELECT CASE WHEN regexp_extract(path, '(?:^|/)feed=([^/]+)/', 1) <> '' THEN regexp_extract(path, '(?:^|/)feed=([^/]+)/', 1)
            ELSE regexp_extract(path, '(?:^|/)(?:raw|logs)/([^/]+)/', 1) END AS feed,
       source, level, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS entries, count(DISTINCT run_id) AS runs
FROM entries GROUP BY ALL
"""
