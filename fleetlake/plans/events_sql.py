"""DuckDB SQL stating what the event-line jobs return, over views named like the stored tables.

Used as an independent statement of the rules in tests: the SQL reads JSON with DuckDB's own
functions, so a shared misreading of the rules is the only way both sides can agree wrongly.
"""

# A real time: date, T or space, 00:00:00 to 23:59:59, up to six fraction digits, optional zone.
TIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# Event lines parsed: per field its JSON kind and text, the instant, the lenient verdict and
# the strict flags. Ends inside a WITH list, so queries continue with ", name AS (...)".
EVENT_CHECKS_CTE = r"""
WITH raw AS (
  SELECT line_id, path, line,
         coalesce(regexp_full_match(line, '\s*'), true) AS is_blank,
         CASE WHEN regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$') AND json_valid(line)
              THEN line::JSON END AS j
  FROM event_lines
), kinds AS (
  SELECT *, j IS NOT NULL AS is_object,
    regexp_extract(path, '(?:^|/)raw/([^/]+)/', 1) AS feed,
    nullif(regexp_extract(path, 'batch_id=([^/]+)', 1), '') AS batch_id,
    CASE json_type(j, '$.event_id') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.event_id') IS NULL THEN 'absent' ELSE 'other' END END AS k_event_id,
    CASE json_type(j, '$.driver_id') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.driver_id') IS NULL THEN 'absent' ELSE 'other' END END AS k_driver_id,
    CASE json_type(j, '$.company_id') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.company_id') IS NULL THEN 'absent' ELSE 'other' END END AS k_company_id,
    CASE json_type(j, '$.truck_id') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.truck_id') IS NULL THEN 'absent' ELSE 'other' END END AS k_truck_id,
    CASE json_type(j, '$.event_type') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.event_type') IS NULL THEN 'absent' ELSE 'other' END END AS k_event_type,
    CASE json_type(j, '$.timestamp') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.timestamp') IS NULL THEN 'absent' ELSE 'other' END END AS k_timestamp,
    j->>'$.event_id' AS event_id, j->>'$.driver_id' AS driver_id, j->>'$.company_id' AS company_id,
    j->>'$.truck_id' AS truck_id, j->>'$.event_type' AS event_type, j->>'$.timestamp' AS "timestamp"
  FROM raw
), timed AS (
  SELECT *,
    CASE WHEN k_timestamp = 'string' AND regexp_full_match("timestamp", '""" + TIME_PATTERN + r"""')
         THEN try_cast(CASE WHEN regexp_matches("timestamp", '""" + ZONE_PATTERN + r"""') THEN "timestamp"
                            ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS instant,
    coalesce(regexp_matches("timestamp", '""" + ZONE_PATTERN + r"""'), false) AS zoned
  FROM kinds
), ev AS (
  SELECT *,
    coalesce(is_object AND k_event_id IN ('string', 'absent', 'null') AND k_driver_id = 'string'
      AND k_company_id = 'string' AND k_truck_id = 'string' AND k_event_type = 'string'
      AND event_type IN ('start driving', 'stopped driving', 'delivered')
      AND k_timestamp = 'string' AND instant IS NOT NULL, false) AS is_valid,
    CASE WHEN NOT is_object THEN ['unparseable_json'] ELSE list_sort(list_filter([
      CASE WHEN k_event_id = 'absent' THEN 'missing_field:event_id' END,
      CASE WHEN k_event_id = 'null' THEN 'null_value:event_id' END,
      CASE WHEN k_event_id NOT IN ('absent', 'null', 'string') THEN 'wrong_type:event_id' END,
      CASE WHEN k_driver_id = 'absent' THEN 'missing_field:driver_id' END,
      CASE WHEN k_driver_id = 'null' THEN 'null_value:driver_id' END,
      CASE WHEN k_driver_id NOT IN ('absent', 'null', 'string') THEN 'wrong_type:driver_id' END,
      CASE WHEN k_company_id = 'absent' THEN 'missing_field:company_id' END,
      CASE WHEN k_company_id = 'null' THEN 'null_value:company_id' END,
      CASE WHEN k_company_id NOT IN ('absent', 'null', 'string') THEN 'wrong_type:company_id' END,
      CASE WHEN k_truck_id = 'absent' THEN 'missing_field:truck_id' END,
      CASE WHEN k_truck_id = 'null' THEN 'null_value:truck_id' END,
      CASE WHEN k_truck_id NOT IN ('absent', 'null', 'string') THEN 'wrong_type:truck_id' END,
      CASE WHEN k_event_type = 'absent' THEN 'missing_field:event_type' END,
      CASE WHEN k_event_type = 'null' THEN 'null_value:event_type' END,
      CASE WHEN k_event_type NOT IN ('absent', 'null', 'string') THEN 'wrong_type:event_type' END,
      CASE WHEN k_event_type = 'string' AND event_type NOT IN ('start driving', 'stopped driving', 'delivered')
           THEN 'invalid_enum:event_type' END,
      CASE WHEN k_timestamp = 'absent' THEN 'missing_field:timestamp' END,
      CASE WHEN k_timestamp = 'null' THEN 'null_value:timestamp' END,
      CASE WHEN k_timestamp NOT IN ('absent', 'null', 'string') THEN 'wrong_type:timestamp' END,
      CASE WHEN k_timestamp = 'string' AND NOT (instant IS NOT NULL AND zoned) THEN 'malformed_timestamp:timestamp' END
    ], lambda x: x IS NOT NULL)) END AS quality_flags
  FROM timed
), checked AS (
  SELECT * FROM ev WHERE NOT is_blank
)"""

VALIDATE_EVENTS_SQL = EVENT_CHECKS_CTE + """
SELECT line_id, is_valid, CASE WHEN is_valid THEN instant END AS ts FROM checked
"""

FLAG_EVENT_QUALITY_SQL = EVENT_CHECKS_CTE + """
SELECT line_id, len(quality_flags) = 0 AS quality_is_valid, quality_flags FROM checked
"""

READ_EVENT_BRONZE_SQL = EVENT_CHECKS_CTE + """
SELECT line_id, feed, batch_id, event_id, driver_id, company_id, truck_id, event_type, "timestamp",
       list_sort(list_filter([
         CASE WHEN k_event_id = 'absent' THEN 'event_id' END, CASE WHEN k_driver_id = 'absent' THEN 'driver_id' END,
         CASE WHEN k_company_id = 'absent' THEN 'company_id' END, CASE WHEN k_truck_id = 'absent' THEN 'truck_id' END,
         CASE WHEN k_event_type = 'absent' THEN 'event_type' END, CASE WHEN k_timestamp = 'absent' THEN 'timestamp' END
       ], lambda x: x IS NOT NULL)) AS absent
FROM ev WHERE is_object
"""

ASSIGN_BATCHES_SQL = EVENT_CHECKS_CTE + """
, b AS (
  SELECT line_id, CASE WHEN is_valid THEN instant END AS ts FROM checked
), s AS (
  SELECT line_id, ts, make_timestamptz(epoch_us(ts) - (epoch_us(ts) % 900000000)) AS batch_start FROM b
)
SELECT line_id, ts, batch_start, batch_start + INTERVAL 900 SECOND AS batch_end,
       strftime(batch_start AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS batch_id
FROM s
"""

DEDUPE_EVENTS_SQL = EVENT_CHECKS_CTE + """
, v AS (
  SELECT line_id, event_id, driver_id, instant AS ts FROM checked WHERE is_valid
), r AS (
  SELECT *, first_value(line_id) OVER (PARTITION BY driver_id, ts
                                       ORDER BY event_id ASC NULLS LAST, line_id) AS kept_line_id FROM v
)
SELECT line_id, driver_id, ts, kept_line_id <> line_id AS is_duplicate, kept_line_id FROM r
"""

QUALITY_PROFILE_EVENTS_SQL = EVENT_CHECKS_CTE + """
SELECT feed, count(*) AS total,
  count(*) FILTER (WHERE is_object AND k_event_type = 'absent') AS missing_event_type,
  count(*) FILTER (WHERE is_object AND k_driver_id = 'absent') AS missing_driver_id,
  count(*) FILTER (WHERE is_object AND 'null' IN (k_event_id, k_driver_id, k_company_id, k_truck_id, k_event_type,
                                                  k_timestamp)) AS with_null,
  count(*) FILTER (WHERE is_object AND (k_event_type = 'null' OR (k_event_type <> 'absent' AND NOT (
      k_event_type = 'string' AND event_type IN ('start driving', 'stopped driving', 'delivered'))))) AS bad_enum,
  count(*) FILTER (WHERE is_object AND k_timestamp NOT IN ('absent', 'null')
                   AND NOT (k_timestamp = 'string' AND instant IS NOT NULL)) AS bad_time,
  count(*) FILTER (WHERE NOT is_object) AS unparseable,
  count(*) FILTER (WHERE NOT is_valid) AS any_issue,
  round(100.0 * count(*) FILTER (WHERE NOT is_valid) / count(*), 2) AS error_pct
FROM checked GROUP BY feed
"""

# Final result of the streaming quality metrics: per feed and batch, lines and corrupt lines.
STREAM_QUALITY_METRICS_SQL = EVENT_CHECKS_CTE + r"""
SELECT feed, batch_id,
  CASE WHEN regexp_full_match(batch_id, '\d{8}T\d{6}Z')
       THEN timezone('UTC', try_strptime(batch_id, '%Y%m%dT%H%M%SZ')) END AS interval_start,
  count(*) AS row_count, count(*) FILTER (WHERE NOT is_valid) AS corrupt_count,
  round(100.0 * count(*) FILTER (WHERE NOT is_valid) / count(*), 2) AS corrupt_pct
FROM checked WHERE batch_id IS NOT NULL GROUP BY feed, batch_id
"""
