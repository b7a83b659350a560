"""DuckDB SQL stating what the jobs on stored silver return, each by comparing whole results."""

from fleetlake.plans.silver_sql import CLASSIFIED_CTE

_VALUES = """event_id, driver_id, company_id, truck_id, event_type, instant AS "timestamp", feed, batch_id,
       CAST(instant AT TIME ZONE 'UTC' AS DATE) AS date, CAST(hour(instant AT TIME ZONE 'UTC') AS INTEGER) AS hour"""

SILVER_CHANGES_SQL = CLASSIFIED_CTE + f"""
, before AS (
  SELECT {_VALUES} FROM assessed
  WHERE len(reasons0) = 0
    AND path IN (SELECT path FROM landing_files WHERE modified_at <= TIMESTAMPTZ '2024-01-02 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY driver_id, instant ORDER BY event_id, line_id) = 1
), after AS (SELECT {_VALUES} FROM classified WHERE to_silver)
SELECT CASE WHEN b.driver_id IS NULL THEN 'insert' ELSE 'update' END AS change, a.*
FROM after a LEFT JOIN before b ON a.driver_id = b.driver_id AND a."timestamp" = b."timestamp"
WHERE b.driver_id IS NULL
   OR (a.event_id, a.company_id, a.truck_id, a.event_type, a.feed, a.batch_id)
      IS DISTINCT FROM (b.event_id, b.company_id, b.truck_id, b.event_type, b.feed, b.batch_id)
"""

RECOVER_QUARANTINED_EVENTS_SQL = CLASSIFIED_CTE + f"""
, mended AS (
  SELECT * REPLACE (
    CASE WHEN list_contains(reasons, 'invalid_enum:event_type')
         THEN trim(regexp_replace(lower(event_type), ' +', ' ', 'g'), ' ') ELSE event_type END AS event_type),
    list_filter([CASE WHEN list_contains(reasons, 'invalid_enum:event_type') THEN 'event_type' END,
                 CASE WHEN list_contains(reasons, 'malformed_timestamp:timestamp') THEN 'timestamp' END],
                lambda x: x IS NOT NULL) AS repairs
  FROM classified
  WHERE NOT to_silver AND len(reasons) > 0 AND len(list_filter(reasons, lambda r:
    r NOT IN ('invalid_enum:event_type', 'malformed_timestamp:timestamp'))) = 0
)
SELECT line_id, {_VALUES}, repairs FROM mended m
WHERE event_type IN ('start driving', 'stopped driving', 'delivered') AND instant IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM classified s WHERE s.to_silver AND s.driver_id = m.driver_id AND s.instant = m.instant)
QUALIFY row_number() OVER (PARTITION BY driver_id, instant ORDER BY event_id, line_id) = 1
"""

ADMIT_LATE_COMPANIES_SQL = CLASSIFIED_CTE + f"""
, before AS (
  SELECT line_id, driver_id, instant, event_id FROM assessed
  WHERE len(reasons0) = 0 AND company_created_at < TIMESTAMPTZ '2023-12-30 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY driver_id, instant ORDER BY event_id, line_id) = 1
)
SELECT a.line_id, {_VALUES.replace("event_id, driver_id", "a.event_id, a.driver_id").replace("instant", "a.instant")},
       b.event_id AS replaced_event_id
FROM classified a LEFT JOIN before b ON a.driver_id = b.driver_id AND a.instant = b.instant
WHERE a.to_silver AND b.line_id IS DISTINCT FROM a.line_id
"""
