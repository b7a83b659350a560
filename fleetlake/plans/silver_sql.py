"""DuckDB SQL stating what the integrity, silver and quality jobs return."""

from fleetlake.plans.companies_sql import COMPANY_CHECKS_CTE
from fleetlake.plans.events_sql import EVENT_CHECKS_CTE

# Every non-blank event line with integrity flags, silver reasons and its silver verdict.
CLASSIFIED_CTE = EVENT_CHECKS_CTE + ", " + COMPANY_CHECKS_CTE + r"""
, joined AS (
  SELECT e.*, c.company_id IS NOT NULL AS known, c.created_at AS company_created_at,
    CASE WHEN regexp_full_match(e.batch_id, '\d{8}T\d{6}Z')
         THEN timezone('UTC', try_strptime(e.batch_id, '%Y%m%dT%H%M%SZ')) END AS interval_start
  FROM checked e LEFT JOIN companies c ON e.company_id = c.company_id
), assessed AS (
  SELECT *,
    CASE WHEN is_valid THEN list_sort(list_filter([
      CASE WHEN NOT known THEN 'unknown_company' END,
      CASE WHEN known AND (company_created_at IS NULL OR company_created_at >= interval_start) THEN 'not_onboarded' END,
      CASE WHEN interval_start IS NULL OR instant < interval_start OR instant >= interval_start + INTERVAL 900 SECOND
           THEN 'boundary_violation:timestamp' END
    ], lambda x: x IS NOT NULL)) ELSE [] END AS integrity_flags,
    list_sort(list_distinct(list_concat(quality_flags, list_filter([
      CASE WHEN k_company_id = 'string' AND NOT known THEN 'unknown_company' END,
      CASE WHEN k_company_id = 'string' AND known AND (company_created_at IS NULL OR company_created_at >= interval_start)
           THEN 'not_onboarded' END,
      CASE WHEN instant IS NOT NULL AND (interval_start IS NULL OR instant < interval_start
                                         OR instant >= interval_start + INTERVAL 900 SECOND)
           THEN 'boundary_violation:timestamp' END
    ], lambda x: x IS NOT NULL)))) AS reasons0
  FROM joined
), ranked AS (
  SELECT *, len(reasons0) = 0 AS accepted,
    CASE WHEN len(reasons0) = 0 THEN first_value(line_id) OVER (
      PARTITION BY len(reasons0) = 0, driver_id, instant ORDER BY event_id ASC NULLS LAST, line_id) END AS kept
  FROM assessed
), classified AS (
  SELECT *, accepted AND kept = line_id AS to_silver,
    CASE WHEN accepted AND kept <> line_id THEN ['duplicate'] ELSE reasons0 END AS reasons
  FROM ranked
)"""

CHECK_INTEGRITY_SQL = CLASSIFIED_CTE + """
SELECT line_id, company_id, batch_id, integrity_flags FROM assessed WHERE is_valid
"""

QUALITY_BREAKDOWN_SQL = CLASSIFIED_CTE + """
, g AS (
  SELECT array_to_string(list_sort(list_distinct(list_concat(quality_flags, integrity_flags))), ',') AS flags,
         count(*) AS record_count
  FROM assessed GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, flags ASC) AS INTEGER) AS rank,
       flags = '' AS quality_is_valid, flags, record_count
FROM g
"""

BRONZE_TO_SILVER_SQL = CLASSIFIED_CTE + """
SELECT event_id, driver_id, company_id, truck_id, event_type, instant AS "timestamp", feed, batch_id,
       CAST(instant AT TIME ZONE 'UTC' AS DATE) AS date, CAST(hour(instant AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM classified WHERE to_silver
"""

BRONZE_QUARANTINE_SQL = CLASSIFIED_CTE + """
SELECT line_id, path, line, reasons FROM classified WHERE NOT to_silver
"""

QUALITY_BY_HOUR_SQL = CLASSIFIED_CTE + """
SELECT feed, CAST(interval_start AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(interval_start AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE to_silver) AS silver, count(*) FILTER (WHERE NOT to_silver) AS quarantined,
       count(*) FILTER (WHERE NOT to_silver AND list_contains(reasons, 'duplicate')) AS duplicates,
       round(100.0 * count(*) FILTER (WHERE NOT to_silver) / count(*), 2) AS corrupt_pct
FROM classified GROUP BY ALL
"""

QUARANTINE_SUMMARY_SQL = CLASSIFIED_CTE + """
, totals AS (SELECT feed, count(*) AS n FROM classified GROUP BY feed)
, r AS (SELECT feed, unnest(reasons) AS reason FROM classified WHERE NOT to_silver)
SELECT r.feed, reason, count(*) AS lines, round(count(*) / any_value(t.n), 4) AS share
FROM r JOIN totals t ON r.feed = t.feed GROUP BY r.feed, reason
"""

COMPANY_DAILY_VOLUME_SQL = CLASSIFIED_CTE + """
SELECT company_id, feed, CAST(instant AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(instant AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS events,
       count(DISTINCT truck_id) AS trucks, min(instant) AS first_ts, max(instant) AS last_ts
FROM classified WHERE to_silver GROUP BY ALL
"""

SILVER_FRESHNESS_SQL = CLASSIFIED_CTE + """
, per_batch AS (
  SELECT feed, batch_id, max(interval_start + INTERVAL 900 SECOND) AS interval_end,
         count(*) FILTER (WHERE to_silver) AS silver, max(CASE WHEN to_silver THEN instant END) AS last_ts
  FROM classified WHERE batch_id IS NOT NULL GROUP BY ALL
), g AS (
  SELECT feed, count(*) AS landed_batches, count(*) FILTER (WHERE silver > 0) AS silver_batches,
         max(interval_end) AS last_landed_end, max(last_ts) AS last_silver_ts
  FROM per_batch GROUP BY feed
)
SELECT feed, landed_batches, silver_batches, landed_batches - silver_batches AS batches_without_silver,
       last_landed_end, last_silver_ts, (epoch_us(last_landed_end) - epoch_us(last_silver_ts)) / 1e6 AS lag_seconds
FROM g
"""

# The lowest-line_id clean and corrupt line of events and of companies, with its strict flags.
QUALITY_EXAMPLES_SQL = EVENT_CHECKS_CTE + ", " + COMPANY_CHECKS_CTE + """
, flagged AS (
  SELECT 'event' AS entity, line_id, line, quality_flags FROM checked
  UNION ALL
  SELECT 'company' AS entity, line_id, line, quality_flags FROM cchecked
), classed AS (
  SELECT *, CASE WHEN len(quality_flags) = 0 THEN 'clean' ELSE 'corrupt' END AS class FROM flagged
)
SELECT entity, class, min(line_id) AS line_id, arg_min(line, line_id) AS line, arg_min(quality_flags, line_id) AS flags
FROM classed GROUP BY entity, class
"""
