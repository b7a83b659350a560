"""DuckDB SQL stating what the activity reports return."""

from fleetlake.plans.batches_sql import BATCH_METADATA_SQL
from fleetlake.plans.companies_sql import COMPANY_CHECKS_CTE
from fleetlake.plans.logs_sql import LOG_CTE
from fleetlake.plans.silver_sql import BRONZE_TO_SILVER_SQL

# A driver's events up to and including each stop are one run; its first start opens the stint.
_STINTS_CTE = f"""
WITH silver AS ({BRONZE_TO_SILVER_SQL}), runs AS (
  SELECT *, count(*) FILTER (WHERE event_type = 'stopped driving') OVER (
    PARTITION BY driver_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM silver
), opened AS (
  SELECT *, min("timestamp") FILTER (WHERE event_type = 'start driving') OVER (PARTITION BY driver_id, run) AS started_at
  FROM runs
), stints AS (
  SELECT driver_id, arg_min(company_id, "timestamp") AS company_id, started_at,
         max("timestamp") FILTER (WHERE event_type = 'stopped driving') AS ended_at,
         count(*) FILTER (WHERE event_type = 'start driving') AS starts,
         count(*) FILTER (WHERE event_type = 'delivered') AS deliveries
  FROM opened WHERE "timestamp" >= started_at GROUP BY driver_id, run, started_at
)"""

DRIVING_STINTS_SQL = _STINTS_CTE + """
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM stints
"""

DRIVER_DAY_HOURS_SQL = _STINTS_CTE + """
, days AS (
  SELECT driver_id, epoch_us(started_at) AS s, epoch_us(ended_at) AS e, d * 86400000000 AS midnight
  FROM stints, range(19700, 19800) r(d)
  WHERE ended_at IS NOT NULL AND epoch_us(started_at) < (d + 1) * 86400000000 AND epoch_us(ended_at) > d * 86400000000
), parts AS (
  SELECT driver_id, midnight, greatest(s, midnight) AS s, least(e, midnight + 86400000000) AS e FROM days
)
SELECT driver_id, CAST(make_timestamp(midnight) AS DATE) AS date, sum(e - s) / 1e6 AS driving_seconds, count(*) AS parts,
       max(e - s) / 1e6 AS longest_seconds, timezone('UTC', make_timestamp(min(s))) AS first_start,
       timezone('UTC', make_timestamp(max(e))) AS last_end
FROM parts GROUP BY driver_id, midnight
"""

COMPANY_SILENCES_SQL = "WITH " + COMPANY_CHECKS_CTE + f"""
, silver AS ({BRONZE_TO_SILVER_SQL}), span AS (
  SELECT min(interval_start) AS s, max(interval_end) AS e FROM batch_meta
), watched AS (
  SELECT company_id, greatest(created_at, s) AS since, e FROM companies, span WHERE created_at < e
), points AS (
  SELECT company_id, since AS t, e FROM watched
  UNION ALL SELECT company_id, e, e FROM watched
  UNION ALL SELECT w.company_id, "timestamp", e FROM watched w JOIN silver USING (company_id) WHERE "timestamp" BETWEEN since AND e
), gaps AS (
  SELECT company_id, t AS silent_from, lead(t) OVER (PARTITION BY company_id ORDER BY t) AS silent_until, e FROM points
)
SELECT company_id, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds,
       silent_until = e AS ongoing
FROM gaps WHERE epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
"""

BATCH_INCIDENTS_SQL = f"""
WITH counted AS ({BATCH_METADATA_SQL}), entries AS (
  {LOG_CTE} SELECT *, regexp_extract(path, 'logs/([^/]+)/', 1) AS feed FROM entries
), found AS (
  SELECT c.feed, c.batch_id, c.interval_start, c.interval_end, list_sort(list_filter([
    CASE WHEN count(m.feed) = 0 THEN 'no_metadata' END,
    CASE WHEN bool_or(epoch_us(m.generation_time) - epoch_us(m.interval_end) > 60000000) THEN 'late' END,
    CASE WHEN bool_or(m.event_count <> c.event_count OR m.corrupted_count <> c.corrupted_count) THEN 'counts_differ' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM counted c LEFT JOIN batch_meta m ON m.feed = c.feed AND m.batch_id = c.batch_id GROUP BY ALL
)
SELECT f.feed, f.batch_id, f.interval_start, any_value(problems) AS problems,
       count(*) FILTER (WHERE level = 'warning') AS warnings,
       count(*) FILTER (WHERE level IN ('error', 'critical')) AS errors,
       arg_max(struct_pack(m := message), (ts, line_id)) FILTER (WHERE level IN ('error', 'critical')).m AS last_error
FROM found f LEFT JOIN entries e ON e.feed = f.feed AND ts >= f.interval_start AND ts < f.interval_end + INTERVAL 1 HOUR
WHERE len(problems) > 0 GROUP BY f.feed, f.batch_id, f.interval_start
"""
