"""DuckDB SQL stating what the batch bookkeeping jobs return."""

from fleetlake.plans.events_sql import EVENT_CHECKS_CTE

# Feed intervals k = 0..191 from each feed's origin.
SPINE_CTE = """
spine AS (
  SELECT feed, k, origin + to_seconds(k * interval_seconds) AS interval_start,
         origin + to_seconds((k + 1) * interval_seconds) AS interval_end, seed + k AS seed
  FROM feed_configs, range(0, 192) r(k)
), spine_ids AS (
  SELECT *, strftime(interval_start AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS batch_id FROM spine
)"""

BATCH_METADATA_SQL = EVENT_CHECKS_CTE + ", " + SPINE_CTE + """
, counts AS (
  SELECT feed, batch_id, count(*) FILTER (WHERE is_valid) AS v, count(*) FILTER (WHERE NOT is_valid) AS c
  FROM checked GROUP BY ALL
)
SELECT s.feed, s.batch_id, s.interval_start, s.interval_end, s.seed, coalesce(v, 0) AS event_count,
       coalesce(c, 0) AS corrupted_count, coalesce(v, 0) + coalesce(c, 0) AS total_count
FROM spine_ids s LEFT JOIN counts USING (feed, batch_id)
"""

CUMULATIVE_MANIFEST_SQL = """
SELECT feed, batch_id, interval_start,
  sum(event_count + corrupted_count) OVER w AS running_events, batch_id AS last_batch_id,
  max(generation_time) OVER w AS last_updated
FROM batch_meta
WINDOW w AS (PARTITION BY feed ORDER BY interval_start, meta_path ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CURRENT_MANIFEST_SQL = """
WITH a AS (
  SELECT feed, arg_max(batch_id, (interval_start, meta_path)) AS last_batch_id,
         sum(event_count + corrupted_count) AS total_events, max(generation_time) AS last_updated
  FROM batch_meta GROUP BY feed
)
SELECT f.feed, a.last_batch_id, coalesce(a.total_events, 0) AS total_events, a.last_updated
FROM feed_configs f LEFT JOIN a USING (feed)
"""

FEED_HEALTH_SQL = """
WITH a AS (
  SELECT feed, count(*) AS batches, max(generation_time) AS last_batch_time, max(interval_end) AS last_interval_end
  FROM batch_meta WHERE generation_time <= TIMESTAMPTZ '2024-01-03 00:30:00+00' GROUP BY feed
)
SELECT f.feed, coalesce(a.batches, 0) AS batches, a.last_batch_time, a.last_interval_end,
  round(greatest((epoch_us(TIMESTAMPTZ '2024-01-03 00:30:00+00') - epoch_us(a.last_batch_time)) / 1e6, 0), 1)
    AS idle_seconds
FROM feed_configs f LEFT JOIN a USING (feed)
"""

ROLLING_VOLUME_CHECK_SQL = """
WITH r AS (
  SELECT m.feed, m.batch_id, count(*) OVER w AS frame, avg(m.event_count) OVER w AS rolling_mean,
         CAST(f.number_of_companies * f.drivers_per_company * f.event_rate_per_driver AS DOUBLE) AS expected
  FROM batch_meta m LEFT JOIN feed_configs f USING (feed)
  WINDOW w AS (PARTITION BY m.feed ORDER BY m.interval_start, m.meta_path ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT feed, batch_id, CAST(frame AS INTEGER) AS frame, rolling_mean, expected,
       CASE WHEN frame >= 10 THEN abs(rolling_mean - expected) <= 0.1 * expected END AS within
FROM r
"""

FEED_CADENCE_SQL = """
WITH r AS (
  SELECT feed, batch_id,
    (epoch_us(generation_time) - epoch_us(lag(generation_time) OVER (PARTITION BY feed ORDER BY generation_time, batch_id)))
      / 1e6 AS gap_seconds,
    (epoch_us(interval_end) - epoch_us(interval_start)) / 1e6 AS schedule_seconds,
    event_count + corrupted_count AS records
  FROM batch_meta
)
SELECT feed, batch_id, gap_seconds, schedule_seconds, abs(gap_seconds - schedule_seconds) <= 1 AS on_schedule,
       CASE WHEN gap_seconds <> 0 THEN records / gap_seconds END AS records_per_second
FROM r
"""

BATCH_LATENESS_SQL = """
SELECT feed, batch_id, interval_end, generation_time,
       (epoch_us(generation_time) - epoch_us(interval_end)) / 1e6 AS lateness_seconds
FROM batch_meta WHERE (epoch_us(generation_time) - epoch_us(interval_end)) / 1e6 > 60
"""

BATCH_META_CONSISTENCY_SQL = """
WITH j AS (
  SELECT m.*, f.origin, f.interval_seconds, f.seed AS feed_seed,
         epoch_us(m.interval_start) - epoch_us(f.origin) AS off_us, f.interval_seconds * 1000000 AS w_us
  FROM batch_meta m LEFT JOIN feed_configs f USING (feed)
)
SELECT feed, batch_id,
  batch_id = strftime(interval_start AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS id_ok,
  epoch_us(interval_end) - epoch_us(interval_start) = w_us AS width_ok,
  (off_us % w_us = 0) AND off_us >= 0 AS aligned_ok,
  (off_us % w_us = 0) AND seed = feed_seed + off_us // w_us AS seed_ok,
  generation_time >= interval_end AS after_end_ok
FROM j
"""

VALIDATE_FEED_CONFIGS_SQL = """
WITH p AS (
  SELECT feed, list_sort(list_distinct(list_filter([
    CASE WHEN extra_keys IS NOT NULL THEN 'unknown_keys' END,
    CASE WHEN number_of_companies <= 0 THEN 'not_positive:number_of_companies' END,
    CASE WHEN drivers_per_company <= 0 THEN 'not_positive:drivers_per_company' END,
    CASE WHEN event_rate_per_driver <= 0 THEN 'not_positive:event_rate_per_driver' END,
    CASE WHEN coalesce(error_rate, 0) NOT BETWEEN 0 AND 1 THEN 'out_of_range:error_rate' END,
    CASE WHEN p_missing NOT BETWEEN 0 AND 1 THEN 'out_of_range:p_missing' END,
    CASE WHEN p_null NOT BETWEEN 0 AND 1 THEN 'out_of_range:p_null' END,
    CASE WHEN p_timestamp NOT BETWEEN 0 AND 1 THEN 'out_of_range:p_timestamp' END,
    CASE WHEN p_enum NOT BETWEEN 0 AND 1 THEN 'out_of_range:p_enum' END,
    CASE WHEN p_duplicate NOT BETWEEN 0 AND 1 THEN 'out_of_range:p_duplicate' END,
    CASE WHEN p_boundary NOT BETWEEN 0 AND 1 THEN 'out_of_range:p_boundary' END,
    CASE WHEN budget_enabled AND companies_per_batch NOT BETWEEN 1 AND 100 THEN 'out_of_range:companies_per_batch' END,
    CASE WHEN budget_enabled AND min_events < 1 THEN 'out_of_range:min_events' END,
    CASE WHEN budget_enabled AND max_events < min_events THEN 'out_of_range:max_events' END
  ], lambda x: x IS NOT NULL))) AS problems
  FROM feed_configs
)
SELECT feed, len(problems) = 0 AS ok, problems FROM p
"""

RECONCILE_BATCHES_SQL = EVENT_CHECKS_CTE + """
, landed AS (
  SELECT feed, batch_id, count(*) FILTER (WHERE is_valid) AS landed_valid,
         count(*) FILTER (WHERE NOT is_valid) AS landed_corrupt, count(DISTINCT path) - 1 AS rerun_files
  FROM checked GROUP BY ALL
), stored AS (
  SELECT feed, batch_id, sum(event_count) AS stored_valid, sum(corrupted_count) AS stored_corrupt
  FROM batch_meta GROUP BY ALL
)
SELECT coalesce(s.feed, l.feed) AS feed, coalesce(s.batch_id, l.batch_id) AS batch_id,
  s.stored_valid, s.stored_corrupt, l.landed_valid, l.landed_corrupt,
  CASE WHEN s.feed IS NOT NULL AND l.feed IS NOT NULL THEN 'both' WHEN s.feed IS NOT NULL THEN 'stored_only'
       ELSE 'landed_only' END AS status,
  coalesce(s.feed IS NOT NULL AND l.feed IS NOT NULL AND s.stored_valid = l.landed_valid
           AND s.stored_corrupt = l.landed_corrupt, false) AS counts_match,
  CAST(coalesce(l.rerun_files, 0) AS INTEGER) AS rerun_files
FROM stored s FULL OUTER JOIN landed l ON s.feed = l.feed AND s.batch_id = l.batch_id
"""

DEFECT_RATE_CHECK_SQL = EVENT_CHECKS_CTE + """
, a AS (SELECT feed, count(*) AS lines, count(*) FILTER (WHERE NOT is_valid) AS corrupt FROM checked GROUP BY feed)
, j AS (
  SELECT f.feed, coalesce(a.lines, 0) AS lines, coalesce(a.corrupt, 0) AS corrupt,
    coalesce(f.error_rate, 0) * (1 - (1 - f.p_missing) * (1 - f.p_null) * (1 - f.p_timestamp) * (1 - f.p_enum))
      AS expected
  FROM feed_configs f LEFT JOIN a USING (feed)
)
SELECT feed, lines, corrupt, CASE WHEN lines > 0 THEN corrupt / lines END AS observed, expected,
       CASE WHEN lines > 0 THEN abs(corrupt / lines - expected) <= 0.02 END AS within
FROM j
"""

DISTRIBUTION_CHECK_SQL = EVENT_CHECKS_CTE + """
, weights AS (
  SELECT * FROM (VALUES ('start driving', 0.40), ('stopped driving', 0.35), ('delivered', 0.25)) w(event_type, expected_share)
), counts AS (
  SELECT feed, event_type, count(*) AS n FROM checked WHERE is_valid GROUP BY ALL
), grid AS (
  SELECT f.feed, w.event_type, CAST(w.expected_share AS DOUBLE) AS expected_share, coalesce(c.n, 0) AS observed,
    CAST(f.number_of_companies * f.drivers_per_company * f.event_rate_per_driver * 192 AS DOUBLE) AS volume_expected
  FROM feed_configs f CROSS JOIN weights w LEFT JOIN counts c ON c.feed = f.feed AND c.event_type = w.event_type
), t AS (SELECT *, sum(observed) OVER (PARTITION BY feed) AS total FROM grid)
SELECT feed, event_type, observed, CASE WHEN total > 0 THEN observed / total END AS share, expected_share,
  abs(observed / nullif(total, 0) - expected_share) <= 0.02 AS share_ok, volume_expected,
  abs(total - volume_expected) <= 0.1 * volume_expected AS volume_ok
FROM t
"""

EVENT_TYPE_MIX_BY_COMPANY_SQL = EVENT_CHECKS_CTE + """
, one AS (
  SELECT driver_id, instant, arg_min(company_id, (event_id IS NULL, event_id, line_id)) AS company_id,
         arg_min(event_type, (event_id IS NULL, event_id, line_id)) AS event_type
  FROM checked WHERE is_valid GROUP BY driver_id, instant
)
SELECT company_id, CAST(instant AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'start driving') AS starts,
  count(*) FILTER (WHERE event_type = 'stopped driving') AS stops,
  count(*) FILTER (WHERE event_type = 'delivered') AS deliveries, count(DISTINCT driver_id) AS drivers
FROM one GROUP BY ALL
"""

LANDING_INVENTORY_SQL = """
WITH expected AS (
  SELECT 'companies' AS dataset, CAST(NULL AS VARCHAR) AS feed
  UNION ALL SELECT d, feed FROM feed_configs, (VALUES ('events'), ('batch_meta'), ('logs')) v(d)
), counted AS (
  SELECT * FROM landing_files WHERE NOT (regexp_extract(path, '([^/]*)$', 1) LIKE '\\_%' ESCAPE '\\'
                                         OR regexp_extract(path, '([^/]*)$', 1) LIKE '.%')
), a AS (
  SELECT dataset, feed, sum(size_bytes) AS bytes, count(*) AS files,
    count(DISTINCT CASE WHEN dataset = 'events' THEN nullif(regexp_extract(path, 'batch_id=([^/]+)', 1), '') END) AS batches,
    max(modified_at) AS last_modified, count(*) FILTER (WHERE size_bytes > 0) AS nonempty
  FROM counted GROUP BY ALL
)
SELECT e.dataset, e.feed, coalesce(a.nonempty, 0) > 0 AS present, coalesce(a.bytes, 0) AS bytes,
  coalesce(a.files, 0) AS files, CASE WHEN e.dataset = 'events' THEN coalesce(a.batches, 0) END AS batches,
  a.last_modified
FROM expected e LEFT JOIN a ON a.dataset = e.dataset AND a.feed IS NOT DISTINCT FROM e.feed
"""

# Batches landed in more than one file: copies compared as multisets of (line_no, line).
LANDED_RERUN_REPORT_SQL = r"""
WITH located AS (
  SELECT CASE WHEN regexp_extract(path, '(?:^|/)feed=([^/]+)/', 1) <> ''
              THEN regexp_extract(path, '(?:^|/)feed=([^/]+)/', 1)
              ELSE regexp_extract(path, '(?:^|/)(?:raw|logs)/([^/]+)/', 1) END AS feed,
         nullif(regexp_extract(path, 'batch_id=([^/]+)', 1), '') AS batch_id, path, line_no, line
  FROM event_lines
), per_file AS (
  SELECT feed, batch_id, path, count(*) AS n FROM located WHERE batch_id IS NOT NULL GROUP BY ALL
), copies AS (
  SELECT p.feed, p.batch_id, count(*) AS files, min(p.n) AS min_lines, max(p.n) AS max_lines,
         min(f.modified_at) AS first_modified, max(f.modified_at) AS last_modified
  FROM per_file p LEFT JOIN landing_files f ON p.path = f.path
  GROUP BY p.feed, p.batch_id HAVING count(*) > 1
), counted AS (
  SELECT l.feed, l.batch_id, l.line_no, l.line, l.path, count(*) AS c
  FROM located l JOIN copies c ON l.feed = c.feed AND l.batch_id = c.batch_id GROUP BY ALL
), pairs AS (
  SELECT feed, batch_id, line_no, line, count(*) AS in_files, min(c) AS c_min, max(c) AS c_max
  FROM counted GROUP BY ALL
), differing AS (
  SELECT p.feed, p.batch_id, count(*) FILTER (WHERE p.in_files < c.files OR p.c_min <> p.c_max) AS differing_lines
  FROM pairs p JOIN copies c ON p.feed = c.feed AND p.batch_id = c.batch_id GROUP BY ALL
)
SELECT c.feed, c.batch_id, CAST(c.files AS INTEGER) AS files, c.min_lines, c.max_lines,
       coalesce(d.differing_lines, 0) AS differing_lines, coalesce(d.differing_lines, 0) = 0 AS identical,
       c.first_modified, c.last_modified,
       (epoch_us(c.last_modified) - epoch_us(c.first_modified)) / 1e6 AS copy_lag_seconds
FROM copies c LEFT JOIN differing d ON c.feed = d.feed AND c.batch_id = d.batch_id
"""
