"""DuckDB SQL stating what the company-line jobs return, over views named like the stored tables."""

from fleetlake.plans.events_sql import TIME_PATTERN, ZONE_PATTERN

# Company lines parsed with kinds, texts, the creation instant, the lenient verdict, strict
# flags, and the first valid line of every id (``companies``). Ends inside a WITH list.
COMPANY_CHECKS_CTE = r"""
craw AS (
  SELECT line_id, path, line,
         coalesce(regexp_full_match(line, '\s*'), true) AS is_blank,
         CASE WHEN regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$') AND json_valid(line)
              THEN line::JSON END AS j
  FROM company_lines
), ckinds AS (
  SELECT line_id, path, line, is_blank, j IS NOT NULL AS is_object,
    CASE json_type(j, '$.company_id') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.company_id') IS NULL THEN 'absent' ELSE 'other' END END AS k_company_id,
    CASE json_type(j, '$.geography') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.geography') IS NULL THEN 'absent' ELSE 'other' END END AS k_geography,
    CASE json_type(j, '$.active') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.active') IS NULL THEN 'absent' ELSE 'other' END END AS k_active,
    CASE json_type(j, '$.created_at') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE CASE WHEN json_type(j, '$.created_at') IS NULL THEN 'absent' ELSE 'other' END END AS k_created_at,
    j->>'$.company_id' AS company_id, j->>'$.geography' AS geography, j->>'$.active' AS active,
    j->>'$.created_at' AS created_at
  FROM craw
), ctimed AS (
  SELECT *,
    CASE WHEN k_created_at = 'string' AND regexp_full_match(created_at, '""" + TIME_PATTERN + r"""')
         THEN try_cast(CASE WHEN regexp_matches(created_at, '""" + ZONE_PATTERN + r"""') THEN created_at
                            ELSE created_at || 'Z' END AS TIMESTAMPTZ) END AS c_instant,
    coalesce(regexp_matches(created_at, '""" + ZONE_PATTERN + r"""'), false) AS c_zoned
  FROM ckinds
), co AS (
  SELECT *,
    coalesce(is_object AND k_company_id IN ('string', 'absent')
      AND (k_geography = 'absent' OR (k_geography = 'string' AND geography = 'US'))
      AND k_active IN ('boolean', 'absent')
      AND (k_created_at = 'absent' OR (k_created_at = 'string' AND c_instant IS NOT NULL)), false) AS is_valid,
    CASE WHEN NOT is_object THEN ['unparseable_json'] ELSE list_sort(list_filter([
      CASE WHEN k_company_id = 'absent' THEN 'missing_field:company_id' END,
      CASE WHEN k_company_id = 'null' THEN 'null_value:company_id' END,
      CASE WHEN k_company_id NOT IN ('absent', 'null', 'string') THEN 'wrong_type:company_id' END,
      CASE WHEN k_geography = 'absent' THEN 'missing_field:geography' END,
      CASE WHEN k_geography = 'null' THEN 'null_value:geography' END,
      CASE WHEN k_geography NOT IN ('absent', 'null', 'string') THEN 'wrong_type:geography' END,
      CASE WHEN k_geography = 'string' AND geography <> 'US' THEN 'invalid_enum:geography' END,
      CASE WHEN k_active = 'absent' THEN 'missing_field:active' END,
      CASE WHEN k_active = 'null' THEN 'null_value:active' END,
      CASE WHEN k_active NOT IN ('absent', 'null', 'boolean') THEN 'wrong_type:active' END,
      CASE WHEN k_created_at = 'absent' THEN 'missing_field:created_at' END,
      CASE WHEN k_created_at = 'null' THEN 'null_value:created_at' END,
      CASE WHEN k_created_at NOT IN ('absent', 'null', 'string') THEN 'wrong_type:created_at' END,
      CASE WHEN k_created_at = 'string' AND NOT (c_instant IS NOT NULL AND c_zoned) THEN 'malformed_timestamp:created_at' END
    ], lambda x: x IS NOT NULL)) END AS quality_flags
  FROM ctimed
), cchecked AS (
  SELECT * FROM co WHERE NOT is_blank
), cfirst AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY line_id) AS rn
  FROM cchecked WHERE is_valid AND company_id IS NOT NULL
), companies AS (
  SELECT company_id, coalesce(geography, 'US') AS geography, coalesce(active = 'true', true) AS active,
         c_instant AS created_at, line_id
  FROM cfirst WHERE rn = 1
)"""

VALIDATE_COMPANIES_SQL = "WITH " + COMPANY_CHECKS_CTE + """
SELECT line_id, is_valid FROM cchecked
"""

FLAG_COMPANY_QUALITY_SQL = "WITH " + COMPANY_CHECKS_CTE + """
SELECT line_id, len(quality_flags) = 0 AS quality_is_valid, quality_flags FROM cchecked
"""

COMPANY_DIMENSION_SQL = "WITH " + COMPANY_CHECKS_CTE + """
SELECT company_id, geography, active, created_at, line_id FROM companies
"""

ELIGIBLE_COMPANIES_SQL = "WITH " + COMPANY_CHECKS_CTE + """
SELECT company_id, created_at, active, line_id FROM companies
WHERE created_at < TIMESTAMPTZ '2024-01-01 12:00:00+00'
"""

ELIGIBLE_COMPANY_COUNTS_SQL = "WITH " + COMPANY_CHECKS_CTE + """
, starts AS (SELECT DISTINCT interval_start FROM batch_meta)
SELECT s.interval_start,
  count(c.company_id) FILTER (WHERE c.created_at < s.interval_start) AS eligible,
  count(c.company_id) FILTER (WHERE c.created_at < s.interval_start
                               AND c.created_at >= s.interval_start - INTERVAL 900 SECOND) AS newly_eligible
FROM starts s LEFT JOIN companies c ON c.created_at < s.interval_start
GROUP BY s.interval_start
"""

QUALITY_PROFILE_COMPANIES_SQL = "WITH " + COMPANY_CHECKS_CTE + """
SELECT count(*) AS total,
  count(*) FILTER (WHERE is_object AND k_geography = 'absent') AS missing_geography,
  count(*) FILTER (WHERE is_object AND k_active = 'absent') AS missing_active,
  count(*) FILTER (WHERE is_object AND k_company_id = 'absent') AS missing_company_id,
  count(*) FILTER (WHERE is_object AND k_created_at = 'absent') AS missing_created_at,
  count(*) FILTER (WHERE is_object AND 'null' IN (k_company_id, k_geography, k_active, k_created_at)) AS with_null,
  count(*) FILTER (WHERE is_object AND k_geography <> 'absent' AND NOT (k_geography = 'string' AND geography = 'US'))
    AS bad_geography,
  count(*) FILTER (WHERE is_object AND k_created_at <> 'absent' AND NOT (k_created_at = 'string' AND c_instant IS NOT NULL))
    AS bad_time,
  count(*) FILTER (WHERE NOT is_object) AS unparseable,
  count(*) FILTER (WHERE NOT is_valid) AS any_issue,
  round(100.0 * count(*) FILTER (WHERE NOT is_valid) / count(*), 2) AS error_pct
FROM cchecked
"""

COMPANY_ROSTER_CONFLICTS_SQL = "WITH " + COMPANY_CHECKS_CTE + """
, keyed AS (SELECT * FROM cchecked WHERE is_object AND k_company_id = 'string' AND company_id <> '')
SELECT company_id, count(*) AS copies, count(*) FILTER (WHERE is_valid) AS valid_copies,
       count(DISTINCT line) AS distinct_contents, arg_min(line_id, (NOT is_valid, line_id)) AS kept_line_id
FROM keyed GROUP BY company_id HAVING count(*) >= 2
"""

APPEND_COMPANIES_SQL = "WITH " + COMPANY_CHECKS_CTE + """
, recs AS (SELECT *, k_company_id = 'string' AND company_id <> '' AS keyed FROM cchecked WHERE is_object)
, kept AS (
  SELECT arg_min(line_id, (NOT is_valid, line_id)) AS line_id FROM recs WHERE keyed GROUP BY company_id
)
SELECT line_id, company_id, line, is_valid FROM recs WHERE keyed AND line_id IN (SELECT line_id FROM kept)
UNION ALL
SELECT line_id, company_id, line, is_valid FROM recs WHERE NOT keyed
"""

# Companies per creation second and the gap to the previous wave against the hour (5%).
ONBOARDING_CADENCE_SQL = "WITH " + COMPANY_CHECKS_CTE + """
, dim AS (SELECT created_at FROM companies WHERE company_id <> '' AND created_at IS NOT NULL)
, waves AS (
  SELECT make_timestamptz(epoch_us(created_at) - (epoch_us(created_at) % 1000000)) AS wave_start, count(*) AS companies
  FROM dim GROUP BY 1
), g AS (
  SELECT *, (epoch_us(wave_start) - epoch_us(lag(wave_start) OVER (ORDER BY wave_start))) / 1e6 AS gap_seconds
  FROM waves
)
SELECT wave_start, companies, gap_seconds, abs(gap_seconds - 3600) <= 180 AS on_schedule FROM g
"""

# Every JSON-object company line: raw text, absent keys, lenient verdict and typed values.
READ_COMPANY_BRONZE_SQL = "WITH " + COMPANY_CHECKS_CTE + """
SELECT line_id, company_id, geography, active, created_at,
  list_sort(list_filter([
    CASE WHEN k_company_id = 'absent' THEN 'company_id' END, CASE WHEN k_geography = 'absent' THEN 'geography' END,
    CASE WHEN k_active = 'absent' THEN 'active' END, CASE WHEN k_created_at = 'absent' THEN 'created_at' END
  ], lambda x: x IS NOT NULL)) AS absent,
  is_valid,
  CASE WHEN is_valid THEN company_id END AS company_id_v,
  CASE WHEN is_valid THEN coalesce(geography, 'US') END AS geography_v,
  CASE WHEN is_valid THEN coalesce(active = 'true', true) END AS active_v,
  CASE WHEN is_valid THEN c_instant END AS created_at_v
FROM co WHERE is_object AND NOT is_blank
"""

# Drivers and trucks of interval 0 of the first feed (lowest name): companies created before its origin.
EXPAND_ROSTER_SQL = "WITH " + COMPANY_CHECKS_CTE + """
, f AS (SELECT * FROM feed_configs ORDER BY feed LIMIT 1)
, e AS (
  SELECT c.company_id, row_number() OVER (ORDER BY c.line_id) - 1 AS company_seq, f.drivers_per_company AS d, f.seed
  FROM companies c, f WHERE c.created_at < f.origin
), r AS (SELECT *, unnest(range(0, d)) AS seq FROM e)
SELECT company_id, company_seq, CAST(seq AS INTEGER) AS seq, printf('DRV-%s-%03d', company_id, seq) AS driver_id,
       printf('TRK-%d-%04d', seed, company_seq * d + seq) AS truck_id
FROM r
"""
