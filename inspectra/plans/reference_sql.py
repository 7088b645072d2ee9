"""Reference SQL (DuckDB dialect) stating what each named query returns.

The statements run over views named after the raw inputs (inspection_logs,
vehicles, stations, defects).  They are written independently of the Spark
operators and used by the tests to check them.  Means are rounded half away
from zero with integer arithmetic, matching the operators' exact rounding.
Queries whose result is approximate or not fixed have no statement.
"""

from __future__ import annotations

# Silver log: fill, upper-case and conform codes; absolute durations; the two
# accepted time layouts, matched on the whole text.
SILVER_CTE = r"""
codes AS (SELECT DISTINCT defect_id FROM defects WHERE defect_id IS NOT NULL),
silver AS (
  SELECT l.inspection_id, l.vin, l.station_id,
         CASE WHEN c.defect_id IS NULL THEN 'UNKNOWN' ELSE c.defect_id END AS defect_id,
         abs(l.inspection_duration_seconds) AS inspection_duration_seconds,
         l.remarks, l.source_file, CAST(l.landed_at AS TIMESTAMP) AS landed_at,
         COALESCE(
           CASE WHEN regexp_full_match(l."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(l."timestamp", '%Y-%m-%dT%H:%M:%S') END,
           CASE WHEN regexp_full_match(l."timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(l."timestamp", '%d/%m/%Y %H:%M:%S') END
         ) AS "timestamp"
  FROM inspection_logs l
  LEFT JOIN codes c ON upper(coalesce(l.defect_id, 'NONE')) = c.defect_id
)"""

FACT_CTE = SILVER_CTE + r""",
fact AS (
  SELECT inspection_id, vin, station_id, defect_id,
         CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date_key,
         CAST(CASE WHEN hour("timestamp") >= 6 AND hour("timestamp") < 14 THEN 1
                   WHEN hour("timestamp") >= 14 AND hour("timestamp") < 22 THEN 2
                   ELSE 3 END AS INTEGER) AS shift_number,
         inspection_duration_seconds,
         CAST(CASE WHEN defect_id <> 'NONE' THEN 1 ELSE 0 END AS INTEGER) AS is_defective_flag
  FROM silver
)"""

STAR_CTE = FACT_CTE + r""",
star AS (
  SELECT f.*, v.model, v."trim", v.color, s.station_id AS dim_station_id, s.zone_name,
         s.inspection_type, d.severity_level,
         CAST(f.date_key // 10000 AS INTEGER) AS "year",
         CAST(f.date_key // 100 % 100 AS INTEGER) AS "month",
         CAST(f.date_key % 100 AS INTEGER) AS "day"
  FROM fact f
  LEFT JOIN vehicles v ON f.vin = v.vin
  LEFT JOIN stations s ON f.station_id = s.station_id
  LEFT JOIN defects d ON f.defect_id = d.defect_id
)"""


def _half_up(total: str, count: str) -> str:
    """SQL for total / count rounded half away from zero to 2 places (NULL on 0 count)."""
    return (
        f"CAST(sign({total}) * ((200 * abs({total}) + {count}) // (2 * nullif({count}, 0))) AS DOUBLE) / 100"
    )


RAW_COLUMNS = (
    'inspection_id, vin, station_id, defect_id, inspection_duration_seconds, "timestamp", remarks, '
    "source_file, CAST(landed_at AS TIMESTAMP) AS landed_at"
)
SILVER_COLUMNS = (
    'inspection_id, vin, station_id, defect_id, inspection_duration_seconds, remarks, source_file, '
    'landed_at, "timestamp"'
)

CLEAN_INSPECTIONS = f"WITH {SILVER_CTE} SELECT {SILVER_COLUMNS} FROM silver"

FILL_MISSING_DEFECT_CODE = """
SELECT inspection_id, vin, station_id, coalesce(defect_id, 'NONE') AS defect_id,
       inspection_duration_seconds, "timestamp", remarks, source_file, CAST(landed_at AS TIMESTAMP) AS landed_at
FROM inspection_logs"""

NORMALIZE_DEFECT_CASE = """
SELECT inspection_id, vin, station_id, upper(defect_id) AS defect_id,
       inspection_duration_seconds, "timestamp", remarks, source_file, CAST(landed_at AS TIMESTAMP) AS landed_at
FROM inspection_logs"""

CONFORM_DEFECT_CODES = """
WITH codes AS (SELECT DISTINCT defect_id FROM defects WHERE defect_id IS NOT NULL)
SELECT l.inspection_id, l.vin, l.station_id,
       CASE WHEN c.defect_id IS NULL THEN 'UNKNOWN' ELSE c.defect_id END AS defect_id,
       l.inspection_duration_seconds, l."timestamp", l.remarks, l.source_file,
       CAST(l.landed_at AS TIMESTAMP) AS landed_at
FROM inspection_logs l LEFT JOIN codes c ON l.defect_id = c.defect_id"""

REPAIR_DURATION_SIGN = """
SELECT inspection_id, vin, station_id, defect_id, abs(inspection_duration_seconds) AS inspection_duration_seconds,
       "timestamp", remarks, source_file, CAST(landed_at AS TIMESTAMP) AS landed_at
FROM inspection_logs"""

PARSE_INSPECTION_TIMESTAMPS = r"""
SELECT inspection_id, vin, station_id, defect_id, inspection_duration_seconds, remarks, source_file,
       CAST(landed_at AS TIMESTAMP) AS landed_at,
       COALESCE(
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') END,
         CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
              THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END) AS "timestamp"
FROM inspection_logs"""

DEDUPLICATE_INSPECTIONS = f"""
WITH {SILVER_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY inspection_id
    ORDER BY "timestamp" DESC NULLS LAST, landed_at DESC NULLS LAST, station_id DESC NULLS LAST,
             defect_id DESC NULLS LAST, vin DESC NULLS LAST, inspection_duration_seconds DESC NULLS LAST,
             remarks DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM silver WHERE inspection_id IS NOT NULL
)
SELECT {SILVER_COLUMNS} FROM ranked WHERE rn = 1
UNION ALL
SELECT {SILVER_COLUMNS} FROM silver WHERE inspection_id IS NULL"""

RULE_COUNTS_CTE = SILVER_CTE + """,
rule_rows AS (
  SELECT 1 AS pos, 'IsComplete "vin"' AS rule, 'vin' AS column_name, vin IS NULL AS failed FROM silver
  UNION ALL
  SELECT 2, 'ColumnLength "vin" = 17', 'vin', coalesce(length(vin) <> 17, true) FROM silver
  UNION ALL
  SELECT 3, 'IsComplete "timestamp"', 'timestamp', "timestamp" IS NULL FROM silver
  UNION ALL
  SELECT 4, 'ColumnValues "inspection_duration_seconds" >= 0', 'inspection_duration_seconds',
         coalesce(inspection_duration_seconds < 0, true) FROM silver
),
rule_names AS (
  SELECT * FROM (VALUES
    (1, 'IsComplete "vin"', 'vin'),
    (2, 'ColumnLength "vin" = 17', 'vin'),
    (3, 'IsComplete "timestamp"', 'timestamp'),
    (4, 'ColumnValues "inspection_duration_seconds" >= 0', 'inspection_duration_seconds')
  ) AS t(pos, rule, column_name)
),
rule_results AS (
  SELECT n.rule, n.column_name,
         CAST((SELECT count(*) FROM silver) AS BIGINT) AS total_rows,
         CAST(coalesce(sum(CASE WHEN r.failed THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed_rows
  FROM rule_names n LEFT JOIN rule_rows r ON r.pos = n.pos
  GROUP BY n.rule, n.column_name
)"""

EVALUATE_INSPECTION_RULES = f"""
WITH {RULE_COUNTS_CTE}
SELECT rule, column_name, total_rows, failed_rows, failed_rows = 0 AS passed FROM rule_results"""

PUBLISH_RULE_RESULTS = f"""
WITH {RULE_COUNTS_CTE}
SELECT 'InspectionLogsDQ' AS context, r.run_id, rule, column_name, total_rows, failed_rows,
       failed_rows = 0 AS passed
FROM rule_results, (VALUES ('run-1'), ('run-2')) AS r(run_id)"""

RULE_FAILING_ROWS = f"""
WITH {SILVER_CTE},
flagged AS (
  SELECT *, list_filter([
      CASE WHEN vin IS NULL THEN 'IsComplete "vin"' END,
      CASE WHEN coalesce(length(vin) <> 17, true) THEN 'ColumnLength "vin" = 17' END,
      CASE WHEN "timestamp" IS NULL THEN 'IsComplete "timestamp"' END,
      CASE WHEN coalesce(inspection_duration_seconds < 0, true)
           THEN 'ColumnValues "inspection_duration_seconds" >= 0' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM silver
)
SELECT {SILVER_COLUMNS}, failed_rules FROM flagged WHERE len(failed_rules) > 0"""

RULE_FAILURES_BY_DAY = f"""
WITH {SILVER_CTE},
dated AS (
  SELECT *, CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date_key
  FROM silver
),
rule_names AS (
  SELECT * FROM (VALUES
    (1, 'IsComplete "vin"'),
    (2, 'ColumnLength "vin" = 17'),
    (3, 'IsComplete "timestamp"'),
    (4, 'ColumnValues "inspection_duration_seconds" >= 0')
  ) AS t(pos, rule)
)
SELECT d.date_key, n.rule, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE CASE n.pos
            WHEN 1 THEN d.vin IS NULL
            WHEN 2 THEN coalesce(length(d.vin) <> 17, true)
            WHEN 3 THEN d."timestamp" IS NULL
            ELSE coalesce(d.inspection_duration_seconds < 0, true) END) AS BIGINT) AS failed_rows
FROM dated d CROSS JOIN rule_names n
GROUP BY d.date_key, n.rule"""

DIM_VEHICLE = 'SELECT vin, model, "trim", color FROM vehicles'
DIM_STATION = "SELECT station_id, zone_name, inspection_type FROM stations"
DIM_DEFECT = "SELECT defect_id, severity_level FROM defects"

DIM_DATE = f"""
WITH {FACT_CTE}
SELECT DISTINCT
  CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date_key,
  CAST(year("timestamp") AS INTEGER) AS "year", CAST(month("timestamp") AS INTEGER) AS "month",
  CAST(day("timestamp") AS INTEGER) AS "day",
  CAST(CASE WHEN hour("timestamp") >= 6 AND hour("timestamp") < 14 THEN 1
            WHEN hour("timestamp") >= 14 AND hour("timestamp") < 22 THEN 2 ELSE 3 END AS INTEGER) AS shift_number
FROM silver"""

FACT_INSPECTIONS = f"WITH {FACT_CTE} SELECT * FROM fact"

STAR_JOIN = f"WITH {STAR_CTE} SELECT * FROM star"

AGG_DAILY_DEFECTS_BY_MODEL = f"""
WITH {STAR_CTE}
SELECT date_key, model,
       CAST(count(*) FILTER (WHERE severity_level = 'CRITICAL') AS BIGINT) AS critical_defects,
       CAST(count(*) FILTER (WHERE severity_level = 'MINOR') AS BIGINT) AS minor_defects,
       CAST(count(*) FILTER (WHERE severity_level IS NULL) AS BIGINT) AS unknown_defects,
       CAST(count(inspection_id) AS BIGINT) AS total_defects
FROM star WHERE is_defective_flag = 1
GROUP BY date_key, model"""

AGG_STATION_BOTTLENECKS = f"""
WITH {STAR_CTE}
SELECT date_key, dim_station_id AS station_id, zone_name, shift_number,
       {_half_up("sum(inspection_duration_seconds)", "count(inspection_duration_seconds)")} AS avg_inspection_time,
       min(inspection_duration_seconds) AS min_inspection_time,
       max(inspection_duration_seconds) AS max_inspection_time
FROM star
GROUP BY date_key, dim_station_id, zone_name, shift_number"""

AGG_QUALITY_BY_COLOR = f"""
WITH {STAR_CTE}
SELECT date_key, color, coalesce(severity_level, 'UNKNOWN') AS severity_level,
       CAST(count(inspection_id) AS BIGINT) AS defect_count
FROM star WHERE is_defective_flag = 1
GROUP BY date_key, color, coalesce(severity_level, 'UNKNOWN')"""

SHIFT_PERFORMANCE_SELECT = f"""
SELECT date_key, shift_number,
       CAST(count(inspection_id) AS BIGINT) AS total_cars_inspected,
       CAST(sum(is_defective_flag) AS BIGINT) AS total_defective_cars,
       {_half_up("sum(inspection_duration_seconds)", "count(inspection_duration_seconds)")}
         AS avg_processing_time_sec
FROM star
GROUP BY date_key, shift_number"""

AGG_SHIFT_PERFORMANCE = f"WITH {STAR_CTE} {SHIFT_PERFORMANCE_SELECT}"

SHIFT_DEFECT_RATE = f"""
WITH {STAR_CTE}, perf AS ({SHIFT_PERFORMANCE_SELECT})
SELECT date_key, shift_number, total_cars_inspected, total_defective_cars,
       CAST(total_defective_cars AS DOUBLE) / nullif(total_cars_inspected, 0) AS defect_rate
FROM perf"""

ZONE_BOTTLENECKS = f"""
WITH {FACT_CTE}
SELECT s.zone_name, f.shift_number, CAST(count(*) AS BIGINT) AS inspections,
       {_half_up("sum(f.inspection_duration_seconds)", "count(f.inspection_duration_seconds)")} AS avg_inspection_time,
       min(f.inspection_duration_seconds) AS min_inspection_time,
       max(f.inspection_duration_seconds) AS max_inspection_time
FROM fact f LEFT JOIN stations s ON f.station_id = s.station_id
GROUP BY s.zone_name, f.shift_number"""

ROW_COUNTS = """
SELECT 'inspection_logs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM inspection_logs
UNION ALL SELECT 'vehicles', CAST(count(*) AS BIGINT) FROM vehicles
UNION ALL SELECT 'stations', CAST(count(*) AS BIGINT) FROM stations
UNION ALL SELECT 'defects', CAST(count(*) AS BIGINT) FROM defects"""

DISTINCT_DEFECT_CODES = """
SELECT DISTINCT 'inspection_logs' AS source, defect_id FROM inspection_logs
UNION ALL
SELECT DISTINCT 'defects' AS source, defect_id FROM defects"""

ORPHAN_DEFECT_CODES = """
SELECT DISTINCT l.defect_id FROM inspection_logs l
WHERE l.defect_id IS NOT NULL AND upper(l.defect_id) <> 'NONE'
  AND NOT EXISTS (SELECT 1 FROM defects d WHERE upper(d.defect_id) = upper(l.defect_id))"""

DURATION_SUMMARY = f"""
SELECT max(inspection_duration_seconds) AS max_duration, min(inspection_duration_seconds) AS min_duration,
       {_half_up("sum(inspection_duration_seconds)", "count(inspection_duration_seconds)")} AS avg_duration
FROM inspection_logs"""

DEFECT_CODE_SPELLINGS = """
SELECT upper(defect_id) AS normalized, defect_id AS spelling, CAST(count(*) AS BIGINT) AS row_count
FROM inspection_logs GROUP BY defect_id"""

DUPLICATE_INSPECTION_IDS = """
WITH copies AS (
  SELECT inspection_id, count(*) AS n FROM inspection_logs WHERE inspection_id IS NOT NULL
  GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT inspection_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM copies GROUP BY inspection_id HAVING sum(n) >= 2""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    'inspection_id, vin, station_id, defect_id, inspection_duration_seconds, "timestamp", remarks, '
    "source_file, landed_at",
)

MASTER_KEY_CHECK = """
WITH v AS (SELECT vin, count(*) AS n FROM vehicles WHERE vin IS NOT NULL GROUP BY vin, model, "trim", color),
s AS (SELECT station_id, count(*) AS n FROM stations WHERE station_id IS NOT NULL
      GROUP BY station_id, zone_name, inspection_type),
d AS (SELECT defect_id, count(*) AS n FROM defects WHERE defect_id IS NOT NULL
      GROUP BY defect_id, defect_description, severity_level)
SELECT 'vehicles' AS table_name, vin AS key_value, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows FROM v GROUP BY vin HAVING sum(n) >= 2
UNION ALL
SELECT 'stations', station_id, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT) FROM s
GROUP BY station_id HAVING sum(n) >= 2
UNION ALL
SELECT 'defects', defect_id, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT) FROM d
GROUP BY defect_id HAVING sum(n) >= 2"""

ORPHAN_VINS = """
SELECT l.vin, CAST(count(*) AS BIGINT) AS row_count FROM inspection_logs l
WHERE l.vin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vin = l.vin)
GROUP BY l.vin"""

ORPHAN_STATIONS = """
SELECT l.station_id, CAST(count(*) AS BIGINT) AS row_count FROM inspection_logs l
WHERE l.station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = l.station_id)
GROUP BY l.station_id"""

DEFECT_RATE_BY_MODEL = f"""
WITH {FACT_CTE}
SELECT v.model, CAST(count(*) AS BIGINT) AS inspections, CAST(sum(f.is_defective_flag) AS BIGINT) AS defective,
       CAST(sum(f.is_defective_flag) AS DOUBLE) / count(*) AS defect_rate
FROM fact f LEFT JOIN vehicles v ON f.vin = v.vin
GROUP BY v.model"""

DAILY_PASS_RATE = f"""
WITH {FACT_CTE}
SELECT date_key, CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(*) FILTER (WHERE is_defective_flag = 0) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE is_defective_flag = 0) AS DOUBLE) / count(*) AS pass_rate
FROM fact GROUP BY date_key"""

UNKNOWN_CODE_RATE_BY_STATION = f"""
WITH {SILVER_CTE}
SELECT station_id, CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(*) FILTER (WHERE defect_id = 'UNKNOWN') AS BIGINT) AS unknown_codes,
       CAST(count(*) FILTER (WHERE defect_id = 'UNKNOWN') AS DOUBLE) / count(*) AS unknown_rate
FROM silver GROUP BY station_id"""

NEGATIVE_DURATION_RATE_BY_STATION = """
SELECT station_id, CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(*) FILTER (WHERE inspection_duration_seconds < 0) AS BIGINT) AS negative_durations,
       CAST(count(*) FILTER (WHERE inspection_duration_seconds IS NULL) AS BIGINT) AS missing_durations,
       CAST(count(*) FILTER (WHERE inspection_duration_seconds < 0) AS DOUBLE) / count(*) AS negative_rate
FROM inspection_logs GROUP BY station_id"""

TIMESTAMP_FORMAT_MIX_BY_STATION = r"""
WITH t AS (
  SELECT station_id,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') END IS NOT NULL AS iso,
    CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END IS NOT NULL AS slash
  FROM inspection_logs
)
SELECT station_id,
       CAST(count(*) FILTER (WHERE iso) AS BIGINT) AS iso_rows,
       CAST(count(*) FILTER (WHERE NOT iso AND slash) AS BIGINT) AS slash_rows,
       CAST(count(*) FILTER (WHERE NOT iso AND NOT slash) AS BIGINT) AS unparsed_rows
FROM t GROUP BY station_id"""

VEHICLE_INSPECTION_HISTORY = f"""
WITH {SILVER_CTE}
SELECT vin, CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(*) FILTER (WHERE defect_id <> 'NONE') AS BIGINT) AS defective,
       min("timestamp") AS first_inspected_at, max("timestamp") AS last_inspected_at,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations_visited
FROM silver WHERE vin IS NOT NULL GROUP BY vin"""

FIRST_PASS_YIELD_BY_MODEL = f"""
WITH {FACT_CTE},
per_vin AS (SELECT vin, max(is_defective_flag) AS any_defect FROM fact WHERE vin IS NOT NULL GROUP BY vin),
models AS (SELECT DISTINCT vin, model FROM vehicles WHERE vin IS NOT NULL)
SELECT m.model, CAST(count(*) AS BIGINT) AS vehicles_inspected,
       CAST(count(*) FILTER (WHERE p.any_defect = 0) AS BIGINT) AS vehicles_clean,
       CAST(count(*) FILTER (WHERE p.any_defect = 0) AS DOUBLE) / count(*) AS first_pass_yield
FROM per_vin p JOIN models m ON p.vin = m.vin
GROUP BY m.model"""

DEFECT_PARETO = f"""
WITH {FACT_CTE},
counts AS (SELECT defect_id, count(*) AS defect_count FROM fact WHERE is_defective_flag = 1 GROUP BY defect_id),
ranked AS (
  SELECT defect_id, defect_count,
         row_number() OVER (ORDER BY defect_count DESC, defect_id ASC) AS rnk,
         sum(defect_count) OVER () AS total,
         sum(defect_count) OVER (ORDER BY defect_count DESC, defect_id ASC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM counts
)
SELECT defect_id, CAST(defect_count AS BIGINT) AS defect_count, CAST(rnk AS INTEGER) AS "rank",
       CAST(defect_count AS DOUBLE) / total AS share, CAST(cum AS DOUBLE) / total AS cumulative_share
FROM ranked"""

DEFECTS_BY_ZONE_AND_SEVERITY = f"""
WITH {FACT_CTE}
SELECT s.zone_name, coalesce(d.severity_level, 'UNKNOWN') AS severity_level, CAST(count(*) AS BIGINT) AS defect_count
FROM fact f
LEFT JOIN stations s ON f.station_id = s.station_id
LEFT JOIN defects d ON f.defect_id = d.defect_id
WHERE f.is_defective_flag = 1
GROUP BY s.zone_name, coalesce(d.severity_level, 'UNKNOWN')"""

LANDING_LAG_BY_DAY = f"""
WITH {SILVER_CTE}
SELECT CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date_key,
       CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(*) FILTER (WHERE date_diff('second', "timestamp", landed_at) > 86400) AS BIGINT) AS late_rows,
       CAST(max(date_diff('second', "timestamp", landed_at)) AS BIGINT) AS max_lag_seconds
FROM silver WHERE "timestamp" IS NOT NULL
GROUP BY 1"""

MART_RECONCILIATION = f"""
WITH {STAR_CTE},
f AS (SELECT count(inspection_id) AS ids, sum(is_defective_flag) AS flags,
             count(*) FILTER (WHERE is_defective_flag = 1 AND inspection_id IS NOT NULL) AS def_ids FROM fact),
st AS (SELECT count(inspection_id) AS ids, sum(is_defective_flag) AS flags,
              count(inspection_id) FILTER (WHERE is_defective_flag = 1) AS def_ids FROM star)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       CAST(expected AS BIGINT) = CAST(actual AS BIGINT) AS ok
FROM (
  SELECT 'silver_rows' AS check_name, (SELECT count(*) FROM inspection_logs) AS expected,
         (SELECT count(*) FROM silver) AS actual
  UNION ALL SELECT 'shift_inspections', (SELECT ids FROM f), (SELECT ids FROM st)
  UNION ALL SELECT 'shift_defects', (SELECT flags FROM f), (SELECT flags FROM st)
  UNION ALL SELECT 'model_defects', (SELECT def_ids FROM f), (SELECT def_ids FROM st)
  UNION ALL SELECT 'color_defects', (SELECT def_ids FROM f), (SELECT def_ids FROM st)
)"""

READ_INSPECTION_CSV = """
SELECT inspection_id, nullif(vin, '') AS vin, nullif(station_id, '') AS station_id,
       nullif(defect_id, '') AS defect_id, inspection_duration_seconds, nullif("timestamp", '') AS "timestamp",
       nullif(remarks, '') AS remarks, nullif(source_file, '') AS source_file,
       CAST(landed_at AS TIMESTAMP) AS landed_at
FROM inspection_logs"""

GOLD_ROW_COUNTS = f"""
WITH {STAR_CTE}
SELECT 'dim_vehicle' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM vehicles
UNION ALL SELECT 'dim_station', count(*) FROM stations
UNION ALL SELECT 'dim_defect', count(*) FROM defects
UNION ALL SELECT 'dim_date', count(*) FROM (
  SELECT DISTINCT date_key, shift_number FROM fact)
UNION ALL SELECT 'fact_inspections', count(*) FROM fact
UNION ALL SELECT 'agg_daily_defects_by_model', count(*) FROM (
  SELECT DISTINCT date_key, model FROM star WHERE is_defective_flag = 1)
UNION ALL SELECT 'agg_station_bottlenecks', count(*) FROM (
  SELECT DISTINCT date_key, dim_station_id, zone_name, shift_number FROM star)
UNION ALL SELECT 'agg_quality_by_color', count(*) FROM (
  SELECT DISTINCT date_key, color, coalesce(severity_level, 'UNKNOWN') FROM star WHERE is_defective_flag = 1)
UNION ALL SELECT 'agg_shift_performance', count(*) FROM (SELECT DISTINCT date_key, shift_number FROM star)"""


SOURCE_FILE_QUALITY = f"""
WITH {SILVER_CTE}
SELECT source_file, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE vin IS NULL OR coalesce(length(vin) <> 17, true) OR "timestamp" IS NULL
                                   OR coalesce(inspection_duration_seconds < 0, true)) AS BIGINT) AS failing_rows,
       CAST(count(*) FILTER (WHERE defect_id = 'UNKNOWN') AS BIGINT) AS unknown_codes,
       CAST(count(*) FILTER (WHERE date_diff('second', "timestamp", landed_at) > 86400) AS BIGINT) AS late_rows
FROM silver GROUP BY source_file"""

STATION_HOURLY_LOAD = f"""
WITH {SILVER_CTE}
SELECT station_id, CAST(hour("timestamp") AS INTEGER) AS "hour", CAST(count(*) AS BIGINT) AS inspections,
       {_half_up("sum(inspection_duration_seconds)", "count(inspection_duration_seconds)")} AS avg_duration
FROM silver WHERE "timestamp" IS NOT NULL
GROUP BY station_id, hour("timestamp")"""

# Each inspection of a readable vehicle with a known outcome once, however often it was delivered.
SEEN_CTE = """seen AS (
  SELECT DISTINCT inspection_id, vin, station_id, defect_id, inspection_duration_seconds, "timestamp"
  FROM silver WHERE vin <> 'NOREAD' AND defect_id <> 'UNKNOWN'
)"""


REPEAT_DEFECTS_BY_VEHICLE = f"""
WITH {SILVER_CTE}, {SEEN_CTE}
SELECT vin, defect_id, CAST(count(*) AS BIGINT) AS occurrences, min("timestamp") AS first_found_at,
       max("timestamp") AS last_found_at, CAST(count(DISTINCT station_id) AS BIGINT) AS stations
FROM seen WHERE vin IS NOT NULL AND defect_id NOT IN ('NONE', 'UNKNOWN')
GROUP BY vin, defect_id HAVING count(*) >= 2"""


DEFECT_RATE_BY_STATION_AND_SHIFT = f"""
WITH {FACT_CTE}
SELECT station_id, shift_number, CAST(count(*) AS BIGINT) AS inspections,
       CAST(sum(is_defective_flag) AS BIGINT) AS defective,
       CAST(sum(is_defective_flag) AS DOUBLE) / count(*) AS defect_rate
FROM fact GROUP BY station_id, shift_number"""


REWORK_TIME_BY_STATION = f"""
WITH {SILVER_CTE}, {SEEN_CTE},
events AS (SELECT * FROM seen WHERE vin IS NOT NULL AND station_id IS NOT NULL AND "timestamp" IS NOT NULL),
first_defect AS (
  SELECT vin, station_id, min("timestamp") AS first_defect_at FROM events WHERE defect_id <> 'NONE'
  GROUP BY vin, station_id
),
per_vehicle AS (
  SELECT d.vin, d.station_id, d.first_defect_at,
         (SELECT min(e."timestamp") FROM events e
          WHERE e.vin = d.vin AND e.station_id = d.station_id AND e.defect_id = 'NONE'
            AND e."timestamp" > d.first_defect_at) AS passed_at
  FROM first_defect d
),
lags AS (SELECT *, date_diff('second', first_defect_at, passed_at) AS lag FROM per_vehicle)
SELECT station_id, CAST(count(*) AS BIGINT) AS defective_vehicles, CAST(count(passed_at) AS BIGINT) AS reworked_vehicles,
       {_half_up("sum(lag)", "count(lag)")} AS avg_rework_seconds, CAST(max(lag) AS BIGINT) AS max_rework_seconds
FROM lags GROUP BY station_id"""


REWORK_CYCLE_TIME = f"""
WITH {SILVER_CTE}, {SEEN_CTE},
events AS (SELECT * FROM seen WHERE vin IS NOT NULL AND station_id IS NOT NULL AND "timestamp" IS NOT NULL),
cycles AS (
  SELECT e.station_id, e.defect_id,
         date_diff('second', e."timestamp",
                   (SELECT min(p."timestamp") FROM events p
                    WHERE p.vin = e.vin AND p.station_id = e.station_id AND p.defect_id = 'NONE'
                      AND p."timestamp" > e."timestamp")) AS lag
  FROM events e WHERE e.defect_id <> 'NONE'
)
SELECT station_id, defect_id, CAST(count(*) AS BIGINT) AS defects, CAST(count(lag) AS BIGINT) AS reworked,
       {_half_up("sum(lag)", "count(lag)")} AS avg_cycle_seconds, CAST(max(lag) AS BIGINT) AS max_cycle_seconds
FROM cycles GROUP BY station_id, defect_id"""


SHIFT_FIGURES_OVER_GOLD = f"""
WITH {STAR_CTE}, perf AS ({SHIFT_PERFORMANCE_SELECT})
SELECT shift_number, CAST(sum(total_cars_inspected) AS BIGINT) AS inspections,
       CAST(sum(total_defective_cars) AS BIGINT) AS defective, CAST(count(*) AS BIGINT) AS days
FROM perf WHERE date_key BETWEEN 20000101 AND 29991231
GROUP BY shift_number"""

# Stored layout of the four raw inputs, as Spark names the types.
SCHEMA_REPORT = """
SELECT * FROM (VALUES
  ('inspection_logs', 'inspection_id', 1, 'bigint', true),
  ('inspection_logs', 'vin', 2, 'string', true),
  ('inspection_logs', 'station_id', 3, 'string', true),
  ('inspection_logs', 'defect_id', 4, 'string', true),
  ('inspection_logs', 'inspection_duration_seconds', 5, 'bigint', true),
  ('inspection_logs', 'timestamp', 6, 'string', true),
  ('inspection_logs', 'remarks', 7, 'string', true),
  ('inspection_logs', 'source_file', 8, 'string', true),
  ('inspection_logs', 'landed_at', 9, 'timestamp_ntz', true),
  ('vehicles', 'vin', 1, 'string', true),
  ('vehicles', 'model', 2, 'string', true),
  ('vehicles', 'trim', 3, 'string', true),
  ('vehicles', 'color', 4, 'string', true),
  ('stations', 'station_id', 1, 'string', true),
  ('stations', 'zone_name', 2, 'string', true),
  ('stations', 'inspection_type', 3, 'string', true),
  ('defects', 'defect_id', 1, 'string', true),
  ('defects', 'defect_description', 2, 'string', true),
  ('defects', 'severity_level', 3, 'string', true)
) AS t(table_name, column_name, "position", data_type, nullable)"""


LATE_FILE_IMPACT = f"""
WITH {SILVER_CTE},
days AS (
  SELECT CAST(year(landed_at) * 10000 + month(landed_at) * 100 + day(landed_at) AS INTEGER) AS landing_date_key,
         CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS event_day
  FROM silver
)
SELECT landing_date_key, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT event_day) AS BIGINT) AS event_days,
       min(event_day) AS earliest_event_date_key, max(event_day) AS latest_event_date_key
FROM days GROUP BY landing_date_key"""


MODEL_DEFECT_MIX = f"""
WITH {FACT_CTE},
counts AS (
  SELECT v.model, f.defect_id, count(*) AS defect_count
  FROM fact f LEFT JOIN vehicles v ON f.vin = v.vin
  WHERE f.is_defective_flag = 1
  GROUP BY v.model, f.defect_id
)
SELECT model, defect_id, CAST(defect_count AS BIGINT) AS defect_count,
       CAST(defect_count AS DOUBLE) / sum(defect_count) OVER (PARTITION BY model) AS share_of_model
FROM counts"""


STATION_WEEKLY_THROUGHPUT = f"""
WITH {SILVER_CTE}
SELECT station_id, CAST(isoyear("timestamp") AS INTEGER) AS iso_year, CAST(week("timestamp") AS INTEGER) AS iso_week,
       count(*) AS inspections,
       {_half_up("sum(inspection_duration_seconds)", "count(inspection_duration_seconds)")} AS mean_duration_seconds
FROM silver GROUP BY ALL"""

DEFECT_CONTROL_CHART = f"""
WITH {FACT_CTE},
daily AS (
  SELECT station_id, date_key, count(*) AS n, CAST(sum(is_defective_flag) AS BIGINT) AS k
  FROM fact WHERE date_key IS NOT NULL GROUP BY ALL
),
overall AS (SELECT station_id, sum(n) AS all_n, sum(k) AS all_k FROM daily GROUP BY ALL),
charted AS (
  SELECT d.*, all_n, all_k, all_k / all_n AS centre, 3 * sqrt(all_k / all_n * (1 - all_k / all_n) / n) AS reach
  FROM daily d JOIN overall o ON d.station_id IS NOT DISTINCT FROM o.station_id
)
SELECT station_id, date_key, n AS inspections, k AS defective, k / n AS defect_rate, centre,
       greatest(centre - reach, 0) AS lower_limit, least(centre + reach, 1) AS upper_limit,
       CASE WHEN (k * all_n - n * all_k) ** 2 <= 9.0 * n * all_k * (all_n - all_k) THEN 'none'
            WHEN k * all_n > n * all_k THEN 'high' ELSE 'low' END AS signal
FROM charted"""

DEFECTS_FOUND_TOGETHER = f"""
WITH {SILVER_CTE},
known AS (SELECT DISTINCT vin, defect_id FROM silver WHERE vin IN (SELECT vin FROM vehicles)),
found AS (SELECT * FROM known WHERE defect_id NOT IN ('NONE', 'UNKNOWN')),
single AS (SELECT defect_id, count(*) AS n FROM found GROUP BY ALL),
pairs AS (
  SELECT a.defect_id AS defect_a, b.defect_id AS defect_b, count(*) AS n
  FROM found a JOIN found b ON a.vin = b.vin AND a.defect_id < b.defect_id GROUP BY ALL
)
SELECT defect_a, defect_b, p.n AS vehicles_both, a.n AS vehicles_a, b.n AS vehicles_b,
       p.n * (SELECT count(DISTINCT vin) FROM known) / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.defect_id = defect_a JOIN single b ON b.defect_id = defect_b"""

WAITS_BETWEEN_STATIONS = f"""
WITH {SILVER_CTE},
visits AS (
  SELECT DISTINCT vin, "timestamp" AS seen_at, station_id FROM silver
  WHERE "timestamp" IS NOT NULL AND station_id IS NOT NULL AND vin IN (SELECT vin FROM vehicles)
),
moves AS (
  SELECT station_id AS from_station_id, lead(station_id) OVER w AS to_station_id,
         date_diff('second', seen_at, lead(seen_at) OVER w) AS wait
  FROM visits WINDOW w AS (PARTITION BY vin ORDER BY seen_at, station_id)
)
SELECT from_station_id, to_station_id, count(*) AS moves, {_half_up("sum(wait)", "count(*)")} AS mean_wait_seconds,
       list_sort(list(wait))[CAST((count(*) + 1) // 2 AS BIGINT)] AS median_wait_seconds,
       max(wait) AS longest_wait_seconds
FROM moves WHERE to_station_id IS NOT NULL GROUP BY ALL"""

VEHICLE_RELEASE_CHECK = f"""
WITH {SILVER_CTE},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY vin, station_id ORDER BY "timestamp" DESC) AS place
  FROM silver WHERE "timestamp" IS NOT NULL AND defect_id <> 'UNKNOWN'
),
results AS (
  SELECT vin, station_id, max("timestamp") AS seen_at, bool_or(defect_id <> 'NONE') AS is_open,
         bool_or(defect_id <> 'NONE' AND defect_id IN (SELECT defect_id FROM defects WHERE severity_level = 'CRITICAL'))
           AS is_critical
  FROM ranked WHERE place = 1 GROUP BY ALL
)
SELECT v.vin, count(*) FILTER (is_open) AS open_stations, count(*) FILTER (is_critical) AS open_critical,
       max(seen_at) AS last_inspected_at, count(seen_at) > 0 AND count(*) FILTER (is_open) = 0 AS releasable
FROM (SELECT DISTINCT vin FROM vehicles) v LEFT JOIN results r ON r.vin = v.vin GROUP BY v.vin"""


DASHBOARD_VEHICLE_TOTALS = f"""
WITH {FACT_CTE},
placed AS (
  SELECT f.vin, CAST(f.date_key // 100 AS INTEGER) AS "month", s.zone_name, v.model, is_defective_flag
  FROM fact f JOIN vehicles v ON f.vin = v.vin LEFT JOIN stations s ON f.station_id = s.station_id
)
SELECT "month", zone_name, model, grouping("month") = 1 AS all_months, grouping(zone_name) = 1 AS all_zones,
       grouping(model) = 1 AS all_models, count(DISTINCT vin) AS vehicles_inspected,
       count(DISTINCT vin) FILTER (is_defective_flag = 1) AS vehicles_defective,
       count(DISTINCT vin) FILTER (is_defective_flag = 1) / count(DISTINCT vin) AS defective_share
FROM placed GROUP BY CUBE ("month", zone_name, model)
HAVING count(*) > 0"""

RECOVER_VEHICLE_NUMBERS = """
WITH misread AS (
  SELECT vin, count(*) AS row_count, upper(trim(vin, ' ')) AS plain FROM inspection_logs
  WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL) GROUP BY vin
),
known AS (SELECT DISTINCT vin, upper(trim(vin, ' ')) AS plain FROM vehicles WHERE vin IS NOT NULL),
matches AS (
  SELECT m.vin, k.vin AS candidate FROM misread m JOIN known k ON m.plain = k.plain
  UNION
  SELECT m.vin, k.vin FROM misread m JOIN known k ON m.plain = k.plain[:16]
  WHERE length(m.plain) = 16 AND length(k.plain) = 17
)
SELECT m.vin, any_value(row_count) AS row_count, count(candidate) AS candidates,
       CASE WHEN count(candidate) = 1 THEN min(candidate) END AS matched_vin
FROM misread m LEFT JOIN matches c ON m.vin = c.vin GROUP BY m.vin"""


UNUSUAL_DURATIONS = f"""
WITH {SILVER_CTE},
placed AS (
  SELECT station_id, inspection_duration_seconds AS d, row_number() OVER (PARTITION BY station_id ORDER BY d) AS place,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM silver WHERE d IS NOT NULL
),
quartiles AS (
  SELECT station_id, min(d) FILTER (place = (n + 3) // 4) AS q1, min(d) FILTER (place = (n + 1) // 2) AS q2,
         min(d) FILTER (place = (3 * n + 3) // 4) AS q3
  FROM placed GROUP BY station_id
)
SELECT inspection_id, vin, s.station_id, defect_id, "timestamp", inspection_duration_seconds, q2 AS usual_seconds,
       q3 + 3 * (q3 - q1) AS limit_seconds
FROM silver s JOIN quartiles q ON s.station_id IS NOT DISTINCT FROM q.station_id
WHERE inspection_duration_seconds > q3 + 3 * (q3 - q1)"""


def reference_sql() -> dict[str, str]:
    """Reference statement per query name, for the queries whose result is fixed."""
    return {
        "clean_inspections": CLEAN_INSPECTIONS,
        "bronze_to_silver": CLEAN_INSPECTIONS,
        "overwrite_keep_schema": CLEAN_INSPECTIONS,
        "stream_clean_inspections": CLEAN_INSPECTIONS,
        "fill_missing_defect_code": FILL_MISSING_DEFECT_CODE,
        "normalize_defect_case": NORMALIZE_DEFECT_CASE,
        "conform_defect_codes": CONFORM_DEFECT_CODES,
        "repair_duration_sign": REPAIR_DURATION_SIGN,
        "parse_inspection_timestamps": PARSE_INSPECTION_TIMESTAMPS,
        "deduplicate_inspections": DEDUPLICATE_INSPECTIONS,
        "stream_deduplicated_inspections": DEDUPLICATE_INSPECTIONS,
        "evaluate_inspection_rules": EVALUATE_INSPECTION_RULES,
        "quality_gated_refresh": EVALUATE_INSPECTION_RULES,
        "stream_rule_metrics": EVALUATE_INSPECTION_RULES,
        "publish_rule_results": PUBLISH_RULE_RESULTS,
        "rule_failing_rows": RULE_FAILING_ROWS,
        "rule_failures_by_day": RULE_FAILURES_BY_DAY,
        "dim_vehicle": DIM_VEHICLE,
        "dim_station": DIM_STATION,
        "dim_defect": DIM_DEFECT,
        "dim_date": DIM_DATE,
        "fact_inspections": FACT_INSPECTIONS,
        "silver_to_gold": FACT_INSPECTIONS,
        "write_fact_partitioned": FACT_INSPECTIONS,
        "star_join": STAR_JOIN,
        "agg_daily_defects_by_model": AGG_DAILY_DEFECTS_BY_MODEL,
        "agg_station_bottlenecks": AGG_STATION_BOTTLENECKS,
        "stream_station_bottlenecks": AGG_STATION_BOTTLENECKS,
        "agg_quality_by_color": AGG_QUALITY_BY_COLOR,
        "agg_shift_performance": AGG_SHIFT_PERFORMANCE,
        "stream_shift_performance": AGG_SHIFT_PERFORMANCE,
        "overwrite_replace_schema": AGG_SHIFT_PERFORMANCE,
        "shift_defect_rate": SHIFT_DEFECT_RATE,
        "zone_bottlenecks": ZONE_BOTTLENECKS,
        "row_counts": ROW_COUNTS,
        "distinct_defect_codes": DISTINCT_DEFECT_CODES,
        "orphan_defect_codes": ORPHAN_DEFECT_CODES,
        "duration_summary": DURATION_SUMMARY,
        "defect_code_spellings": DEFECT_CODE_SPELLINGS,
        "duplicate_inspection_ids": DUPLICATE_INSPECTION_IDS,
        "master_key_check": MASTER_KEY_CHECK,
        "orphan_vins": ORPHAN_VINS,
        "orphan_stations": ORPHAN_STATIONS,
        "defect_rate_by_model": DEFECT_RATE_BY_MODEL,
        "daily_pass_rate": DAILY_PASS_RATE,
        "unknown_code_rate_by_station": UNKNOWN_CODE_RATE_BY_STATION,
        "negative_duration_rate_by_station": NEGATIVE_DURATION_RATE_BY_STATION,
        "timestamp_format_mix_by_station": TIMESTAMP_FORMAT_MIX_BY_STATION,
        "vehicle_inspection_history": VEHICLE_INSPECTION_HISTORY,
        "first_pass_yield_by_model": FIRST_PASS_YIELD_BY_MODEL,
        "defect_pareto": DEFECT_PARETO,
        "defects_by_zone_and_severity": DEFECTS_BY_ZONE_AND_SEVERITY,
        "landing_lag_by_day": LANDING_LAG_BY_DAY,
        "mart_reconciliation": MART_RECONCILIATION,
        "read_inspection_csv": READ_INSPECTION_CSV,
        "full_refresh": GOLD_ROW_COUNTS,
        "refresh_after_stop": GOLD_ROW_COUNTS,
        "register_gold_tables": GOLD_ROW_COUNTS,
        "source_file_quality": SOURCE_FILE_QUALITY,
        "station_hourly_load": STATION_HOURLY_LOAD,
        "repeat_defects_by_vehicle": REPEAT_DEFECTS_BY_VEHICLE,
        "defect_rate_by_station_and_shift": DEFECT_RATE_BY_STATION_AND_SHIFT,
        "rework_time_by_station": REWORK_TIME_BY_STATION,
        "rework_cycle_time": REWORK_CYCLE_TIME,
        "late_file_impact": LATE_FILE_IMPACT,
        "model_defect_mix": MODEL_DEFECT_MIX,
        "query_gold_sql": SHIFT_FIGURES_OVER_GOLD,
        "schema_report": SCHEMA_REPORT,
        "station_weekly_throughput": STATION_WEEKLY_THROUGHPUT,
        "defect_control_chart": DEFECT_CONTROL_CHART,
        "defects_found_together": DEFECTS_FOUND_TOGETHER,
        "waits_between_stations": WAITS_BETWEEN_STATIONS,
        "vehicle_release_check": VEHICLE_RELEASE_CHECK,
        "dashboard_vehicle_totals": DASHBOARD_VEHICLE_TOTALS,
        "recover_vehicle_numbers": RECOVER_VEHICLE_NUMBERS,
        "unusual_durations": UNUSUAL_DURATIONS,
    }
