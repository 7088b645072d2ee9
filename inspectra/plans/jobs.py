"""Named queries over a raw root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the four raw inputs as ``<name>.parquet``.  Queries that store
tables write them under a new folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra.operators import cleanse, marts, profiling, quality, reports, star, vehicles
from inspectra.plans import layers
from inspectra.schemas import (
    DEFECTS,
    FACT_COLUMNS,
    GOLD_TABLES,
    INSPECTION_LOGS,
    RAW_TABLES,
    SILVER_COLUMNS,
    STATIONS,
    VEHICLES,
)
from inspectra.session import fresh_location
from inspectra.sources import catalog, tables


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_raw(spark, root, name)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.clean_inspections(_raw(spark, root, INSPECTION_LOGS), _raw(spark, root, DEFECTS))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_inspections(_silver(spark, root))


def _dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        star.dim_vehicle(_raw(spark, root, VEHICLES)),
        star.dim_station(_raw(spark, root, STATIONS)),
        star.dim_defect(_raw(spark, root, DEFECTS)),
    )


# Cleansing steps on the raw log.

def fill_missing_defect_code(spark: SparkSession, root: str) -> DataFrame:
    """Raw log with a missing defect code replaced by NONE; every other value untouched."""
    return cleanse.fill_missing(_raw(spark, root, INSPECTION_LOGS), "defect_id")


def normalize_defect_case(spark: SparkSession, root: str) -> DataFrame:
    """Raw log with defect codes upper-cased (no trimming), so case variants become equal."""
    return cleanse.normalize_case(_raw(spark, root, INSPECTION_LOGS), "defect_id")


def conform_defect_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw log with every code that has no exact master match replaced by UNKNOWN."""
    return cleanse.conform_codes(_raw(spark, root, INSPECTION_LOGS), _raw(spark, root, DEFECTS), "defect_id")


def repair_duration_sign(spark: SparkSession, root: str) -> DataFrame:
    """Raw log with negative durations made positive; zero, NULL and long values kept."""
    return cleanse.repair_sign(_raw(spark, root, INSPECTION_LOGS))


def parse_inspection_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw log with event times parsed from the ISO or the day-first layout, else NULL."""
    return cleanse.parse_timestamps(_raw(spark, root, INSPECTION_LOGS))


def clean_inspections(spark: SparkSession, root: str) -> DataFrame:
    """The Silver log: all cleansing steps, one row per raw row."""
    return _silver(spark, root)


def deduplicate_inspections(spark: SparkSession, root: str) -> DataFrame:
    """The Silver log with one row per inspection id (the latest) and every row without an id."""
    return cleanse.deduplicate(_silver(spark, root))


# Data quality.

def evaluate_inspection_rules(spark: SparkSession, root: str) -> DataFrame:
    """The four data-quality rules on the Silver log: failing rows and pass flag per rule."""
    return quality.evaluate_rules(_silver(spark, root))


def rule_failing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that fail at least one rule, with the failed rules listed, for review."""
    return quality.failing_rows(_silver(spark, root))


def rule_failures_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rule failures per event day and rule, to see when data quality changed."""
    return quality.rule_failures_by_day(_silver(spark, root))


def require_quality(spark: SparkSession, root: str) -> DataFrame:
    """The Silver log when every rule passes; raises QualityCheckFailed otherwise."""
    return quality.require_quality(_silver(spark, root))


def publish_rule_results(spark: SparkSession, root: str) -> DataFrame:
    """Rule results published twice (runs ``run-1`` and ``run-2``) into a new history table."""
    history = fresh_location(spark, "quality-history")
    results = quality.evaluate_rules(_silver(spark, root))
    results = spark.createDataFrame(results.collect(), quality.RULE_RESULT_SCHEMA)
    for run_id in ("run-1", "run-2"):
        quality.publish_results(results, history, run_id)
    return quality.read_results_history(spark, history)


# Profiling of the raw inputs.

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _raw(spark, root, name) for name in RAW_TABLES}


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """A first look at five raw log rows."""
    return profiling.preview(_raw(spark, root, INSPECTION_LOGS), 5)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw input."""
    return profiling.row_counts(_raw_tables(spark, root))


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Column names, positions and types of each raw input as stored, to spot drift."""
    stored = {name: tables.read_raw(spark, root, name, declared=False) for name in RAW_TABLES}
    return profiling.schema_report(spark, stored)


def distinct_defect_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct defect code values in the raw log and in the master, NULL included."""
    return profiling.distinct_values(
        {INSPECTION_LOGS: _raw(spark, root, INSPECTION_LOGS), DEFECTS: _raw(spark, root, DEFECTS)}, "defect_id"
    )


def orphan_defect_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw codes that match no master code even ignoring case (passes and NULL skipped)."""
    return profiling.orphan_keys(_raw(spark, root, INSPECTION_LOGS), _raw(spark, root, DEFECTS), "defect_id")


def duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Largest, smallest and mean raw duration over the whole log, before cleaning."""
    return profiling.numeric_summary(_raw(spark, root, INSPECTION_LOGS), "inspection_duration_seconds")


def slash_timestamp_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten raw time texts in the day-first layout, to see the second format."""
    return profiling.pattern_sample(_raw(spark, root, INSPECTION_LOGS), "timestamp", "%/%", 10)


def defect_code_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Raw code spellings with their upper-case form and row counts."""
    return profiling.spelling_variants(_raw(spark, root, INSPECTION_LOGS), "defect_id")


def duplicate_inspection_ids(spark: SparkSession, root: str) -> DataFrame:
    """Inspection ids on several raw rows, and whether those rows are exact copies."""
    return profiling.repeated_keys(_raw(spark, root, INSPECTION_LOGS), "inspection_id")


def master_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in a master table, which would multiply rows in joins to it."""
    return profiling.master_key_check(
        [
            (VEHICLES, _raw(spark, root, VEHICLES), "vin"),
            (STATIONS, _raw(spark, root, STATIONS), "station_id"),
            (DEFECTS, _raw(spark, root, DEFECTS), "defect_id"),
        ]
    )


def profile_raw_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The exploration profile of the raw inputs as one long table."""
    stored = {name: tables.read_raw(spark, root, name, declared=False) for name in RAW_TABLES}
    return profiling.profile_raw_inputs(spark, stored, stored[DEFECTS])


def timestamp_format_mix_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, raw times in the ISO layout, the day-first layout or neither."""
    return profiling.timestamp_format_mix(_raw(spark, root, INSPECTION_LOGS))


# Star schema.

def dim_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension: every master row as delivered."""
    return star.dim_vehicle(_raw(spark, root, VEHICLES))


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension: id, zone and inspection type."""
    return star.dim_station(_raw(spark, root, STATIONS))


def dim_defect(spark: SparkSession, root: str) -> DataFrame:
    """Defect dimension: code and severity."""
    return star.dim_defect(_raw(spark, root, DEFECTS))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date-and-shift pairs that occur in the Silver log, with their date parts."""
    return star.dim_date(_silver(spark, root))


def fact_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Inspection fact: one row per Silver row with date key, shift and defect flag."""
    return _fact(spark, root)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """The fact with all four dimensions, for reporting."""
    vehicle, station, defect = _dims(spark, root)
    return star.star_join(_fact(spark, root), vehicle, station, defect)


# Marts.

def _mart(spark: SparkSession, root: str, build) -> DataFrame:
    vehicle, station, defect = _dims(spark, root)
    return build(_fact(spark, root), vehicle, station, defect)


def agg_daily_defects_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Defective inspections per day and model, by severity bucket."""
    return _mart(spark, root, marts.agg_daily_defects_by_model)


def agg_station_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Duration statistics per day, station, zone and shift."""
    return _mart(spark, root, marts.agg_station_bottlenecks)


def agg_quality_by_color(spark: SparkSession, root: str) -> DataFrame:
    """Defective inspections per day, colour and severity."""
    return _mart(spark, root, marts.agg_quality_by_color)


def agg_shift_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per day and shift: inspections, defective inspections and mean duration."""
    return _mart(spark, root, marts.agg_shift_performance)


def shift_defect_rate(spark: SparkSession, root: str) -> DataFrame:
    """Defect rate per day and shift from the shift performance figures."""
    return marts.shift_defect_rate(agg_shift_performance(spark, root))


def zone_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Duration statistics per plant zone and shift over the whole period."""
    return marts.zone_bottlenecks(_fact(spark, root), star.dim_station(_raw(spark, root, STATIONS)))


# Reports.

def orphan_vins(spark: SparkSession, root: str) -> DataFrame:
    """Raw vins with no vehicle master row, with how often each occurs."""
    return reports.orphan_values(_raw(spark, root, INSPECTION_LOGS), _raw(spark, root, VEHICLES), "vin")


def orphan_stations(spark: SparkSession, root: str) -> DataFrame:
    """Raw station ids with no station master row, with how often each occurs."""
    return reports.orphan_values(_raw(spark, root, INSPECTION_LOGS), _raw(spark, root, STATIONS), "station_id")


def defect_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Share of inspections that found a defect, per vehicle model."""
    return reports.defect_rate_by_model(_fact(spark, root), _raw(spark, root, VEHICLES))


def daily_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of inspections that passed, per day."""
    return reports.daily_pass_rate(_fact(spark, root))


def unknown_code_rate_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how often its codes could not be matched to the master."""
    return reports.unknown_code_rate_by_station(_silver(spark, root))


def negative_duration_rate_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how often the raw duration is negative or missing."""
    return reports.negative_duration_rate_by_station(_raw(spark, root, INSPECTION_LOGS))


def vehicle_inspection_history(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: inspections, defective ones, first and last time, stations visited."""
    return reports.vehicle_inspection_history(_silver(spark, root))


def first_pass_yield_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the share of inspected vehicles that never had a defect."""
    return reports.first_pass_yield_by_model(_fact(spark, root), _raw(spark, root, VEHICLES))


def defect_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Defect codes ranked by frequency with their share and cumulative share."""
    return reports.defect_pareto(_fact(spark, root))


def defects_by_zone_and_severity(spark: SparkSession, root: str) -> DataFrame:
    """Defective inspections per plant zone and severity."""
    return reports.defects_by_zone_and_severity(
        _fact(spark, root), _raw(spark, root, STATIONS), _raw(spark, root, DEFECTS)
    )


def landing_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, late-arriving rows and the longest landing delay."""
    return reports.landing_lag_by_day(_silver(spark, root))


def approx_distinct_vehicles_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per day and shift (sketches, within 5%)."""
    return reports.approx_distinct_vehicles_by_shift(_fact(spark, root))


def station_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile duration per station."""
    return reports.station_duration_percentiles(_fact(spark, root))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Checks that the marts add up to the fact and Silver to the raw log."""
    vehicle, station, defect = _dims(spark, root)
    fact = _fact(spark, root)
    location = fresh_location(spark, "mart-totals")
    tables.write_table(marts.mart_totals(marts.mart_rows(fact, vehicle, station, defect)), location, overwrite_schema=True)
    built = marts.split_marts(tables.read_table(spark, location))
    return reports.mart_reconciliation(
        _raw(spark, root, INSPECTION_LOGS),
        fact,
        built["agg_shift_performance"],
        built["agg_daily_defects_by_model"],
        built["agg_quality_by_color"],
    )


# Layer jobs and storage.

def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Raw to Silver into a new warehouse folder; returns the stored Silver log."""
    warehouse = fresh_location(spark, "warehouse")
    return layers.bronze_to_silver(
        spark, root, tables.table_path(warehouse, layers.SILVER), tables.table_path(warehouse, layers.RESULTS)
    )


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Raw to Silver, then Silver to Gold into a new warehouse folder; returns the stored fact."""
    warehouse = fresh_location(spark, "warehouse")
    silver_root = tables.table_path(warehouse, layers.SILVER)
    layers.bronze_to_silver(spark, root, silver_root, tables.table_path(warehouse, layers.RESULTS))
    return layers.silver_to_gold(spark, silver_root, tables.table_path(warehouse, layers.GOLD))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a new warehouse folder; Gold row counts."""
    return layers.full_refresh(spark, root, fresh_location(spark, "warehouse"))


def quality_gated_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh that writes nothing when a rule fails; returns the rule results."""
    return layers.quality_gated_refresh(spark, root, fresh_location(spark, "warehouse"))


def register_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build Gold into a new warehouse folder, then register its tables by folder name."""
    warehouse = fresh_location(spark, "warehouse")
    layers.full_refresh(spark, root, warehouse)
    return tables.register_tables(spark, tables.table_path(warehouse, layers.GOLD))


# Shift figures for one day range, as an analyst would ask the registered Gold tables.
SHIFT_FIGURES_SQL = """
SELECT p.shift_number,
       sum(p.total_cars_inspected) AS inspections,
       sum(p.total_defective_cars) AS defective,
       count(*) AS days
FROM agg_shift_performance p
WHERE p.date_key BETWEEN :first_day AND :last_day
GROUP BY p.shift_number
"""


def query_gold_sql(spark: SparkSession, root: str) -> DataFrame:
    """Build and register Gold, then run a parameterised SQL query over it."""
    register_gold_tables(spark, root)
    return tables.query_gold(spark, SHIFT_FIGURES_SQL, {"first_day": 20000101, "last_day": 29991231})


def overwrite_replace_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact, then the shift mart over it at the same place; read back the mart."""
    location = fresh_location(spark, "gold-table")
    vehicle, station, defect = _dims(spark, root)
    fact = _fact(spark, root)
    tables.write_table(fact, location, overwrite_schema=True)
    tables.write_table(marts.agg_shift_performance(fact, vehicle, station, defect), location, overwrite_schema=True)
    return tables.read_table(spark, location)


def overwrite_keep_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the Silver log, try (and fail) to write the defect master over it, write the log again."""
    location = fresh_location(spark, "silver-table")
    silver = _silver(spark, root)
    tables.write_table(silver, location)
    try:
        tables.write_table(_raw(spark, root, DEFECTS), location)
    except tables.SchemaMismatch:
        pass
    else:
        raise AssertionError("a write with a different schema was accepted")
    tables.write_table(silver, location)
    return tables.read_table(spark, location).select(*SILVER_COLUMNS)


def write_fact_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by date_key and read it back in fact layout."""
    location = fresh_location(spark, "fact-by-date")
    fact = _fact(spark, root)
    schema = fact.schema
    tables.write_partitioned(fact, location, "date_key")
    return tables.read_partitioned(spark, location, schema).select(*FACT_COLUMNS)


# Delivery and operations reports.

def source_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows, rows failing a rule, unknown codes and late rows."""
    return reports.source_file_quality(_silver(spark, root))


def station_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Inspections and mean duration per station and hour of day."""
    return reports.station_hourly_load(_silver(spark, root))


def repeat_defects_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles on which the same real defect was found more than once."""
    return reports.repeat_defects_by_vehicle(_silver(spark, root))


def defect_rate_by_station_and_shift(spark: SparkSession, root: str) -> DataFrame:
    """Defect share per station and shift."""
    return reports.defect_rate_by_station_and_shift(_fact(spark, root))


def rework_time_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, time from a vehicle's first defect there to its next pass there."""
    return reports.rework_time_by_station(_silver(spark, root))


def rework_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Per station and code, time from each defective inspection to the vehicle's next pass there."""
    return reports.rework_cycle_time(_silver(spark, root))


def late_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, the event days its files touch, to size each incremental refresh."""
    return reports.late_file_impact(_silver(spark, root))


def model_defect_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per model, each defect code's count and share of the model's defective inspections."""
    return reports.model_defect_mix(_fact(spark, root), _raw(spark, root, VEHICLES))


def station_weekly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Inspections and mean duration per station and ISO week."""
    return reports.station_weekly_throughput(_silver(spark, root))


def defect_control_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each station's daily defect rate with its control limits."""
    return reports.defect_control_chart(_fact(spark, root))


def defects_found_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of defect codes found on the same vehicles, against chance."""
    return reports.defects_found_together(_silver(spark, root), _raw(spark, root, VEHICLES))


def waits_between_stations(spark: SparkSession, root: str) -> DataFrame:
    """How long vehicles take from one station to the next."""
    return reports.waits_between_stations(_silver(spark, root), _raw(spark, root, VEHICLES))


def vehicle_release_check(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, whether a defect is left that no later inspection cleared."""
    return reports.vehicle_release_check(_silver(spark, root), _raw(spark, root, VEHICLES), _raw(spark, root, DEFECTS))


def dashboard_vehicle_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles inspected and found defective by month, zone and model, with all subtotals."""
    return vehicles.vehicle_totals(_fact(spark, root), _raw(spark, root, VEHICLES), _raw(spark, root, STATIONS))


def recover_vehicle_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle that each misread number in the log must mean."""
    return vehicles.recover_vehicle_numbers(_raw(spark, root, INSPECTION_LOGS), _raw(spark, root, VEHICLES))


def unusual_durations(spark: SparkSession, root: str) -> DataFrame:
    """Inspections that took far longer than usual at their station."""
    return reports.unusual_durations(_silver(spark, root))


# Refreshes and stored Gold tables.

def quarantine_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the rows that pass every quality rule, with the others set aside."""
    return layers.quarantine_refresh(spark, root, fresh_location(spark, "warehouse"))


def lasting_gold_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue the stored Gold tables, and list their columns and rows from a session of its own."""
    warehouse = fresh_location(spark, "warehouse")
    layers.full_refresh(spark, root, warehouse)
    gold_root, catalogue = tables.table_path(warehouse, layers.GOLD), fresh_location(spark, "catalogue")
    catalog.catalogue_tables(spark, catalogue, {name: tables.table_path(gold_root, name) for name in GOLD_TABLES})
    return catalog.describe_catalogue(spark.newSession(), catalogue)
