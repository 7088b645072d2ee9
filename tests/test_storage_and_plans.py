"""Storage semantics, time parsing edge cases and physical-plan shape."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from inspectra.functions.columns import half_up_ratio, parse_first_format
from inspectra.operators import cleanse, quality, star
from inspectra.plans import jobs, layers
from inspectra.schemas import FACT_COLUMNS, INSPECTION_LOG_SCHEMA, INSPECTION_LOGS, TIMESTAMP_FORMATS
from inspectra.session import fresh_location
from inspectra.sources import tables


def test_timestamp_layouts(spark):
    cases = [
        ("2026-03-02T05:56:00", dt.datetime(2026, 3, 2, 5, 56)),
        ("02/03/2026 05:56:00", dt.datetime(2026, 3, 2, 5, 56)),
        ("2026-03-02T05:56:00.5", None),
        ("2026-03-02T05:56:00Z", None),
        ("2026-03-02T05:56:00+01:00", None),
        ("2026-03-02 05:56:00", None),
        ("2/03/2026 05:56:00", None),
        ("2026-3-02T05:56:00", None),
        (" 2026-03-02T05:56:00", None),
        ("0000-00-00T00:00:00", None),
        ("31/02/2026 10:00:00", None),
        ("2026-03-02T24:00:00", None),
        ("2026-03-02T05:56:60", None),
        ("not recorded", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_first_format("t", TIMESTAMP_FORMATS)).collect()]
    assert got == [want for _, want in cases]


def test_parsing_ignores_the_session_time_zone(spark):
    # 02:30 on this day does not exist in New York (clocks jump to 03:30).
    df = spark.createDataFrame([("2026-03-08T02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_first_format("t", TIMESTAMP_FORMATS)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2026, 3, 8, 2, 30)


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(23, 40), (-23, 40), (1, 3), (2, 3), (5, 0), (None, 2), (1, 8)], "s long, n long")
    got = [r[0] for r in df.select(half_up_ratio("s", "n")).collect()]
    assert got == [0.58, -0.58, 0.33, 0.67, None, None, 0.13]


def test_keep_schema_write_refuses_a_different_schema(spark, sf_small):
    location = fresh_location(spark, "test-keep")
    silver = jobs.clean_inspections(spark, sf_small)
    tables.write_table(silver, location)
    with pytest.raises(tables.SchemaMismatch):
        tables.write_table(tables.read_raw(spark, sf_small, "defects"), location)
    tables.write_table(silver, location)
    back = tables.read_table(spark, location)
    assert back.count() == silver.count()
    assert [f.name for f in back.schema.fields] == silver.columns


def test_replace_schema_write_replaces_rows_and_columns(spark, sf_small):
    location = fresh_location(spark, "test-replace")
    tables.write_table(jobs.fact_inspections(spark, sf_small), location, overwrite_schema=True)
    perf = jobs.agg_shift_performance(spark, sf_small)
    tables.write_table(perf, location, overwrite_schema=True)
    back = tables.read_table(spark, location)
    assert back.columns == perf.columns
    assert back.exceptAll(perf).count() == 0 and perf.exceptAll(back).count() == 0


def test_write_refuses_to_overwrite_its_own_input(spark, sf_small):
    location = fresh_location(spark, "test-self")
    tables.write_table(jobs.dim_station(spark, sf_small), location)
    with pytest.raises(ValueError):
        tables.write_table(tables.read_table(spark, location), location)


def test_partitioned_fact_reads_back_and_prunes(spark, sf_small):
    fact = jobs.fact_inspections(spark, sf_small)
    location = fresh_location(spark, "test-part")
    tables.write_partitioned(fact, location, "date_key")
    back = tables.read_partitioned(spark, location, fact.schema)
    assert back.columns == list(FACT_COLUMNS)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    day = fact.where(F.col("date_key").isNotNull()).first()["date_key"]
    picked = back.where(F.col("date_key") == day)
    assert "PartitionFilters: [isnotnull(date_key" in picked._jdf.queryExecution().executedPlan().toString()
    assert picked.count() == fact.where(F.col("date_key") == day).count()
    assert back.where(F.col("date_key").isNull()).count() == fact.where(F.col("date_key").isNull()).count()


def test_csv_round_trip_binds_columns_by_name(spark, sf_small):
    raw = tables.read_raw(spark, sf_small, INSPECTION_LOGS)
    location = fresh_location(spark, "test-csv")
    (raw.select(*reversed(raw.columns)).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(location))
    back = tables.read_csv(spark, location, INSPECTION_LOG_SCHEMA)
    assert back.columns == raw.columns
    empty_to_null = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                                 for c, t in raw.dtypes])
    assert back.exceptAll(empty_to_null).count() == 0 and empty_to_null.exceptAll(back).count() == 0


def test_publish_appends_runs_without_touching_earlier_ones(spark, sf_small):
    history = fresh_location(spark, "test-history")
    results = spark.createDataFrame(
        quality.evaluate_rules(jobs.clean_inspections(spark, sf_small)).collect(), quality.RULE_RESULT_SCHEMA
    )
    quality.publish_results(results, history, "007")
    quality.publish_results(results, history, "008")
    quality.publish_results(results, history, "008")
    back = quality.read_results_history(spark, history)
    assert back.count() == 8
    assert {r[0] for r in back.select("run_id").distinct().collect()} == {"007", "008"}
    assert {r[0] for r in back.select("context").distinct().collect()} == {"InspectionLogsDQ"}


def test_require_quality_names_every_failed_rule(spark, sf_small):
    with pytest.raises(quality.QualityCheckFailed) as err:
        jobs.require_quality(spark, sf_small)
    for rule in quality.inspection_rules():
        assert rule.name in str(err.value)


def test_require_quality_passes_clean_input_through(spark, sf_small):
    silver = jobs.clean_inspections(spark, sf_small).where(
        "vin IS NOT NULL AND length(vin) = 17 AND timestamp IS NOT NULL AND inspection_duration_seconds >= 0"
    )
    assert quality.require_quality(silver) is silver


def test_gated_refresh_writes_nothing_when_a_rule_fails(spark, sf_small):
    warehouse = fresh_location(spark, "test-gate")
    results = layers.quality_gated_refresh(spark, sf_small, warehouse, run_id="gate")
    assert results.count() == 4 and results.where("NOT passed").count() > 0
    assert tables.stored_schema(spark, tables.table_path(warehouse, layers.SILVER) + "/inspection_logs") is None
    assert tables.stored_schema(spark, tables.table_path(warehouse, layers.GOLD) + "/fact_inspections") is None


def test_full_refresh_is_repeatable_and_registers_gold(spark, sf_small):
    warehouse = fresh_location(spark, "test-refresh")
    first = {r[0]: r[1] for r in layers.full_refresh(spark, sf_small, warehouse, run_id="a").collect()}
    second = {r[0]: r[1] for r in layers.full_refresh(spark, sf_small, warehouse, run_id="b").collect()}
    assert first == second and len(first) == 9
    assert spark.sql("SELECT count(*) FROM fact_inspections").first()[0] == first["fact_inspections"]
    history = quality.read_results_history(spark, tables.table_path(warehouse, layers.RESULTS))
    assert history.select("run_id").distinct().count() == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_broadcast_lookup(spark, sf_small):
    for name in ("clean_inspections", "agg_shift_performance", "star_join", "vehicle_inspection_history",
                 "station_duration_percentiles", "deduplicate_inspections"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    clean = _plan(jobs.clean_inspections(spark, sf_small))
    assert "BroadcastHashJoin" in clean and "SortMergeJoin" not in clean


def test_defective_filter_and_projection_reach_the_scan(spark, sf_small):
    plan = jobs.agg_daily_defects_by_model(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "inspection_logs.parquet" in line][0]
    assert "remarks" not in scan and "landed_at" not in scan


def test_deduplicate_keeps_null_ids_out_of_the_shuffle(spark):
    rows = [(None, "v", "s", "NONE", 1, None, "f", None, None)] * 3 + [(1, "v", "s", "NONE", 1, None, "f", None, None)]
    df = spark.createDataFrame(rows, "inspection_id long, vin string, station_id string, defect_id string, "
                                     "inspection_duration_seconds long, remarks string, source_file string, "
                                     "landed_at timestamp_ntz, timestamp timestamp_ntz")
    assert cleanse.deduplicate(df).count() == 4


def test_fresh_locations_are_unique(spark):
    assert fresh_location(spark, "x") != fresh_location(spark, "x")
    assert uuid.UUID(fresh_location(spark, "x").rsplit("-", 1)[1])


def test_star_join_with_date_dimension_equals_derived_parts(spark, sf_small):
    fact = jobs.fact_inspections(spark, sf_small)
    vehicle, station, defect = (jobs.dim_vehicle(spark, sf_small), jobs.dim_station(spark, sf_small),
                                jobs.dim_defect(spark, sf_small))
    joined = star.star_join(fact, vehicle, station, defect, jobs.dim_date(spark, sf_small))
    derived = star.star_join(fact, vehicle, station, defect)
    assert joined.exceptAll(derived).count() == 0 and derived.exceptAll(joined).count() == 0


def test_gated_refresh_raises_naming_failed_rules(spark, sf_small):
    warehouse = fresh_location(spark, "test-refresh-gate")
    with pytest.raises(quality.QualityCheckFailed) as err:
        layers.refresh(spark, sf_small, warehouse, gate=True, run_id="g")
    assert 'IsComplete "vin"' in str(err.value)
    assert tables.stored_schema(spark, tables.table_path(warehouse, layers.GOLD) + "/dim_date") is None


def test_lazy_gold_plans_equal_the_stored_gold_tables(spark, sf_small):
    warehouse = fresh_location(spark, "test-lazy-gold")
    layers.full_refresh(spark, sf_small, warehouse, run_id="lazy")
    silver = layers.build_silver(tables.read_raw_tables(spark, sf_small))
    lazy = layers.build_gold(silver)
    for name, df in lazy.items():
        stored = tables.read_table(spark, tables.table_path(tables.table_path(warehouse, layers.GOLD), name))
        assert stored.columns == df.columns, name
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0, name


def test_enrich_keeps_the_matched_key_and_every_fact_row(spark, sf_small):
    fact = jobs.fact_inspections(spark, sf_small)
    out = star.enrich(fact, jobs.dim_station(spark, sf_small), "station_id", ["zone_name"], keep_key_as="dim_station_id")
    assert out.count() == fact.count()
    assert out.where("dim_station_id IS NOT NULL AND dim_station_id <> station_id").count() == 0
    assert out.where("dim_station_id IS NULL AND zone_name IS NOT NULL").count() == 0


def test_refresh_from_csv_bronze_equals_refresh_from_parquet(spark, sf_small):
    bronze = fresh_location(spark, "test-bronze-csv")
    for name, df in tables.read_raw_tables(spark, sf_small).items():
        (df.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{bronze}/{name}.csv"))
    from_csv = fresh_location(spark, "test-wh-csv")
    from_parquet = fresh_location(spark, "test-wh-parquet")
    csv_counts = {r[0]: r[1] for r in layers.full_refresh(spark, bronze, from_csv, raw_fmt="csv").collect()}
    parquet_counts = {r[0]: r[1] for r in layers.full_refresh(spark, sf_small, from_parquet).collect()}
    assert csv_counts == parquet_counts
    for name in ("agg_shift_performance", "agg_station_bottlenecks"):
        a = tables.read_table(spark, f"{from_csv}/gold/{name}")
        b = tables.read_table(spark, f"{from_parquet}/gold/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_discover_tables_skips_working_and_empty_folders(spark, sf_small):
    root = fresh_location(spark, "test-discover")
    dims = jobs.dim_station(spark, sf_small)
    tables.write_table(dims, f"{root}/dim_station", overwrite_schema=True)
    tables.write_table(dims, f"{root}/_scratch", overwrite_schema=True)
    tables.write_table(dims.where("false"), f"{root}/empty_table", overwrite_schema=True)
    names = tables.discover_tables(spark, root)
    assert "dim_station" in names and "_scratch" not in names
    counts = {r[0]: r[1] for r in tables.register_tables(spark, root).collect()}
    assert counts["dim_station"] == dims.count()
    assert tables.discover_tables(spark, fresh_location(spark, "test-missing")) == []


def test_shuffle_lookup_never_matches_null_keys(spark):
    from inspectra.session import lookup_join

    # Made-up keys; one lookup key imitates the spread text given to NULL keys.
    fact = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "id long, k string")
    lookup = spark.createDataFrame([("a", 10), ("\u0000null:0", 20)], "lk string, v long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = lookup_join(fact, lookup, "k", "lk", max_rows=0)
        got = sorted((r["id"], r["v"]) for r in out.collect())
        assert "SortMergeJoin" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(1, None), (2, 10), (3, None)]


def test_published_results_are_never_replaced(spark, sf_small):
    history = fresh_location(spark, "test-history")
    results = spark.createDataFrame(
        quality.evaluate_rules(jobs.clean_inspections(spark, sf_small)).collect(), quality.RULE_RESULT_SCHEMA
    )
    quality.publish_results(results, history, "1", context="first")
    quality.publish_results(results, history, "1", context="second")
    quality.publish_results(results.withColumn("failed_rows", F.lit(-1).cast("long")), history, "1", context="first")
    back = quality.read_results_history(spark, history)
    assert {(r["context"], r["count"]) for r in back.groupBy("context").count().collect()} == {("first", 4), ("second", 4)}
    assert back.where("failed_rows < 0").count() == 0


def test_a_table_cut_short_is_replaced(spark):
    from pathlib import Path

    path = fresh_location(spark, "test-cut-short")
    rows = spark.range(1000)
    tables.write_table(rows, path)
    for part in Path(path.removeprefix("file:")).glob("*.parquet"):
        part.write_bytes(part.read_bytes()[:-40])  # deliberately damaged for the test
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    tables.write_table(rows, path)
    assert tables.read_table(spark, path).count() == 1000


def test_a_trailing_line_break_is_no_timestamp(spark):
    from inspectra.functions.columns import ISO_FORMAT, SLASH_FORMAT, matches_layout, parse_first_format

    rows = spark.createDataFrame([("2026-03-02T10:00:00\n",), ("02/03/2026 10:00:00\n",)], "t string")
    found = rows.select(
        parse_first_format("t", (ISO_FORMAT, SLASH_FORMAT)), matches_layout("t", ISO_FORMAT), matches_layout("t", SLASH_FORMAT)
    )
    assert [tuple(r) for r in found.collect()] == [(None, False, False)] * 2


def test_a_master_that_grows_in_place_is_checked_afresh(spark):
    from inspectra.session import fits_broadcast

    path = fresh_location(spark, "test-growing")
    spark.range(5).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), 100)
    spark.range(5000).write.mode("append").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), 100)


def test_rework_reports_leave_out_redeliveries_and_failed_scans(spark):
    from inspectra.operators import reports

    rows = [(1, "V1", "S", "PNT-01", 10, "2026-03-02 10:00:00"), (1, "V1", "S", "PNT-01", 10, "2026-03-02 10:00:00"),
            (2, "NOREAD", "S", "PNT-01", 10, "2026-03-02 10:00:00"), (3, "NOREAD", "S", "PNT-01", 10, "2026-03-02 11:00:00"),
            (4, "V1", "S", "UNKNOWN", 10, "2026-03-02 10:30:00"), (5, "V1", "S", "NONE", 10, "2026-03-02 11:00:00")]
    silver = spark.createDataFrame(
        rows, "inspection_id long, vin string, station_id string, defect_id string, inspection_duration_seconds long, t string"
    ).withColumn("timestamp", F.col("t").cast("timestamp_ntz")).drop("t")
    assert reports.repeat_defects_by_vehicle(silver).count() == 0
    assert [tuple(r)[:3] for r in reports.rework_time_by_station(silver).collect()] == [("S", 1, 1)]
    assert [tuple(r)[:4] for r in reports.rework_cycle_time(silver).collect()] == [("S", "PNT-01", 1, 1)]
