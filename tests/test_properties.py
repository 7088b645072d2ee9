"""Properties of the operators on the real tables, checked against brute-force versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from inspectra.operators import cleanse, marts, reports, star
from inspectra.schemas import DEFECTS, INSPECTION_LOGS, STATIONS, UNKNOWN_CODE, VEHICLES
from inspectra.sources import tables


def _inputs(spark, root):
    return {n: tables.read_raw(spark, root, n) for n in (INSPECTION_LOGS, VEHICLES, STATIONS, DEFECTS)}


def test_cleansing_keeps_rows_and_is_idempotent(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    logs, defects = raw[INSPECTION_LOGS], raw[DEFECTS]
    assert cleanse.clean_inspections(logs, defects).count() == logs.count()
    once = cleanse.fill_missing(cleanse.normalize_case(logs))
    twice = cleanse.fill_missing(cleanse.normalize_case(once))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    signed = cleanse.repair_sign(logs)
    assert signed.where(F.col("inspection_duration_seconds") < 0).count() == 0
    assert cleanse.repair_sign(signed).exceptAll(signed).count() == 0


def test_silver_codes_are_master_codes_or_unknown(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    silver = cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS])
    codes = {r[0] for r in silver.select("defect_id").distinct().collect()}
    master = {r[0] for r in raw[DEFECTS].select("defect_id").collect()}
    assert codes <= master | {UNKNOWN_CODE}


def test_deduplicate_keeps_one_row_per_id_and_every_null_id(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    silver = cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS])
    kept = cleanse.deduplicate(silver)
    ids = kept.where(F.col("inspection_id").isNotNull())
    assert ids.count() == ids.select("inspection_id").distinct().count()
    assert ids.count() == silver.where(F.col("inspection_id").isNotNull()).select("inspection_id").distinct().count()
    assert kept.where(F.col("inspection_id").isNull()).count() == silver.where(F.col("inspection_id").isNull()).count()
    again = cleanse.deduplicate(kept)
    assert again.exceptAll(kept).count() == 0 and kept.exceptAll(again).count() == 0


def test_weighted_marts_equal_marts_over_plain_star_rows(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    vehicle, station, defect = star.dim_vehicle(raw[VEHICLES]), star.dim_station(raw[STATIONS]), star.dim_defect(raw[DEFECTS])
    weighted = marts.weighted_star(fact, vehicle, station, defect)
    # Every plain star row stands for itself.
    plain = star.star_join(fact, vehicle, station, defect).withColumn("w", F.lit(1).cast("long"))
    for build in (marts.shift_performance, marts.daily_defects_by_model, marts.quality_by_color):
        a, b = build(weighted), build(plain)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, build.__name__
    a, b = marts.station_bottlenecks(weighted), marts.station_bottlenecks(plain)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mart_totals_match_defective_fact_rows_when_vehicle_keys_are_unique(spark, sf_small):
    raw = _inputs(spark, sf_small)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    unique_vehicles = raw[VEHICLES].dropDuplicates(["vin"])
    weighted = marts.weighted_star(fact, unique_vehicles, raw[STATIONS], raw[DEFECTS])
    defective = fact.where("is_defective_flag = 1 AND inspection_id IS NOT NULL").count()
    assert marts.daily_defects_by_model(weighted).agg(F.sum("total_defects")).first()[0] == defective
    assert marts.quality_by_color(weighted).agg(F.sum("defect_count")).first()[0] == defective


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = _inputs(spark, sf_small)
    vehicle, station, defect = raw[VEHICLES], raw[STATIONS], raw[DEFECTS]

    def perf(logs):
        fact = star.fact_inspections(cleanse.clean_inspections(logs, defect))
        return marts.agg_shift_performance(fact, vehicle, station, defect)

    a = perf(raw[INSPECTION_LOGS])
    b = perf(raw[INSPECTION_LOGS].repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_vehicles_within_five_percent(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    approx = {(r[0], r[1]): r[2] for r in reports.approx_distinct_vehicles_by_shift(fact).collect()}
    exact = {(r[0], r[1]): r[2] for r in
             fact.groupBy("date_key", "shift_number").agg(F.countDistinct("vin")).collect()}
    assert approx.keys() == exact.keys() and exact
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_station_percentiles_are_near_their_exact_positions(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    result = {r["station_id"]: r for r in reports.station_duration_percentiles(fact).collect()}
    durations = {}
    for r in fact.where(F.col("inspection_duration_seconds").isNotNull()).select(
            "station_id", "inspection_duration_seconds").collect():
        durations.setdefault(r[0], []).append(r[1])
    assert set(result) == set(durations)
    for station_id, values in durations.items():
        values.sort()
        n = len(values)
        row = result[station_id]
        assert row["durations"] == n
        for p, got in ((0.5, row["p50"]), (0.95, row["p95"])):
            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            window = values[max(0, int(target - slack) - 1): min(n, int(target + slack))]
            assert got in window, (station_id, p, got)


def test_defect_pareto_ranks_and_shares(spark, sf_small):
    raw = _inputs(spark, sf_small)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    rows = sorted(reports.defect_pareto(fact).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["cumulative_share"] == 1.0
    assert all(a["defect_count"] >= b["defect_count"] for a, b in zip(rows, rows[1:]))


def test_shuffle_join_fallback_gives_the_same_results(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    vehicle, station, defect = raw[VEHICLES], raw[STATIONS], raw[DEFECTS]

    def build(max_rows):
        silver = cleanse.clean_inspections(raw[INSPECTION_LOGS], defect, max_broadcast_rows=max_rows)
        weighted = marts.weighted_star(star.fact_inspections(silver), vehicle, station, defect, max_rows)
        return silver, marts.shift_performance(weighted), marts.daily_defects_by_model(weighted)

    broadcast = build(200_000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = build(0)
        plan = shuffled[1]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        for a, b in zip(broadcast, shuffled):
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_star_join_shuffle_path_keeps_null_vins_unmatched(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    broadcast = star.star_join(fact, raw[VEHICLES], raw[STATIONS], raw[DEFECTS])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = star.star_join(fact, raw[VEHICLES], raw[STATIONS], raw[DEFECTS], max_broadcast_rows=0)
        assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0
        assert shuffled.where("vin IS NULL AND model IS NOT NULL").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_one_pass_mart_totals_equal_the_separate_marts(spark, odd_dir):
    raw = _inputs(spark, odd_dir)
    fact = star.fact_inspections(cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]))
    weighted = marts.weighted_star(fact, raw[VEHICLES], raw[STATIONS], raw[DEFECTS])
    combined = marts.split_marts(marts.mart_totals(weighted))
    separate = {
        "agg_daily_defects_by_model": marts.daily_defects_by_model(weighted),
        "agg_station_bottlenecks": marts.station_bottlenecks(weighted),
        "agg_quality_by_color": marts.quality_by_color(weighted),
        "agg_shift_performance": marts.shift_performance(weighted),
    }
    for name, df in separate.items():
        other = combined[name]
        assert other.columns == df.columns, name
        assert other.exceptAll(df).count() == 0 and df.exceptAll(other).count() == 0, name


def test_samples_return_real_rows_up_to_their_limit(spark, odd_dir):
    from inspectra.plans import jobs

    logs = tables.read_raw(spark, odd_dir, INSPECTION_LOGS)
    preview = jobs.preview_rows(spark, odd_dir)
    assert preview.columns == logs.columns and preview.count() == min(5, logs.count())
    assert preview.exceptAll(logs).count() == 0
    sample = jobs.slash_timestamp_sample(spark, odd_dir)
    slashed = logs.where(F.col("timestamp").contains("/")).select("timestamp")
    assert sample.count() == min(10, slashed.count())
    assert sample.exceptAll(slashed).count() == 0


def test_results_do_not_depend_on_session_time_zone_or_ansi_mode(spark, sf_small):
    from inspectra.plans import jobs

    names = ("clean_inspections", "agg_shift_performance", "landing_lag_by_day", "rework_cycle_time")
    baseline = {n: getattr(jobs, n)(spark, sf_small).collect() for n in names}
    before = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        for n in names:
            other = getattr(jobs, n)(spark, sf_small).collect()
            assert sorted(map(repr, other)) == sorted(map(repr, baseline[n])), n
    finally:
        spark.conf.set("spark.sql.session.timeZone", before[0])
        spark.conf.set("spark.sql.ansi.enabled", before[1])
