"""Steps whose memory or shuffle must not outgrow the log."""

from __future__ import annotations

from inspectra.operators import marts, reports, star, vehicles
from inspectra.plans import layers
from inspectra.schemas import GOLD_FACT
from inspectra.session import fresh_location

SILVER = (
    "inspection_id long, vin string, station_id string, defect_id string, inspection_duration_seconds long, "
    "remarks string, source_file string, landed_at timestamp_ntz, timestamp timestamp_ntz"
)


def _tables(spark):
    silver = spark.createDataFrame([], SILVER).union(spark.sql(
        "SELECT id, concat('v', id % 3), concat('s', id % 2), if(id % 4 = 0, 'D1', 'NONE'), id * 10, NULL, 'f', "
        "timestamp_ntz'2026-03-02 08:00:00', timestamp_ntz'2026-03-02 07:00:00' + make_interval(0, 0, 0, 0, 0, id) FROM range(24)"
    ))
    master = spark.createDataFrame([("v0", "A", "t", "red"), ("v0", "B", "t", "red"), ("v1", "A", "t", "blue")],
                                   "vin string, model string, trim string, color string")
    stations = spark.createDataFrame([("s0", "Z", "auto")], "station_id string, zone_name string, inspection_type string")
    defects = spark.createDataFrame([("D1", "CRITICAL"), ("NONE", None)], "defect_id string, severity_level string")
    return silver, master, stations, defects


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_release_check_does_not_sort_the_log_to_combine_it(spark):
    silver, master, _, defects = _tables(spark)
    assert "SortAggregate" not in _plan(reports.vehicle_release_check(silver, master, defects))


def test_waits_hold_no_list_of_all_waits(spark):
    silver, master, _, _ = _tables(spark)
    found = reports.waits_between_stations(silver.union(silver), master)
    assert "percentile" not in _plan(found)
    # Two vehicles with eight visits each, three minutes apart and at alternate stations.
    assert {tuple(r) for r in found.collect()} == {("s0", "s1", 7, 180.0, 180, 180), ("s1", "s0", 7, 180.0, 180, 180)}


def test_vehicle_totals_keep_no_map_of_all_vehicles(spark):
    silver, master, stations, _ = _tables(spark)
    assert "bitmap" not in _plan(vehicles.vehicle_totals(star.fact_inspections(silver), master, stations))


def test_only_defective_rows_look_up_vehicle_attributes(spark):
    silver, *dims = _tables(spark)
    fact = star.fact_inspections(silver)
    rows = marts.mart_rows(fact, *dims, max_broadcast_rows=0)
    assert rows.where("is_defective_flag = 0 AND model IS NOT NULL").isEmpty()
    assert not rows.where("is_defective_flag = 1 AND model IS NOT NULL").isEmpty()
    plain = marts.split_marts(marts.mart_totals(marts.weighted_star(fact, *dims)))
    for name, mart in marts.split_marts(marts.mart_totals(rows)).items():
        assert sorted(map(str, mart.collect())) == sorted(map(str, plain[name].collect()))


def test_the_fact_of_a_log_kept_by_day_is_not_shuffled_again(spark):
    silver, *_ = _tables(spark)
    place = fresh_location(spark, "silver-log")
    layers.by_event_day(silver).write.partitionBy(layers.EVENT_DAY).parquet(place)
    fact = star.fact_inspections(spark.read.parquet(place))
    assert "Exchange" not in _plan(layers.dealt_by_date(GOLD_FACT, fact))
    assert "Exchange" in _plan(layers.dealt_by_date("dim_date", fact))
