"""Reports that rest on stored tables of their own: vehicle history, distinct vehicles and vehicle lookups."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inspectra.operators import cleanse, history, sketches, star
from inspectra.schemas import DEFECTS, INSPECTION_LOGS
from inspectra.session import fresh_location
from inspectra.sources import lookups, tables
from tests.oracle import bag

MASTER = "vin string, model string, trim string, color string"


@pytest.fixture(scope="module")
def fact(spark, sf_medium):
    raw = tables.read_raw_tables(spark, sf_medium)
    silver = cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS])
    location = fresh_location(spark, "fact")
    star.fact_inspections(silver).write.parquet(location)
    return tables.read_table(spark, location)


def test_vehicle_states_and_the_inspections_made_in_them(spark):
    first, second, third, fourth = (datetime(2026, month, 1) for month in (3, 4, 5, 6))
    deliveries = [
        (first, [("a", "m", "x", None), ("b", "m", "x", "red"), ("b", "m", "x", "blue"), ("c", "n", None, None), (None, "m", "x", "red")]),
        (second, [("a", "m", "y", None), ("b", "m", "x", "red"), ("c", "n", None, None)]),
        (third, [("a", "m", "x", None), ("b", "m", "x", "red")]),
        (fourth, [("a", "m", "x", None), ("b", "m", "x", "red"), ("c", "n", None, None)]),
    ]
    root = fresh_location(spark, "history")
    expected = {
        ("a", first, second, "m", "x", None), ("a", second, third, "m", "y", None), ("a", third, None, "m", "x", None),
        ("b", first, None, "m", "x", "red"), ("c", first, third, "n", None, None), ("c", fourth, None, "n", None, None),
    }
    for at, rows in deliveries:
        for _ in range(2):
            history.add_master_delivery(spark, spark.createDataFrame(rows, MASTER), at, root)
    history.add_master_delivery(spark, spark.createDataFrame(deliveries[1][1], MASTER), second, root)
    states = history.read_history(spark, root)
    assert bag(states.collect()) == bag(expected)

    seen = [("a", first, "NONE"), ("a", second - timedelta(seconds=1), "D"), ("a", second, "D"), ("a", first - timedelta(days=1), "D"),
            ("a", datetime(2027, 1, 1), "D"), ("c", third, "D"), ("b", None, "D"), (None, first, "D"), ("z", first, "D")]
    silver = spark.createDataFrame([(*row, "other") for row in seen], "vin string, timestamp timestamp_ntz, defect_id string, model string")
    counts = {(r.vin, r.valid_from): (r.inspections, r.defective) for r in history.inspections_by_state(states, silver).collect()}
    assert counts == {("a", first): (2, 1), ("a", second): (1, 1), ("a", third): (1, 1), ("b", first): (0, 0), ("c", first): (0, 0), ("c", fourth): (0, 0)}


def test_distinct_vehicles_of_weeks_and_months_come_from_the_mart(spark, fact):
    root = fresh_location(spark, "mart")
    parts = [fact.where(F.pmod(F.xxhash64("inspection_id"), F.lit(3)) == i) for i in range(2)]
    parts.append(fact.where("inspection_id IS NULL OR pmod(xxhash64(inspection_id), 3) = 2"))
    for part in [*parts, parts[0]]:
        sketches.add_to_vehicle_mart(spark, part, root)
    mart = sketches.read_vehicle_mart(spark, root)
    assert mart.count() == fact.where("date_key IS NOT NULL").select("date_key", "shift_number").distinct().count()

    exact = defaultdict(set)
    for row in fact.where("date_key IS NOT NULL").select("date_key", "shift_number", "vin").distinct().collect():
        day = date(row.date_key // 10000, row.date_key // 100 % 100, row.date_key % 100)
        for period, start in (("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            for shift in (row.shift_number, None):
                exact[period, start, shift].update({row.vin} - {None})
    found = {(r.period, r.first_day, r.shift_number): r.distinct_vehicles for r in sketches.distinct_vehicles_by_period(mart).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[key] - len(vins)) <= 0.05 * len(vins) for key, vins in exact.items())


def test_a_shift_without_vehicle_numbers_counts_none(spark):
    root = fresh_location(spark, "mart")
    rows = spark.createDataFrame([(20260301, 1, None), (None, 1, "v")], "date_key int, shift_number int, vin string")
    sketches.add_to_vehicle_mart(spark, rows, root)
    found = sketches.distinct_vehicles_by_period(sketches.read_vehicle_mart(spark, root)).collect()
    assert len(found) == 4
    assert {r.distinct_vehicles for r in found} == {0}


def test_a_lookup_gives_the_rows_of_the_wanted_vehicles(spark, fact):
    location = fresh_location(spark, "lookups")
    lookups.write_for_lookups(fact, location)
    stored = tables.read_table(spark, location)
    assert stored.count() == fact.count()
    vins = [r.vin for r in fact.where("vin IS NOT NULL").select("vin").distinct().orderBy("vin").collect()]
    wanted = [*random.Random(4).sample(vins, 25), "NOREAD", "nothing", None]
    found = bag(lookups.look_up(stored, [*wanted, wanted[0]]).collect())
    assert found == bag(fact.where(F.col("vin").isin([v for v in wanted if v])).collect())
    assert lookups.look_up(stored, [None]).collect() == []


def test_a_lookup_can_skip_most_of_the_table(spark):
    rows = spark.range(200_000).select(F.format_string("V%07d", F.pmod(F.xxhash64("id"), F.lit(50_000))).alias("vin"), F.col("id").alias("inspection_id"))
    hot = rows.withColumn("vin", F.when(F.col("inspection_id") % 3 == 0, "V0000001").otherwise(F.col("vin")))
    location = fresh_location(spark, "lookups")
    lookups.write_for_lookups(hot, location)
    groups = []
    for file in Path(location.removeprefix("file:")).glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups += [meta.row_group(i) for i in range(meta.num_row_groups)]
    holding = [g for g in groups if g.column(0).statistics.min <= "V0030000" <= g.column(0).statistics.max]
    assert len(groups) >= 4
    assert len(holding) == 1
    assert max(g.num_rows for g in groups) < 100_000
    plan = lookups.look_up(tables.read_table(spark, location), [f"V{i:07d}" for i in range(12)])._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(In(vin" in plan
