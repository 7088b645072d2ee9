"""A twelve-row inspection log with every cleansing case, and the results it must give.

All rows below are made up for the test: three vehicles, three stations, four
defect codes and a log covering each shift boundary, both time layouts, a
missing and a lower-case code, the text ``null``, an unknown code, an unknown
station, a short and a missing vin, an unparseable time, a repeated row and a
missing id.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inspectra.operators import cleanse, marts, profiling, quality, star
from inspectra.schemas import DEFECT_SCHEMA, INSPECTION_LOG_SCHEMA, STATION_SCHEMA, VEHICLE_SCHEMA

LANDED = dt.datetime(2025, 1, 4, 0, 0, 0)

LOG_ROWS = [
    (1, "VIN00000000000001", "ST-001", "NONE", 100, "2025-01-02T06:00:00"),
    (2, "VIN00000000000001", "ST-001", None, -500, "2025-01-02T13:59:59"),
    (3, "VIN00000000000002", "ST-001", "d001", 101, "02/01/2025 10:00:00"),
    (4, "VIN00000000000002", "ST-011", "D003", 700, "2025-01-02T14:00:00"),
    (4, "VIN00000000000002", "ST-011", "D003", 700, "2025-01-02T14:00:00"),
    (5, "VIN00000000000001", "ST-011", "none", 0, "02/01/2025 21:59:59"),
    (6, "VIN00000000000001", "ST-011", "ERR-999", 60, "2025-01-02T22:00:00"),
    (7, "VIN00000000000002", "ST-001", "null", None, "2025-01-03T05:59:59"),
    (8, "SHORTVIN", "ST-999", "D001", 30, "2025-01-03T06:00:00"),
    (9, None, "ST-998", "D003", 50, "2025-01-03T07:00:00"),
    (10, "VIN00000000000001", "ST-001", "D001", 20, "not-a-time"),
    (None, "VIN00000000000002", "ST-001", "D900", 40, "2025-01-03T15:00:00"),
]


@pytest.fixture(scope="module")
def golden(spark):
    logs = spark.createDataFrame(
        [r + (None, "f.csv", LANDED) for r in LOG_ROWS], INSPECTION_LOG_SCHEMA
    )
    vehicles = spark.createDataFrame(
        [
            ("VIN00000000000001", "Sedan", "Base", "Red"),
            ("VIN00000000000002", "SUV", "Sport", "Blue"),
            ("VIN00000000000003", "Truck", "Base", "Red"),
        ],
        VEHICLE_SCHEMA,
    )
    stations = spark.createDataFrame(
        [("ST-001", "Chassis", "automated"), ("ST-011", "Paint", "manual"), ("ST-026", "QA", "manual")],
        STATION_SCHEMA,
    )
    defects = spark.createDataFrame(
        [
            ("NONE", "Passed", "NONE"),
            ("D001", "Cosmetic fault", "MINOR"),
            ("D003", "Safety fault", "CRITICAL"),
            ("D900", "Severity outside the two buckets", "MAJOR"),
        ],
        DEFECT_SCHEMA,
    )
    silver = cleanse.clean_inspections(logs, defects)
    fact = star.fact_inspections(silver)
    weighted = marts.weighted_star(fact, star.dim_vehicle(vehicles), star.dim_station(stations),
                                   star.dim_defect(defects))
    return {"logs": logs, "vehicles": vehicles, "stations": stations, "defects": defects,
            "silver": silver, "fact": fact, "weighted": weighted}


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_fact(golden):
    got = rows(golden["fact"], "inspection_id", "defect_id", "date_key", "shift_number",
               "inspection_duration_seconds", "is_defective_flag")
    want = [
        (1, "NONE", 20250102, 1, 100, 0),
        (2, "NONE", 20250102, 1, 500, 0),
        (3, "D001", 20250102, 1, 101, 1),
        (4, "D003", 20250102, 2, 700, 1),
        (4, "D003", 20250102, 2, 700, 1),
        (5, "NONE", 20250102, 2, 0, 0),
        (6, "UNKNOWN", 20250102, 3, 60, 1),
        (7, "UNKNOWN", 20250103, 3, None, 1),
        (8, "D001", 20250103, 1, 30, 1),
        (9, "D003", 20250103, 1, 50, 1),
        (10, "D001", None, 3, 20, 1),
        (None, "D900", 20250103, 2, 40, 1),
    ]
    assert got == sorted(want, key=repr)


def test_dim_date(golden):
    got = rows(star.dim_date(golden["silver"]), "date_key", "year", "month", "day", "shift_number")
    want = [(d, 2025, 1, d % 100, s) for d in (20250102, 20250103) for s in (1, 2, 3)]
    want.append((None, None, None, None, 3))
    assert got == sorted(want, key=repr)


def test_daily_defects_by_model(golden):
    got = rows(marts.daily_defects_by_model(golden["weighted"]), "date_key", "model", "critical_defects",
               "minor_defects", "unknown_defects", "total_defects")
    want = [
        (20250102, "SUV", 2, 1, 0, 3),
        (20250102, "Sedan", 0, 0, 1, 1),
        (20250103, "SUV", 0, 0, 1, 1),
        (20250103, None, 1, 1, 0, 2),
        (None, "Sedan", 0, 1, 0, 1),
    ]
    assert got == sorted(want, key=repr)


def test_station_bottlenecks(golden):
    got = rows(marts.station_bottlenecks(golden["weighted"]), "date_key", "station_id", "zone_name",
               "shift_number", "avg_inspection_time", "min_inspection_time", "max_inspection_time")
    want = [
        (20250102, "ST-001", "Chassis", 1, 233.67, 100, 500),
        (20250102, "ST-011", "Paint", 2, 466.67, 0, 700),
        (20250102, "ST-011", "Paint", 3, 60.0, 60, 60),
        (20250103, "ST-001", "Chassis", 2, 40.0, 40, 40),
        (20250103, "ST-001", "Chassis", 3, None, None, None),
        (20250103, None, None, 1, 40.0, 30, 50),
        (None, "ST-001", "Chassis", 3, 20.0, 20, 20),
    ]
    assert got == sorted(want, key=repr)


def test_quality_by_color(golden):
    got = rows(marts.quality_by_color(golden["weighted"]), "date_key", "color", "severity_level", "defect_count")
    want = [
        (20250102, "Blue", "CRITICAL", 2),
        (20250102, "Blue", "MINOR", 1),
        (20250102, "Red", "UNKNOWN", 1),
        (20250103, "Blue", "MAJOR", 0),
        (20250103, "Blue", "UNKNOWN", 1),
        (20250103, None, "CRITICAL", 1),
        (20250103, None, "MINOR", 1),
        (None, "Red", "MINOR", 1),
    ]
    assert got == sorted(want, key=repr)


def test_shift_performance(golden):
    got = rows(marts.shift_performance(golden["weighted"]), "date_key", "shift_number", "total_cars_inspected",
               "total_defective_cars", "avg_processing_time_sec")
    want = [
        (20250102, 1, 3, 1, 233.67),
        (20250102, 2, 3, 2, 466.67),
        (20250102, 3, 1, 1, 60.0),
        (20250103, 1, 2, 2, 40.0),
        (20250103, 2, 0, 1, 40.0),
        (20250103, 3, 1, 1, None),
        (None, 3, 1, 1, 20.0),
    ]
    assert got == sorted(want, key=repr)


def test_rules(golden):
    got = {r["rule"]: (r["total_rows"], r["failed_rows"], r["passed"])
           for r in quality.evaluate_rules(golden["silver"]).collect()}
    assert got == {
        'IsComplete "vin"': (12, 1, False),
        'ColumnLength "vin" = 17': (12, 2, False),
        'IsComplete "timestamp"': (12, 1, False),
        'ColumnValues "inspection_duration_seconds" >= 0': (12, 1, False),
    }


def test_rules_on_empty_input_pass(spark, golden):
    empty = golden["silver"].where(F.lit(False))
    results = quality.evaluate_rules(empty).collect()
    assert len(results) == 4
    assert all(r["passed"] and r["failed_rows"] == 0 and r["total_rows"] == 0 for r in results)


def test_profiles(golden):
    orphans = {r["defect_id"] for r in profiling.orphan_keys(golden["logs"], golden["defects"], "defect_id").collect()}
    assert orphans == {"ERR-999", "null"}
    summary = profiling.numeric_summary(golden["logs"], "inspection_duration_seconds").first()
    assert (summary["max_duration"], summary["min_duration"], summary["avg_duration"]) == (700, -500, 118.27)
    assert profiling.pattern_sample(golden["logs"], "timestamp", "%/%", 10).count() == 2


def test_master_without_pass_code_turns_passes_unknown(spark, golden):
    no_pass = golden["defects"].where(F.col("defect_id") != "NONE")
    codes = {r["defect_id"] for r in cleanse.clean_inspections(golden["logs"], no_pass).collect()}
    assert "NONE" not in codes and "UNKNOWN" in codes


def test_repeated_master_key_does_not_multiply_silver_rows(spark, golden):
    doubled = golden["defects"].unionByName(golden["defects"])
    assert cleanse.clean_inspections(golden["logs"], doubled).count() == len(LOG_ROWS)


def test_repeated_vehicle_key_counts_twice_in_marts(spark, golden):
    # A made-up correction record: the same vin delivered again with another colour.
    extra = spark.createDataFrame([("VIN00000000000002", "SUV", "Sport", "Black")], VEHICLE_SCHEMA)
    vehicles = golden["vehicles"].unionByName(extra)
    weighted = marts.weighted_star(golden["fact"], star.dim_vehicle(vehicles), star.dim_station(golden["stations"]),
                                   star.dim_defect(golden["defects"]))
    perf = {(r["date_key"], r["shift_number"]): r["total_cars_inspected"]
            for r in marts.shift_performance(weighted).collect()}
    # Shift 2 of 2 January holds ids 4, 4 and 5; ids 4 belong to the doubled vin.
    assert perf[(20250102, 2)] == 5
