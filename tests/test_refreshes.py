"""Refreshes that add to stored tables, set rows aside or publish versions, and the lists that later sessions read."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from inspectra.operators import cleanse, vehicles
from inspectra.plans import incremental, layers
from inspectra.schemas import DEFECTS, GOLD_TABLES, INSPECTION_LOG_SCHEMA, INSPECTION_LOGS, RAW_TABLES
from inspectra.session import fresh_location
from inspectra.sources import catalog, tables
from tests.oracle import bag

LATER = "2026-05-10 00:00:00"


@pytest.fixture(scope="module")
def deliveries(spark, sf_small):
    """The raw inputs without the log rows landed from ``LATER`` on, and those rows."""
    root = fresh_location(spark, "bronze")
    logs = tables.read_raw(spark, sf_small, INSPECTION_LOGS)
    later = F.col("landed_at") >= F.lit(LATER).cast("timestamp_ntz")
    for name in RAW_TABLES:
        df = logs.where(~later) if name == INSPECTION_LOGS else tables.read_raw(spark, sf_small, name)
        df.coalesce(1).write.parquet(tables.raw_path(root, name))
    return root, logs.where(later)


def _gold(spark, warehouse, name):
    stored = tables.read_table(spark, f"{warehouse}/gold/{name}")
    return bag(stored.select(*sorted(stored.columns)).collect())


def _files(warehouse, name):
    """Every data file of a stored table with its time of change."""
    folder = Path(f"{warehouse}/gold/{name}".removeprefix("file:"))
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_added_delivery_equals_a_full_refresh_and_spares_other_days(spark, sf_small, deliveries):
    root, later = deliveries
    warehouse, whole = fresh_location(spark, "warehouse"), fresh_location(spark, "warehouse")
    layers.full_refresh(spark, root, warehouse, delivery="first")
    layers.full_refresh(spark, sf_small, whole)
    before = {name: _files(warehouse, name) for name in layers.DAY_TABLES}

    days = incremental.add_delivery(spark, later, warehouse, "second")
    assert None in days
    assert min(day for day in days if day) < 20260510 <= max(day for day in days if day)
    for _ in range(2):
        for name in GOLD_TABLES:
            assert _gold(spark, warehouse, name) == _gold(spark, whole, name), name
        logs = [layers.read_silver(spark, f"{place}/silver")[INSPECTION_LOGS] for place in (warehouse, whole)]
        assert logs[0].columns == logs[1].columns
        assert bag(logs[0].collect()) == bag(logs[1].collect())
        for name, files in before.items():
            now = _files(warehouse, name)
            spared = {f for f in files if f.split("/")[0] not in {f"date_key={d or '__HIVE_DEFAULT_PARTITION__'}" for d in days}}
            assert spared and all(now[f] == files[f] for f in spared), name
        # Again under its own name, and once more under another.
        assert sorted(incremental.add_delivery(spark, later, warehouse, "second"), key=str) == sorted(days, key=str)
        assert incremental.add_delivery(spark, later, warehouse, "resent") == []

    report = {r.date_key: r for r in incremental.delivery_report(spark, warehouse, "second").collect()}
    assert {day for day, r in report.items() if r.rewritten} == set(days)
    assert sum(r.new_rows for r in report.values()) == later.count()
    assert sum(r.fact_rows for r in report.values()) == tables.read_raw(spark, sf_small, INSPECTION_LOGS).count()


def test_a_delivery_needs_a_warehouse_kept_by_delivery_and_a_name(spark, deliveries):
    root, later = deliveries
    warehouse = fresh_location(spark, "warehouse")
    layers.bronze_to_silver(spark, root, f"{warehouse}/silver")
    with pytest.raises(ValueError, match="kept by delivery"):
        incremental.add_delivery(spark, later, warehouse, "second")
    for name in ("2026", "a/b", ""):
        with pytest.raises(ValueError, match="name starts with a letter"):
            incremental.add_delivery(spark, later, warehouse, name)


def test_versions_appear_whole_and_stay(spark, sf_small, deliveries):
    warehouse = fresh_location(spark, "warehouse")
    versions = f"{warehouse}/{layers.VERSIONS}"
    with pytest.raises(LookupError):
        catalog.read_version(spark, versions)
    assert layers.publish_refresh(spark, deliveries[0], warehouse) == 1
    first = {name: bag(df.collect()) for name, df in catalog.read_version(spark, versions).items()}
    assert set(first) == set(GOLD_TABLES)

    class Stop(Exception):
        pass

    def stop(layer, name):
        if name == "agg_quality_by_color":
            raise Stop

    with pytest.raises(Stop):
        layers.publish_refresh(spark, sf_small, warehouse, on_table_written=stop)
    assert {name: bag(df.collect()) for name, df in catalog.read_version(spark, versions).items()} == first
    assert layers.publish_refresh(spark, sf_small, warehouse) == 2
    assert {name: bag(df.collect()) for name, df in catalog.read_version(spark, versions, 1).items()} == first
    rows = catalog.describe_versions(spark, versions).collect()
    assert len(rows) == 18
    assert {r.version for r in rows if r.is_current} == {2}
    with pytest.raises(LookupError):
        catalog.read_version(spark, versions, 3)


def test_a_later_session_queries_catalogued_tables_by_name(spark):
    place, catalogue = fresh_location(spark, "tables"), fresh_location(spark, "catalogue")
    spark.range(3).write.parquet(f"{place}/numbers")
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(f"{place}/names")
    entries = {name: f"{place}/{name}" for name in ("numbers", "names")}
    catalog.catalogue_tables(spark, catalogue, entries)
    catalog.catalogue_tables(spark, catalogue, entries)
    assert spark.read.json(catalogue).count() == 2

    described = [("names", "id", 1, "int", 1), ("names", "name", 2, "string", 1), ("numbers", "id", 1, "bigint", 3)]
    assert sorted(tuple(r) for r in catalog.describe_catalogue(spark.newSession(), catalogue).collect()) == described
    spark.range(5).withColumn("more", F.lit("x")).write.mode("overwrite").parquet(f"{place}/numbers")
    later = spark.newSession()
    assert catalog.open_catalogue(later, catalogue) == ["names", "numbers"]
    assert later.sql("SELECT count(more) FROM numbers").first()[0] == 5
    catalog.catalogue_tables(spark, catalogue, {"numbers": f"{place}/names"})
    catalog.open_catalogue(later, catalogue)
    assert later.table("numbers").columns == ["id", "name"]
    assert catalog.describe_catalogue(later, fresh_location(spark, "catalogue")).collect() == []


def test_rows_set_aside_and_silver_are_the_whole_log(spark, sf_small):
    warehouse = fresh_location(spark, "warehouse")
    counts = {(r.layer, r.table_name): r.row_count for r in layers.quarantine_refresh(spark, sf_small, warehouse).collect()}
    assert len(counts) == 14
    aside = tables.read_table(spark, f"{warehouse}/quarantine/{INSPECTION_LOGS}")
    kept = tables.read_table(spark, f"{warehouse}/silver/{INSPECTION_LOGS}")
    raw = tables.read_raw_tables(spark, sf_small)
    cleaned = cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS])
    assert bag(kept.collect()) + bag(aside.drop("failed_rules").collect()) == bag(cleaned.collect())
    assert aside.where("size(failed_rules) = 0").isEmpty()
    assert kept.where("vin IS NULL OR length(vin) <> 17 OR timestamp IS NULL OR inspection_duration_seconds IS NULL").isEmpty()
    assert counts["gold", "fact_inspections"] == counts["silver", INSPECTION_LOGS] == kept.count()
    history = layers.quality.read_results_history(spark, f"{warehouse}/{layers.RESULTS}").collect()
    assert len(history) == 4
    assert {r.total_rows for r in history} == {cleaned.count()}


def test_undeclared_columns_are_carried(spark, sf_small):
    raw = tables.read_raw(spark, sf_small, INSPECTION_LOGS).limit(20)
    early = raw.withColumn("line", F.lit(7)).withColumn("early", F.lit(True))
    late = raw.select(*reversed(raw.columns), F.lit("b").alias("line"))
    merged = tables.merge_deliveries({"early": early, "late": late}, INSPECTION_LOG_SCHEMA)
    silver = cleanse.clean_inspections(merged, tables.read_raw(spark, sf_small, DEFECTS))
    assert silver.columns[-4:] == ["landed_at", "line", "early", "timestamp"]
    assert bag(silver.select("line", "early").collect()) == bag([("7", True)] * 20 + [("b", None)] * 20)
    assert bag(merged.select(*raw.columns).collect()) == bag(raw.collect() * 2)

    location = fresh_location(spark, "silver-table")
    tables.write_table(silver.drop("line", "early"), location)
    with pytest.raises(tables.SchemaMismatch):
        tables.write_table(silver, location)
    tables.write_table(silver, location, add_columns=True)
    with pytest.raises(ValueError, match=r"columns missing from late: \['station_id'\]"):
        tables.merge_deliveries({"early": early, "late": late.drop("station_id")}, INSPECTION_LOG_SCHEMA)
    assert tables.read_table(spark, location).count() == 40


def test_silver_job_carries_undeclared_columns(spark, sf_small):
    root, warehouse = fresh_location(spark, "bronze"), fresh_location(spark, "silver")
    for name in RAW_TABLES:
        df = tables.read_raw(spark, sf_small, name)
        df = df.withColumn("line", F.lit("L1")) if name == INSPECTION_LOGS else df
        df.write.parquet(tables.raw_path(root, name))
    assert "line" not in layers.bronze_to_silver(spark, root, warehouse).columns
    carried = layers.bronze_to_silver(spark, root, warehouse, carry=True)
    assert carried.columns[-2:] == ["line", "timestamp"]
    assert carried.where("line = 'L1'").count() == tables.read_raw(spark, sf_small, INSPECTION_LOGS).count()


def test_misread_numbers_are_matched_only_when_unambiguous(spark):
    master = ["WVW00000000000001", "WVW00000000000001", "WVW0000000000002A", "WVW0000000000002B", "abc", " ABC", "SHORT", None]
    logs = ["WVW00000000000001", "wvw00000000000001 ", "WVW0000000000000", "WVW0000000000002", "Abc", "short", "NOREAD", "NOREAD", None]
    found = vehicles.recover_vehicle_numbers(
        spark.createDataFrame([(v,) for v in logs], "vin string"), spark.createDataFrame([(v,) for v in master], "vin string")
    )
    assert {tuple(r) for r in found.collect()} == {
        ("wvw00000000000001 ", 1, 1, "WVW00000000000001"),
        ("WVW0000000000000", 1, 1, "WVW00000000000001"),
        ("WVW0000000000002", 1, 2, None),
        ("Abc", 1, 2, None),
        ("short", 1, 1, "SHORT"),
        ("NOREAD", 2, 0, None),
    }


def test_vehicle_totals_count_each_vehicle_once(spark):
    fact = spark.createDataFrame(
        [("v1", "A", 20260301, 0), ("v1", "A", 20260301, 0), ("v1", "B", 20260402, 1), ("v2", "A", None, 0), ("v3", "X", 20260301, 1),
         ("unknown", "A", 20260301, 1), (None, "A", 20260301, 1)],
        "vin string, station_id string, date_key int, is_defective_flag int",
    )
    master = spark.createDataFrame([("v1", "m"), ("v1", "m"), ("v2", "n"), ("v2", "m"), ("v3", None), ("v9", "m")], "vin string, model string")
    station = spark.createDataFrame([("A", "z"), ("B", "z"), ("C", None)], "station_id string, zone_name string")
    rows = {tuple(r)[:6]: tuple(r)[6:8] for r in vehicles.vehicle_totals(fact, master, station).collect()}
    assert rows[None, None, None, True, True, True] == (3, 2)
    assert rows[None, "z", None, True, False, True] == (2, 1)
    assert rows[None, None, None, True, False, True] == (1, 1)
    assert rows[None, None, "m", True, True, False] == (2, 1)
    assert rows[None, None, None, True, True, False] == (1, 1)
    assert rows[None, None, None, False, True, True] == (1, 0)
    assert rows[202604, "z", "m", False, False, False] == (1, 1)
    assert rows[202603, "z", "m", False, False, False] == (1, 0)
    assert len(rows) == len({k for k in rows})
