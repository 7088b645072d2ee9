"""Streaming jobs equal their batch counterparts once everything landed is processed."""

from __future__ import annotations

from pyspark.sql import functions as F

from inspectra import streaming
from inspectra.operators import cleanse, marts, star
from inspectra.schemas import DEFECTS, INSPECTION_LOG_SCHEMA, INSPECTION_LOGS, SILVER_COLUMNS, STATIONS, VEHICLES
from inspectra.session import fresh_location
from inspectra.sources import tables
from inspectra.sources.catalog import table_locations
from inspectra.streaming import deduplicated
from tests.oracle import bag


def _land_csv(spark, root: str) -> str:
    landing = fresh_location(spark, "test-landing")
    raw = tables.read_raw(spark, root, INSPECTION_LOGS)
    (raw.repartition(3, "source_file").write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(landing))
    return landing


def test_csv_stream_builds_the_silver_log(spark, sf_small):
    landing = _land_csv(spark, sf_small)
    defects = tables.read_raw(spark, sf_small, DEFECTS)
    out, ckpt = fresh_location(spark, "test-silver"), fresh_location(spark, "test-ckpt")
    query = streaming.stream_clean_inspections(
        streaming.inspection_stream(spark, landing, max_files_per_trigger=1, fmt="csv"), defects, out, ckpt
    )
    query.awaitTermination()
    streamed = spark.read.parquet(out).select(*SILVER_COLUMNS)
    batch = cleanse.clean_inspections(tables.read_csv(spark, landing, INSPECTION_LOG_SCHEMA), defects)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_shift_figures_stream_equals_batch(spark, sf_small):
    landing = _land_csv(spark, sf_small)
    masters = {n: tables.read_raw(spark, sf_small, n) for n in (VEHICLES, STATIONS, DEFECTS)}
    out, ckpt = fresh_location(spark, "test-figures"), fresh_location(spark, "test-ckpt")
    query = streaming.stream_shift_performance(
        streaming.inspection_stream(spark, landing, max_files_per_trigger=1, fmt="csv"),
        masters[VEHICLES], masters[STATIONS], masters[DEFECTS], out, ckpt,
    )
    query.awaitTermination()
    streamed = spark.read.parquet(out)
    fact = star.fact_inspections(
        cleanse.clean_inspections(tables.read_csv(spark, landing, INSPECTION_LOG_SCHEMA), masters[DEFECTS])
    )
    batch = marts.agg_shift_performance(fact, masters[VEHICLES], masters[STATIONS], masters[DEFECTS])
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_one_row_per_inspection_survives_batches_and_repeats(spark, sf_small, monkeypatch):
    monkeypatch.setattr(deduplicated, "PART_IDS", 1_500)
    raw = tables.read_raw(spark, sf_small, INSPECTION_LOGS)
    silver = cleanse.clean_inspections(raw, tables.read_raw(spark, sf_small, DEFECTS))
    # A later row can be the worse one, and an id can come back long after its first row.
    parts = [silver.where(F.pmod(F.xxhash64("source_file", "vin"), F.lit(4)) == i) for i in range(4)]
    out = fresh_location(spark, "test-deduplicated")
    for number, part in [*enumerate(parts), (3, parts[3])]:
        deduplicated.merge_batch(part, out, number)
    stored = deduplicated.read_deduplicated(spark, out).select(*SILVER_COLUMNS)
    assert bag(stored.collect()) == bag(cleanse.deduplicate(silver).select(*SILVER_COLUMNS).collect())
    places = table_locations(spark, f"{out}/_parts")
    deduplicated.merge_batch(silver.where("inspection_id IS NOT NULL").limit(1), out, 9)
    now = table_locations(spark, f"{out}/_parts")
    assert sum(places[name] != now[name] for name in places) == 1 < len(places)
