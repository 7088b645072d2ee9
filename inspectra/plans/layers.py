"""The layer jobs: raw to Silver, Silver to Gold, and the full refresh.

Each job reads its inputs once per table it writes, writes every table with
replace semantics (so a rerun after a stop converges to the same tables) and
hands stored tables, not plans, to the next step - the lineage is cut at
every layer boundary and a lost executor only recomputes the current table.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.columns import date_key
from inspectra.operators import cleanse, marts, quality, star
from inspectra.schemas import (
    DEFECTS,
    GOLD_FACT,
    GOLD_MARTS,
    GOLD_TABLES,
    INSPECTION_LOGS,
    RAW_TABLES,
    STATIONS,
    VEHICLES,
)
from inspectra.sources.catalog import publish_version
from inspectra.sources.tables import (
    read_raw,
    read_raw_tables,
    read_table,
    register_tables,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

TableHook = Callable[[str, str], None]
TableWriter = Callable[[str, DataFrame], None]

SILVER = "silver"
QUARANTINE = "quarantine"
GOLD = "gold"
RESULTS = "_quality_results"
VERSIONS = "_gold_versions"
# Working table of the Gold build; the leading underscore keeps it out of registration.
MART_TOTALS = "_mart_totals"

# Folders of a Silver log that is kept by delivery, so that later deliveries can be added.
DELIVERY = "delivery"
EVENT_DAY = "event_day"
# Gold tables whose rows belong to one event day each.
DAY_TABLES = ("dim_date", GOLD_FACT, *GOLD_MARTS)


def _written(hook: TableHook | None, layer: str, name: str) -> None:
    log.info("wrote %s table %s", layer, name)
    if hook is not None:
        hook(layer, name)


def read_silver(spark: SparkSession, silver_root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four Silver tables written by :func:`bronze_to_silver`."""
    tables = {name: read_table(spark, table_path(silver_root, name), fmt) for name in RAW_TABLES}
    tables[INSPECTION_LOGS] = tables[INSPECTION_LOGS].drop(DELIVERY, EVENT_DAY)
    return tables


def require_delivery_name(delivery: str) -> None:
    """Raise ValueError unless the name can be a folder's and is read back as the same text."""
    if not re.fullmatch(r"[A-Za-z][\w.-]*", delivery):
        raise ValueError(f"a delivery's name starts with a letter and has letters, digits, '.', '_' and '-': {delivery!r}")


def by_event_day(silver_log: DataFrame) -> DataFrame:
    """Silver rows with their event day, dealt so that a task writes few days and a busy day has several."""
    return silver_log.withColumn(EVENT_DAY, date_key("timestamp")).hint("rebalance", EVENT_DAY)


def dealt_by_date(name: str, df: DataFrame) -> DataFrame:
    """Rows of the Gold table ``name``, ready to be written into a folder for each date.

    The fact is as large as the Silver log and comes from files of one event day
    each, so its tasks write few days as they are; it is not shuffled again.
    """
    return df if name == GOLD_FACT else df.hint("rebalance", "date_key")


def bronze_to_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    results_path: str | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
    on_table_written: TableHook | None = None,
    delivery: str | None = None,
    carry: bool = False,
) -> DataFrame:
    """Clean the raw log, check the rules, write the four Silver tables; return the Silver log.

    The masters are copied unchanged.  Rule counts are taken during the log's
    write (one scan serves both) and published under ``run_id``; a failed
    rule does not stop the writes.  Silver writes refuse a schema change.

    With ``carry``, log columns that are not declared are carried into Silver
    before the event time.  With ``delivery``, the log is kept by delivery and
    event day under that name, so that :mod:`inspectra.plans.incremental` can add
    later deliveries.
    """
    if delivery is not None:
        require_delivery_name(delivery)
    raw = read_raw_tables(spark, bronze_root, raw_fmt)
    if carry:
        raw[INSPECTION_LOGS] = read_raw(spark, bronze_root, INSPECTION_LOGS, raw_fmt, carry=True)
    silver = build_silver(raw)
    for name in (VEHICLES, STATIONS, DEFECTS):
        write_table(silver[name], table_path(silver_root, name), fmt)
        _written(on_table_written, SILVER, name)
    observed, obs = quality.observe_rules(silver[INSPECTION_LOGS])
    log_path = table_path(silver_root, INSPECTION_LOGS)
    if delivery is None:
        write_table(observed, log_path, fmt, add_columns=carry)
    else:
        kept = by_event_day(observed.withColumn(DELIVERY, F.lit(delivery)))
        write_table(kept, log_path, fmt, overwrite_schema=True, partition_by=[DELIVERY, EVENT_DAY])
    _written(on_table_written, SILVER, INSPECTION_LOGS)
    results = quality.observed_results(spark, obs)
    quality.publish_results(
        results, results_path or table_path(silver_root, RESULTS), run_id or uuid.uuid4().hex
    )
    for name, failed in quality.failed_rules(results):
        log.warning("quality rule %s failed on %d rows", name, failed)
    return read_silver(spark, silver_root, fmt)[INSPECTION_LOGS]


def build_silver(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four Silver plans over the raw inputs: the cleaned log and the masters unchanged."""
    return {
        INSPECTION_LOGS: cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS]),
        VEHICLES: raw[VEHICLES],
        STATIONS: raw[STATIONS],
        DEFECTS: raw[DEFECTS],
    }


def build_gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimension and fact plans over Silver tables."""
    return {
        "dim_vehicle": star.dim_vehicle(silver[VEHICLES]),
        "dim_station": star.dim_station(silver[STATIONS]),
        "dim_defect": star.dim_defect(silver[DEFECTS]),
        "dim_date": star.dim_date(silver[INSPECTION_LOGS]),
        "fact_inspections": star.fact_inspections(silver[INSPECTION_LOGS]),
    }


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine Gold plans over Silver tables, without writing anything.

    The marts are lazy plans over the fact; :func:`silver_to_gold` is the
    stored, one-pass version of the same tables.
    """
    gold = build_gold_tables(silver)
    weighted = marts.mart_rows(gold["fact_inspections"], gold["dim_vehicle"], gold["dim_station"], gold["dim_defect"])
    gold.update({
        "agg_daily_defects_by_model": marts.daily_defects_by_model(weighted),
        "agg_station_bottlenecks": marts.station_bottlenecks(weighted),
        "agg_quality_by_color": marts.quality_by_color(weighted),
        "agg_shift_performance": marts.shift_performance(weighted),
    })
    return gold


def silver_to_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    fmt: str = "parquet",
    on_table_written: TableHook | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Write the four dimensions, the fact and the four marts; return the stored fact.

    The marts are computed from the stored Gold fact and dimensions in one
    aggregation pass, so the Silver log is read twice in all (date dimension
    and fact) and the fact once for all marts.  Each Gold write replaces rows
    and schema.  With ``by_day``, which needs a Silver log kept by delivery, tables
    that have event days are stored in one folder for each day.
    """
    def write(name: str, df: DataFrame) -> None:
        days = by_day and name in DAY_TABLES
        df = dealt_by_date(name, df) if days else df
        write_table(df, table_path(gold_root, name), fmt, overwrite_schema=True, partition_by=["date_key"] if days else None)
        _written(on_table_written, GOLD, name)

    for name, df in build_gold_tables(read_silver(spark, silver_root, fmt)).items():
        write(name, df)
    fact = read_table(spark, table_path(gold_root, GOLD_FACT), fmt)
    write_marts(fact, gold_root, write, fmt)
    return fact


def write_marts(fact: DataFrame, gold_root: str, write: TableWriter, fmt: str = "parquet") -> None:
    """Compute the four marts over ``fact`` and the stored dimensions, and hand each to ``write``."""
    # All four marts come from one grouping-sets pass over the fact joined to
    # per-key dimension summaries; only the small combined result is stored.
    spark = fact.sparkSession
    totals_path = table_path(gold_root, MART_TOTALS)
    dims = [read_table(spark, table_path(gold_root, n), fmt) for n in ("dim_vehicle", "dim_station", "dim_defect")]
    write_table(marts.mart_totals(marts.mart_rows(fact, *dims)), totals_path, fmt, overwrite_schema=True)
    for name, df in marts.split_marts(read_table(spark, totals_path, fmt)).items():
        write(name, df)


def gold_row_counts(spark: SparkSession, gold_root: str, fmt: str = "parquet") -> DataFrame:
    """Register the Gold tables by name and count each through its view (nine rows)."""
    counts = register_tables(spark, gold_root, fmt)
    return counts.where(F.col("table_name").isin(*GOLD_TABLES))


def full_refresh(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
    on_table_written: TableHook | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Raw to Silver, then Silver to Gold on the stored Silver tables, then register Gold.

    Gold starts only after all four Silver tables are written.  Rule results
    are published but do not stop the job.  Every table is replaced, so a
    rerun after a stop at any point leaves the same tables as one clean run.
    Returns one row per Gold table with its stored row count.

    With ``delivery``, the name of what was delivered so far, the tables are
    stored by day, and later deliveries can be added without another full refresh.
    """
    silver_root = table_path(warehouse_root, SILVER)
    gold_root = table_path(warehouse_root, GOLD)
    bronze_to_silver(
        spark, bronze_root, silver_root, table_path(warehouse_root, RESULTS), run_id, fmt, raw_fmt,
        on_table_written, delivery,
    )
    silver_to_gold(spark, silver_root, gold_root, fmt, on_table_written, by_day=delivery is not None)
    return gold_row_counts(spark, gold_root, fmt)


def quarantine_refresh(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
) -> DataFrame:
    """Full refresh that sets log rows failing a quality rule aside instead of stopping.

    They go to the quarantine table with the rules they fail; Silver and Gold are
    built from the rest.  Both log tables come from the same cleaning of the raw
    log, so together they hold each of its rows once.  The rule results of the
    whole log are published.  Returns layer, table_name and row_count of every
    table, counted as stored.
    """
    roots = {layer: table_path(warehouse_root, layer) for layer in (SILVER, QUARANTINE, GOLD)}
    silver = build_silver(read_raw_tables(spark, bronze_root, raw_fmt))
    observed, obs = quality.observe_rules(silver[INSPECTION_LOGS])
    tables = {
        (SILVER, VEHICLES): silver[VEHICLES],
        (SILVER, STATIONS): silver[STATIONS],
        (SILVER, DEFECTS): silver[DEFECTS],
        (QUARANTINE, INSPECTION_LOGS): quality.failing_rows(silver[INSPECTION_LOGS]),
        (SILVER, INSPECTION_LOGS): quality.passing_rows(observed),
    }
    for (layer, name), df in tables.items():
        write_table(df, table_path(roots[layer], name), fmt)
        _written(None, layer, name)
    results = quality.observed_results(spark, obs)
    quality.publish_results(results, table_path(warehouse_root, RESULTS), run_id or uuid.uuid4().hex)
    silver_to_gold(spark, roots[SILVER], roots[GOLD], fmt)
    counts = [
        read_table(spark, table_path(roots[layer], name), fmt).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"))
        for layer, name in [*tables, *((GOLD, name) for name in GOLD_TABLES)]
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("layer", "table_name").agg(F.count("*").alias("row_count"))


def quality_gated_refresh(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
    on_table_written: TableHook | None = None,
) -> DataFrame:
    """Check the rules before any write; refresh only when every rule passes.

    The rules run on the cleaned log in their own pass.  On failure nothing
    is written to Silver or Gold (earlier tables stay as they were), the
    results are published and a warning names each failed rule.  Either way
    the four rule rows are returned; ``passed`` tells the outcome.
    """
    raw = read_raw_tables(spark, bronze_root, raw_fmt)
    silver_log = cleanse.clean_inspections(raw[INSPECTION_LOGS], raw[DEFECTS])
    results = spark.createDataFrame(quality.evaluate_rules(silver_log).collect(), quality.RULE_RESULT_SCHEMA)
    failures = quality.failed_rules(results)
    run = run_id or uuid.uuid4().hex
    if failures:
        quality.publish_results(results, table_path(warehouse_root, RESULTS), run)
        log.warning("refresh stopped before writing: %s", quality.QualityCheckFailed(failures))
        return results
    full_refresh(spark, bronze_root, warehouse_root, run, fmt, raw_fmt, on_table_written)
    return results


def refresh(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    gate: bool = False,
    run_id: str | None = None,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
) -> DataFrame:
    """Full refresh; with ``gate`` nothing is written and QualityCheckFailed is raised when a rule fails.

    Returns the Gold table row counts of the refresh.
    """
    if not gate:
        return full_refresh(spark, bronze_root, warehouse_root, run_id, fmt, raw_fmt)
    results = quality_gated_refresh(spark, bronze_root, warehouse_root, run_id, fmt, raw_fmt)
    failures = quality.failed_rules(results)
    if failures:
        raise quality.QualityCheckFailed(failures)
    return gold_row_counts(spark, table_path(warehouse_root, GOLD), fmt)


def publish_refresh(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    run_id: str | None = None,
    raw_fmt: str = "parquet",
    on_table_written: TableHook | None = None,
) -> int:
    """Full refresh whose nine Gold tables appear together, as one new version; returns its number.

    Gold is written to a new folder and published when it is complete, so readers
    of :func:`inspectra.sources.catalog.read_version` never see a refresh that is
    still running or was stopped.  Earlier versions stay readable.
    """
    run = run_id or uuid.uuid4().hex
    silver_root, gold_root = table_path(warehouse_root, SILVER), f"{table_path(warehouse_root, GOLD)}-{uuid.uuid4().hex}"
    bronze_to_silver(spark, bronze_root, silver_root, table_path(warehouse_root, RESULTS), run, raw_fmt=raw_fmt,
                     on_table_written=on_table_written)
    silver_to_gold(spark, silver_root, gold_root, on_table_written=on_table_written)
    return publish_version(spark, table_path(warehouse_root, VERSIONS), {n: table_path(gold_root, n) for n in GOLD_TABLES})
