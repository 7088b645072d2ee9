"""Adding a delivery to stored tables by rewriting only the event days it touches.

The warehouse must come from a full refresh with a ``delivery`` name: its Silver
log then has a folder for each delivery and event day, and its Gold tables one
for each event day.  A new delivery only adds a Silver folder of its own, so a
stopped run can lose nothing, and Gold days are computed anew from Silver, so
running it again ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators import cleanse
from inspectra.plans.layers import (
    DELIVERY,
    EVENT_DAY,
    GOLD,
    SILVER,
    build_gold_tables,
    by_event_day,
    dealt_by_date,
    read_silver,
    require_delivery_name,
    write_marts,
)
from inspectra.schemas import DEFECTS, GOLD_FACT, INSPECTION_LOGS
from inspectra.sources.tables import read_table, table_path


def _on(days: list[int | None], column: str) -> Column:
    """Whether ``column`` is one of ``days``, where NULL is a day too; Spark reads only those folders."""
    known = F.col(column).isin([day for day in days if day is not None])
    return known | F.col(column).isNull() if None in days else known


def _write_days(gold_root: str, name: str, df: DataFrame) -> None:
    """Replace the days of a Gold table that ``df`` has; other days keep their files."""
    writer = dealt_by_date(name, df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date_key").parquet(table_path(gold_root, name))


def add_delivery(spark: SparkSession, logs: DataFrame, warehouse_root: str, delivery: str) -> list[int | None]:
    """Add raw log rows to a warehouse and bring the event days they touch up to date.

    Afterwards all tables hold what a full refresh over everything delivered
    would give, as long as the masters are those the warehouse has.  Late rows
    count for the day of their event.  ``delivery`` names these rows: the same
    name again replaces them, and files that another delivery brought already
    are left out, so nothing is added twice.  Returns the rewritten days, NULL
    being that of rows without an event time.
    """
    require_delivery_name(delivery)
    silver_root, gold_root = table_path(warehouse_root, SILVER), table_path(warehouse_root, GOLD)
    log_path = table_path(silver_root, INSPECTION_LOGS)
    stored = read_table(spark, log_path)
    if DELIVERY not in stored.columns:
        raise ValueError(f"{log_path} is not kept by delivery; run a full refresh with a delivery name first")

    files = stored.where(F.col(DELIVERY).cast("string") != delivery).select("source_file").distinct()
    silver = cleanse.clean_inspections(
        logs.join(files, "source_file", "left_anti").select(*logs.columns), read_silver(spark, silver_root)[DEFECTS]
    )
    own_path = f"{log_path}/{DELIVERY}={delivery}"
    by_event_day(silver).write.mode("overwrite").partitionBy(EVENT_DAY).parquet(own_path)

    # At most one value for each calendar day that the delivery has rows of.
    days = [row[0] for row in _delivered(spark, warehouse_root, delivery).select(EVENT_DAY).distinct().collect()]
    if not days:
        return []
    tables = read_silver(spark, silver_root)
    touched = read_table(spark, log_path).where(_on(days, EVENT_DAY)).drop(DELIVERY, EVENT_DAY)
    rebuilt = build_gold_tables(tables | {INSPECTION_LOGS: touched})
    for name in ("dim_date", GOLD_FACT):
        _write_days(gold_root, name, rebuilt[name])
    fact = read_table(spark, table_path(gold_root, GOLD_FACT)).where(_on(days, "date_key"))
    write_marts(fact, gold_root, lambda name, df: _write_days(gold_root, name, df))
    return days


def _delivered(spark: SparkSession, warehouse_root: str, delivery: str) -> DataFrame:
    """The Silver rows of one delivery with their event day; none when it brought nothing new."""
    log = read_table(spark, table_path(table_path(warehouse_root, SILVER), INSPECTION_LOGS))
    return log.where(F.col(DELIVERY).cast("string") == delivery)


def delivery_report(spark: SparkSession, warehouse_root: str, delivery: str) -> DataFrame:
    """One row per event day of the stored fact: the rows a delivery brought for it and its figures now."""
    gold_root = table_path(warehouse_root, GOLD)

    def part(df: DataFrame, day: str, measure: str, value: Column) -> DataFrame:
        return df.groupBy(F.col(day).alias("date_key")).agg(value.cast("long").alias(measure))

    def gold(name: str) -> DataFrame:
        return read_table(spark, table_path(gold_root, name))

    parts = [
        part(_delivered(spark, warehouse_root, delivery), EVENT_DAY, "new_rows", F.count("*")),
        part(gold(GOLD_FACT), "date_key", "fact_rows", F.count("*")),
        part(gold("agg_shift_performance"), "date_key", "inspections", F.sum("total_cars_inspected")),
        part(gold("agg_daily_defects_by_model"), "date_key", "defects", F.sum("total_defects")),
    ]
    merged = parts[0]
    for other in parts[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    figures = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("new_rows", "fact_rows", "inspections", "defects")]
    return merged.groupBy("date_key").agg(*figures).select(
        "date_key", "new_rows", (F.col("new_rows") > 0).alias("rewritten"), "fact_rows", "inspections", "defects"
    )
