"""Distinct vehicles over weeks and months, from a small stored mart of sketches per day and shift.

Counts of distinct vehicles can't be added up, but their sketches can be
merged: a mart row answers any period that its day falls in, and a new delivery
is merged into the mart without reading earlier inspections.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.sources.catalog import publish_version, read_version

# Log2 of a sketch's registers; 14 gives a standard error of 0.8 percent.
SKETCH_SIZE = 14
_TABLE = "vehicles_by_shift"


def read_vehicle_mart(spark: SparkSession, root: str) -> DataFrame:
    """(date_key, shift_number, vehicles): one sketch of the vehicle numbers for each day and shift."""
    return read_version(spark, f"{root}/_versions")[_TABLE]


def add_to_vehicle_mart(spark: SparkSession, fact: DataFrame, root: str) -> None:
    """Merge fact rows into the mart under ``root``, which is made when there is none.

    Rows that were added before change nothing.  Rows without a date are left
    out, and those without a vehicle number only make their shift appear.
    """
    keys = ["date_key", "shift_number"]
    mart = fact.where("date_key IS NOT NULL").groupBy(*keys).agg(F.hll_sketch_agg("vin", SKETCH_SIZE).alias("vehicles"))
    try:
        mart = read_vehicle_mart(spark, root).unionByName(mart).groupBy(*keys).agg(F.hll_union_agg("vehicles").alias("vehicles"))
    except LookupError:
        pass
    place = f"{root}/{_TABLE}-{uuid.uuid4().hex}"
    mart.write.parquet(place)
    publish_version(spark, f"{root}/_versions", {_TABLE: place})


def distinct_vehicles_by_period(mart: DataFrame) -> DataFrame:
    """(period, first_day, shift_number, distinct_vehicles) for each ISO week and month, by shift and over all shifts.

    ``shift_number`` is NULL over all shifts.  The figures are estimates.
    """
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    periods = F.array(*[
        F.struct(F.lit(period).alias("period"), F.trunc(day, period).alias("first_day")) for period in ("week", "month")
    ])
    rows = mart.select(F.inline(periods), "shift_number", "vehicles")
    merged = rows.groupingSets(
        [["period", "first_day", "shift_number"], ["period", "first_day"]], "period", "first_day", "shift_number"
    ).agg(F.hll_union_agg("vehicles").alias("vehicles"))
    return merged.select("period", "first_day", "shift_number", F.hll_sketch_estimate("vehicles").alias("distinct_vehicles"))
