"""The vehicle master over time: every state of a vehicle with the period it was valid in.

The history is a stored table that each delivery of the master brings up to
date.  A new state of the whole table is written beside the old one and then
published, so a stopped run leaves the history as it was.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.schemas import NO_DEFECT, VEHICLE_SCHEMA
from inspectra.sources.catalog import publish_version, read_version

ATTRIBUTES = [name for name in VEHICLE_SCHEMA.names if name != "vin"]
_COLUMNS = ["vin", "valid_from", "valid_to", *ATTRIBUTES]
_TABLE = "vehicle_history"


def _time(at: datetime) -> Column:
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """(vin, valid_from, valid_to, model, trim, color): ``valid_to`` is NULL while a state lasts."""
    return read_version(spark, f"{root}/_versions")[_TABLE]


def add_master_delivery(spark: SparkSession, master: DataFrame, delivered_at: datetime, root: str) -> None:
    """Bring the history under ``root`` up to date with a complete delivery of the vehicle master.

    A period starts when a delivery brings a vehicle or changes any attribute,
    and ends when a later one changes or lacks it.  Of several rows for one
    vehicle the greatest counts, with NULL lowest; rows without a number are
    left out.  Deliveries come in the order of their times: one that is not
    newer than the latest change is taken as applied before and changes nothing.
    """
    state = F.max(F.struct(*ATTRIBUTES)).alias("new")
    delivered = master.where("vin IS NOT NULL").groupBy("vin").agg(state)
    try:
        history = read_history(spark, root)
    except LookupError:
        history = spark.createDataFrame([], delivered.select("vin", _time(delivered_at), _time(delivered_at), "new.*").toDF(*_COLUMNS).schema)
    else:
        latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if latest is not None and delivered_at <= latest:
            return

    ended = history.where("valid_to IS NOT NULL")
    lasting = history.where("valid_to IS NULL").select("vin", "valid_from", F.struct(*ATTRIBUTES).alias("old"))
    both = lasting.join(delivered, "vin", "full_outer")
    same = F.col("old").eqNullSafe(F.col("new"))
    before = both.where("old IS NOT NULL").select("vin", "valid_from", F.when(~same, _time(delivered_at)).alias("valid_to"), "old.*")
    started = both.where(~same & F.col("new").isNotNull()).select(
        "vin", _time(delivered_at).alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), "new.*"
    )
    place = f"{root}/{_TABLE}-{uuid.uuid4().hex}"
    ended.select(*_COLUMNS).unionByName(before).unionByName(started).write.parquet(place)
    publish_version(spark, f"{root}/_versions", {_TABLE: place})


def inspections_by_state(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Each state of a vehicle with the inspections made while it was valid, and how many found a defect."""
    valid = (F.col("timestamp") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    seen = silver.select("vin", "timestamp", (F.col("defect_id") != NO_DEFECT).cast("int").alias("defect"))
    counts = (
        seen.join(history.select("vin", "valid_from", "valid_to"), "vin").where(valid)
        .groupBy("vin", "valid_from").agg(F.count("*").alias("inspections"), F.sum("defect").alias("defective"))
    )
    return history.select(*_COLUMNS).join(counts, ["vin", "valid_from"], "left").select(
        *_COLUMNS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("inspections", "defective")]
    )
