"""Reports that need to know vehicles apart: exact distinct totals and misread vehicle numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import share
from inspectra.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast

VIN_LENGTH = 17


def vehicle_totals(
    fact: DataFrame, vehicle: DataFrame, station: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Distinct vehicles inspected and found defective by month, zone and model, with every subtotal.

    In a subtotal the columns summed over are NULL and flagged by ``all_months``,
    ``all_zones`` and ``all_models``; elsewhere NULL is a value of its own.  Only
    numbers that the vehicle master has exactly count, and a vehicle with
    several models belongs to each.

    A vehicle counts once in each subtotal, so they are not sums.  The log is
    reduced to one row per vehicle with the months and zones it was seen in.
    From these the vehicle names every total it belongs to once, and the names
    are counted.
    """
    zones = station.where("station_id IS NOT NULL").select(F.col("station_id").alias("_station"), "zone_name").distinct()
    placed = fact.where("vin IS NOT NULL").select(
        "vin", "station_id", F.floor(F.col("date_key") / 100).cast("int").alias("month"), "is_defective_flag"
    )
    placed = placed.join(bounded_broadcast(zones, max_broadcast_rows, bound=station), F.col("station_id") == F.col("_station"), "left")
    seen = placed.groupBy("vin").agg(F.collect_set(F.struct("month", "zone_name", "is_defective_flag")).alias("seen"))
    models = vehicle.where("vin IS NOT NULL").groupBy("vin").agg(F.collect_set(F.struct("model")).alias("models"))

    def totals(rows: str) -> str:
        """The distinct totals over months and zones that rows of a vehicle belong to."""
        kept = [
            f"named_struct('month', {month}, 'zone_name', {zone}, 'all_months', {month != 's.month'}, 'all_zones', {zone != 's.zone_name'})"
            for month in ("s.month", "CAST(NULL AS INT)") for zone in ("s.zone_name", "CAST(NULL AS STRING)")
        ]
        return f"array_distinct(flatten(transform({rows}, s -> array({', '.join(kept)}))))"

    defective = totals("filter(seen, s -> s.is_defective_flag = 1)")
    named = seen.join(models, "vin").select(
        F.expr(
            f"concat(transform({totals('seen')}, t -> named_struct('of', t, 'inspected', 1L, 'defective', 0L)), "
            f"transform({defective}, t -> named_struct('of', t, 'inspected', 0L, 'defective', 1L)))"
        ).alias("totals"),
        F.expr(
            "concat(transform(models, m -> named_struct('model', m.model, 'all_models', false)), "
            "array(named_struct('model', CAST(NULL AS STRING), 'all_models', true)))"
        ).alias("models"),
    )
    counted = named.select(F.inline("totals"), "models").select("of.*", "inspected", "defective", F.inline("models"))
    return (
        counted.groupBy("month", "zone_name", "model", "all_months", "all_zones", "all_models")
        .agg(F.sum("inspected").alias("vehicles_inspected"), F.sum("defective").alias("vehicles_defective"))
        .withColumn("defective_share", share("vehicles_defective", "vehicles_inspected"))
    )


def recover_vehicle_numbers(logs: DataFrame, vehicle: DataFrame) -> DataFrame:
    """The log's vehicle numbers that the master does not have, with the vehicle each must mean.

    A vehicle is a candidate when both numbers are equal once outer blanks are
    removed and letters upper-cased, or when the log's number then is the
    vehicle's without its last character.  ``matched_vin`` is the only
    candidate; with none or several it is NULL, so nothing is guessed.

    The master is turned into one row per number and per shortened number,
    which the log's distinct numbers look up by equality.
    """
    plain = F.upper(F.btrim("vin", F.lit(" ")))
    counts = logs.where("vin IS NOT NULL").groupBy("vin").agg(F.count("*").alias("row_count"))
    known = vehicle.where("vin IS NOT NULL").select("vin").distinct()
    misread = counts.join(known, "vin", "left_anti").withColumn("_plain", plain)

    short = VIN_LENGTH - 1
    forms = known.select(F.col("vin").alias("_vin"), plain.alias("_plain"))
    cut = forms.where(F.length("_plain") == VIN_LENGTH).select("_vin", F.left("_plain", F.lit(short)).alias("_plain"))
    lookup = forms.unionByName(cut).groupBy("_plain").agg(F.count("*").alias("_candidates"), F.min("_vin").alias("_only"))
    candidates = F.coalesce("_candidates", F.lit(0))
    return misread.join(lookup, "_plain", "left").select(
        "vin", "row_count", candidates.alias("candidates"), F.when(candidates == 1, F.col("_only")).alias("matched_vin")
    )
