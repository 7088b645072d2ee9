"""Gold reporting marts.

The marts are defined over star rows: the fact joined to every matching
vehicle, station and defect row, so a repeated master key repeats the fact
row and counts again.  Rather than materialise that fan-out, each mart joins
the fact to a per-key summary of each dimension - the number of dimension rows
per key, and per attribute value where the mart groups by one - and weights
the fact row by those counts.  The sums, counts, minima and maxima equal those
over the star rows exactly, while no row is multiplied, the lookups are
small enough to broadcast in the common case, and only the vehicle lookup
(which grows with production) may need a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import half_up_ratio, share
from inspectra.schemas import UNKNOWN_CODE
from inspectra.session import DEFAULT_BROADCAST_ROWS, fits_broadcast, lookup_join


def defective_only(df: DataFrame) -> DataFrame:
    """Rows whose defect flag is 1."""
    return df.where(F.col("is_defective_flag") == 1)


def attach_weight(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attrs: Sequence[tuple[str, str]] = (),
    weight: str = "_w",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``fact`` to a per-key summary of ``dim`` and add a row weight.

    ``attrs`` lists ``(dimension column, output name)`` pairs to carry.  With
    no attributes only keys that occur more than once are kept (a single row
    weighs 1, the same as no match).  That leaves few rows even of a large
    master, so they are broadcast when they are few, and the fact stays where
    it is.  The weight
    is the number of dimension rows the fact row would be matched with in a
    plain left join (at least 1).
    """
    k = f"_key_{key}"
    lookup = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(k), *[F.col(a) for a, _ in attrs])
    lookup = lookup.agg(F.count(F.lit(1)).alias("_n")).select(
        k, *[F.col(a).alias(name) for a, name in attrs], "_n"
    )
    bound = dim
    if not attrs:
        lookup = lookup.where(F.col("_n") > 1)
        if not fits_broadcast(dim, max_broadcast_rows):
            bound = lookup
    joined = lookup_join(fact, lookup, key, k, bound=bound, max_rows=max_broadcast_rows).drop(k)
    return joined.withColumn(weight, F.coalesce(F.col("_n"), F.lit(1)).cast("long")).drop("_n")


VEHICLE_ATTRS = (("model", "model"), ("color", "color"))
STATION_ATTRS = (("station_id", "dim_station_id"), ("zone_name", "zone_name"))
DEFECT_ATTRS = (("severity_level", "severity_level"),)


def weighted_star(
    fact: DataFrame,
    vehicle: DataFrame,
    station: DataFrame,
    defect: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    vehicle_attrs: Sequence[tuple[str, str]] = VEHICLE_ATTRS,
    station_attrs: Sequence[tuple[str, str]] = STATION_ATTRS,
    defect_attrs: Sequence[tuple[str, str]] = DEFECT_ATTRS,
) -> DataFrame:
    """Fact rows with the dimension attributes the marts group by, and a star-row weight ``w``.

    One row per fact row and distinct combination of the requested
    attributes of its matches (by default model and colour, station id and
    zone, severity); ``w`` is how many star rows that combination stands for.
    The four marts are sums over these rows, so a pipeline can aggregate every
    mart in a single pass (:func:`mart_rows` and :func:`mart_totals`).  A single mart asks only for the
    attributes it groups by, which keeps its lookups as small as possible.
    """
    out = attach_weight(fact, defect, "defect_id", defect_attrs, "_wd", max_broadcast_rows)
    out = attach_weight(out, station, "station_id", station_attrs, "_ws", max_broadcast_rows)
    out = attach_weight(out, vehicle, "vin", vehicle_attrs, "_wv", max_broadcast_rows)
    return out.withColumn("w", F.col("_wd") * F.col("_ws") * F.col("_wv")).drop("_wd", "_ws", "_wv")


def mart_rows(
    fact: DataFrame,
    vehicle: DataFrame,
    station: DataFrame,
    defect: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Weighted star rows for all four marts, where only defective ones have their vehicle's model and colour.

    No mart groups other rows by these.  So a vehicle master too large to
    broadcast has only the defective part of the fact shuffled by vin.
    """
    flagged = F.coalesce(F.col("is_defective_flag") == 1, F.lit(False))
    defective = weighted_star(fact.where(flagged), vehicle, station, defect, max_broadcast_rows)
    others = weighted_star(fact.where(~flagged), vehicle, station, defect, max_broadcast_rows, vehicle_attrs=())
    return defective.unionByName(others, allowMissingColumns=True)


def _wsum(cond: Column) -> Column:
    """Weighted count of the rows where ``cond`` holds (0 when none)."""
    return F.coalesce(F.sum(F.when(cond, F.col("w")).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _duration_stats(column: str = "inspection_duration_seconds") -> list[Column]:
    d = F.col(column)
    return [
        F.sum(d * F.col("w")).alias("_dsum"),
        F.sum(F.when(d.isNotNull(), F.col("w"))).alias("_dcnt"),
        F.min(d).alias("min_inspection_time"),
        F.max(d).alias("max_inspection_time"),
    ]


def daily_defects_by_model(weighted: DataFrame) -> DataFrame:
    """Defective star rows per day and model: critical, minor, unknown and total counts.

    ``unknown`` is a NULL severity (an unknown code, or a master code without
    severity); ``total`` counts rows with an id, so other severities (MAJOR)
    appear only there.  Groups with no defective row have no row.
    """
    sev = F.col("severity_level")
    return defective_only(weighted).groupBy("date_key", "model").agg(
        _wsum(sev == F.lit("CRITICAL")).alias("critical_defects"),
        _wsum(sev == F.lit("MINOR")).alias("minor_defects"),
        _wsum(sev.isNull()).alias("unknown_defects"),
        _wsum(F.col("inspection_id").isNotNull()).alias("total_defects"),
    )


def station_bottlenecks(weighted: DataFrame) -> DataFrame:
    """Duration average (2 places, half up), minimum and maximum per day, station, zone and shift.

    Groups use the matched master's station id, so every station without a
    master row falls into one NULL group per day and shift.
    """
    agg = weighted.groupBy("date_key", "dim_station_id", "zone_name", "shift_number").agg(*_duration_stats())
    return agg.select(
        "date_key",
        F.col("dim_station_id").alias("station_id"),
        "zone_name",
        "shift_number",
        half_up_ratio("_dsum", "_dcnt").alias("avg_inspection_time"),
        "min_inspection_time",
        "max_inspection_time",
    )


def quality_by_color(weighted: DataFrame, unknown: str = UNKNOWN_CODE) -> DataFrame:
    """Defective star rows per day, colour and severity (NULL severity shown as UNKNOWN)."""
    rows = defective_only(weighted).withColumn(
        "severity_level", F.coalesce(F.col("severity_level"), F.lit(unknown))
    )
    return rows.groupBy("date_key", "color", "severity_level").agg(
        _wsum(F.col("inspection_id").isNotNull()).alias("defect_count")
    )


def shift_performance(weighted: DataFrame) -> DataFrame:
    """Per day and shift: inspections with an id, sum of defect flags, mean duration (2 places).

    Inspections are rows, not distinct vehicles; the flag sum also counts rows
    without an id, so it can exceed the inspection count.
    """
    d = F.col("inspection_duration_seconds")
    agg = weighted.groupBy("date_key", "shift_number").agg(
        _wsum(F.col("inspection_id").isNotNull()).alias("total_cars_inspected"),
        F.coalesce(F.sum(F.col("is_defective_flag") * F.col("w")), F.lit(0)).cast("long").alias("total_defective_cars"),
        F.sum(d * F.col("w")).alias("_dsum"),
        F.sum(F.when(d.isNotNull(), F.col("w"))).alias("_dcnt"),
    )
    return agg.select(
        "date_key",
        "shift_number",
        "total_cars_inspected",
        "total_defective_cars",
        half_up_ratio("_dsum", "_dcnt").alias("avg_processing_time_sec"),
    )


def agg_daily_defects_by_model(fact, vehicle, station, defect, max_broadcast_rows=DEFAULT_BROADCAST_ROWS):
    """:func:`daily_defects_by_model` straight from the fact and the dimensions."""
    weighted = weighted_star(fact, vehicle, station, defect, max_broadcast_rows,
                             vehicle_attrs=(("model", "model"),), station_attrs=())
    return daily_defects_by_model(weighted)


def agg_station_bottlenecks(fact, vehicle, station, defect, max_broadcast_rows=DEFAULT_BROADCAST_ROWS):
    """:func:`station_bottlenecks` straight from the fact and the dimensions."""
    weighted = weighted_star(fact, vehicle, station, defect, max_broadcast_rows, vehicle_attrs=(), defect_attrs=())
    return station_bottlenecks(weighted)


def agg_quality_by_color(fact, vehicle, station, defect, max_broadcast_rows=DEFAULT_BROADCAST_ROWS):
    """:func:`quality_by_color` straight from the fact and the dimensions."""
    weighted = weighted_star(fact, vehicle, station, defect, max_broadcast_rows,
                             vehicle_attrs=(("color", "color"),), station_attrs=())
    return quality_by_color(weighted)


def agg_shift_performance(fact, vehicle, station, defect, max_broadcast_rows=DEFAULT_BROADCAST_ROWS):
    """:func:`shift_performance` straight from the fact and the dimensions."""
    weighted = weighted_star(fact, vehicle, station, defect, max_broadcast_rows,
                             vehicle_attrs=(), station_attrs=(), defect_attrs=())
    return shift_performance(weighted)


def shift_defect_rate(shift_performance: DataFrame) -> DataFrame:
    """Unrounded defective / inspected per day and shift; NULL when nothing was inspected."""
    return shift_performance.select(
        "date_key",
        "shift_number",
        "total_cars_inspected",
        "total_defective_cars",
        share("total_defective_cars", "total_cars_inspected").alias("defect_rate"),
    )


def zone_bottlenecks(
    fact: DataFrame, station: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Duration statistics per zone and shift over all dates, from the fact's own durations.

    Each fact row is matched with every station row of its id; an unknown
    station or a station without zone gives the NULL zone.
    """
    rows = attach_weight(fact, station, "station_id", [("zone_name", "zone_name")], "w", max_broadcast_rows)
    agg = rows.groupBy("zone_name", "shift_number").agg(
        F.sum("w").cast("long").alias("inspections"), *_duration_stats()
    )
    return agg.select(
        "zone_name",
        "shift_number",
        "inspections",
        half_up_ratio("_dsum", "_dcnt").alias("avg_inspection_time"),
        "min_inspection_time",
        "max_inspection_time",
    )


# Grouping columns of the four marts, in the order the combined aggregation uses.
_MART_COLUMNS = ("date_key", "model", "dim_station_id", "zone_name", "shift_number", "color", "severity_group")
_MART_SETS = {
    "agg_daily_defects_by_model": ("date_key", "model"),
    "agg_station_bottlenecks": ("date_key", "dim_station_id", "zone_name", "shift_number"),
    "agg_quality_by_color": ("date_key", "color", "severity_group"),
    "agg_shift_performance": ("date_key", "shift_number"),
}


def _grouping_id(columns: Sequence[str]) -> int:
    """The ``grouping_id()`` of a grouping set: a 1 bit for each column left out, first column highest."""
    n = len(_MART_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_MART_COLUMNS) if c not in columns)


def mart_totals(weighted: DataFrame, unknown: str = UNKNOWN_CODE) -> DataFrame:
    """The sums behind all four marts, from one pass over weighted star rows.

    One grouping-sets aggregation computes every mart's groups at once: rows
    are expanded per grouping set and combined map-side, so the shuffle
    carries only partial sums and the fact is read once for all marts.  The
    ``_set`` column tells which mart a row belongs to; :func:`split_marts`
    turns the (small) result into the four tables.
    """
    w = F.col("w")
    flag = F.col("is_defective_flag") == 1
    has_id = F.col("inspection_id").isNotNull()
    sev = F.col("severity_level")
    d = F.col("inspection_duration_seconds")

    def wsum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0))), F.lit(0)).cast("long")

    rows = weighted.withColumn("severity_group", F.coalesce(sev, F.lit(unknown)))
    return rows.groupingSets([list(cols) for cols in _MART_SETS.values()], *_MART_COLUMNS).agg(
        F.grouping_id().alias("_set"),
        wsum(flag).alias("defective_rows"),
        wsum(flag & (sev == F.lit("CRITICAL"))).alias("critical_defects"),
        wsum(flag & (sev == F.lit("MINOR"))).alias("minor_defects"),
        wsum(flag & sev.isNull()).alias("unknown_defects"),
        wsum(flag & has_id).alias("defective_with_id"),
        wsum(has_id).alias("total_cars_inspected"),
        F.coalesce(F.sum(F.col("is_defective_flag") * w), F.lit(0)).cast("long").alias("total_defective_cars"),
        F.sum(d * w).alias("_dsum"),
        F.sum(F.when(d.isNotNull(), w)).alias("_dcnt"),
        F.min(d).alias("min_inspection_time"),
        F.max(d).alias("max_inspection_time"),
    )


def split_marts(totals: DataFrame) -> dict[str, DataFrame]:
    """The four marts from :func:`mart_totals`; groups without defective rows leave A1 and A3."""
    def part(name: str) -> DataFrame:
        return totals.where(F.col("_set") == _grouping_id(_MART_SETS[name]))

    return {
        "agg_daily_defects_by_model": part("agg_daily_defects_by_model").where(F.col("defective_rows") > 0).select(
            "date_key", "model", "critical_defects", "minor_defects", "unknown_defects",
            F.col("defective_with_id").alias("total_defects"),
        ),
        "agg_station_bottlenecks": part("agg_station_bottlenecks").select(
            "date_key", F.col("dim_station_id").alias("station_id"), "zone_name", "shift_number",
            half_up_ratio("_dsum", "_dcnt").alias("avg_inspection_time"),
            "min_inspection_time", "max_inspection_time",
        ),
        "agg_quality_by_color": part("agg_quality_by_color").where(F.col("defective_rows") > 0).select(
            "date_key", "color", F.col("severity_group").alias("severity_level"),
            F.col("defective_with_id").alias("defect_count"),
        ),
        "agg_shift_performance": part("agg_shift_performance").select(
            "date_key", "shift_number", "total_cars_inspected", "total_defective_cars",
            half_up_ratio("_dsum", "_dcnt").alias("avg_processing_time_sec"),
        ),
    }
