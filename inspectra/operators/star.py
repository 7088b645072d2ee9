"""Star schema: the four dimensions, the inspection fact and the wide star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import date_key, defect_flag, shift_number
from inspectra.schemas import FACT_COLUMNS, NO_DEFECT, SHIFT_STARTS
from inspectra.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, lookup_join


def dim_vehicle(vehicles: DataFrame) -> DataFrame:
    """Vehicle dimension: every master row as delivered, repeats kept."""
    return vehicles.select("vin", "model", "trim", "color")


def dim_station(stations: DataFrame) -> DataFrame:
    """Station dimension: id, zone and inspection type of every master row."""
    return stations.select("station_id", "zone_name", "inspection_type")


def dim_defect(defects: DataFrame) -> DataFrame:
    """Defect dimension: code and severity; the description is not carried."""
    return defects.select("defect_id", "severity_level")


def dim_date(silver: DataFrame, starts=SHIFT_STARTS) -> DataFrame:
    """Date-and-shift pairs that occur in the Silver log, with their date parts.

    Parts are derived before the single ``distinct``, so the shuffle carries
    at most a handful of rows per day and partition (partial aggregation), not
    one row per distinct second.  A NULL time yields one row with NULL date
    parts and shift 3.
    """
    ts = F.col("timestamp")
    return silver.select(
        date_key(ts).alias("date_key"),
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"),
        shift_number(ts, starts).alias("shift_number"),
    ).distinct()


def fact_inspections(silver: DataFrame, starts=SHIFT_STARTS, no_defect: str = NO_DEFECT) -> DataFrame:
    """One row per Silver row with date key, shift and defect flag; no timestamp."""
    ts = F.col("timestamp")
    return silver.select(
        "inspection_id",
        "vin",
        "station_id",
        "defect_id",
        date_key(ts).alias("date_key"),
        shift_number(ts, starts).alias("shift_number"),
        "inspection_duration_seconds",
        defect_flag("defect_id", no_defect).alias("is_defective_flag"),
    )


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    keys: str | list[str],
    columns: list[str] | None = None,
    keep_key_as: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``fact`` to every row of ``dim`` with equal ``keys`` (NULL matches nothing).

    Adds ``columns`` of the dimension (all non-key columns by default); with
    ``keep_key_as`` the matched dimension's key is kept under that name (NULL
    when there is no match), which is what groups by "the master's id" need.
    The dimension is broadcast behind a size check; otherwise the join
    shuffles, with NULL keys of the fact spread over partitions.
    """
    key_list = [keys] if isinstance(keys, str) else list(keys)
    cols = columns if columns is not None else [c for c in dim.columns if c not in key_list]
    renamed = {k: f"_dim_{k}" for k in key_list}
    right = dim.select(*[F.col(k).alias(renamed[k]) for k in key_list], *cols)
    if keep_key_as and len(key_list) == 1:
        right = right.withColumn(keep_key_as, F.col(renamed[key_list[0]]))
    if len(key_list) == 1:
        joined = lookup_join(fact, right, key_list[0], renamed[key_list[0]], bound=dim, max_rows=max_broadcast_rows)
    else:
        right = bounded_broadcast(right, max_broadcast_rows, bound=dim)
        cond = F.lit(True)
        for k in key_list:
            cond = cond & (fact[k] == right[renamed[k]])
        joined = fact.join(right, cond, "left")
    return joined.drop(*renamed.values())


STAR_COLUMNS = FACT_COLUMNS + (
    "model",
    "trim",
    "color",
    "dim_station_id",
    "zone_name",
    "inspection_type",
    "severity_level",
    "year",
    "month",
    "day",
)


def star_join(
    fact: DataFrame,
    vehicle: DataFrame,
    station: DataFrame,
    defect: DataFrame,
    date: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The fact with all four dimensions, as left outer equi-joins.

    Each fact row is matched with every dimension row of equal key (NULL
    matches nothing), so a repeated vehicle key repeats the fact row.  The
    station id of the matched dimension row is kept as ``dim_station_id``.
    Dimensions are broadcast only behind a row-count check; the vehicle
    master grows with production and otherwise joins by shuffle.

    ``date=None`` means the date dimension was built from the same Silver log
    as the fact: every non-NULL (date_key, shift) pair of the fact is then in
    it exactly once, so year, month and day follow from ``date_key`` and the
    join is skipped.
    """
    out = enrich(fact, vehicle, "vin", ["model", "trim", "color"], max_broadcast_rows=max_broadcast_rows)
    out = enrich(out, station, "station_id", ["zone_name", "inspection_type"], keep_key_as="dim_station_id",
                 max_broadcast_rows=max_broadcast_rows)
    out = enrich(out, defect, "defect_id", ["severity_level"], max_broadcast_rows=max_broadcast_rows)
    dims = ["model", "trim", "color", "dim_station_id", "zone_name", "inspection_type", "severity_level"]
    if date is None:
        dk = F.col("date_key")
        parts = [
            F.floor(dk / 10000).cast("int").alias("year"),
            (F.floor(dk / 100) % 100).cast("int").alias("month"),
            (dk % 100).cast("int").alias("day"),
        ]
        return out.select(*FACT_COLUMNS, *dims, *parts)
    out = enrich(out, date, ["date_key", "shift_number"], ["year", "month", "day"],
                 max_broadcast_rows=max_broadcast_rows)
    return out.select(*FACT_COLUMNS, *dims, "year", "month", "day")
