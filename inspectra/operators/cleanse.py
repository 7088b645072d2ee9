"""Cleansing of the raw inspection log into the Silver log.

Each step is a lazy ``DataFrame -> DataFrame`` transform built from Spark
expressions, so the whole chain compiles to one scan, one broadcast lookup of
the (small) defect master and a projection; the log itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.columns import parse_first_format
from inspectra.schemas import NO_DEFECT, TIMESTAMP_FORMATS, UNKNOWN_CODE
from inspectra.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def fill_missing(df: DataFrame, column: str = "defect_id", value: str = NO_DEFECT) -> DataFrame:
    """Replace a NULL in ``column`` with ``value``; every other value is kept as is."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def normalize_case(df: DataFrame, column: str = "defect_id") -> DataFrame:
    """Upper-case ``column`` (Unicode rules) without trimming; NULL stays NULL."""
    return df.withColumn(column, F.upper(F.col(column)))


def conform_codes(
    df: DataFrame,
    master: DataFrame,
    key: str = "defect_id",
    master_key: str | None = None,
    unknown: str = UNKNOWN_CODE,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace every code with no exact match in the master by ``unknown``.

    The master is reduced to its distinct keys first, so a repeated master key
    can never multiply log rows.  The key set is broadcast when its size is
    proven small, which also keeps a hot code (most rows are passes) from
    piling up in one shuffle partition.  No log row is dropped.
    """
    mkey = master_key or key
    keys = master.select(F.col(mkey).alias("_master_key")).where(F.col("_master_key").isNotNull()).distinct()
    keys = bounded_broadcast(keys, max_broadcast_rows, bound=master)
    joined = df.join(keys, F.col(key) == F.col("_master_key"), "left")
    return joined.withColumn(
        key, F.when(F.col("_master_key").isNull(), F.lit(unknown)).otherwise(F.col(key))
    ).drop("_master_key")


def repair_sign(df: DataFrame, column: str = "inspection_duration_seconds") -> DataFrame:
    """Absolute value of ``column``; zero, NULL and very long values are kept."""
    return df.withColumn(column, F.abs(F.col(column).cast("long")))


def parse_timestamps(
    df: DataFrame, column: str = "timestamp", formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Parse ``column`` with the first layout that wholly fits, else NULL.

    The result is a zone-free ``timestamp_ntz`` and the column moves to the
    end of the row, as in the Silver layout.
    """
    parsed = parse_first_format(F.col(column), formats).alias(column)
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, parsed)


def clean_inspections(
    logs: DataFrame,
    defects: DataFrame,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The Silver log: fill, upper-case and conform codes, repair signs, parse times.

    One output row per input row; repeated rows are kept.  The defect master
    must hold the pass code ``NONE`` for passes to survive the lookup.
    """
    return (
        logs.transform(fill_missing, "defect_id", NO_DEFECT)
        .transform(normalize_case, "defect_id")
        .transform(conform_codes, defects, "defect_id", None, UNKNOWN_CODE, max_broadcast_rows)
        .transform(repair_sign, "inspection_duration_seconds")
        .transform(parse_timestamps, "timestamp", formats)
    )


# Order that decides which row of an id is kept: the latest event time
# (NULL earliest), then the latest landing, then the other columns, greatest first.
DEDUP_ORDER = (
    "timestamp",
    "landed_at",
    "station_id",
    "defect_id",
    "vin",
    "inspection_duration_seconds",
    "remarks",
    "source_file",
)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ("inspection_id",),
    order_by: Sequence[str] = DEDUP_ORDER,
) -> DataFrame:
    """Keep one row per non-NULL key, the greatest by ``order_by`` (NULL lowest).

    Ties beyond ``order_by`` are decided by the remaining columns, so they are
    only between identical rows.  Spark keeps each task's best row of a key
    before the shuffle, so a key carried by a huge number of rows gathers no
    more than one row per task.  Rows with a NULL key are all kept and bypass
    the shuffle.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in (*order_by, *rest)])
    keyed = df.where(has_key).withColumn("_place", F.row_number().over(best_first)).where("_place = 1").drop("_place")
    return keyed.unionByName(df.where(~has_key))
