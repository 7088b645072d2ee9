"""Profiling of the raw inputs: shapes, schemas, code values and value ranges.

Every profile is a distributed aggregation that returns a small table; only
schemas (metadata) are read on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.functions.columns import half_up_ratio, matches_layout, parse_wall_clock
from inspectra.schemas import ISO_FORMAT, NO_DEFECT, SLASH_FORMAT
from inspectra.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; sorted first when ``order_by`` is given, so it repeats."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (all rows, repeats and empty rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position from 1, simple type name, nullability."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), bool(f.nullable))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def distinct_values(sources: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Distinct values of ``column`` per source, exactly as stored, NULL included."""
    parts = [
        df.select(F.lit(name).alias("source"), F.col(column)).distinct() for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(
    df: DataFrame,
    master: DataFrame,
    key: str,
    master_key: str | None = None,
    ignore: Sequence[str] = (NO_DEFECT,),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Distinct values of ``key`` with no master key equal to them ignoring case.

    NULL and any spelling of an ``ignore`` value are skipped; values keep
    their original spelling, so two spellings of one orphan are two rows.
    """
    mkey = master_key or key
    values = (
        df.select(F.col(key))
        .where(F.col(key).isNotNull() & ~F.upper(F.col(key)).isin(*[v.upper() for v in ignore]))
        .distinct()
    )
    keys = master.select(F.upper(F.col(mkey)).alias("_upper_key")).where(F.col("_upper_key").isNotNull()).distinct()
    keys = bounded_broadcast(keys, max_broadcast_rows, bound=master)
    return values.join(keys, F.upper(F.col(key)) == F.col("_upper_key"), "left_anti")


def numeric_summary(df: DataFrame, column: str, prefix: str = "duration") -> DataFrame:
    """Largest, smallest and mean (half up, 2 places) of the non-NULL values."""
    c = F.col(column)
    agg = df.agg(
        F.max(c).alias(f"max_{prefix}"),
        F.min(c).alias(f"min_{prefix}"),
        F.sum(c).alias("_sum"),
        F.count(c).alias("_cnt"),
    )
    return agg.select(
        f"max_{prefix}", f"min_{prefix}", half_up_ratio("_sum", "_cnt").alias(f"avg_{prefix}")
    )


def pattern_sample(df: DataFrame, column: str, pattern: str = "%/%", n: int = 10) -> DataFrame:
    """Up to ``n`` raw values matching the SQL ``LIKE`` pattern; which rows is not fixed.

    The limit is the feature (a sample to look at); Spark stops reading once
    it has ``n`` matching rows.
    """
    return df.select(column).where(F.col(column).like(pattern)).limit(n)


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """One row per spelling (NULL one group): its upper-case form and its row count."""
    return df.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.upper(F.col("spelling")).alias("normalized"), "spelling", "row_count"
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys on two or more rows, with row_count and distinct_rows.

    Rows are told apart by 128 bits of hash over all their columns (NULL equal
    to NULL only), so the shuffle carries the key and two numbers, never whole
    rows; exact copies collapse before it.
    """
    values = [F.col(c) for c in df.columns]
    nulls = F.concat(*[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values])
    rows = df.where(F.col(key).isNotNull()).select(
        key, F.xxhash64(nulls, *values).alias("_row"), F.xxhash64(F.lit(1), nulls, *values).alias("_check")
    )
    copies = rows.groupBy(key, "_row", "_check").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(key)
        .agg(F.sum("_copies").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def master_key_check(masters: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keys that occur on two or more rows of a master table (``(name, df, key)`` triples)."""
    parts = [
        repeated_keys(df, key).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
        for name, df, key in masters
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timestamp_format_mix(df: DataFrame, group: str = "station_id", column: str = "timestamp") -> DataFrame:
    """Per group: rows in the ISO layout, in the day-first layout only, and in neither."""
    iso = parse_wall_clock(F.col(column), ISO_FORMAT).isNotNull()
    slash = ~iso & parse_wall_clock(F.col(column), SLASH_FORMAT).isNotNull()
    return df.groupBy(group).agg(
        F.count_if(iso).cast("long").alias("iso_rows"),
        F.count_if(slash).cast("long").alias("slash_rows"),
        F.count_if(~iso & ~slash).cast("long").alias("unparsed_rows"),
    )


PROFILE_SCHEMA = "section string, table_name string, item string, value string"


def profile_raw_inputs(spark: SparkSession, tables: Mapping[str, DataFrame], master_defects: DataFrame) -> DataFrame:
    """The exploration profile as one long table of (section, table_name, item, value).

    Sections: row counts, schemas, defect-code spellings, orphan codes,
    duration extremes and mean, and timestamp layouts.  The log is read twice:
    one global aggregation gives its row count, durations and layout counts,
    and one grouping gives the code spellings, from which the orphan codes are
    found without going back to the log.
    """
    logs = tables["inspection_logs"]
    others = row_counts({n: df for n, df in tables.items() if n != "inspection_logs"}).select(
        F.lit("row_count").alias("section"), "table_name", F.lit("rows").alias("item"),
        F.col("row_count").cast("string").alias("value"),
    )
    schemas = schema_report(spark, tables).select(
        F.lit("schema").alias("section"), "table_name", "column_name",
        F.concat(F.col("data_type"), F.when(F.col("nullable"), F.lit(" nullable")).otherwise(F.lit(""))),
    ).toDF("section", "table_name", "item", "value")
    d = F.col("inspection_duration_seconds")
    iso = matches_layout("timestamp", ISO_FORMAT)
    slash = ~iso & matches_layout("timestamp", SLASH_FORMAT)
    totals = logs.agg(
        F.count(F.lit(1)).alias("rows"), F.max(d).alias("max"), F.min(d).alias("min"),
        half_up_ratio(F.sum(d), F.count(d)).alias("avg"),
        F.count_if(iso).alias("iso"), F.count_if(slash).alias("slash"), F.count_if(~iso & ~slash).alias("other"),
    )
    items = [("row_count", "rows", "rows"), ("duration", "max", "max"), ("duration", "min", "min"),
             ("duration", "avg", "avg"), ("timestamp_layout", "iso", "iso"),
             ("timestamp_layout", "day_first", "slash"), ("timestamp_layout", "other", "other")]
    log_totals = totals.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit("inspection_logs").alias("table_name"),
                 F.lit(item).alias("item"), F.col(c).cast("string").alias("value"))
        for section, item, c in items
    ])))
    spelling_counts = spelling_variants(logs, "defect_id")
    spellings = spelling_counts.select(
        F.lit("defect_code_spelling").alias("section"), F.lit("inspection_logs").alias("table_name"),
        F.coalesce(F.col("spelling"), F.lit("<NULL>")).alias("item"), F.col("row_count").cast("string").alias("value"),
    )
    orphans = orphan_keys(spelling_counts.select(F.col("spelling").alias("defect_id")), master_defects,
                          "defect_id").select(
        F.lit("orphan_defect_code").alias("section"), F.lit("inspection_logs").alias("table_name"),
        F.col("defect_id").alias("item"), F.lit("no master code").alias("value"),
    )
    out = log_totals
    for part in (others, schemas, spellings, orphans):
        out = out.unionByName(part)
    return out
