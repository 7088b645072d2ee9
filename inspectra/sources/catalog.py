"""Lists of stored tables that later sessions read: a catalogue of names, and published versions.

Both are folders of small JSON files that are only ever added to, one file for
each change.  A file shows up whole or not at all, so a reader never sees half a
change, and a stopped job leaves the list as it was.  One job at a time may
write to a list.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.sources.tables import read_table

_ENTRY = "number int, table_name string, location string, format string"


def _entries(spark: SparkSession, path: str) -> list:
    """Everything that a list holds, oldest first; a list that does not exist yet is empty."""
    try:
        return spark.read.schema(_ENTRY).json(path).orderBy("number", "table_name").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _add(spark: SparkSession, path: str, number: int, tables: Mapping[str, str], fmt: str) -> None:
    rows = [(number, name, location, fmt) for name, location in sorted(tables.items())]
    spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").json(path)


def catalogue_tables(spark: SparkSession, catalogue: str, tables: Mapping[str, str], fmt: str = "parquet") -> None:
    """Enter tables, given as name and location, into the catalogue stored at ``catalogue``.

    A name that is there already then stands for the new location.  Entering
    the same tables again changes nothing.
    """
    entries = _entries(spark, catalogue)
    known = {e["table_name"]: (e["location"], e["format"]) for e in entries}
    new = {name: location for name, location in tables.items() if known.get(name) != (location, fmt)}
    if new:
        _add(spark, catalogue, max((e["number"] for e in entries), default=0) + 1, new, fmt)


def table_locations(spark: SparkSession, catalogue: str) -> dict[str, str]:
    """Where each catalogued table is now, by name."""
    return {e["table_name"]: e["location"] for e in _entries(spark, catalogue)}


def open_catalogue(spark: SparkSession, catalogue: str) -> list[str]:
    """Make every catalogued table a view of this session, with the columns and rows it has now; returns the names."""
    latest = {e["table_name"]: e for e in _entries(spark, catalogue)}
    for name, entry in latest.items():
        read_table(spark, entry["location"], entry["format"]).createOrReplaceTempView(name)
    return sorted(latest)


def describe_catalogue(spark: SparkSession, catalogue: str) -> DataFrame:
    """(table_name, column_name, position, data_type, table_rows) of all catalogued tables, read by name."""
    parts = []
    for name in open_catalogue(spark, catalogue):
        columns = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("data_type"))
            for i, (column, kind) in enumerate(spark.table(name).dtypes)
        ])
        counted = spark.sql(f"SELECT '{name}' AS table_name, count(*) AS table_rows FROM `{name}`")
        parts.append(counted.select("table_name", F.inline(columns), "table_rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, position int, data_type string, table_rows long")
    return reduce(DataFrame.unionByName, parts)


def publish_version(spark: SparkSession, versions: str, tables: Mapping[str, str], fmt: str = "parquet") -> int:
    """Publish tables, given as name and location, together as the next version; returns its number, from 1 on.

    The tables must be complete and stay unchanged afterwards.
    """
    number = max((e["number"] for e in _entries(spark, versions)), default=0) + 1
    _add(spark, versions, number, tables, fmt)
    return number


def read_version(spark: SparkSession, versions: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version by name; of the newest when none is given."""
    entries = _entries(spark, versions)
    wanted = version if version is not None else max((e["number"] for e in entries), default=None)
    tables = {e["table_name"]: read_table(spark, e["location"], e["format"]) for e in entries if e["number"] == wanted}
    if not tables:
        raise LookupError(f"{versions} has no version {'yet' if wanted is None else wanted}")
    return tables


def describe_versions(spark: SparkSession, versions: str) -> DataFrame:
    """(version, table_name, row_count, is_current) of every table of every version."""
    numbers = sorted({e["number"] for e in _entries(spark, versions)})
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(number).alias("version"), F.lit(name).alias("table_name"), "row_count", F.lit(number == numbers[-1]).alias("is_current")
        )
        for number in numbers
        for name, df in read_version(spark, versions, number).items()
    ]
    if not parts:
        return spark.createDataFrame([], "version int, table_name string, row_count long, is_current boolean")
    return reduce(DataFrame.unionByName, parts)
