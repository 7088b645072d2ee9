"""Reading and writing layer tables, and exposing Gold tables to SQL.

Layout: a raw (Bronze) root holds one ``<name>.<fmt>`` file or folder per
input; Silver and Gold roots hold one folder per table, named as the table.
Parquet is the default format; any format Spark can read and write may be
passed through ``fmt``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.schemas import RAW_SCHEMAS, RAW_TABLES


# Formats whose data files are named after another format.
DATA_SUFFIX = {"delta": "parquet"}


class SchemaMismatch(ValueError):
    """A write would change the stored table's column names or types."""


def require_columns(df: DataFrame, schema: T.StructType, source: str) -> None:
    """Raise ValueError naming the columns of ``schema`` that ``df`` lacks."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from {source}: {missing}")


def conform(df: DataFrame, schema: T.StructType, carry: bool = False) -> DataFrame:
    """Columns of ``schema``, bound by name and in its order; values that do not convert become NULL.

    With ``carry``, columns that ``schema`` does not have follow as they are.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    if carry:
        cols += [F.col(f"`{name}`") for name in df.columns if name not in schema.names]
    return df.select(*cols)


def merge_deliveries(deliveries: Mapping[str, DataFrame], schema: T.StructType) -> DataFrame:
    """All rows of deliveries whose layout changed over time, matched by column name.

    Every delivery must have the columns of ``schema``; one that lacks any is
    refused with an error that names it and them.  Columns that ``schema`` does
    not have are carried as delivered, after the declared ones, and are NULL for
    rows delivered without them.  One that came in different types is carried as
    text.
    """
    kinds: dict[str, set[str]] = {}
    for name, df in deliveries.items():
        require_columns(df, schema, name)
        for column, kind in df.dtypes:
            kinds.setdefault(column, set()).add(kind)
    mixed = [c for c, found in kinds.items() if len(found) > 1 and c not in schema.names]
    merged = None
    for df in deliveries.values():
        own = conform(df, schema, carry=True)
        own = own.withColumns({c: F.col(f"`{c}`").cast("string") for c in mixed if c in own.columns})
        merged = own if merged is None else merged.unionByName(own, allowMissingColumns=True)
    if merged is None:
        raise ValueError("no deliveries to merge")
    return merged


def raw_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_raw(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", declared: bool = True, carry: bool = False
) -> DataFrame:
    """One raw input under ``root``; with ``declared`` it is read in its declared layout.

    With ``carry`` as well, columns that are not declared follow as stored.
    Without ``declared`` the stored layout is returned as is, for schema
    profiling.
    """
    schema = RAW_SCHEMAS.get(name) if declared else None
    if fmt == "csv":
        return read_csv(spark, raw_path(root, name, fmt), schema, carry)
    reader = spark.read.format(fmt)
    if schema is not None:
        # Declared columns are bound by name; one that is missing would read as NULL.
        stored = reader.load(raw_path(root, name, fmt))
        require_columns(stored, schema, raw_path(root, name, fmt))
        if carry:
            return conform(stored, schema, carry)
        reader = reader.schema(schema)
    return reader.load(raw_path(root, name, fmt))


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet", declared: bool = True) -> dict[str, DataFrame]:
    """The four raw inputs, keyed by table name."""
    return {name: read_raw(spark, root, name, fmt, declared) for name in RAW_TABLES}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, carry: bool = False) -> DataFrame:
    """Headered comma-separated text.

    With a ``schema``, every column is read as text and bound by its header
    name (not its position), then converted to the declared type; a value that
    does not convert gives NULL and its row is kept; with ``carry``, columns that
    ``schema`` does not have follow as text.  Without one, types are inferred, for profiling unknown files.  Quoted values may hold commas,
    doubled quotes and line breaks; an empty unquoted field is NULL.  Text is
    never trimmed.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    text = reader.option("inferSchema", False).csv(path)
    require_columns(text, schema, path)
    return conform(text, schema, carry)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored layer table."""
    return spark.read.format(fmt).load(path)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The schema of the table stored at ``path``, or None when nothing readable is there.

    A file cut short by a stopped write makes the table an unfinished one.
    """
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_READ_FILE_FOOTER" in str(error):
            return None
        raise


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _reads_from(df: DataFrame, path: str) -> bool:
    target = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", path.rstrip("/")) + "/"
    for f in df.inputFiles():
        if re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", f).startswith(target):
            return True
    return False


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    overwrite_schema: bool = False,
    partition_by: list[str] | None = None,
    add_columns: bool = False,
) -> None:
    """Replace the rows of the table at ``path`` with ``df``; never appends.

    Without ``overwrite_schema`` (Silver tables) a write whose column names or
    types differ from the stored table, in order, is refused with
    :class:`SchemaMismatch` before anything is touched; with ``add_columns`` the
    write may have further columns.  With ``overwrite_schema`` (Gold tables)
    rows and schema are both replaced.  Writing a table over a location the
    same plan reads from is refused, since the overwrite would delete its own
    input.  A rerun after an interrupted write replaces whatever was left.
    """
    if _reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    if not overwrite_schema:
        stored = stored_schema(df.sparkSession, path, fmt)
        shape = _shape(df.schema)
        if stored is not None and add_columns:
            shape = [column for column in shape if column[0] in stored.names]
        if stored is not None and _shape(stored) != shape:
            raise SchemaMismatch(f"{path} stores {_shape(stored)}, write has {_shape(df.schema)}")
    writer = df.write.format(fmt).mode("overwrite")
    if overwrite_schema and fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_partitioned(df: DataFrame, path: str, column: str = "date_key", fmt: str = "parquet") -> None:
    """Write ``df`` split into one folder per value of ``column`` (NULL its own folder).

    Rows are rebalanced by the column before the write: each task writes few
    folders, and adaptive execution splits a value that holds a large share of
    the rows (a busy day) over several tasks instead of sending it to one, so
    output files stay near the advisory size whatever the skew.
    """
    df.hint("rebalance", column).write.format(fmt).mode("overwrite").partitionBy(column).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with its declared column order and types."""
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*[f.name for f in schema.fields])


def _normalise(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", path).rstrip("/")


def discover_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Names of the folders directly under ``root`` that hold ``fmt`` data files.

    The listing runs through Spark's file index, so it works on any file
    system Spark can read; only file paths are read, never their content.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*.{DATA_SUFFIX.get(fmt, fmt)}")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path")
        )
    except AnalysisException:
        return []
    prefix = _normalise(root) + "/"
    rel = F.substring(
        F.regexp_replace("path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/"), len(prefix) + 1, 1 << 20
    )
    names = (
        files.select(F.substring_index(rel, "/", 1).alias("name"), F.instr(rel, "/").alias("depth"))
        .where((F.col("depth") > 0) & ~F.col("name").startswith("_") & ~F.col("name").startswith("."))
        .select("name")
        .distinct()
    )
    return sorted(r["name"] for r in names.collect())


def register_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Register every table folder under ``root`` as a view named after the folder.

    An earlier registration of a name is replaced; folders holding no table are
    skipped.  Returns table_name and row_count, counted through the view.
    """
    names = discover_tables(spark, root, fmt)
    for name in names:
        spark.read.format(fmt).load(table_path(root, name)).createOrReplaceTempView(name)
    schema = "table_name string, row_count bigint"
    if not names:
        return spark.createDataFrame([], schema)
    parts = [spark.sql(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM `{n}`") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def query_gold(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Ad hoc SQL over the registered tables, with optional named ``:parameters``."""
    return spark.sql(sql, args=dict(args) if args else None)
