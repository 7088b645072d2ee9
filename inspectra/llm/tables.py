"""Small helpers shared by the corpus operators: reading tables, storing steps, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inspectra.session import fresh_location

# Tasks that the rows of one key are dealt to in :func:`spread_join`.
KEY_SHARES = 32


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage in a way that outlives executors: a lost task of a later
    step reads the files again instead of repeating the steps before.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


Batches = Iterator[pa.RecordBatch]


def returning_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run`` followed by handing Arrow's unused memory back to the system.

    Python workers outlive their tasks, and Arrow keeps what the largest batches
    took for later ones, in every worker that is waiting for its next task.
    """

    def tidy(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return tidy


def map_batches(df: DataFrame, run: Callable[[Batches], Batches], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow``, whose workers keep no memory of a task that is done."""
    return df.mapInArrow(returning_memory(run), schema)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its owner fits to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` on ``key``, with the rows of one key dealt over many tasks.

    ``lookup`` has one row for each key and is repeated once for each share;
    column ``by`` of ``rows`` decides a row's share.  A key that holds a large
    part of all rows so never meets in one task.
    """
    shares = F.sequence(F.lit(0), F.lit(KEY_SHARES - 1))
    rows = rows.withColumn("_share", F.pmod(F.xxhash64(by), F.lit(KEY_SHARES)).cast("int"))
    lookup = lookup.withColumn("_share", F.explode(shares))
    return rows.join(lookup, [key, "_share"], "left").drop("_share")


def bit_map(rows: DataFrame, column: str, bits: int) -> np.ndarray:
    """A map of ``bits`` bits with those set that the column's values have, modulo ``bits``.

    It reaches the Spark driver in rows of 4 KiB, at most ``bits / 32768`` of
    them, however many rows there are.
    """
    slot = F.pmod(F.col(column), F.lit(bits))
    chunks = (
        rows.select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 32768).alias("chunk"))
        .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    )
    found = np.zeros(bits // 8, np.uint8)
    for row in chunks.collect():
        found[row["chunk"] * 4096 : (row["chunk"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return found


def membership(rows: DataFrame, column: str, bits: int = 1 << 27) -> Callable[[Column], Column]:
    """A test of fixed size for whether a number can be among the column's values.

    It is never wrong about a number that is among them, and about few others
    while the values are far fewer than ``bits``.
    """
    held = rows.sparkSession.sparkContext.broadcast(bit_map(rows, column, bits))

    @F.pandas_udf("boolean")
    def known(numbers: pd.Series) -> pd.Series:
        place = np.mod(numbers.to_numpy(np.int64), bits)
        return pd.Series((held.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1)

    return known


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) of an undirected graph given as links (a, b); component is the least node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to the least node of its neighbourhood, then link its smaller
    neighbours and itself to it.  Both keep the components and turn them into
    stars within a number of rounds that grows with the logarithm of the
    longest path.  Each step is a grouped minimum and a join, so a node with
    very many links needs no list of them in one place.  Links of a node to
    itself name nodes without other links; NULL ends are left out.
    """

    def step(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.withColumn("low", F.least("node", "low"))
        joined = both.join(least, both.a == least.node)
        if larger:
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                least.select(F.col("node").alias("a"), F.col("low").alias("b"))
            )
        return moved.where("a <> b").distinct()

    edges = stored(edges.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), label)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links, before = edges.where("a <> b"), None
    while True:
        links = stored(step(step(links, True), False), label)
        # A fixed point of the exact sums means that no link has moved.
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    found = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
