"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Rows take their place on the ring by their text, so equal texts lie together.
A row belongs to the next virtual node clockwise; what exceeds a shard's room
moves on to the next shard with room.  Only the number of rows in each of a
fixed number of ring cells reaches the Spark driver.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.tables import stored, table

SHARDS = 8
VIRTUAL_NODES = 64
# Equal parts of the ring; rows of one cell move on together with their neighbours.
CELLS = 1024
# Parts that a cell's rows are numbered in, so that one hot text is no single group.
PARTS = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[int]:
    """The shard that owns each ring cell: that of the next virtual node clockwise.

    A node's place depends on its shard and number alone, so one more shard adds
    nodes and moves no other.
    """
    nodes = sorted((_place(shard, node), shard) for shard in range(shards) for node in range(virtual_nodes))
    places = [place for place, _ in nodes]
    return [nodes[bisect_left(places, (cell + 1) / cells) % len(nodes)][1] for cell in range(cells)]


def _place(shard: int, node: int) -> float:
    """An even, repeatable place in [0, 1) for a virtual node."""
    value = (shard * 1_000_003 + node + 1) * 0x9E3779B97F4A7C15 % 2**64
    value = (value ^ (value >> 31)) * 0xBF58476D1CE4E5B9 % 2**64
    return (value ^ (value >> 29)) / 2**64


def bounded_runs(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first, end, shard, slot): which of a cell's rows go where.

    Every shard has room for its even part of all rows.  Each cell first fills
    its owner; the rest continue clockwise to the owners of the next cells and,
    should those be full as well, to the first that has room.  Rows
    ``first:end`` of the cell take the slots from ``slot`` on.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, kept, runs = [0] * shards, [0] * len(counts), []

    def put(cell: int, shard: int) -> None:
        n = min(room[shard] - used[shard], counts[cell] - kept[cell])
        if n > 0:
            runs.append((cell, kept[cell], kept[cell] + n, shard, used[shard]))
            used[shard] += n
            kept[cell] += n

    for cell, owner in enumerate(owners):
        put(cell, owner)
    for cell in range(len(counts)):
        for step in range(1, len(counts)):
            if kept[cell] == counts[cell]:
                break
            put(cell, owners[(cell + step) % len(counts)])
        for shard in range(shards):  # a shard can own no cell at all
            put(cell, shard)
    return runs


def _cell(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(CELLS)).cast("int")


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    Shards differ by one row at most.  ``slot`` numbers a shard's rows from 0
    without gaps.  ``size`` is the text's UTF-8 length plus 1; a NULL text is
    placed and sized like an empty one.  Repeated rows and rows without a
    doc_id each have their own slot; an empty table gives no rows.  Other
    columns of ``docs`` are not read.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    rows = docs.select(
        "doc_id",
        (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        _cell(text).alias("cell"),
    )
    part = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(PARTS)).cast("int")
    rows = stored(rows.withColumn("part", part), "ring-rows")

    sizes = rows.groupBy("cell", "part").count()
    before = "sum(count) OVER (PARTITION BY cell ORDER BY part) - count"
    starts = stored(sizes.select("cell", "part", "count", F.expr(before).alias("before")), "ring-cells")
    totals = {r["cell"]: r["n"] for r in starts.groupBy("cell").agg(F.sum("count").alias("n")).collect()}
    runs = bounded_runs([totals.get(cell, 0) for cell in range(CELLS)], ring(shards), shards)

    # Both lookups have a fixed bound: CELLS * PARTS counts, and CELLS + shards runs or a few more.
    runs = spark.createDataFrame(runs, "cell int, first long, end long, shard int, slot long")
    runs = runs.groupBy("cell").agg(F.collect_list(F.struct("first", "end", "shard", "slot")).alias("runs"))
    within = "row_number() OVER (PARTITION BY cell, part ORDER BY doc_id, text_crc32) - 1"
    numbered = rows.withColumn("nth", F.expr(within))
    placed = numbered.join(F.broadcast(starts.drop("count")), ["cell", "part"]).join(F.broadcast(runs), "cell")
    placed = placed.withColumn("nth", F.col("nth") + F.col("before"))
    run = F.expr("filter(runs, r -> nth >= r.first AND nth < r.end)[0]")
    placed = placed.withColumn("run", run)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("run.shard").alias("shard"),
        (F.col("run.slot") + F.col("nth") - F.col("run.first")).alias("slot"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    return shard_rows(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
