"""One row per inspection, kept up to date as inspection files land.

The stored table is a set of parts, each with a range of inspection ids.  Ids
follow the order of inspections, so a batch mostly meets the newest parts; only
parts that it has ids of are written anew, beside the old ones.  One small entry
in the table's list then puts all new parts in place, so a reader or a restart
after a stop finds the table as it was before or after a whole batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inspectra.operators import cleanse
from inspectra.sources.catalog import catalogue_tables, table_locations

# Ids of one part of the table.
PART_IDS = 1_000_000
_PART = "_part"


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as of the last whole batch."""
    parts = table_locations(spark, f"{path}/_parts")
    if not parts:
        raise LookupError(f"no batch has been written to {path} yet")
    return spark.read.parquet(*parts.values())


def merge_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge cleaned rows into the table at ``path``; the same batch again changes nothing.

    Of the stored and the new rows of an id the one that
    :func:`inspectra.operators.cleanse.deduplicate` prefers stays.  Rows without
    an id are all kept, in a part of their own for each batch.
    """
    spark = batch.sparkSession
    named = F.concat(F.lit("ids-"), F.floor(F.col("inspection_id") / PART_IDS))
    part = F.when(F.col("inspection_id").isNull(), F.lit(f"none-{batch_id}")).otherwise(named)
    # The parts that the batch has rows of: as many as it has ranges of ids.
    touched = [row[0] for row in batch.select(part).distinct().collect()]
    if not touched:
        return
    stored = table_locations(spark, f"{path}/_parts")
    earlier = [stored[name] for name in touched if name in stored and name.startswith("ids-")]
    rows = batch.unionByName(spark.read.parquet(*earlier)) if earlier else batch
    place = f"{path}/batch-{batch_id}-{uuid.uuid4().hex}"
    cleanse.deduplicate(rows).withColumn(_PART, part).write.partitionBy(_PART).parquet(place)
    catalogue_tables(spark, f"{path}/_parts", {name: f"{place}/{_PART}={name}" for name in touched})


def stream_deduplicated_inspections(
    raw: DataFrame, defects: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the table at ``path`` at one row per inspection of everything received so far."""
    writer = cleanse.clean_inspections(raw, defects).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: merge_batch(batch, path, number))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "0 seconds"}
    return writer.trigger(**trigger).start()
