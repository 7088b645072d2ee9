"""Structured Streaming jobs over inspection files as they land.

Files landing in a folder are read incrementally with the declared raw
layout.  The Silver log is appended through Spark's file sink, whose commit
log makes every batch land exactly once across restarts.  Running figures are
streaming aggregations whose state lives in the checkpoint; no watermark is
set, so rows arriving days late still update their own day (state grows with
the calendar - days x shifts x stations - not with the data).  Each batch
replaces the result table with the complete aggregate, so replaying a batch
after a crash rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inspectra.operators import cleanse, marts, quality, star
from inspectra.schemas import INSPECTION_LOG_SCHEMA
from inspectra.sources.tables import write_table


def inspection_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The raw inspection log as a stream of landed files, oldest first.

    Landed CSV files must carry the declared columns in the declared order:
    a streaming read needs its schema up front, so the header is checked
    against it (a file with other or reordered columns fails the batch rather
    than binding values to the wrong columns).
    """
    reader = spark.readStream.format(fmt).schema(INSPECTION_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        )
    return reader.load(landing_path)


def _trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "0 seconds")


def _replace_each_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_table(batch, path, overwrite_schema=True)

    return write


def stream_clean_inspections(
    raw: DataFrame, defects: DataFrame, silver_path: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Append the cleaned form of every landed row to the Silver table at ``silver_path``."""
    silver = cleanse.clean_inspections(raw, defects)
    writer = (
        silver.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
    )
    return _trigger(writer, available_now, processing_time).start()


def _complete(df: DataFrame, path: str, checkpoint: str, available_now: bool,
              processing_time: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(path))
    )
    return _trigger(writer, available_now, processing_time).start()


def stream_rule_metrics(
    raw: DataFrame, defects: DataFrame, result_path: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Running rule counts over everything received; the result table holds the four rule rows."""
    counts = quality.evaluate_rules(cleanse.clean_inspections(raw, defects))
    return _complete(counts, result_path, checkpoint, available_now, processing_time)


def stream_shift_performance(
    raw: DataFrame, vehicles: DataFrame, stations: DataFrame, defects: DataFrame,
    result_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Per-day, per-shift figures kept current as files land, late rows included."""
    fact = star.fact_inspections(cleanse.clean_inspections(raw, defects))
    figures = marts.agg_shift_performance(fact, star.dim_vehicle(vehicles), star.dim_station(stations),
                                          star.dim_defect(defects))
    return _complete(figures, result_path, checkpoint, available_now, processing_time)


def stream_station_bottlenecks(
    raw: DataFrame, vehicles: DataFrame, stations: DataFrame, defects: DataFrame,
    result_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Per-day, per-station, per-shift duration statistics kept current as files land."""
    fact = star.fact_inspections(cleanse.clean_inspections(raw, defects))
    stats = marts.agg_station_bottlenecks(fact, star.dim_vehicle(vehicles), star.dim_station(stations),
                                          star.dim_defect(defects))
    return _complete(stats, result_path, checkpoint, available_now, processing_time)
