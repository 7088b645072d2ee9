"""Documents that hold passages of benchmark items, found through winnowed fingerprints.

A passage is a window of ten words.  Of every window's six 5-grams the one with
the least hash is its fingerprint, so equal windows always have equal
fingerprints, and most words of a document need no lookup.  Around each
fingerprint that the benchmark also has, the hit is extended to the windows that
contain it, and these are joined with the benchmark's windows.

The benchmark can have any size: the executors get a bit map of fixed size that
rules out most fingerprints, and a join on the windows decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.tables import map_batches, stored, table

WINDOW_WORDS = 10
GRAM_WORDS = 5
MAP_BITS = 1 << 24

_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("starts", pa.list_(pa.int64())),
     ("lengths", pa.list_(pa.int64())), ("windows", pa.list_(pa.int64()))]
)


def winnowed(hashes: np.ndarray, starts: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The first word of each window's fingerprint: its ``gram``-word run of least hash."""
    if not len(starts):
        return starts
    grams = words.runs(hashes, gram)
    choices = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)
    return starts + choices[starts].argmin(axis=1)


def _benchmark_windows(window: int, gram: int):
    """Every window of every item, with its length and the fingerprint that leads to it."""
    schema = pa.schema([("item_id", pa.int64()), ("length", pa.int64()), ("window", pa.int64()), ("mark", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id")
            for part in words.words(batch.column("text"), words.ALPHANUMERIC):
                n = np.diff(part.first)
                starts = words.window_starts(part.first, window)
                marks = words.runs(part.hashes, gram)[winnowed(part.hashes, starts, window, gram)]
                text = np.searchsorted(part.first, starts, "right") - 1
                found = [(text, np.full(len(starts), window), words.runs(part.hashes, window)[starts], marks)]
                for i in np.flatnonzero((n > 0) & (n < window)):
                    whole = words.runs(part.hashes[part.first[i] : part.first[i + 1]], n[i])
                    found.append((np.array([i]), n[i : i + 1], whole, whole))
                text, length, whole, marks = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(part.row + text)), pa.array(length), pa.array(whole.view(np.int64)), pa.array(marks.view(np.int64))],
                    schema=schema,
                )

    return run


def _candidates(bits: np.ndarray, short: list[int], window: int, gram: int):
    """For each document the windows that can be a benchmark's."""

    def known(marks: np.ndarray) -> np.ndarray:
        place = (marks % np.uint64(MAP_BITS)).astype(np.int64)
        return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part in words.words(batch.column("text"), words.ALPHANUMERIC):
                valid = words.window_starts(part.first, window)
                marks = words.distinct(winnowed(part.hashes, valid, window, gram))
                marks = marks[known(words.runs(part.hashes, gram)[marks])] if len(marks) else marks
                around = words.distinct((marks[:, None] - np.arange(window - gram + 1)).ravel())
                starts = around[np.isin(around, valid)]
                found = [(starts, np.full(len(starts), window), words.runs(part.hashes, window)[starts])]
                for length in short:
                    starts = words.window_starts(part.first, length)
                    whole = words.runs(part.hashes, length)[starts]
                    hit = known(whole)
                    found.append((starts[hit], np.full(int(hit.sum()), length), whole[hit]))
                starts, lengths, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                text = np.searchsorted(part.first, starts, "right") - 1
                order = np.argsort(text, kind="stable")
                offsets = pa.array(np.searchsorted(text[order], np.arange(len(part) + 1)).astype(np.int32))
                lists = [
                    pa.ListArray.from_arrays(offsets, pa.array(x[order]))
                    for x in (starts - part.first[text], lengths, whole.view(np.int64))
                ]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.row, len(part)), pa.array(np.diff(part.first)), *lists], schema=_FOUND
                )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items): how many words of each document lie in benchmark passages.

    Words are letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A passage is any ten consecutive words of an item, or all
    words of an item that has fewer.  ``items`` lists the ids of the items with
    passages in the document.  A NULL or empty text has no words and no hits,
    and an item without words or id never matches.  Repeated rows of ``docs``
    give repeated result rows.  Only the ids and texts of both tables are read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = stored(
        map_batches(
            items.where("item_id IS NOT NULL"), _benchmark_windows(WINDOW_WORDS, GRAM_WORDS),
            "item_id long, length long, window long, mark long"
        ),
        "benchmark-windows",
    )
    # The bit map has at most MAP_BITS / 32768 rows of 4 KiB, whatever the benchmark's size.
    slot = F.pmod(F.col("mark"), F.lit(MAP_BITS))
    chunks = (
        windows.select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 32768).alias("chunk"))
        .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
        .collect()
    )
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in chunks:
        bits[row["chunk"] * 4096 : (row["chunk"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    short = [r["length"] for r in windows.where(F.col("length") < WINDOW_WORDS).select("length").distinct().collect()]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = map_batches(
        texts,
        _candidates(bits, short, WINDOW_WORDS, GRAM_WORDS),
        "doc_id long, n_words long, starts array<long>, lengths array<long>, windows array<long>",
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "passage-candidates")
    candidates = found.select("row", F.explode(F.arrays_zip("starts", "lengths", "windows")).alias("c"))
    candidates = candidates.select("row", "c.starts", "c.lengths", F.col("c.windows").alias("window"))
    passages = windows.select("item_id", "window").distinct()
    covered = F.expr("size(array_distinct(flatten(collect_set(sequence(starts, starts + lengths - 1)))))")
    hits = (
        candidates.join(passages, "window")
        .groupBy("row")
        .agg(covered.cast("long").alias("n_hit"), F.collect_set("item_id").alias("items"))
    )
    return found.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the extent of its overlap with the benchmark and a digest of the items found."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    listed = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
