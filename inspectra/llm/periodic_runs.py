"""Documents in which a phrase repeats back to back, and their texts with the repeats taken out.

Each text is handled whole in one task and nothing is shuffled.  A run of
several periods has every short word group at least twice, so a sort of the
word groups first finds the stretches of a text that can hold a run; these go
to :mod:`inspectra.llm.lyndon`, which works in nearly linear time even when a
whole text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.lyndon import periodic_runs

RUN_WORDS = 6
RUN_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "doc_id long, text string, runs array<struct<start: long, length: long, period: long>>"


def _repeating_stretches(part: words.Words, gram: int) -> list[tuple[int, int]]:
    """(first word, end) of the stretches whose every ``gram`` words occur again in the same text."""
    starts = words.window_starts(part.first, gram)
    text = np.searchsorted(part.first, starts, "right").astype(np.uint64)
    grams = words.mix(words.runs(part.hashes, gram)[starts] + words.mix(text))
    order = np.argsort(grams, kind="stable")
    equal = grams[order][1:] == grams[order][:-1]
    again = np.zeros(len(starts), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True

    change = np.zeros(len(part.hashes) + 1, np.int64)
    np.add.at(change, starts[again], 1)
    np.add.at(change, starts[again] + gram, -1)
    covered = np.cumsum(change) > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    edges = part.first[:-1]
    begins[edges] = covered[edges]
    low = np.flatnonzero(begins)
    ends = np.append(np.flatnonzero(~covered), len(part.hashes))
    high = np.minimum(ends[np.searchsorted(ends, low)], part.first[np.searchsorted(part.first, low, "right")])
    return list(zip(low.tolist(), high.tolist(), strict=True))


def _kept_texts(part: words.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    text = np.repeat(np.arange(len(part)), np.diff(part.first))
    own = np.flatnonzero(kept)
    followed = np.zeros(len(own), bool)
    followed[:-1] = text[own[:-1]] == text[own[1:]]
    change = np.zeros(len(part.data) + 1, np.int8)
    change[part.start[own]] += 1
    change[part.end[own]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    blanks = part.end[own[followed]]
    inside[blanks] = True
    data = part.data.copy()
    data[blanks] = 0x20
    size = part.end[own] - part.start[own] + followed
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text[own], size, len(part)))]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return texts.cast(pa.string())


def _collapsed(least: int, repeats: int):
    gram = min(max(least, repeats * period) - 2 * period + 1 for period in range(1, least + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part in words.words(batch.column("text"), words.BLANK_SEPARATED, as_written=True):
                runs = [np.empty((0, 3), np.int64)]
                for low, high in _repeating_stretches(part, gram):
                    runs.append(periodic_runs(part.hashes[low:high], least, repeats) + [low, 0, 0])
                start, length, period = np.concatenate(runs).T
                dropped = np.zeros(len(part.hashes) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, start + length, -1)
                kept = np.cumsum(dropped)[:-1] == 0
                text = np.searchsorted(part.first, start, "right") - 1
                listed = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - part.first[text], length, period)], fields=list(_RUN)
                )
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.row, len(part)), _kept_texts(part, kept), pa.ListArray.from_arrays(offsets, listed)],
                    ["doc_id", "text", "runs"],
                )

    return run


def collapse_runs(docs: DataFrame, least: int = RUN_WORDS, repeats: int = RUN_PERIODS) -> DataFrame:
    """(doc_id, text, runs): each document's periodic runs and its text with only their first period.

    Words are what blanks separate, as written.  A run is a stretch of words
    that repeats with its smallest period and that no neighbouring word
    extends; ``runs`` lists those of at least ``least`` words and ``repeats``
    periods (3 or more), as start (words from 0), length and period, by start
    and then period.  A word stays in ``text`` unless some run holds it after
    the run's first period; the words left are joined by single spaces.

    A NULL or empty text has no runs and gives the empty text.  Repeated rows
    and rows without a doc_id are handled one by one, an empty table gives no
    rows, and other columns are not read.
    """
    if repeats < 3 or least < 1:
        raise ValueError("runs need at least three periods and one word")
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return sent.mapInArrow(_collapsed(least, repeats), _FOUND)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: its longest run, and digests of all runs and of the text.

    The longest run is the first of that length, with the least period.
    """
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return collapsed.withColumn("longest", F.expr(longest)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
