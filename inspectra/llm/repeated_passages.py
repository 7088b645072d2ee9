"""Passages of several sentences that repeat across documents, removed but for their first place.

Runs of consecutive sentences that hold enough words are hashed; a global join on
the hashes finds runs that an earlier document already has.  A run travels as one number, and a
run that many documents share is counted before it is joined, so no task gathers
the documents that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.tables import stored, table

RUN_SENTENCES = 2
# Shorter runs, such as one-word headings, repeat by chance; they are extended by further sentences.
RUN_WORDS = 12
# A longer sentence counts as several, so that a passage within it is found as well.
SENTENCE_WORDS = 12

_ENDS = np.zeros(256, bool)
_ENDS[[ord("."), ord("!"), ord("?")]] = True


def _over_windows(choose: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``length`` values in a row, by doubling the span."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = choose(values[:-step], values[step:])
        span += step
    return values


def _inner_ends(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Words after which a long sentence is cut, chosen by the words around them alone.

    Of any ``SENTENCE_WORDS`` words in a row without a sentence's end, the one
    with the least hash ends a part.  Equal text is so cut alike wherever it
    stands, but for its first and last few words, and no part is longer.
    """
    value = np.where(last, np.uint64(0), hashes)
    edge = np.zeros(SENTENCE_WORDS - 1, np.uint64)
    least = _over_windows(np.minimum, np.concatenate([edge, value, edge]), SENTENCE_WORDS)
    return (value > 0) & (value == _over_windows(np.maximum, least, SENTENCE_WORDS))


def _least_runs(start: np.ndarray, end: np.ndarray, text: np.ndarray, length: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentences of the shortest runs that have ``length`` sentences and ``least_words`` words.

    Every sentence has the shortest run that begins with it and the shortest that
    ends with it, so together they cover any passage that is long enough, to its
    last sentence.  Runs lie within one text and are in the order of their places.
    """
    place = np.arange(len(start))
    last = np.maximum(np.searchsorted(end, start + least_words), place + length - 1)
    first = np.minimum(np.searchsorted(start, end - least_words, "right") - 1, place - length + 1)
    onward = (last < len(text)) & (text[np.minimum(last, len(text) - 1)] == text)
    back = (first >= 0) & (text[np.maximum(first, 0)] == text)
    # A run that is the shortest either way counts once.
    back &= last[np.maximum(first, 0)] != place
    low, high = np.concatenate([place[onward], first[back]]), np.concatenate([last[onward], place[back]])
    order = np.lexsort((high, low))
    return low[order], high[order]


def sentence_runs(
    texts: pa.Array, length: int, least_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its row, the hashes of its sentence runs, their first and last sentences, and all sentences' byte bounds.

    A sentence ends with a word that ends in a full stop, exclamation or
    question mark, with a line, or with the text.  Sentences are compared by
    their words, blanks and case aside.
    """
    for part in words.words(texts, words.BLANK_SEPARATED):
        if not len(part.hashes):
            continue
        lines = np.concatenate([[0], np.cumsum(part.data == 10)])
        last = _ENDS[part.data[part.end - 1]]
        last[:-1] |= lines[part.start[1:]] > lines[part.end[:-1]]
        last[part.first[1:][np.diff(part.first) > 0] - 1] = True
        last |= _inner_ends(part.hashes, last)
        end = np.flatnonzero(last) + 1
        start = np.concatenate([[0], end[:-1]])
        forward, backward = words.powers(len(last))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part.hashes * forward)])
        sentences = words.mix((sums[end] - sums[start]) * backward[start])
        low, high = _least_runs(start, end, np.searchsorted(part.first[1:], start, "right"), length, least_words)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sentences * forward[: len(sentences)])])
        runs = words.mix((sums[high + 1] - sums[low]) * backward[low]).view(np.int64)
        first = np.searchsorted(start, part.first)
        own = np.searchsorted(low, first)
        for i in range(len(part)):
            at = slice(own[i], own[i + 1])
            bounds = np.stack([part.start[start[first[i] : first[i + 1]]], part.end[end[first[i] : first[i + 1]] - 1]])
            yield part.row + i, runs[at], low[at] - first[i], high[at] - first[i], bounds


def _runs(length: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[row], words.distinct(found)) for row, found, *_ in sentence_runs(batch.column("text"), length, least_words)]
            rows = [(i, found) for i, found in rows if len(found) and i is not None]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.list_(pa.int64()))],
                    ["doc_id", "runs"],
                )

    return run


def _without(text: str, length: int, least_words: int, repeated: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The text without sentences of repeated runs, and the removed spans in characters."""
    for _, runs, first, last, bounds in sentence_runs(pa.array([text]), length, least_words):
        drop, seen = np.zeros(bounds.shape[1], bool), {}
        for run, low, high in zip(runs.tolist(), first.tolist(), last.tolist(), strict=True):
            # A run's first place stays whole, also where the run's next place overlaps it.
            done = low if run in repeated else seen.setdefault(run, high + 1)
            drop[max(low, done) : high + 1] = True
        if not drop.any():
            break
        data, kept, removed, done = text.encode(), [], [], 0
        edges = np.flatnonzero(np.diff(drop.astype(np.int8), prepend=0, append=0))
        for low, high in zip(edges[::2], edges[1::2], strict=True):
            begin = int(bounds[0, low])
            end = int(bounds[0, high]) if high < len(drop) else len(data)
            kept.append(data[done:begin])
            removed.append((len(data[:begin].decode()), len(data[:end].decode())))
            done = end
        kept.append(data[done:])
        return b"".join(kept).decode(), removed
    return text, []


def drop_repeated_passages(
    docs: DataFrame, length: int = RUN_SENTENCES, least_words: int = RUN_WORDS
) -> DataFrame:
    """(doc_id, text, removed): documents without the passages that others had first.

    A run of at least ``length`` sentences and ``least_words`` words counts as
    repeated in every document but that of the least doc_id, and within one
    document after its first place.  All sentences that a repeated run covers are
    removed; ``removed`` gives their spans (start, end) in the original text.
    NULL and empty texts and texts of fewer sentences or words stay as they are.  Rows that repeat a doc_id are one
    document and do not count as repeats of each other; rows without a doc_id
    only lose what repeats within them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = stored(texts.mapInArrow(_runs(length, least_words), "doc_id long, runs array<long>"), "sentence-runs")
    runs = runs.select("doc_id", F.explode("runs").alias("run"))
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = runs.join(firsts, "run").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("run").alias("repeats"))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, repeated in zip(batch["text"], batch["repeats"], strict=True):
                known = set() if repeated is None else set(repeated.tolist())
                out.append((text, []) if text is None else _without(text, length, least_words, known))
            batch["text"] = [text for text, _ in out]
            batch["removed"] = [[{"start": a, "end": b} for a, b in spans] for _, spans in out]
            yield batch[["doc_id", "text", "removed"]].astype({"doc_id": "Int64"})

    return texts.join(repeats, "doc_id", "left").mapInPandas(
        clean, "doc_id long, text string, removed array<struct<start: long, end: long>>"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without sentences of passages that an earlier document has."""
    return drop_repeated_passages(table(spark, folder, "documents"))
