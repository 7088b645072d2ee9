"""Token sequences of fixed length packed from whole documents with few gaps.

Tokenizing, cutting and placing run on the executors.  How pieces combine
depends only on how many there are of each length, at most one count for each
length up to the sequence length; that small table is reduced and packed on the
Spark driver, and the resulting pattern list goes back to the pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.tables import map_batches, stored, table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a Python worker remembers, about 40 bytes each, for as long as it lives.
REMEMBERED_WORDS = 3_000_000

_BETWEEN = b"\x01"
_BLANKS = words.byte_table([0x20, 0x0A])

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lower-cases and never joins text across white space.

    Each distinct blank-separated word is encoded once and remembered by its
    hash, which gives the same ids as encoding the text at once.  The ids of all
    known words lie in one array, from which those of a text are gathered.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.low, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.pool, self.used = np.empty(1 << 16, "<u4"), 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """(first row, ids of each text) for runs of texts; ids are little-endian unsigned 32-bit numbers."""
        for part in words.words(texts, _BLANKS):
            if len(self.hashes) > REMEMBERED_WORDS:
                self._forget()
            distinct, first, inverse = np.unique(part.hashes, return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.hashes, assume_unique=True)
            if new.any():
                self._learn(distinct[new], [part.text(word).lower() for word in first[new].tolist()])
            place = np.searchsorted(self.hashes, distinct)
            low, size = self.low[place][inverse], self.size[place][inverse]
            ends = np.cumsum(size)
            ids = self.pool[np.repeat(low - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
            edges = np.append(0, ends)[part.first].tolist()
            found = [ids[low:high] for low, high in zip(edges[:-1], edges[1:], strict=True)]
            # Names of special tokens count as written, so texts with their marks are encoded as they are.
            if b"<|" in part.data.tobytes():
                for i in range(len(part)):
                    text = texts[part.row + i].as_py() or ""
                    if "<|" in text:
                        found[i] = self._ids(text.encode())
            yield part.row, found

    def _learn(self, hashes: np.ndarray, new: list[bytes]) -> None:
        """Encode new words many at a time, with a character between them that has an id of its own."""
        between = self._ids(_BETWEEN)[0]
        ids: list[np.ndarray] = []
        for at in range(0, len(new), 2_000):
            part = new[at : at + 2_000]
            together = self._ids((b" " + _BETWEEN + b" ").join(word for word in part if _BETWEEN not in word))
            edges = [-1, *np.flatnonzero(together == between).tolist(), len(together)]
            apart = iter([together[low + 1 : high] for low, high in zip(edges[:-1], edges[1:], strict=True)])
            ids += [self._ids(word) if _BETWEEN in word else next(apart) for word in part]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        needed = self.used + int(size.sum())
        if needed > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.empty(2 * needed - self.used, "<u4")])
        self.pool[self.used : needed] = np.concatenate(ids)
        place = np.searchsorted(self.hashes, hashes)
        self.low = np.insert(self.low, place, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.used = needed

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, whose memory of words serves all its tasks."""
    return WordTokenizer(path)


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), Counter()
        tokenizer = _tokenizer(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, texts in tokenizer.encode(batch.column("text")):
                rows = []
                for i, text in enumerate(texts):
                    ids = text.tobytes() + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_ids[row + i], piece, start // 4, length, zlib.crc32(own), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]).astype(
                        {"doc_id": "Int64", "piece": "int32", "task": "int32"}
                    ),
                    preserve_index=False,
                )

    return run


def reduce_dominated(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix the sequences that some best packing is sure to contain; takes them out of ``counts``.

    For the longest piece left, the longest partner that still fits is fixed
    with it when no other choice can be better: when it fills the sequence
    exactly, when nothing else would fit besides it, or when two shorter
    pieces fit instead but are not longer together.  A piece that nothing fits
    with is fixed alone.  Pieces for which no such proof exists are passed over.
    """
    fixed = []
    lengths = sorted(length for length, n in counts.items() if n)

    def take(pattern: tuple[int, ...], times: int) -> None:
        fixed.append((pattern, times))
        for length in pattern:
            counts[length] -= times
        for length in set(pattern):
            if not counts[length]:
                lengths.pop(bisect_left(lengths, length))

    at = len(lengths) - 1
    while at >= 0:
        at = min(at, len(lengths) - 1)
        if at < 0:
            break
        longest = lengths[at]
        left = capacity - longest
        # What fits beside one piece of this length; the piece itself counts only if there are two.
        fits = bisect_left(lengths, left + 1)
        while fits and lengths[fits - 1] == longest and counts[longest] < 2:
            fits -= 1
        if not fits:
            take((longest,), counts[longest])
        else:
            partner = lengths[fits - 1]
            smallest = lengths[0]
            free = counts[smallest] - (smallest == longest)
            second = smallest if free > 1 else lengths[1] if len(lengths) > 1 else None
            third = smallest if free > 2 else second if second and counts[second] > 1 else lengths[min(2, len(lengths) - 1)]
            proven = partner == left or second is None or smallest + second > left
            if not proven and smallest + second + third > left:
                proven = partner >= _longest_pair(lengths, counts, left, longest)
            if not proven:
                at -= 1
                continue
            times = counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner])
            take((longest, partner), times)
        at = min(at, len(lengths) - 1)
    return fixed


def _longest_pair(lengths: list[int], counts: dict[int, int], most: int, without: int) -> int:
    """The greatest sum up to ``most`` of two pieces, leaving one piece of length ``without`` aside."""
    best, low, high = 0, 0, bisect_left(lengths, most + 1) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > most:
            high -= 1
            continue
        needed = 1 + (a == b)
        if counts[a] - (a == without) >= needed and counts[b] - (b == without) >= needed:
            best = max(best, a + b)
        elif a != b and counts[a] - (a == without) >= 1 and counts[b] - (b == without) >= 1:
            best = max(best, a + b)
        low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns from placing the pieces, longest first, where they leave the least room.

    Equal sequences are handled as one pattern with a number, so the work
    depends on the number of different lengths, not of pieces.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def open_with(pattern: tuple[int, ...], times: int) -> None:
        free = capacity - sum(pattern)
        if free not in room:
            room[free] = []
            insort(rooms, free)
        room[free].append((pattern, times))

    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if n >= each:
                    open_with((length,) * each, n // each)
                if n % each:
                    open_with((length,) * (n % each), 1)
                break
            free = rooms[at]
            pattern, times = room[free].pop()
            if not room[free]:
                del room[free], rooms[at]
            each = min(free // length, n)
            filled = min(times, n // each)
            open_with(pattern + (length,) * each, filled)
            if filled < times:
                open_with(pattern, times - filled)
            n -= filled * each
    return [x for group in room.values() for x in group]


def patterns(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, number of sequences) that hold all pieces: proven ones first, best fit for the rest."""
    left = dict(counts)
    return reduce_dominated(left, capacity) + best_fit(left, capacity)


def _slots(found: list[tuple[tuple[int, ...], int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first, first sequence, each, offset): piece ``first + k`` of the length lies in
    sequence ``first sequence + k // each`` at ``offset + k % each * length``."""
    used, sequence = Counter(), 0
    for pattern, times in found:
        offset = 0
        for length, each in Counter(pattern).items():
            yield length, used[length], sequence, each, offset
            used[length] += times * each
            offset += length * each
        sequence += times


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each document's tokens lie.

    A document is the ids of its text and an end id.  Only documents longer
    than ``capacity`` are cut, into pieces of that length and a rest.  A
    NULL or empty text is the end id alone; repeated rows and rows without a
    doc_id are packed like any other; an empty table gives no rows.
    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """
    spark = docs.sparkSession
    sent = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    pieces = stored(map_batches(sent, _pieces(tokenizer, capacity), PIECE), "pieces")

    # Number the pieces of each length across tasks: a task's own numbers and what came before it.
    sizes = pieces.groupBy("length", "task").count()
    before = F.expr("sum(count) OVER (PARTITION BY length ORDER BY task) - count").alias("before")
    before = stored(sizes.select("length", "task", "count", before), "piece-counts")
    totals = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, *slot in _slots(patterns(totals, capacity)):
        slots.setdefault(length, []).append(tuple(slot))
    places = spark.sparkContext.broadcast({k: np.array(v, np.int64).T for k, v in slots.items()})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = (batch["nth"] + batch["before"]).to_numpy()
            lengths = batch["length"].to_numpy()
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            order = np.argsort(lengths, kind="stable")
            edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                own = order[low:high]
                first, first_sequence, each, at = places.value[int(lengths[own[0]])]
                slot = np.searchsorted(first, number[own], "right") - 1
                k = number[own] - first[slot]
                sequence[own] = first_sequence[slot] + k // each[slot]
                offset[own] = at[slot] + k % each[slot] * lengths[own]
            batch["sequence_id"], batch["offset"] = sequence, offset
            yield batch[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]].astype({"doc_id": "Int64"})

    joined = pieces.join(before.drop("count"), ["length", "task"])
    return joined.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the tokenizer lies in ``TOKENIZER_DIR``."""
    return pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
