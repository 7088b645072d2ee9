"""Near-duplicate documents: an exact Jaccard join of word n-gram sets through prefix trees.

The n-grams of every document are put in one order for the whole corpus, from
rare to frequent.  Two sets of similarity ``t`` must share an n-gram among the
first ``n - ceil(t * n) + 1`` of either, so only that part of each set is sent
around to find the sets that can be similar.  Any order gives exact results;
one that puts frequent n-grams last keeps the groups small.  It comes from
counts of fixed size, in which many n-grams share a place.

Sets that share an early n-gram fall into groups, and each group is joined
through a :class:`~inspectra.llm.set_trie.SetTrie`.  Sets of very different size
are never similar, so groups form within classes of size; otherwise passages that
many unlike documents have would tie a growing part of the corpus into one group.  Their full n-grams are read
from the texts again, so those of all other documents never leave their task.
Documents with equal sets are one set throughout and are not expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import set_trie, words
from inspectra.llm.set_trie import required_overlap
from inspectra.llm.tables import bit_map, connected_components, map_batches, partitions, spread_join, stored, table
from inspectra.session import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# N-grams that a task gathers before it sends them on, which bounds its memory.
BLOCK_SHINGLES = 1_000_000
# Sets that one task joins at a time; larger groups are joined block by block.
BLOCK_SETS = 1000
# Places of the n-gram counts, and how many of them one row holds.
SLOTS = 1 << 20
CHUNK_SLOTS = 1 << 16
# Bits of the map that tells which sets have a group.
MAP_BITS = 1 << 27
# Rows of the groups that are sent to every executor at most.
BROADCAST_GROUPS = 2_000_000
# Bit of a set's key that marks it as a guest in the class of the next larger sets.
GUEST = np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, sorted distinct shingle hashes) for runs of texts.

    A text with fewer words than ``length`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for part in words.words(texts, words.BLANK_SEPARATED):
        n = np.diff(part.first)
        hashes = words.runs(part.hashes, length)
        starts = words.window_starts(part.first, length)
        text = np.repeat(np.arange(len(part)), np.maximum(n - length + 1, 0))
        shingles = hashes[starts]
        short = np.flatnonzero((n > 0) & (n < length))
        if len(short):
            whole = [words.runs(part.hashes[part.first[i] : part.first[i + 1]], n[i])[0] for i in short]
            text, shingles = np.append(text, short), np.append(shingles, np.array(whole, np.uint64))
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        text, shingles = text[new], shingles[new]
        yield part.row, np.searchsorted(text, np.arange(len(part) + 1)), shingles


def _set_keys(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One even hash for each set, equal for equal sets; 0 for empty ones."""
    place = np.arange(1, len(shingles) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = np.zeros(len(offsets) - 1, np.uint64)
    filled = np.diff(offsets) > 0
    if filled.any():
        mixed = words.mix(shingles + place.astype(np.uint64))
        keys[filled] = words.mix(np.bitwise_xor.reduceat(mixed, offsets[:-1][filled]))
    return keys & ~GUEST


def size_classes(most: int, percent: int) -> np.ndarray:
    """The least size of each class, such that similar sets are in one class or in neighbouring ones."""
    least = [1]
    while least[-1] <= most:
        least.append(least[-1] * 100 // percent + 1)
    return np.array(least)


_MEMBER = pa.schema(
    [("doc_id", pa.int64()), ("set_key", pa.int64()), ("n_shingles", pa.int64()), ("chunk", pa.int32()), ("counts", pa.binary())]
)


def _members(length: int):
    """Each document's set, and how many sets of the task have n-grams at each place of the counts (255 at most)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            ids = batch.column("doc_id")
            for row, offsets, shingles in shingle_sets(batch.column("text"), length):
                keys, n = _set_keys(offsets, shingles), np.diff(offsets)
                counts += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                none = pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(n)), pa.array(keys.view(np.int64), mask=n == 0), pa.array(n), *none], schema=_MEMBER
                )
        held = np.minimum(counts, 255).astype(np.uint8).reshape(-1, CHUNK_SLOTS)
        none = [pa.nulls(len(held), pa.int64())] * 3
        chunks = pa.array(np.arange(len(held)), pa.int32()), pa.array([x.tobytes() for x in held], pa.binary())
        yield pa.RecordBatch.from_arrays([*none, *chunks], schema=_MEMBER)

    return run


def _added(kind: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK_SLOTS, np.uint64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, kind)
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "counts": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    return run


def _levels(members: DataFrame) -> np.ndarray:
    """How frequent the n-grams at each place are in the corpus, on a logarithmic scale from 0 to 255."""
    counts = members.where("chunk IS NOT NULL").select("chunk", "counts", (F.spark_partition_id() % 256).alias("share"))
    # Added up in two steps, so that no task gets the counts of all others at once.
    some = counts.groupBy("chunk", "share").applyInPandas(_added("u1"), "chunk int, counts binary")
    levels = np.zeros(SLOTS, np.uint8)
    for row in some.groupBy("chunk").applyInPandas(_added("<u4"), "chunk int, counts binary").collect():
        level = np.minimum(8 * np.log2(1 + np.frombuffer(row["counts"], "<u4")), 255)
        levels[row["chunk"] * CHUNK_SLOTS : (row["chunk"] + 1) * CHUNK_SLOTS] = level
    return levels


def _ordered(levels: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """N-grams as numbers whose order is the common one: the level first, then most of the hash."""
    level = levels[(shingles % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
    return (level << np.uint64(56)) | (shingles >> np.uint64(8))


_EARLY = pa.schema([("target", pa.int32()), ("keys", pa.binary()), ("items", pa.binary())])


def _thinned(items: np.ndarray) -> bytes:
    """All but the last byte of sorted numbers, place by place, so that equal upper bytes compress.

    Numbers compared later also belong to one target, which stands for the bits left out.
    """
    return items.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes()


def _widened(packed: bytes) -> np.ndarray:
    places = np.frombuffer(packed, np.uint8).reshape(7, -1)
    wide = np.zeros((places.shape[1], 8), np.uint8)
    wide[:, :7] = places.T
    return wide.view(">u8").ravel().astype(np.uint64)


def _needed(n, percent: int):
    """How many of ``n`` n-grams a set shares with a similar one at least."""
    return -(-percent * n // 100)


def _more(n):
    """How many n-grams beyond the least number of first ones are looked at when counting shared ones."""
    return -(-n // 10)


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = ((keys >> np.uint64(1)) % np.uint64(MAP_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _set_map(sets: DataFrame) -> np.ndarray:
    """The map that :func:`_known` looks sets up in; their keys' last bit is always 0."""
    return bit_map(sets.select(F.shiftrightunsigned("set_key", 1).alias("place")), "place", MAP_BITS)


def _early_shingles(levels, targets: int, length: int, percent: int, bits=None):
    """The first n-grams of every set, packed by the task that will compare them.

    With ``bits``, only those of the sets that the map has, and only as many as
    similar sets need to share one.  Each set then is in its own class of size and
    a guest in the next, where it only meets larger ones and needs fewer n-grams;
    an n-gram is a different number in each class.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            keys, items = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            target = (words.mix(items) % np.uint64(targets)).astype(np.int64)
            order = np.lexsort((keys, items, target))
            keys, items, target = keys[order], items[order], target[order]
            new = np.ones(len(keys), bool)  # equal sets of the task count once
            new[1:] = (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])
            keys, items, target = keys[new], items[new], target[new]
            edges = np.flatnonzero(np.diff(target, prepend=-1, append=targets))
            rows = [
                {"target": int(target[low]), "keys": keys[low:high].tobytes(), "items": _thinned(items[low:high])}
                for low, high in zip(edges[:-1], edges[1:], strict=True)
            ]
            return pa.RecordBatch.from_pylist(rows, _EARLY)

        total = 0
        for batch in batches:
            for _, offsets, shingles in shingle_sets(batch.column("text"), length):
                n = np.diff(offsets)
                text = np.repeat(np.arange(len(n)), n)
                items = _ordered(levels.value, shingles)
                items = items[np.lexsort((items, text))]
                keys = _set_keys(offsets, shingles)
                place = np.arange(len(items)) - offsets[text]
                if bits is None:
                    early = place < (n - _needed(n, percent) + _more(n))[text]
                    held.append((keys[text[early]], items[early]))
                    total += int(early.sum())
                else:
                    known = _known(bits.value, keys) & (n > 0)
                    own = np.searchsorted(size_classes(int(n.max(initial=1)), percent), n, "right").astype(np.uint64)
                    for guest, shared in ((0, _needed(n, percent)), (1, required_overlap(n, n, percent))):
                        early = (place < (n - shared + 1)[text]) & known[text]
                        of = text[early]
                        in_class = words.mix(items[early] ^ words.mix(own[of] + np.uint64(guest)))
                        held.append((keys[of] | np.uint64(guest), in_class))
                        total += len(of)
                if total >= BLOCK_SHINGLES:
                    yield packed()
                    total = 0
        if held:
            yield packed()

    return run


def _by_item(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(set key, number of its n-gram, where each n-gram starts) in order of n-grams that several sets have."""
    held: dict[int, list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for target, keys, items in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.setdefault(target, []).append((keys, items))
    # A task can have several targets; one at a time bounds its memory.
    while held:
        packed = held.popitem()[1]
        keys = np.frombuffer(b"".join(x for x, _ in packed), np.int64)
        items = np.concatenate([_widened(x) for _, x in packed])
        del packed
        order = np.lexsort((keys, items))
        keys, items = keys[order], items[order]
        new = np.ones(len(items), bool)
        new[1:] = (items[1:] != items[:-1]) | (keys[1:] != keys[:-1])
        keys, items = keys[new], items[new]
        _, item, count = np.unique(items, return_inverse=True, return_counts=True)
        shared = count[item] > 1
        yield keys[shared], item[shared], np.flatnonzero(np.diff(item[shared], prepend=-1))


_COUNTS = pa.schema([("target", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def _shared_counts(targets: int):
    """How many of a set's first n-grams other sets have among theirs, packed by the task that adds them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, _ in _by_item(batches):
            key, count = np.unique(keys, return_counts=True)
            target = (words.mix(key.view(np.uint64)) % np.uint64(targets)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            key, count, target = key[order], count[order].astype(np.int32), target[order]
            edges = np.flatnonzero(np.diff(target, prepend=-1, append=targets))
            rows = [
                {"target": int(target[low]), "keys": key[low:high].tobytes(), "counts": count[low:high].tobytes()}
                for low, high in zip(edges[:-1], edges[1:], strict=True)
            ]
            yield pa.RecordBatch.from_pylist(rows, _COUNTS)

    return run


def _summed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_key, shared) from packed counts; all of a set's counts are in one task."""
    packed = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)]
    if packed:
        keys, counts = (b"".join(x) for x in zip(*packed, strict=True))
        key, place = np.unique(np.frombuffer(keys, np.int64), return_inverse=True)
        shared = np.bincount(place, np.frombuffer(counts, np.int32), len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(shared)], ["set_key", "shared"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram that several sets have, links from the least of them to the others.

    Guests alone are left out, since they meet in their own class.
    """
    for keys, _, starts in _by_item(batches):
        if not len(keys):
            continue
        n = np.diff(np.append(starts, len(keys)))
        least = np.repeat(keys[starts], n)
        at_home = np.repeat(np.logical_or.reduceat(keys & 1 == 0, starts), n)
        links = np.unique(np.stack([keys, least])[:, (keys != least) & at_home], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0].copy()), pa.array(links[1].copy())], ["set_key", "low"])


def _grouped_sets(levels, bits, length: int):
    """All n-grams of the sets that may have a group, once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for _, offsets, shingles in shingle_sets(batch.column("text"), length):
                keys = _set_keys(offsets, shingles)
                rows = []
                for i in np.flatnonzero(_known(bits.value, keys) & (np.diff(offsets) > 0)).tolist():
                    key = int(keys[i : i + 1].view(np.int64)[0])
                    if key not in sent:
                        sent.add(key)
                        items = np.sort(_ordered(levels.value, shingles[offsets[i] : offsets[i + 1]]))
                        rows.append((key, len(items), items.tobytes()))
                if rows:
                    columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns], ["set_key", "n_shingles", "items"])

    return run


def _link_group(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").sort_values("set_key")
        keys = group["set_key"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["items"]]
        # What only one set has can't be shared; the sets' full sizes stand for it.
        items, counts = np.unique(np.concatenate(sets), return_counts=True)
        items = items[counts > 1]
        sets = [x[np.isin(x, items, assume_unique=True)] for x in sets]
        root = set_trie.link_sets(sets, group["n_shingles"].to_numpy(), percent)
        return pd.DataFrame({"a": keys, "b": keys[root]})[root != np.arange(len(root))]

    return run


def _candidate_groups(texts: DataFrame, found: DataFrame, levels, length: int, percent: int) -> DataFrame:
    """(set_key, component): groups of sets within which every pair of similar sets lies; a set can be in two."""
    spark = texts.sparkSession
    targets = 2 * partitions(spark)

    def early(bits=None) -> DataFrame:
        packed = _early_shingles(levels, targets, length, percent, bits)
        return map_batches(texts, packed, "target int, keys binary, items binary").repartition(targets, "target")

    # Similar sets share several of their first n-grams when a few more are looked
    # at.  Sets that only have a passage in common with others mostly do not.
    counts = map_batches(early(), _shared_counts(targets), "target int, keys binary, counts binary")
    counts = map_batches(counts.repartition(targets, "target"), _summed_counts, "set_key long, shared long")
    sizes = found.where("n_shingles > 0").select("set_key", "n_shingles").distinct()
    least_shared = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) / 10)
    able = stored(counts.join(sizes, "set_key").where(F.col("shared") >= least_shared).select("set_key"), "similar-sets")
    able_bits = spark.sparkContext.broadcast(_set_map(able))

    # Sets that share an early n-gram belong to one group; a star around the
    # least set of each n-gram holds the group together without naming pairs.
    stars = map_batches(early(able_bits), _stars, "set_key long, low long")
    groups = connected_components(stars, "candidate-groups")
    return stored(groups.select(F.expr("node & -2").alias("set_key"), "component"), "candidate-groups")


def near_duplicates(
    docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents connected through near-duplicate links.

    Words are what blanks separate, with A-Z lower-cased; a document is the set
    of its distinct runs of ``length`` words.  Two documents link when their
    sets' Jaccard similarity is at least ``percent`` hundredths.
    ``component_id`` is the least doc_id reachable through links.  A document
    with no text or no words has no shingles and stays alone.  Rows with a
    repeated doc_id each appear in the result; a row without a doc_id links
    others but never names a component of documents that have one.  Only
    ``doc_id`` and ``text`` are read; other columns do not matter.
    """
    spark = docs.sparkSession
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = sent.select("text")
    found = stored(
        map_batches(sent, _members(length), "doc_id long, set_key long, n_shingles long, chunk int, counts binary"), "set-keys"
    )
    levels = spark.sparkContext.broadcast(_levels(found))

    groups = _candidate_groups(texts, found, levels, length, percent)
    bits = spark.sparkContext.broadcast(_set_map(groups))
    sets = map_batches(texts, _grouped_sets(levels, bits, length), "set_key long, n_shingles long, items binary")
    # The sets are large, so the groups are sent to them unless there are very many.
    grouped = sets.join(bounded_broadcast(groups, BROADCAST_GROUPS), "set_key")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")).where("blocks > 1")
    grouped = spread_join(grouped, blocks, "component", "set_key").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    grouped = grouped.withColumn("own", own).withColumn("other", other).where("blocks = 1 OR own <> other")
    links = grouped.groupBy(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).applyInPandas(_link_group(percent), "a long, b long")
    classes = connected_components(links, "near-duplicates")

    # The least doc_id of each set, then of each class; only sets and classes that can
    # name another document are looked up.  A document without shingles has no set.
    members = found.where("chunk IS NULL").select("doc_id", "set_key", "n_shingles")
    firsts = members.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.join(classes, firsts.set_key == classes.node, "left").drop("node")
    least = firsts.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("least"))
    named = spread_join(firsts.where("component IS NOT NULL OR n > 1"), least, "component", "set_key")
    named = named.select("set_key", F.coalesce("least", "first").alias("named"))
    return spread_join(members, named, "set_key", "doc_id").select(
        "doc_id", "n_shingles", F.coalesce("named", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and the near-duplicate group it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
