"""How the sources of each language differ in the terms they use.

The terms that enough documents of a language have are found by lengthening
prefixes: a pass over the texts counts the documents of each short prefix, and
only prefixes that enough documents have are looked at more closely in the next
pass, until the terms left are complete.  Between passes a bit map of fixed size
tells the executors which prefixes go on; where it is wrong it lets too many
through, and the exact counts at the end decide.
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
from inspectra.session import bounded_broadcast

LEAST_DOCUMENTS = 3
FIRST_PREFIX_BYTES = 4
MAP_BITS = 1 << 26
# Entries that a task gathers before it sends them on.
TALLY_ENTRIES = 1_000_000
# Values of one block in the comparison of sources, over all its terms and sources.
BLOCK_VALUES = 400_000
REPORTED_TERMS = 200
SCALE = 1_000_000_000

_COMPLETE = np.uint64(0x5851F42D4C957F2D)
_PREFIX = pa.schema([("prefix", pa.int64()), ("open", pa.bool_()), ("documents", pa.int64())])


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys % np.uint64(MAP_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _counted(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, their first places, occurrences, texts that have them); ``text`` is in ascending order."""
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new_text = new.copy()
    new_text[1:] |= text[1:] != text[:-1]
    at = np.flatnonzero(new)
    if not len(at):
        return keys, order, at, at
    return keys[at], order[at], np.diff(np.append(at, len(keys))), np.add.reduceat(new_text.astype(np.int64), at)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, the sums of their rows of counts, their first places)."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    at = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    return key[at], np.add.reduceat(count[order], at) if len(at) else count, order[at]


def _prefix_counts(before: int, size: int, alive: np.ndarray | None):
    """Documents of each prefix of ``size`` bytes whose first ``before`` bytes go on, for each language.

    A term that is no longer than ``size`` is complete and counted on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, tuple[list, list]] = {True: ([], []), False: ([], [])}
        entries = 0

        def sent() -> Iterator[pa.RecordBatch]:
            for still_open, (keys, counts) in held.items():
                if keys:
                    key, count, _ = _summed(keys, counts)
                    columns = [pa.array(key.view(np.int64)), pa.array(np.full(len(key), still_open)), pa.array(count)]
                    yield pa.RecordBatch.from_arrays(columns, schema=_PREFIX)
                keys.clear()
                counts.clear()

        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            for part in words.words(batch.column("text"), words.LETTERS):
                length = part.end - part.start
                text = np.repeat(np.arange(len(part)), np.diff(part.first))
                language = words.mix(languages[part.row : part.row + len(part)])[text]
                word = np.flatnonzero(length > before)
                if alive is not None:
                    word = word[_known(alive, words.mix(part.beginnings(word, np.full(len(word), before)) + language[word]))]
                own = words.mix(part.beginnings(word, np.minimum(length[word], size)) + language[word])
                longer = length[word] > size
                for still_open in (True, False):
                    chosen = longer == still_open
                    keys = own[chosen] if still_open else words.mix(own[chosen] + _COMPLETE)
                    key, _, _, documents = _counted(keys, text[word[chosen]])
                    held[still_open][0].append(key)
                    held[still_open][1].append(documents)
                    entries += len(key)
                if entries > 4 * TALLY_ENTRIES:
                    entries = 0
                    for keys, counts in held.values():
                        key, count, _ = _summed(keys, counts)
                        keys[:], counts[:] = [key], [count]
                        entries += len(key)
                    if entries > TALLY_ENTRIES:
                        yield from sent()
                        entries = 0
        yield from sent()

    return run


def _frequent(counts: DataFrame, least: int) -> dict[bool, np.ndarray]:
    """Bit maps of the open prefixes and of the complete terms that ``least`` documents have."""
    slot = F.pmod(F.col("prefix"), F.lit(MAP_BITS))
    chunks = (
        counts.groupBy("prefix", "open").agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least)
        .select("open", slot.alias("slot"))
        .groupBy("open", F.floor(F.col("slot") / 32768).alias("chunk"))
        .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    )
    maps: dict[bool, np.ndarray] = {}
    for row in chunks.collect():  # at most MAP_BITS / 32768 rows of 4 KiB for each map
        bits = maps.setdefault(row["open"], np.zeros(MAP_BITS // 8, np.uint8))
        bits[row["chunk"] * 4096 : (row["chunk"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return maps


def _term_counts(kept: np.ndarray):
    """Occurrences and documents of each kept term in each source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        terms: dict[int, bytes] = {}
        # For each source's term: a key, its occurrences and documents, and the hash of the term with the source's number.
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        names: list[np.ndarray] = []

        def merge() -> int:
            key, count, first = _summed(keys, counts)
            keys[:], counts[:], names[:] = [key], [count], [np.concatenate(names)[first]]
            return len(key)

        def sent() -> pa.RecordBatch:
            known = np.fromiter(terms, np.uint64, len(terms))
            order = np.argsort(known)
            place = order[np.searchsorted(known[order], names[0][:, 0])]
            group = names[0][:, 1].astype(np.int64)
            lang, source = (pa.array(x, pa.string()).take(pa.array(group)) for x in zip(*groups, strict=True))
            term = pa.array(list(terms.values()), pa.binary()).cast(pa.string()).take(pa.array(place))
            columns = [lang, source, term, pa.array(counts[0][:, 0].copy()), pa.array(counts[0][:, 1].copy())]
            for held in (keys, counts, names, terms):
                held.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "documents"])

        entries = 0
        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], np.uint64)
            for part in words.words(batch.column("text"), words.LETTERS):
                text = np.repeat(np.arange(len(part)), np.diff(part.first))
                language = words.mix(languages[part.row : part.row + len(part)])[text]
                word = np.flatnonzero(_known(kept, words.mix(words.mix(part.hashes + language) + _COMPLETE)))
                if not len(word):
                    continue
                hashes, own = part.hashes[word], group[part.row + text[word]]
                key, place, occurrences, documents = _counted(words.mix(hashes + words.mix(own)), text[word])
                found, first = np.unique(hashes[place], return_index=True)
                for k, w in zip(found.tolist(), word[place[first]].tolist(), strict=True):
                    if k not in terms:
                        terms[k] = part.text(w).lower()
                keys.append(key)
                counts.append(np.stack([occurrences, documents], axis=1))
                names.append(np.stack([hashes[place], own[place]], axis=1))
                entries += len(key)
                if entries > 2 * TALLY_ENTRIES:
                    entries = merge()
                    if entries > TALLY_ENTRIES:
                        yield sent()
                        entries = 0
        if keys:
            merge()
            yield sent()

    return run


def _read(docs: DataFrame) -> DataFrame:
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return texts.withColumn("language", F.xxhash64("lang"))


def common_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, occurrences, in_lang): terms that ``least`` documents of their language have.

    A term is a run of letters and characters beyond ASCII, with A-Z
    lower-cased.  ``occurrences`` counts a source's and ``in_lang`` the whole
    language's.  NULL in ``text``, ``lang`` or ``source`` counts as empty text.
    Every row is a document of its own, repeated ones too; an empty table or
    one without common terms gives no rows.
    """
    texts = _read(docs)
    kept = np.zeros(MAP_BITS // 8, np.uint8)
    before, size, alive = 0, FIRST_PREFIX_BYTES, None
    while True:
        counts = texts.select("language", "text").mapInArrow(
            _prefix_counts(before, size, alive), "prefix long, open boolean, documents long"
        )
        maps = _frequent(counts, least)
        if False in maps:
            kept |= maps[False]
        if True not in maps:
            break
        alive, before, size = maps[True], size, 2 * size
    found = texts.mapInArrow(
        _term_counts(kept), "lang string, source string, term string, occurrences long, documents long"
    )
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )
    whole = "sum({}) OVER (PARTITION BY lang, term)"
    return (
        by_source.withColumn("in_lang", F.expr(whole.format("occurrences")))
        .withColumn("documents", F.expr(whole.format("documents")))
        .where(F.col("documents") >= least)
        .select("lang", "source", "term", "occurrences", "in_lang")
    )


def _share(count: str) -> str:
    """The smoothed share of a term in billionths, from its count and the group's ``total`` and ``terms``."""
    return f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * {SCALE}BD) DIV (total + terms)"


def _compare(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """The divergence of each source from each other one over one block of terms."""
    groups = groups.sort_values("source")
    sources = groups["source"].to_numpy()
    term, names = pd.factorize(terms["term"])
    shares = np.repeat(groups["unseen"].to_numpy(np.int64)[:, None], len(names), axis=1)
    shares[np.searchsorted(sources, terms["source"].to_numpy()), term] = terms["share"]
    out = []
    for at, own in enumerate(shares):
        value = ((own - shares) ** 2 // shares).sum(axis=1)
        out.append(pd.DataFrame({"source": sources[at], "item": sources, "value": value})[sources != sources[at]])
    result = pd.concat(out)
    result.insert(0, "lang", groups["lang"].iloc[0])
    return result


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, reported: int = REPORTED_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's terms are from others of its language.

    A term's share in a source or language is smoothed and counted in
    billionths; the divergence of a share p from q is ``(p - q)**2 / q`` without
    remainder.  Part ``pair`` has every other source of the language with the
    sum over all common terms, part ``term`` the ``reported`` terms that are
    most over-represented against the whole language.  Greater values come
    first, equal ones by the item's bytes.  A language without common terms has
    pairs of value 0.  See :func:`common_terms` for NULLs and repeated rows.
    The pairs of a language grow with the square of its number of sources.
    """
    terms = stored(common_terms(docs, least), "common-terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sizes = terms.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total")
    )
    groups = _read(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "source-sizes")

    sized = terms.join(bounded_broadcast(groups), ["lang", "source"])
    shares = sized.withColumn("share", F.expr(_share("occurrences"))).withColumn(
        "usual", F.expr(_share("in_lang").replace("total", "lang_total"))
    )
    best_first = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    typical = (
        shares.where("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                F.expr("(share - usual) * (share - usual) DIV usual").alias("value"))
        .withColumn("rank", F.expr(best_first)).where(F.col("rank") <= reported)
    )

    # Blocks of terms hold about as many values however many terms and sources there are.
    blocks = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.count("*") * F.max("terms") / BLOCK_VALUES), F.lit(1)).alias("blocks")
    )
    spread = groups.withColumn("unseen", F.expr(f"IF(terms = 0, 1, {_share('0')})")).join(blocks, "lang")
    spread = spread.select("lang", "source", "unseen", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    placed = shares.join(bounded_broadcast(blocks), "lang").select(
        "lang", "source", "term", "share", F.expr("pmod(xxhash64(term), blocks)").alias("block")
    )
    parts = placed.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, item string, value long"
    )
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value"
    )
    return pairs.withColumn("rank", F.expr(best_first)).unionByName(typical)


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their terms, over all documents."""
    return source_divergence(table(spark, folder, "documents"))
