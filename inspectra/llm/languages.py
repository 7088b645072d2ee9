"""The language of each word and document, by a linear-chain conditional random field.

A word's evidence comes from its beginnings, endings, inner n-grams and the word
itself; learned transitions say how readily text switches language between
neighbouring words.  Forward-backward then gives every word's likelihoods in its
sentence, which finds foreign passages in otherwise uniform text, and a
document's language is the one that most of its words are expected to have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.tables import table
from inspectra.llm.word_scores import WordScores, character_grams

GRAMS = (2, 3, 4)
FEATURES = 1 << 17
# Labelled documents that training uses at most, and their text in bytes; every document is labelled.
TRAINING_DOCUMENTS = 2_000
TRAINING_BYTES = 2_000_000
# Longer texts come last into the sample, the shortest first, so that none of them fills or ends it early.
LONG_TEXT_BYTES = 100_000
# Words of one language in a row when training text is spliced from several documents.
SPLICE_WORDS = 12
SPLICES = 4
# Words that are labelled together at most; longer runs without punctuation are cut.
CONTEXT_WORDS = 128
ROUNDS = 25
STEP = 0.3
PENALTY = 1e-6
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def forward_backward(
    evidence: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(likelihoods of each word's languages, expected transitions) over many sequences at once.

    ``evidence`` holds log scores by word; sequence ``i`` has the words from
    ``starts[i]`` on.  Longer sequences come first, so those that still have a
    word at a step are always the first ones.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    open_at = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))
    scores = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    change = np.exp(transitions - transitions.max())
    ahead = np.empty_like(scores)
    state = None
    for step, n in enumerate(open_at):
        at = starts[:n] + step
        state = scores[at] if state is None else (state[:n] @ change) * scores[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    pairs = np.zeros_like(change)
    out = np.empty_like(scores)
    behind = np.ones((len(starts), scores.shape[1]))
    for step in range(len(open_at) - 1, -1, -1):
        n = open_at[step]
        at = starts[:n] + step
        both = ahead[at] * behind[:n]
        out[at] = both / both.sum(axis=1, keepdims=True)
        if step:
            later = scores[at] * behind[:n]
            before = ahead[at - 1]
            whole = ((before @ change) * later).sum(axis=1, keepdims=True)
            pairs += change * (before.T @ (later / whole))
            later = later @ change.T
            behind[:n] = later / later.sum(axis=1, keepdims=True)
    return out, pairs


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str]) -> Model:
    """Train on whole texts, each with the number of its language.

    Documents of one language alone would teach that text never switches, so
    runs of words from different documents are joined to sequences.
    """
    seen: dict[int, int] = {}
    spelled: list[bytes] = []
    number, label = [], []
    for part in words.words(texts, words.LETTERS):
        distinct, first, back = np.unique(part.hashes, return_index=True, return_inverse=True)
        for h, i in zip(distinct.tolist(), first.tolist(), strict=True):
            if h not in seen:
                seen[h] = len(spelled)
                spelled.append(part.text(i))
        number.append(np.array([seen[h] for h in distinct.tolist()], np.int64)[back])
        label.append(np.repeat(labels[part.row : part.row + len(part)], np.diff(part.first)))
    number, label = np.concatenate(number), np.concatenate(label)
    usable = len(number) // SPLICE_WORDS * SPLICE_WORDS
    runs = np.random.default_rng(7).permutation(usable // SPLICE_WORDS)
    order = (runs[:, None] * SPLICE_WORDS + np.arange(SPLICE_WORDS)).ravel()
    number, label = number[order], label[order]

    size = SPLICE_WORDS * SPLICES
    starts = np.arange(0, len(number), size)
    lengths = np.minimum(size, len(number) - starts)
    k = len(languages)
    truth = np.eye(k)[label]
    inner = np.arange(1, len(number))
    inner = inner[inner % size > 0]
    true_pairs = np.bincount(label[inner - 1] * k + label[inner], minlength=k * k).reshape(k, k)

    owner, feature = character_grams(spelled, GRAMS, FEATURES)
    weights, transitions = np.zeros((FEATURES, k)), np.zeros((k, k))
    squares, transition_squares = np.full((FEATURES, k), 1e-10), np.full((k, k), 1e-10)
    for _ in range(ROUNDS if len(number) else 0):
        evidence = np.stack([np.bincount(owner, w[feature], len(spelled)) for w in weights.T], axis=1)
        likely, pairs = forward_backward(evidence[number], starts, lengths, transitions)
        error = (likely - truth) / len(number)
        by_word = np.stack([np.bincount(number, e, len(spelled)) for e in error.T], axis=1)
        gradient = np.stack([np.bincount(feature, e[owner], FEATURES) for e in by_word.T], axis=1) + PENALTY * weights
        squares += gradient**2
        weights -= STEP * gradient / np.sqrt(squares)
        gradient = (pairs - true_pairs) / len(number)
        transition_squares += gradient**2
        transitions -= STEP * gradient / np.sqrt(transition_squares)
    return Model(languages, weights, transitions)


def train(docs: DataFrame) -> Model:
    """Fit on a repeatable, bounded sample of the documents that have a text and a ``lang``."""
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    sizes = known.select("doc_id", F.octet_length("text").alias("bytes"))
    order = [F.greatest("bytes", F.lit(LONG_TEXT_BYTES)), F.xxhash64("doc_id"), "doc_id"]
    chosen = sizes.orderBy(*order).limit(TRAINING_DOCUMENTS).toPandas()
    chosen = chosen[chosen["bytes"].cumsum() <= TRAINING_BYTES].drop_duplicates("doc_id")
    if not len(chosen):
        return Model(languages, np.zeros((FEATURES, len(languages))), np.zeros((len(languages),) * 2))
    ids = docs.sparkSession.createDataFrame(chosen[["doc_id"]])
    rows = known.join(F.broadcast(ids), "doc_id").toArrow().sort_by("doc_id")
    labels = np.array([languages.index(x) for x in rows.column("lang").to_pylist()], np.int64)
    return fit(rows.column("text").combine_chunks(), labels, languages)


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, shares) for every row of ``docs``.

    ``shares`` gives for each language the expected part of the text's words;
    ``lang_pred`` is the language with the largest, the first by name among
    equals, and ``score`` its part.  A text that is NULL or has no letter is
    ``und`` with a score of 0 and no shares.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names, k = model.languages, len(model.languages)
    sent = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.when(F.col("text").cast("string").rlike(r"\p{L}"), F.col("text").cast("string")).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value.weights, GRAMS)
        for batch in batches:
            out = np.zeros((batch.num_rows, k))
            for part in words.words(batch.column("text"), words.LETTERS):
                if not len(part.hashes) or not k:
                    continue
                # A sequence ends with its text or where more than a blank lies before the next word.
                gap = part.data[np.minimum(part.end, len(part.data) - 1)] != 32
                gap[part.first[1:][np.diff(part.first) > 0] - 1] = True
                opens = np.concatenate([[0], np.flatnonzero(gap) + 1])
                within = np.arange(len(gap)) - opens[np.searchsorted(opens, np.arange(len(gap)), "right") - 1]
                gap |= within % CONTEXT_WORDS == CONTEXT_WORDS - 1
                ends = np.flatnonzero(gap) + 1
                starts = np.concatenate([[0], ends[:-1]])
                evidence = scores(part, part.hashes, np.arange(len(part.hashes)))
                likely, _ = forward_backward(evidence, starts, ends - starts, shared.value.transitions)
                text = np.repeat(np.arange(len(part)), np.diff(part.first))
                out[part.row : part.row + len(part)] = np.stack([np.bincount(text, x, len(part)) for x in likely.T], axis=1)
            total = out.sum(axis=1)
            known = total > 0
            out[known] /= total[known, None]
            best = out.argmax(axis=1) if k else np.zeros(len(out), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)], pa.string()),
                    pa.array(np.minimum(out.max(axis=1, initial=0), 1.0)),
                    pa.array([list(zip(names, row, strict=True)) if ok else [] for row, ok in zip(out.tolist(), known, strict=True)],
                             pa.map_(pa.string(), pa.float64())),
                ],
                names=["doc_id", "lang_pred", "score", "shares"],
            )

    return sent.mapInArrow(run, "doc_id long, lang_pred string, score double, shares map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that saw no held-out quarter."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = table(spark, folder, "documents")
    model = train(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
