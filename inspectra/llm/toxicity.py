"""Toxic documents, by a linear classifier over character n-grams with naive Bayes scaling.

Every n-gram's weight starts from how much likelier it is in toxic than in other
labelled documents (the log-count ratio); a logistic regression on the features
scaled that way corrects for n-grams that occur together.  N-grams lie within
words, edges included, so a word's contribution is computed once and remembered,
and scoring a text is a sum over its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from inspectra.llm import words
from inspectra.llm.tables import map_batches, table
from inspectra.llm.word_scores import WordScores, character_grams

GRAMS = (3, 4, 5)
FEATURES = 1 << 18
# Labelled documents that training uses at most, and their text in bytes; scoring covers every text.
TRAINING_DOCUMENTS = 4_000
TRAINING_BYTES = 10_000_000
# Longer texts come last into the sample, the shortest first, so that none of them fills or ends it early.
LONG_TEXT_BYTES = 500_000
SMOOTHING = 1.0
LEAST_RATIO = 1.0
LEAST_DOCUMENTS = 5
ROUNDS = 150
STEP = 0.05
SHRINKING = 2e-4


class Model(NamedTuple):
    """Weights by hashed n-gram, and the constant."""

    weights: np.ndarray
    constant: float


def distinct_words(texts: pa.Array) -> Iterator[tuple[words.Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: (words, text of each distinct word, its hash, one place of it)."""
    for part in words.words(texts, words.ALPHANUMERIC):
        text = np.repeat(np.arange(len(part)), np.diff(part.first))
        order = np.lexsort((part.hashes, text))
        text, hashes = text[order], part.hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield part, text[new], hashes[new], order[new]


def fit(texts: pa.Array, labels: np.ndarray) -> Model:
    """Train on whole texts and their 0/1 labels; one class alone gives its share as a constant."""
    rows, features = [], []
    for part, text, hashes, places in distinct_words(texts):
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        owner, feature = character_grams([part.text(i) for i in places[first]], GRAMS, FEATURES)
        edges = np.searchsorted(owner, np.arange(len(distinct) + 1))
        n = np.diff(edges)[back]
        spread = np.repeat(edges[back] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs = words.distinct(np.repeat(text + part.row, n) * FEATURES + feature[spread])
        rows.append((pairs // FEATURES).astype(np.int32))
        features.append((pairs % FEATURES).astype(np.int32))
    share = (labels.sum() + SMOOTHING) / (len(labels) + 2 * SMOOTHING)
    constant = float(np.log(share / (1 - share)))
    if not rows or labels.min() == labels.max():
        return Model(np.zeros(FEATURES), constant)
    row, feature = np.concatenate(rows), np.concatenate(features)
    toxic = labels[row] == 1
    positive = np.bincount(feature[toxic], minlength=FEATURES) + SMOOTHING
    negative = np.bincount(feature[~toxic], minlength=FEATURES) + SMOOTHING
    ratio = np.log(positive / (labels.sum() + 2 * SMOOTHING)) - np.log(negative / ((labels == 0).sum() + 2 * SMOOTHING))
    # Rare n-grams and those that tell little would only add up to noise in long texts.
    telling = (np.abs(ratio) >= LEAST_RATIO) & (positive + negative >= LEAST_DOCUMENTS + 2 * SMOOTHING)
    kept = telling[feature]
    number = np.cumsum(telling) - 1
    weights = np.zeros(FEATURES)
    weights[telling], constant = _regress(row[kept], number[feature[kept]], ratio[telling], labels, constant)
    return Model(weights, constant)


def _regress(
    row: np.ndarray, feature: np.ndarray, ratio: np.ndarray, labels: np.ndarray, constant: float
) -> tuple[np.ndarray, float]:
    """Logistic regression on presence times ratio: gradient steps, each followed by shrinking towards 0."""
    value = ratio[feature]
    weights, squares, constant_squares = np.zeros(len(ratio)), np.full(len(ratio), 1e-8), 1e-8
    for _ in range(ROUNDS):
        score = np.bincount(row, value * weights[feature], len(labels)) + constant
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        gradient = np.bincount(feature, value * error[row], len(ratio)) / len(labels)
        squares += gradient**2
        rate = STEP / np.sqrt(squares)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SHRINKING, 0)
        constant_squares += error.mean() ** 2
        constant -= STEP * error.mean() / np.sqrt(constant_squares)
    return weights * ratio, float(constant)


def _training_rows(docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """A repeatable sample of labelled documents, bounded in number and bytes, for the Spark driver."""
    known = labels.select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    known = known.groupBy("of").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    # The ids are chosen before any text is fetched.
    chosen = texts.select("doc_id", F.octet_length("text").alias("bytes")).join(known, F.col("doc_id") == F.col("of"))
    order = [F.greatest("bytes", F.lit(LONG_TEXT_BYTES)), F.xxhash64("doc_id"), "doc_id"]
    chosen = chosen.orderBy(*order).limit(TRAINING_DOCUMENTS).drop("of").toPandas()
    chosen = chosen[chosen["bytes"].cumsum() <= TRAINING_BYTES].drop_duplicates("doc_id")
    if not len(chosen):
        return pa.array([], pa.string()), np.empty(0, np.int64)
    ids = docs.sparkSession.createDataFrame(chosen[["doc_id", "toxic"]])
    rows = texts.join(F.broadcast(ids), "doc_id").toArrow().sort_by("doc_id")
    return rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(np.int64)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents of ``docs``; without any, every text scores 0.5."""
    texts, marks = _training_rows(docs, labels)
    return fit(texts, marks) if len(marks) else Model(np.zeros(FEATURES), 0.0)


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with ``column``: the likelihood, from 0 to 1, that a reader would label the text toxic.

    Whole texts are scored.  A NULL or empty text gets the model's constant.
    The columns of ``docs`` stay; an earlier one named ``column`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != column.lower()]
    sent = docs.select(*(F.col(f"`{c}`") for c in kept))
    place = [c.lower() for c in kept].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value.weights[:, None], GRAMS)
        for batch in batches:
            out = np.full(batch.num_rows, shared.value.constant)
            for part, text, hashes, places in distinct_words(batch.column(place)):
                out[part.row : part.row + len(part)] += np.bincount(text, scores(part, hashes, places)[:, 0], len(part))
            out = pa.array(1 / (1 + np.exp(-np.clip(out, -700, 700))))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*kept, column])

    # A new schema, since adding to that of ``sent`` would change it.
    return map_batches(sent, run, StructType([*sent.schema, StructField(column, DoubleType())]))


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that saw no label of the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out())
    model = train(docs.where("NOT held_out"), table(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
