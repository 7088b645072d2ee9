"""Exact largest inner products: candidates in order of length, most of them ruled out by bounds.

Vectors are rotated so that their first coordinates carry most of their length.
The product over those few coordinates plus the product of what is left of both
lengths bounds the whole inner product, and a query needs no more candidates
once its length times the next candidate's cannot reach its results so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.tables import table

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
# Candidates and queries that meet in one task.
PART_ROWS = 8_192
QUERY_ROWS = 4_096
CHUNK_ROWS = 1_024
# Vectors that the rotation is fitted to; any rotation gives the same results.
ROTATION_ROWS = 5_000
LEADING = 16
_EXACT = 2.0**52


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def largest_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate id, score) of each query's ``count`` best candidates, ties to the smaller id."""
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    ids, vectors, norms = ids[order], vectors[order], norms[order]
    lengths = np.linalg.norm(queries, axis=1)
    lead = min(LEADING, rotation.shape[1])
    turned, turned_queries = vectors @ rotation[:, :lead], queries @ rotation[:, :lead]
    rest = np.sqrt(np.maximum(norms**2 - (turned**2).sum(axis=1), 0))
    rest_queries = np.sqrt(np.maximum(lengths**2 - (turned_queries**2).sum(axis=1), 0))
    exact = len(norms) == 0 or not len(lengths) or norms[0] * lengths.max() < _EXACT
    whole, whole_queries = (vectors, queries) if exact else (vectors.astype(np.int64), queries.astype(np.int64))

    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)]
    least = np.full(len(queries), -np.inf)
    for low in range(0, len(ids), CHUNK_ROWS):
        chunk = slice(low, low + CHUNK_ROWS)
        # The bounds are computed in floating point; the slack covers their rounding.
        slack = 1e-9 * lengths * norms[low] + 1e-6
        active = np.flatnonzero(lengths * norms[low] + slack >= least)
        if not len(active):
            break
        bound = turned_queries[active] @ turned[chunk].T + np.outer(rest_queries[active], rest[chunk])
        able = bound + slack[active, None] >= least[active, None]
        columns = np.flatnonzero(able.any(axis=0))
        scores = whole_queries[active] @ whole[chunk][columns].T
        hit = able[:, columns] & (scores >= least[active, None]) & (ids[chunk][columns] != query_ids[active, None])
        row, column = np.nonzero(hit)
        if len(row) > count * len(active) * 4:
            # Keep what reaches the chunk's own count-th best; equal scores all stay.
            masked = np.where(hit, scores, scores.min() - 1)
            at = max(0, masked.shape[1] - count)
            hit &= masked >= np.partition(masked, at, axis=1)[:, at : at + 1]
            row, column = np.nonzero(hit)
        found = (active[row], ids[chunk][columns[column]], scores[row, column].astype(np.int64))
        best = [np.concatenate(pair) for pair in zip(best, found, strict=True)]
        order = np.lexsort((best[1], -best[2], best[0]))
        best = [x[order] for x in best]
        first = np.searchsorted(best[0], best[0])
        kept = np.arange(len(first)) - first < count
        best = [x[kept] for x in best]
        edges = np.searchsorted(best[0], np.arange(len(queries) + 1))
        full = np.flatnonzero(np.diff(edges) == count)
        least[full] = best[2][edges[full + 1] - 1]
    return tuple(best)


def top_inner_products(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` candidates of largest inner product for each query.

    Both tables hold (vec_id, vector), with vectors of whole numbers; a shorter
    vector counts as filled up with zeros.  A query is not its own candidate,
    ties go to the smaller vec_id, and a query with fewer candidates gets them
    all.  Queries meet the candidates in blocks: each block of queries goes to
    each part of the candidates, so no task holds more than one of either.
    """
    spark = vectors.sparkSession
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, parts = max(sizes["width"] or 1, 1), -(-max(sizes["n"], 1) // PART_ROWS)
    blocks = -(-max(queries.count(), 1) // QUERY_ROWS)
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(ROTATION_ROWS).select("vector").toPandas()
    rotation = np.linalg.svd(_matrix(sample["vector"], width), full_matrices=False)[2].T if len(sample) else np.eye(width)
    shared = spark.sparkContext.broadcast(rotation)

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        )

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids = asked["vec_id"].to_numpy(np.int64)
        row, found, scores = largest_products(
            ids, _matrix(asked["vector"], width), candidates["vec_id"].to_numpy(np.int64),
            _matrix(candidates["vector"], width), shared.value, count,
        )
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": scores})

    left = spread(vectors, "part", parts, "block", blocks).groupBy("part", "block")
    right = spread(queries, "block", blocks, "part", parts).groupBy("part", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down; vectors with a NULL or non-finite part go."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where("vec_id IS NOT NULL").where(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector its five largest inner products with all others."""
    vectors = quantized(table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
