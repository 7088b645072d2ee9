"""Session helpers: where jobs may write scratch tables, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped to every executor.  Above it the
# join falls back to a shuffle join that adaptive execution can still re-plan.
DEFAULT_BROADCAST_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    made and set as the checkpoint folder; on a cluster an unset folder is an
    error, since machine-local paths are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="inspectra-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def fits_broadcast(bound: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``bound`` is proven to hold at most ``max_rows`` rows right now.

    The check asks whether anything is left after skipping ``max_rows``
    one-column rows; Spark reads partitions incrementally and stops as soon as
    it can answer, keeping the skipped rows on the JVM side, so it costs one
    small task for a master and stays bounded for a table that grows.  It is
    made for every plan, since a master can grow in place.
    """
    return bound.select(F.lit(1)).offset(max_rows).isEmpty()


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    ``bound`` is a DataFrame with at least as many rows as ``df`` - typically
    the raw master a lookup is derived from by filtering, projecting or
    grouping - so the check never has to run the derivation itself.  A larger
    side is returned unhinted: the planner then joins by shuffle, and adaptive
    execution may still switch to a broadcast once it has measured the side
    at run time.
    """
    if fits_broadcast(df if bound is None else bound, max_rows):
        return F.broadcast(df)
    return df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    bound: DataFrame | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join of ``df`` to ``lookup`` on ``df[key] == lookup[lookup_key]``.

    A lookup proven small (see :func:`fits_broadcast`) is broadcast.  Otherwise
    the join shuffles both sides by key; rows of ``df`` whose text key is NULL
    can match nothing, so their shuffle key is spread by a hash of the row
    instead of all of them hashing to one partition, and a residual condition
    keeps them unmatched whatever the lookup holds.  Hot non-NULL keys are left to adaptive execution, which
    splits a skewed partition of the preserved side.
    """
    if fits_broadcast(lookup if bound is None else bound, max_rows):
        return df.join(F.broadcast(lookup), df[key] == lookup[lookup_key], "left")
    if dict(df.dtypes).get(key) != "string":
        return df.join(lookup, df[key] == lookup[lookup_key], "left")
    row_hash = F.xxhash64(*[df[c] for c in df.columns]).cast("string")
    spread = F.coalesce(df[key], F.concat(F.lit("\u0000null:"), row_hash))
    return df.join(lookup, (spread == lookup[lookup_key]) & df[key].isNotNull(), "left")
