"""A stored fact laid out so that finding a few vehicles reads only a small part of it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of one filter that Spark compares one by one with a file's statistics and Bloom filters.
FILTER_VALUES = 10
ROW_GROUP_BYTES = 16 << 20


def write_for_lookups(
    df: DataFrame, path: str, key: str = "vin", spread: str = "inspection_id", files: int | None = None
) -> None:
    """Replace the table at ``path`` with ``df``, sorted by ``key`` across all files.

    Each row group then holds a narrow range of keys, which its statistics tell,
    and a Bloom filter rules out most keys that only fall within the range.
    ``spread`` is a second sort column, by which a very frequent key is dealt
    over several files.  There are ``files`` of about equal size, by default as
    many as the session has shuffle partitions.
    """
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(files, key, spread).sortWithinPartitions(key, spread)
    (
        ordered.write.mode("overwrite")
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .parquet(path)
    )


def look_up(stored: DataFrame, wanted: Sequence[str], key: str = "vin") -> DataFrame:
    """The rows of a stored table whose ``key`` is one of ``wanted``, exactly; one wanted twice counts once.

    ``wanted`` is a list that a person asks for; each of its values becomes part
    of the filter that the files are checked with.
    """
    values = sorted({value for value in wanted if value is not None})
    if not values:
        return stored.limit(0)
    parts = [F.col(key).isin(values[at : at + FILTER_VALUES]) for at in range(0, len(values), FILTER_VALUES)]
    return stored.where(reduce(or_, parts))
