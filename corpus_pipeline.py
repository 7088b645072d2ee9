"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the stage before kept.  ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import decontamination, jaccard_join, packing, personal_data, toxicity
from inspectra.llm.tables import membership, stored, table

_KEY, _TOXICITY = "key__of_document", "toxicity__of_document"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of doc_id and text, since a doc_id can be missing or repeated."""
    return docs.withColumn(_KEY, F.xxhash64("doc_id", F.col("text").cast("string")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the ``labels`` table, does not find toxic.

    All stay when the labels taught it nothing, as without examples of both classes.
    """
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    if not model.weights.any():
        return docs
    return toxicity.score(docs, model, _TOXICITY).where(F.col(_TOXICITY) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least doc_id, one without a doc_id last.

    Texts without words are no one's duplicates and all stay.  Only texts that
    may have to go are shuffled.
    """
    rows = _keyed(docs)
    sets = jaccard_join.near_duplicates(rows.select(F.col(_KEY).alias("doc_id"), "text")).where("n_shingles > 0")
    members = sets.groupBy(F.col("doc_id").alias(_KEY)).agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
    members = stored(members.join(rows.select(_KEY, "doc_id").distinct(), _KEY), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _KEY)).alias("first")
    kept = members.groupBy("group").agg(first).select(f"first.{_KEY}", F.lit(True).alias("kept"))
    repeated = stored(members.join(kept, _KEY, "left").where("kept IS NULL OR copies > 1").select(_KEY, "kept"), "repeated-texts")

    has_words = F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    suspect = has_words & membership(repeated, _KEY)(F.col(_KEY))
    last = rows.where(suspect).dropDuplicates([_KEY]).join(repeated.where("kept IS NULL"), _KEY, "left_anti")
    return rows.where(~suspect).select(*docs.columns).union(last.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table's items; only texts that may have one are shuffled."""
    rows = _keyed(docs)
    hits = decontamination.benchmark_hits(
        rows.select(F.col(_KEY).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark")
    )
    hits = stored(hits.where("n_hit > 0").select(F.col("doc_id").alias(_KEY)).distinct(), "contaminated-texts")
    suspect = membership(hits, _KEY)(F.col(_KEY))
    clean = rows.where(suspect).join(hits, _KEY, "left_anti")
    return rows.where(~suspect).select(*docs.columns).union(clean.select(*docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
