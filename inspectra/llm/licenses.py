"""Licenses named in texts, found by ordered signature rules with Spark's own functions.

A text is read as lower-case words.  Keywords decide which of the rules in
:mod:`inspectra.llm.license_rules` are tried on it.  Where one detection lies
within another, the rules' priorities and then their lengths decide which stays.
Every text is handled where it is read; nothing is shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.license_rules import ANCHORS, rules
from inspectra.llm.tables import table

_WORDS = "words__of_text"
_HITS = "ARRAY<STRUCT<start: INT, end: INT, rank: INT, nth: INT, label: STRING, confidence: DOUBLE, proven: BOOLEAN>>"


def _rules() -> Column:
    """The rules as one constant; their patterns start and end at word limits."""
    return F.array(
        *[
            F.struct(
                F.lit(nth).alias("nth"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"), F.lit(r.rank).alias("rank"),
                F.lit(r.confidence).alias("confidence"), F.lit(r.proven).alias("proven"),
            )
            for nth, r in enumerate(rules())
        ]
    )


def _blanks(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


# All matches of the rules whose keyword the text has.  Between two matches lies
# one piece of the text, so counting blanks piece by piece gives each its first word.
_DETECTED = f"""
    flatten(transform(filter(rules, r -> contains({_WORDS}, r.keyword)), r ->
        aggregate(
            zip_with(split({_WORDS}, r.pattern, -1), regexp_extract_all({_WORDS}, r.pattern, 0),
                     (piece, value) -> struct(piece, value)),
            struct(-1 AS at, CAST(array() AS {_HITS}) AS hits),
            (done, x) -> struct(
                done.at + {_blanks('x.piece')} + coalesce({_blanks('x.value')}, 0) AS at,
                IF(x.value IS NULL, done.hits, array_append(done.hits, struct(
                    done.at + {_blanks('x.piece')} AS start,
                    done.at + {_blanks('x.piece')} + {_blanks('x.value')} + 1 AS end,
                    r.rank AS rank, r.nth AS nth, r.label AS label, r.confidence AS confidence, r.proven AS proven))) AS hits),
            done -> done.hits)))"""


def _without(hits: str, order: str, reach: str, limit: str, above: int) -> str:
    """One pass over sorted detections that leaves out those which an earlier, stronger one rules out.

    ``most[r]`` is how far detections of rank ``r`` or more have reached so far.
    """
    return f"""
        aggregate(
            sort_array(transform({hits}, h -> struct({order}, h.nth AS nth, h AS hit))),
            struct(array_repeat(-1, 7) AS most, CAST(array() AS {_HITS}) AS kept),
            (done, x) -> struct(
                transform(done.most, (far, rank) -> IF(x.hit.rank >= rank, greatest(far, {reach}), far)) AS most,
                IF(done.most[x.hit.rank + {above}] >= {limit} AND NOT x.hit.proven,
                   done.kept, array_append(done.kept, x.hit)) AS kept),
            done -> done.kept)"""


# First those around a detection of higher priority, then those within one of at least equal priority.
_OUTER = _without("hits", "h.end AS a, -h.start AS b, -h.rank AS c", "x.hit.start", "x.hit.start", 1)
_INNER = _without("hits", "h.start AS a, -h.end AS b, -h.rank AS c", "x.hit.end", "x.hit.end", 0)


def license_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: where each text names a license.

    Words are letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A license has ``start`` and ``end`` in words (from 0, end
    exclusive), ``label``, ``confidence`` (0 to 1) and ``proven``, which marks
    the fixed phrases; they are in order of their start.  Of two detections, one
    within the other, that of higher priority stays, between equals the longer,
    then the rule listed first; proven ones always stay.  A NULL or empty text
    has no words and no licenses.  All columns and rows of ``docs`` are kept,
    but columns named ``n_words`` or ``licenses`` are replaced.
    """
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    plain = F.btrim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    others = [c for c in docs.columns if c not in ("n_words", "licenses")]
    texts = docs.select(*others, F.concat(F.lit(" "), plain, F.lit(" ")).alias(_WORDS))
    anchored = " OR ".join(f"contains({_WORDS}, '{a}')" for a in ANCHORS)
    detected = F.expr(f"IF({anchored}, {_DETECTED}, CAST(array() AS {_HITS}))")
    found = (
        texts.withColumn("rules", _rules())
        .withColumn("hits", detected)
        .withColumn("hits", F.when(F.size("hits") > 1, F.expr(_OUTER)).otherwise(F.col("hits")))
        .withColumn("hits", F.when(F.size("hits") > 1, F.expr(_INNER)).otherwise(F.col("hits")))
    )
    spans = F.transform("hits", lambda h: F.struct(*[h[c].alias(c) for c in ("start", "end", "label", "confidence", "proven")]))
    n_words = F.expr(f"IF({_WORDS} = '  ', 0, {_blanks(_WORDS)} - 1)").cast("long")
    return found.select(*others, n_words.alias("n_words"), spans.alias("licenses"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licenses it names, and where the fixed phrases stand."""
    found = license_spans(table(spark, folder, "documents").select("doc_id", "text"))
    found = found.withColumn("base", F.expr("filter(licenses, x -> x.proven)"))
    labels = "array_join(array_sort(array_distinct(transform({}, x -> x.label))), ',')"
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.expr("array_min(transform(base, x -> x.start))").cast("long").alias("first_word"),
        F.expr("array_max(transform(base, x -> x.start))").cast("long").alias("last_word"),
        F.expr(labels.format("base")).alias("base_labels"),
        F.expr(labels.format("licenses")).alias("labels"),
        F.coalesce(F.expr("array_max(transform(licenses, x -> x.confidence))"), F.lit(0.0)).alias("score"),
    )
