"""Personal data in texts, found by weak supervision with DataFrame functions alone.

Patterns with their own proof of form (addresses, card check digits) are always
taken.  Wider patterns propose further spans: numbers written like telephone
numbers, and long tokens like access keys.  On every span labelers vote - its
form, lists of known beginnings and endings, and the words before it.  How far
each labeler can be trusted comes from expectation-maximisation over how often
votes occur together; a final classifier learns from the resulting likelihoods
and decides on the further spans.

Votes are few, so their combinations form a small table with a fixed bound;
that table alone reaches the Spark driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.tables import stored, table

# Patterns are greedy and never give back what they took, and a match starts
# where a run of its characters starts or the last match ended.  That finds the
# same spans as the plain patterns but takes linear time on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FURTHER = {
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])",
}
# A quick look that spares texts without the pattern the full search.
HINTS = {"email": "@", "phone": r"\+[0-9]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]"}
KINDS = [*PATTERNS, "secret"]
# What a text has if it has a span of any kind.  These start with rarer characters than
# the patterns do, so they are faster; a card number has twelve digits at least.
ANY = [
    r"@[A-Za-z0-9-]++\.",
    r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    r"[0-9](?:[ -]?[0-9]){11}",
    PATTERNS["phone"],
    r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    FURTHER["secret"],
]

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT_CHARACTERS = 32
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|host|server|address|login|from)\b",
    "card": r"(?i)\b(card|visa|master|credit|debit|pay|paid)",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|fax|contact|dial)\b",
    "secret": r"(?i)(token|secret|key|password|passwd|credential|auth)\W{0,4}$",
}
OTHER_CONTEXT = r"(?i)(version|isbn|order|invoice|build|commit|sha|article|page)\W{0,4}$"
# Beginnings and endings that real values of a kind have: top-level domains, card
# issuers, country calling codes, and prefixes that services give their keys.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6(011|5))",
    "phone": r"^(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"^(sk|pk|ghp|gho|xox|AKIA|AIza|eyJ)|^[0-9a-f]{32,64}$",
}
VOTES = ["form", "known", "context", "other"]
ROUNDS = 50

_ROW, _OF, _SPANS = "row__of_text", "row__of_spans", "spans__of_text"


def _by_kind(patterns: dict[str, str], value: Column) -> Column:
    out = F.lit(False)
    for kind, pattern in patterns.items():
        out = F.when(F.col("kind") == kind, value.rlike(pattern)).otherwise(out)
    return out


def _proven(value: Column) -> Column:
    """Whether a match of a base pattern also has the numbers its kind asks for."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", value.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"))
        .when(F.col("kind") == "card", F.length(digits).between(12, 19) & F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"))
        .otherwise(F.length(digits).between(9, 15))
    )


def _matches(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """Every match with the length of the text since the match before, and the end of that text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(
        F.split(text, pattern, -1),
        lambda part: F.struct(F.length(part).alias("gap"), F.right(part, F.lit(CONTEXT_CHARACTERS)).alias("before")),
    )
    spans = F.arrays_zip(found.alias("value"), between.alias("between"))
    hint = text.rlike(HINTS[kind]) if base else text.rlike(pattern)
    return F.struct(F.lit(kind).alias("kind"), F.lit(base).alias("base"), F.when(hint, spans).alias("spans"))


def _candidates(docs: DataFrame, key: str) -> DataFrame:
    """(key, kind, base, value, before, start, end) for every match of every pattern."""
    text = F.col("text")
    groups = [_matches(text, kind, pattern, True) for kind, pattern in PATTERNS.items()]
    groups += [_matches(text, kind, pattern, False) for kind, pattern in FURTHER.items()]
    rows = docs.select(F.col(key), F.explode(F.array(*groups)).alias("group"))
    rows = rows.select(key, "group.kind", "group.base", F.posexplode("group.spans").alias("place", "span"))
    rows = rows.where("span.value IS NOT NULL").select(
        key, "kind", "base", "place", "span.value", F.col("span.between.gap").alias("gap"), F.col("span.between.before").alias("before")
    )
    end = F.expr(f"sum(gap + length(value)) OVER (PARTITION BY {key}, kind, base ORDER BY place)")
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return rows.where(~F.col("base") | _proven(F.col("value"))).drop("gap", "place")


def _voted(spans: DataFrame) -> DataFrame:
    """Add each labeler's vote (1 for personal data, -1 against, 0 for none) and the span's shape."""
    value, before = F.col("value"), F.col("before")
    letters, digits = value.rlike("[A-Za-z]"), value.rlike("[0-9]")
    form = F.when(F.col("base"), 1).when((F.col("kind") == "secret") & ~(letters & digits), -1).otherwise(0)
    return spans.select(
        "*",
        form.alias("form"),
        F.when(_by_kind(KNOWN, value), 1).otherwise(-1).alias("known"),
        F.when(_by_kind(CONTEXT, before), 1).otherwise(0).alias("context"),
        F.when(before.rlike(OTHER_CONTEXT), -1).otherwise(0).alias("other"),
        F.least(F.floor(F.length("value") / 8), F.lit(5)).cast("int").alias("size"),
    )


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """The likelihood of personal data for each combination of votes, by expectation-maximisation.

    Votes are taken as independent given the truth.  The start trusts every
    labeler a little, which settles which of the two classes is which.
    """
    likely = {votes: 1 / (1 + math.exp(-1.5 * sum(votes))) for votes in counts}
    for _ in range(rounds if counts else 0):
        total = sum(counts.values())
        share = (sum(n * likely[v] for v, n in counts.items()) + 1) / (total + 2)
        odds = {v: math.log(share / (1 - share)) for v in counts}
        for labeler in range(len(next(iter(counts)))):
            seen = {vote: [1.0, 1.0] for vote in (-1, 0, 1)}
            for votes, n in counts.items():
                seen[votes[labeler]][1] += n * likely[votes]
                seen[votes[labeler]][0] += n * (1 - likely[votes])
            no, yes = (sum(x[side] for x in seen.values()) for side in (0, 1))
            for votes in counts:
                against, for_it = seen[votes[labeler]]
                odds[votes] += math.log(for_it / yes) - math.log(against / no)
        likely = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for v, x in odds.items()}
    return likely


def train(rows: list[tuple[tuple, float, int]], rounds: int = 200, step: float = 0.5) -> dict[tuple[int, object], float]:
    """Weights of a logistic regression on (features, likelihood, count); a feature is its place and value."""
    weights: dict[tuple[int, object], float] = {}
    total = sum(n for _, _, n in rows) or 1
    for _ in range(rounds):
        change: dict[tuple[int, object], float] = {}
        for features, likely, n in rows:
            score = sum(weights.get(f, 0.0) for f in enumerate(features))
            error = likely - 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
            for f in enumerate(features):
                change[f] = change.get(f, 0.0) + n * error / total
        for f, x in change.items():
            weights[f] = 0.999 * weights.get(f, 0.0) + step * x
    return weights


def _decided(spans: DataFrame) -> DataFrame:
    """The base spans, and the further ones that the classifier takes and no base span overlaps."""
    features = ["kind", *VOTES, "size"]
    seen = spans.groupBy(*features).count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for row in seen:
        votes = tuple(row[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + row["count"]
    likely = reliabilities(counts)
    weights = train([(tuple(r[f] for f in features), likely[tuple(r[v] for v in VOTES)], r["count"]) for r in seen])
    score = F.lit(0.0)
    for (place, value), weight in sorted(weights.items(), key=str):
        score = score + F.when(F.col(features[place]) == F.lit(value), weight).otherwise(0.0)
    return spans.withColumn("likely", 1 / (1 + F.exp(-score))).where("base OR likely >= 0.5")


def personal_spans(docs: DataFrame, key: str) -> DataFrame:
    """(key, spans): for each text with personal data its spans, by start and then kind.

    ``docs`` has ``key``, which tells rows apart, and ``text``.  A span has
    ``start`` and ``end`` in characters, ``rank`` (its kind's place in
    ``KINDS``), ``kind`` and ``base``, which marks those proven by their form.
    Rows whose text is NULL, empty or free of personal data are not returned.
    """
    texts = docs.select(key, F.col("text").cast("string").alias("text"))
    spans = stored(_voted(_candidates(texts, key)), "personal-data-candidates")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("rank"), "end", "kind", "base")
    found = _decided(spans).groupBy(key).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    clear = "filter(spans, s -> s.base OR NOT exists(spans, b -> b.base AND b.start < s.end AND s.start < b.end))"
    return found.withColumn("spans", F.expr(clear))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced as one, named for the first.  Texts without
    personal data stay as they are, NULL included, and so do all other columns.
    Only texts that match a pattern are compared with the spans found.  They are
    numbered and stored first, since rows that come out of a shuffle can have
    another order each time they are read.
    """
    text = F.col("text").cast("string")
    match = F.coalesce(reduce(Column.__or__, [text.rlike(pattern) for pattern in ANY]), F.lit(False))
    rows = stored(docs.where(match).withColumn(_ROW, F.monotonically_increasing_id()), "texts-to-redact")
    found = personal_spans(rows, _ROW).withColumnsRenamed({_ROW: _OF, "spans": _SPANS})
    # One pass over the sorted spans: the text so far, and how much of the original it covers.
    text = f"""
        aggregate({_SPANS}, struct(array('') AS parts, 0L AS at),
            (done, s) -> struct(
                if(s.start >= done.at,
                   concat(done.parts, array(substring(text, int(done.at + 1), int(s.start - done.at)), concat('<', s.kind, '>'))),
                   done.parts) AS parts,
                greatest(done.at, s.end) AS at),
            done -> concat(array_join(done.parts, ''), substring(text, int(done.at + 1))))"""
    clean = F.when(F.col(_SPANS).isNull(), F.col("text")).otherwise(F.expr(text))
    redacted = rows.join(found, F.col(_ROW) == F.col(_OF), "left").withColumn("text", clean)
    return docs.where(~match).union(redacted.select(*docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and places of the personal data in it."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    found = docs.select("row", "doc_id").join(personal_spans(docs, "row"), "row", "left")
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    base = "filter(spans, s -> s.base)"
    count = [
        F.expr(f"coalesce(size(filter(spans, s -> s.base AND s.kind = '{kind}')), 0)").cast("long").alias(f"n_{kind}")
        for kind in PATTERNS
    ]
    return found.withColumn("spans", F.coalesce("spans", F.expr("filter(spans, s -> false)"))).select(
        "doc_id", *count, F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans")
    )
