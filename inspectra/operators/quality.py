"""Data-quality rules on the Silver log.

A rule is a name (its text, as reported), the column it checks and a boolean
``Column`` that is true on a failing row.  A NULL value fails every rule.  All
rules of a set are evaluated in one aggregation, so the log is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.functions.columns import date_key
from inspectra.schemas import DQ_CONTEXT


@dataclass(frozen=True)
class Rule:
    """One check: ``fails`` is true on a row that breaks it."""

    name: str
    column: str
    fails: Column


def is_complete(column: str) -> Rule:
    """The column holds a value on every row."""
    return Rule(f'IsComplete "{column}"', column, F.col(column).isNull())


def has_length(column: str, length: int) -> Rule:
    """The column holds text of exactly ``length`` characters (code points, blanks counted)."""
    ok = F.coalesce(F.char_length(F.col(column)) == F.lit(length), F.lit(False))
    return Rule(f'ColumnLength "{column}" = {length}', column, ~ok)


def at_least(column: str, minimum: int) -> Rule:
    """The column's value is at least ``minimum``."""
    ok = F.coalesce(F.col(column) >= F.lit(minimum), F.lit(False))
    return Rule(f'ColumnValues "{column}" >= {minimum}', column, ~ok)


def inspection_rules() -> list[Rule]:
    """The four checks on the Silver inspection log, in reporting order."""
    return [
        is_complete("vin"),
        has_length("vin", 17),
        is_complete("timestamp"),
        at_least("inspection_duration_seconds", 0),
    ]


RULE_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _count_exprs(rules: Sequence[Rule]) -> list[Column]:
    exprs = [F.count(F.lit(1)).alias("total_rows")]
    exprs += [F.count_if(r.fails).alias(f"failed_{i}") for i, r in enumerate(rules)]
    return exprs


def _unpivot(counts: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()) -> DataFrame:
    """One output row per rule (and per key group) from a row of per-rule counts."""
    entries = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.col(f"failed_{i}").cast("long").alias("failed_rows"),
        )
        for i, r in enumerate(rules)
    ]
    exploded = counts.select(*keys, F.col("total_rows").cast("long").alias("total_rows"),
                             F.inline(F.array(*entries)))
    return exploded


def evaluate_rules(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule: rule, column_name, total_rows, failed_rows, passed.

    A rule passes when no row fails it, which includes empty input.
    """
    rules = list(rules or inspection_rules())
    counts = df.agg(*_count_exprs(rules))
    return _unpivot(counts, rules).select(
        "rule", "column_name", "total_rows", "failed_rows", (F.col("failed_rows") == 0).alias("passed")
    )


def observe_rules(df: DataFrame, rules: Sequence[Rule] | None = None) -> tuple[DataFrame, Observation]:
    """Attach the rule counts to ``df`` so that the next action (a write) also counts them.

    Use :func:`observed_results` after the action to read the four rows; the
    log is then scanned only once for both the write and the checks.
    """
    rules = list(rules or inspection_rules())
    obs = Observation("inspection_rules")
    return df.observe(obs, *_count_exprs(rules)), obs


def observed_results(spark: SparkSession, obs: Observation, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The rule results collected by an :func:`observe_rules` observation."""
    rules = list(rules or inspection_rules())
    values = obs.get
    total = int(values.get("total_rows") or 0)
    rows = []
    for i, r in enumerate(rules):
        failed = int(values.get(f"failed_{i}") or 0)
        rows.append((r.name, r.column, total, failed, failed == 0))
    return spark.createDataFrame(rows, RULE_RESULT_SCHEMA)


def failing_rows(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows that fail at least one rule, with ``failed_rules`` in rule order."""
    rules = list(rules or inspection_rules())
    names = F.filter(
        F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    return df.withColumn("failed_rules", names).where(F.size("failed_rules") > 0)


def passing_rows(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows that fail no rule: all those that :func:`failing_rows` does not have."""
    fails = F.lit(False)
    for rule in rules or inspection_rules():
        fails = fails | rule.fails
    return df.where(~fails)


def rule_failures_by_day(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per event day (NULL a group) and rule: the day's rows and how many fail the rule."""
    rules = list(rules or inspection_rules())
    counts = df.groupBy(date_key("timestamp").alias("date_key")).agg(*_count_exprs(rules))
    return _unpivot(counts, rules, ["date_key"]).select("date_key", "rule", "total_rows", "failed_rows")


class QualityCheckFailed(RuntimeError):
    """Raised when a quality gate finds failing rules; the message names each one."""

    def __init__(self, failures: list[tuple[str, int]]):
        self.failures = failures
        detail = "; ".join(f"{name}: {n} failed rows" for name, n in failures)
        super().__init__(f"quality rules failed: {detail}")


def failed_rules(results: DataFrame) -> list[tuple[str, int]]:
    """(rule, failed_rows) of every failed rule in a results table (a few rows)."""
    return [(r["rule"], int(r["failed_rows"])) for r in results.where(~F.col("passed")).collect()]


def require_quality(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return ``df`` unchanged when every rule passes; otherwise raise QualityCheckFailed."""
    failures = failed_rules(evaluate_rules(df, rules))
    if failures:
        raise QualityCheckFailed(failures)
    return df


def publish_results(results: DataFrame, path: str, run_id: str, context: str = DQ_CONTEXT) -> None:
    """Add a run's rule results to the history table at ``path``.

    Rows are only ever appended.  Rules that the history already has for this
    context and run are left out, so retrying a run adds nothing twice.
    """
    tagged = results.select(
        F.lit(context).alias("context"),
        "rule",
        "column_name",
        "total_rows",
        "failed_rows",
        "passed",
        F.lit(run_id).alias("run_id"),
    )
    try:
        earlier = read_results_history(results.sparkSession, path).where(F.col("run_id") == run_id)
        tagged = tagged.join(earlier.select("context", "run_id", "rule"), ["context", "run_id", "rule"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    tagged.coalesce(1).write.mode("append").partitionBy("run_id").parquet(path)


def read_results_history(spark: SparkSession, path: str) -> DataFrame:
    """The published rule-result history, in its reporting layout."""
    schema = T.StructType(
        [T.StructField("context", T.StringType())]
        + list(RULE_RESULT_SCHEMA.fields)
        + [T.StructField("run_id", T.StringType())]
    )
    # A declared schema keeps run ids such as "007" as text when partitions are read back.
    return spark.read.schema(schema).parquet(path).select(
        "context", "run_id", "rule", "column_name", "total_rows", "failed_rows", "passed"
    )
