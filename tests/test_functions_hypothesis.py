"""Column functions against plain-Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from inspectra.functions.columns import half_up_ratio, parse_first_format, shift_number
from inspectra.schemas import TIMESTAMP_FORMATS


def python_half_up(total: int, count: int) -> float | None:
    if count <= 0:
        return None
    q = Fraction(abs(total) * 100, count)
    units = int(q + Fraction(1, 2))
    return (units if total >= 0 else -units) / 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)), min_size=1, max_size=200))
def test_half_up_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(half_up_ratio("s", "n")).collect()]
    assert got == [python_half_up(s, n) for s, n in pairs]


ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")
SLASH = re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}")


def python_parse(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    for pattern, fmt in ((ISO, "%Y-%m-%dT%H:%M:%S"), (SLASH, "%d/%m/%Y %H:%M:%S")):
        if pattern.fullmatch(text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                pass
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
stamp = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda y, mo, d, h, mi, s: f"{d:02d}/{mo:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda a, b, c: f"{a}-{b}-{c}T10:00:00", digits, digits, digits),
    st.text(max_size=25),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(stamp, min_size=1, max_size=100))
def test_parse_matches_python_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_first_format("t", TIMESTAMP_FORMATS)).collect()]
    assert got == [python_parse(t) for t in texts]


def test_shift_boundaries(spark):
    hours = list(range(24))
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, h, 30),) for h in hours] + [(None,)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(shift_number("ts")).collect()]
    want = [1 if 6 <= h < 14 else 2 if 14 <= h < 22 else 3 for h in hours] + [3]
    assert got == want


SILVER_DDL = ("inspection_id long, vin string, station_id string, defect_id string, "
              "inspection_duration_seconds long, remarks string, source_file string, "
              "landed_at timestamp_ntz, timestamp timestamp_ntz")

small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a ", "é", "z"]))
small_time = st.one_of(st.none(), st.sampled_from([dt.datetime(2026, 3, 2, h) for h in (1, 2)]))
silver_row = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)), small_text, small_text, small_text,
    st.one_of(st.none(), st.integers(0, 2)), small_text, small_text, small_time, small_time,
)


def python_dedup(rows):
    """Greatest row per id by (timestamp, landed_at, station, code, vin, duration, remarks, file), NULL lowest."""
    def key(r):
        order = (r[8], r[7], r[2], r[3], r[1], r[4], r[5], r[6])
        return tuple((v is not None, v if v is not None else 0) for v in order)

    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return sorted(list(best.values()) + [r for r in rows if r[0] is None], key=repr)


@settings(max_examples=20, deadline=None)
@given(st.lists(silver_row, min_size=1, max_size=40))
def test_deduplicate_matches_a_plain_python_choice(spark, rows):
    from inspectra.operators.cleanse import deduplicate

    df = spark.createDataFrame(rows, SILVER_DDL)
    got = sorted((tuple(r) for r in deduplicate(df).collect()), key=repr)
    assert got == python_dedup(rows)
