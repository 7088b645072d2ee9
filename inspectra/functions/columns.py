"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inspectra.schemas import ISO_FORMAT, NO_DEFECT, SHIFT_STARTS, SLASH_FORMAT

# Exact text layouts of the accepted event-time formats: a regular expression
# that must match the whole text, and the (start, length) of year, month, day,
# hour, minute and second within it.
_LAYOUTS = {
    ISO_FORMAT: (
        r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z",
        ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)),
    ),
    SLASH_FORMAT: (
        r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z",
        ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)),
    ),
}


def col_of(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def matches_layout(text: str | Column, fmt: str) -> Column:
    """True when the text wholly has the shape of ``fmt`` (digits in place)."""
    pattern, _ = _LAYOUTS[fmt]
    return F.coalesce(col_of(text).rlike(pattern), F.lit(False))


def parse_wall_clock(text: str | Column, fmt: str) -> Column:
    """Parse text in one layout into a zone-free ``timestamp_ntz``.

    Text that does not wholly match the layout, or that names an impossible
    time (month 13, 31 February, second 60, year 0), gives NULL.  The value is
    built from its fields, so no session time zone can shift it.  Formats
    without a known layout fall back to Spark's pattern parser.
    """
    c = col_of(text)
    if fmt not in _LAYOUTS:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    pattern, fields = _LAYOUTS[fmt]
    # One match decides the shape; the fields are then plain digit substrings.
    y, mo, d, h, mi, s = (F.substring(c, start, length).cast("int") for start, length in fields)
    return F.when(c.rlike(pattern), F.when((s < 60) & (y >= 1), F.try_make_timestamp_ntz(y, mo, d, h, mi, s)))


def parse_first_format(text: str | Column, formats: Sequence[str]) -> Column:
    """The first format that parses the text wins; NULL when none does."""
    return F.coalesce(*[parse_wall_clock(text, f) for f in formats])


def date_key(ts: str | Column) -> Column:
    """Calendar date as a ``yyyyMMdd`` integer; NULL for a NULL time."""
    t = col_of(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def shift_number(ts: str | Column, starts: Sequence[int] = SHIFT_STARTS) -> Column:
    """Shift of the hour: 1 from ``starts[0]``, 2 from ``starts[1]``, else 3.

    A NULL time falls into the last shift, as the night shift is the
    ``otherwise`` branch.
    """
    first, second, _ = starts
    h = F.hour(col_of(ts))
    return (
        F.when((h >= first) & (h < second), F.lit(1))
        .when((h >= second) & (h < starts[2]), F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def defect_flag(code: str | Column, no_defect: str = NO_DEFECT) -> Column:
    """1 when a code is present and is not the pass code, else 0."""
    return F.when(col_of(code) != F.lit(no_defect), F.lit(1)).otherwise(F.lit(0)).cast("int")


def half_up_ratio(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals.

    Works on integral sums and counts with integer division, so the rounding
    decision is exact (no binary floating-point tie errors); NULL when the
    count is 0 or NULL.
    """
    s = col_of(total).cast("long")
    n = col_of(count).cast("long")
    factor = 10**scale
    units = F.call_function("div", F.abs(s) * (2 * factor) + n, n * 2)
    return F.when(n > 0, (F.signum(s) * units).cast("long") / F.lit(float(factor)))


def share(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double"))
