"""Column-level building blocks: time parsing, date keys, shifts, flags, rounding."""

from inspectra.functions.columns import (
    date_key,
    defect_flag,
    half_up_ratio,
    matches_layout,
    parse_first_format,
    parse_wall_clock,
    share,
    shift_number,
)

__all__ = [
    "date_key",
    "defect_flag",
    "half_up_ratio",
    "matches_layout",
    "parse_first_format",
    "parse_wall_clock",
    "share",
    "shift_number",
]
