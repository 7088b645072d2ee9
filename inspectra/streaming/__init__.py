"""Streaming jobs: Silver log, rule counts and shift/station figures as files land."""

from inspectra.streaming.deduplicated import read_deduplicated, stream_deduplicated_inspections
from inspectra.streaming.inspections import (
    inspection_stream,
    stream_clean_inspections,
    stream_rule_metrics,
    stream_shift_performance,
    stream_station_bottlenecks,
)

__all__ = [
    "inspection_stream",
    "read_deduplicated",
    "stream_clean_inspections",
    "stream_deduplicated_inspections",
    "stream_rule_metrics",
    "stream_shift_performance",
    "stream_station_bottlenecks",
]
