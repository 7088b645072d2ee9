"""The command-line entry runs the layer jobs end to end."""

from __future__ import annotations

from inspectra.__main__ import main
from inspectra.plans import layers
from inspectra.schemas import GOLD_TABLES
from inspectra.session import fresh_location
from inspectra.sources import tables


def test_refresh_command_prints_gold_counts(spark, sf_small, capsys):
    warehouse = fresh_location(spark, "test-cli")
    assert main(["refresh", sf_small, warehouse, "--run-id", "cli"]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert sorted(name for name, _ in lines) == sorted(GOLD_TABLES)
    counts = dict(lines)
    fact = tables.read_table(spark, tables.table_path(tables.table_path(warehouse, layers.GOLD), "fact_inspections"))
    assert int(counts["fact_inspections"]) == fact.count()


def test_silver_then_gold_commands(spark, sf_small):
    warehouse = fresh_location(spark, "test-cli-steps")
    silver, gold = f"{warehouse}/silver", f"{warehouse}/gold"
    assert main(["silver", sf_small, silver, "--run-id", "s"]) == 0
    assert main(["gold", silver, gold]) == 0
    assert tables.read_table(spark, f"{gold}/agg_shift_performance").count() > 0
