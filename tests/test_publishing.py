"""Exports replace earlier ones; the daily run publishes only when every check passes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from candlewick.sources.marts import export_marts, materialize, read_mart
from candlewick.streaming.tables import table_exists


def test_written_tables_become_the_exports(spark, scratch):
    out = f"{scratch}/exports"
    export_marts({"a": spark.range(9)}, out)
    table = materialize(spark.range(3), "a", location=f"{scratch}/marts/a")
    files = set(map(os.path.basename, table.inputFiles()))
    assert export_marts({"a": table}, out, written=f"{scratch}/marts").collect() == [("a", 3)]
    back = read_mart(spark, out, "a")
    assert sorted(r.id for r in back.collect()) == [0, 1, 2] and set(map(os.path.basename, back.inputFiles())) == files
    assert not table_exists(spark, f"{scratch}/marts/a")


def test_failed_export_leaves_earlier_ones(spark, scratch):
    good = spark.range(3)
    export_marts({"a": good, "b": good}, scratch)
    broken = good.select(F.raise_error(F.lit("stop")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        export_marts({"a": spark.range(5), "b": broken}, scratch)
    assert read_mart(spark, scratch, "a").count() == read_mart(spark, scratch, "b").count() == 3
