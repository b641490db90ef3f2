"""Catalog tables of bars: dealt by symbol once, replaced one symbol at a time."""

import re
import uuid

import pytest

from tests.compare import assert_same
from tickloom.operators.indicators import with_sma
from tickloom.plans import inputs
from tickloom.sources.catalog import replace_symbols, save_bucketed, save_by_symbol


@pytest.fixture()
def table(spark):
    name = f"bars_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_windows_over_a_bucketed_table_need_no_shuffle(spark, tables, table):
    bars = inputs.complete(spark, tables("sf0.001"))
    stored = save_bucketed(bars, table, buckets=4).transform(with_sma)
    stored.collect()
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.search(r"Exchange", plan)
    assert_same(stored.toPandas(), bars.transform(with_sma).toPandas())


def test_one_symbol_is_replaced(spark, table):
    rows = [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0)]
    schema = "symbol string, ts int, close double"
    save_by_symbol(spark.createDataFrame(rows, schema), table)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    replace_symbols(spark.createDataFrame([("A", 5, 9.0), ("C", 1, 4.0)], schema), table)
    replace_symbols(spark.createDataFrame([], schema), table)
    assert {(r.symbol, r.ts, r.close) for r in spark.table(table).collect()} == {("A", 5, 9.0), ("B", 1, 3.0), ("C", 1, 4.0)}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
