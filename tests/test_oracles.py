"""Every job with an oracle statement equals it, at sf0.01 and on the odd
tables (nulls, repeated rows and repeated keys)."""

import pytest

from tests.compare import assert_same, duckdb_result
from tickloom.plans import backtests, bars, cleaning, indicators, learning, markets, scan, scores, statistics
from tickloom.plans.oracles import ORACLE_SQL

MODULES = (bars, cleaning, indicators, markets, scores, statistics, backtests, learning, scan)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, tables, name, scale):
    tables_dir = tables(scale)
    actual = job(name)(spark, tables_dir).toPandas()
    expected = duckdb_result(tables_dir, ORACLE_SQL[name])
    assert_same(actual, expected)
