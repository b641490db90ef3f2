"""tickloom: market time-series analytics as Spark DataFrame plans.

Bars of any number of instruments live in one long table keyed by
``(symbol, ts)``.  Operators are plain ``DataFrame -> DataFrame`` functions
(compose them with ``df.transform``); jobs in :mod:`tickloom.plans` read the
landed tables from a folder and return result DataFrames.
"""

__version__ = "0.1.0"
