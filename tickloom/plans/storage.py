"""Where jobs keep what they store: tables, models, reports and stream state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import checkpoint_root, fresh_run_path, source_key, workspace


def table_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stored side table ``name`` (rejects, quarantine) of the newest run."""
    return workspace(spark, "tables", source_key(tables_dir), name)


def new_table_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new folder for table ``name``, so that a run keeps no rows of an earlier
    one and results of earlier runs stay readable."""
    return fresh_run_path(spark, "tables", source_key(tables_dir), name)


def model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return workspace(spark, "models", source_key(tables_dir), name)


def report_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return workspace(spark, "reports", source_key(tables_dir), name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run (stream checkpoints and targets)."""
    return fresh_run_path(spark, "runs", name)


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
