"""Reading landed tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.schemas import REQUIRED, TABLES


class MissingColumnsError(ValueError):
    """A landed table lacks columns the jobs need."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(present: list[str], name: str) -> None:
    missing = [c for c in REQUIRED.get(name, ()) if c not in present]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}")


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir`` under its explicit schema.

    The file footers are checked first (no data is read) so that a table
    missing a required column fails loudly instead of reading as NULLs.
    """
    path = table_path(tables_dir, name)
    schema = TABLES[name]
    if validate:
        check_columns(spark.read.parquet(path).columns, name)
    return spark.read.schema(schema).parquet(path)
