"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of the tables matching ``pattern`` in ``folder``, oldest
    first.  A table is one file or a folder of part files."""
    if not set("*?[{") & set(pattern):
        # A stream takes a plain path for a folder; a pattern may also name one file.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
