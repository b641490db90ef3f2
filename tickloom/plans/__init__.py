"""Jobs over a folder of landed tables.

Every public job takes ``(spark, tables_dir)`` -- the folder holding
``bar_feed.parquet``, ``macro_series.parquet`` and the other landed tables --
and returns a DataFrame.  Jobs that store tables, models or reports write
them under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""
