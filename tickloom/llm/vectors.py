"""Embedding vectors in tasks: which rows take part, matrices from Arrow batches,
centres fitted on a bounded sample, and query vectors taken in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import fresh_run_path

#: Rows of the sample that centres are fitted on.
SAMPLE_ROWS = 16_384
#: Query vectors that all tasks hold at once.
QUERY_ROWS = 16_384
#: Rows that a task searches together.
BLOCK_ROWS = 65_536


def finite_vectors(rows: DataFrame, id_name: str, vector_name: str, *others: str) -> DataFrame:
    """(id, vector, ``others``) of the rows with an id and a vector without missing or
    non-finite components.  Vectors of another length than most have are left out."""
    vector = F.col(vector_name)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    rows = rows.where(F.col(id_name).isNotNull() & usable).select(F.col(id_name).alias("id"), vector.alias("vector"), *others)
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def vector_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector of an Arrow list column without missing values."""
    values = pa.chunked_array([chunk.flatten() for chunk in column.chunks])
    return values.to_numpy().reshape(len(column), -1).astype(np.float64)


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """The rows of ``batches``, about ``rows`` at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def sample_matrix(vectors: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``rows`` vectors, picked by a hash of their id."""
    table = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).select("vector").toArrow()
    return vector_matrix(table["vector"]) if table.num_rows else np.zeros((0, 1))


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centres of at most ``count`` clusters of ``sample``, by k-means."""
    if not sample.size:
        return np.zeros((1, sample.shape[1]))
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = nearest_centre(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def best_for_queries(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table], Callable[[pa.Table], dict]],
    schema: str,
    keys: list[str],
    best: int,
) -> DataFrame:
    """Search all ``candidates`` for all ``queries``, a bounded block of queries at a time.

    ``search`` gets a block of queries and returns the function that tasks apply to
    their rows; its results have a ``score`` and an ``id``.  Of each group of ``keys``
    the ``best`` highest scores stay, ties to the smaller id, numbered by ``rank``."""
    names = [field.split()[0] for field in schema.split(", ")]
    spark, path = queries.sparkSession, fresh_run_path(queries.sparkSession, "steps")
    spark.createDataFrame([], f"{schema}, rank int").write.parquet(path)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not asked.num_rows:
            continue
        find = search(asked)

        def run(batches: Iterator[pa.RecordBatch], find=find) -> Iterator[pa.RecordBatch]:
            for rows in in_blocks(batches):
                found = find(rows)
                yield pa.RecordBatch.from_arrays([pa.array(found[n]) for n in names], names)

        found = candidates.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        found.write.mode("append").parquet(path)
    return spark.read.parquet(path)
