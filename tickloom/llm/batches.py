"""Reading texts from Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def byte_texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; a missing text is empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def in_small_parts(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds fewer texts twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function``, which returns columns by name, to each Arrow batch."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[n]) if not isinstance(columns[n], pa.Array) else columns[n] for n in names], names)

    return df.mapInArrow(run, schema)


def group_bounds(rows: pa.Table, keys: list[str]) -> list[tuple[int, int]]:
    """(start, end) of the runs of rows that agree in all integer columns ``keys``."""
    changes = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = rows[key].to_numpy()
        changes |= values[1:] != values[:-1]
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), rows.num_rows]
    return list(zip(edges[:-1], edges[1:])) if rows.num_rows else []


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``keys``, dealt so that no group is cut in two."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        open_from = group_bounds(rows, keys)[-1][0]
        if waiting and (open_from or any(waiting[-1][k][-1] != rows[k][0] for k in keys)):
            # The waiting group ends in this batch or has ended before it.
            waiting.append(rows.slice(0, open_from))
            yield pa.concat_tables(waiting)
            waiting = []
        elif open_from:
            yield rows.slice(0, open_from)
        waiting.append(rows.slice(open_from))
    if waiting:
        yield pa.concat_tables(waiting)
