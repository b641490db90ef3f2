"""Filters of bounded size that drop most rows without a partner before they are
shuffled for an exact comparison.  With more keys than a filter can tell apart, more
rows pass, and the comparison that follows still decides."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions of the filter, which is broadcast: at most 65,536 rows of two numbers.
#: With more keys it lets more rows through; the exact join that follows decides.
FILTER_BITS = 1 << 22


def _position(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(64)).cast("int"))


def maybe_among(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among the ``key`` column of ``members``, and
    few others.  ``rows`` has no column named ``_word`` or ``_mask``."""
    position = _position(F.col(key))
    words = members.select(position.alias("at")).groupBy(F.expr("at div 64").alias("_word")).agg(F.bit_or(_bit(F.col("at"))).alias("_mask"))
    joined = rows.join(F.broadcast(words), F.floor(position / 64) == F.col("_word"))
    return joined.where(_bit(position).bitwiseAND(F.col("_mask")) != 0).select(*rows.columns)


#: Positions of a filter that tasks hold as bits: 8 MB.
BITS = 1 << 26
_PARTS = 64


def in_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` the filter lets through."""
    at = (hashes >> np.uint64(32)).astype(np.int64) % BITS
    return (bits[at // 64] >> (at % 64)) & 1 == 1


#: Tasks whose parts are merged at once.
_TASKS = 256


def merged_by_part(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Merge the rows of each ``part``, at most one for each part and task, into one.
    ``merge`` keeps the columns.  Neighbouring tasks go first, so that no group grows
    with their number."""
    near = parts.withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS))
    near = near.groupBy("part", "tasks").applyInPandas(lambda rows: merge(rows.drop(columns="tasks")), schema)
    return near.groupBy("part").applyInPandas(merge, schema)


def _collected(parts: DataFrame) -> np.ndarray:
    """The filter from rows (part, bits), at most one for each part and task."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.bitwise_or.reduce([np.frombuffer(zlib.decompress(b), dtype=np.int64) for b in rows["bits"]])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [zlib.compress(bits.tobytes(), 1)]})

    out = np.zeros((_PARTS, BITS // 64 // _PARTS), dtype=np.int64)
    for row in merged_by_part(parts, merged, "part int, bits binary").toLocalIterator():
        out[row["part"]] = np.frombuffer(zlib.decompress(row["bits"]), dtype=np.int64)
    return out.ravel()


def _as_parts(codes: np.ndarray) -> list[tuple[int, bytes]]:
    """Bits of the filter that ``codes``, the upper halves of hashes, set."""
    at = np.unique(codes.astype(np.int64) % BITS)
    bits = np.zeros(BITS // 64, dtype=np.int64)
    np.bitwise_or.at(bits, at // 64, np.left_shift(np.int64(1), at % 64))
    return [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(bits, _PARTS)) if part.any()]


def bits_among(keys: DataFrame) -> np.ndarray:
    """A filter of the 64-bit hashes in the only column of ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [np.unique(b.column(0).to_numpy().view(np.uint64) >> np.uint64(32)) for b in batches if b.num_rows]
        if codes:
            parts = _as_parts(np.concatenate(codes))
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in parts], pa.int32()), pa.array([b for _, b in parts], pa.binary())], ["part", "bits"])

    return _collected(keys.mapInArrow(run, "part int, bits binary"))


def repeated_bits(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], groups: int) -> np.ndarray:
    """A filter of the hashes that ``hashes_of`` gives more than once for ``rows``.

    Hashes are dealt to ``groups`` groups and sent there as 32-bit codes, each batch
    sending none more than twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(hashes_of(batch), return_counts=True)
            if not len(hashes):
                continue
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            group = hashes % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            names, at = np.unique(group[order], return_index=True)
            parts = [p.tobytes() for p in np.split((hashes[order] >> np.uint64(32)).astype("<u4"), at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(parts, pa.binary())], ["group", "codes"])

    def repeated(part: pd.DataFrame) -> pd.DataFrame:
        codes = np.sort(np.frombuffer(b"".join(part["codes"]), dtype="<u4"))
        return pd.DataFrame(_as_parts(codes[1:][codes[1:] == codes[:-1]]), columns=["part", "bits"])

    return _collected(rows.mapInArrow(run, "group long, codes binary").groupBy("group").applyInPandas(repeated, "part int, bits binary"))
