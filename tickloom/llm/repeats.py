"""Removing passages that an earlier document already holds.

A passage is repeated when a string of 50 bytes of it also starts in a document with
a smaller id.  Any such string holds an anchor, the byte window with the smallest hash
near it, and equal strings hold equal anchors.  Only anchors that occur in several
documents can lie in a repeat: the bytes around those are brought together by anchor, a
suffix array sorts them, and neighbours in it that share 50 bytes are repeats.  Where
documents of a task agree in all the bytes around an anchor, only the first is sent; the
others are repeats already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import byte_texts
from tickloom.llm.exact import FILTER_BITS, repeated_positions, with_suspicion
from tickloom.llm.hashing import SpanHasher, mix, slices
from tickloom.llm.membership import in_bits, repeated_bits
from tickloom.llm.suffixes import suffix_array, words_at
from tickloom.plans.storage import materialize

LENGTH = 50
_ANCHOR = 24
_STARTS = LENGTH - _ANCHOR + 1  # strings of LENGTH bytes that hold a given anchor
#: Text bytes whose anchors are counted together, to bound a group's memory.
_BYTES_A_GROUP = 32 << 20
_NO_ID = -(2**63)


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Least or largest value of every window of ``width``."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors: for each string of LENGTH bytes,
    its window of the smallest hash."""
    hashes = SpanHasher(text).windows(_ANCHOR)
    if len(hashes) < _STARTS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _slide(hashes, _STARTS, np.minimum)
    edge = np.zeros(_STARTS - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), _STARTS, np.maximum) == hashes)
    return chosen, hashes[chosen]


def _batch_anchors(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for i, text in enumerate(texts):
        if len(text) >= LENGTH:
            yield i, *anchors(np.frombuffer(text, dtype=np.uint8))


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A filter of the anchors that stand in several texts."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(np.unique(h) for _, _, h in _batch_anchors(byte_texts(batch)))])

    return repeated_bits(texts.select("text"), hashes, max(16, -(-size // _BYTES_A_GROUP)))


def _first_holders(doc_ids: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray, dict[bytes, int]]:
    """Distinct pieces of text by number, the number of each piece, and the smallest
    document that holds each distinct one."""
    index: dict[bytes, int] = {}
    which = np.array([index.setdefault(a, len(index)) for a in around], dtype=np.int64)
    first_doc = np.full(len(index), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, which, doc_ids)
    return which, first_doc, index


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around each anchor that may be repeated: all strings of LENGTH
    bytes that hold it.  ``start`` is their place in the text.  Where a smaller document
    of the task has the same bytes, ``strings`` has a bit for each string instead, and
    the row goes anywhere."""
    shared = texts.sparkSession.sparkContext.broadcast(_repeated_anchors(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ids, all_texts = whole.column("doc_id").to_numpy(zero_copy_only=False), byte_texts(whole)
            for first, last in slices(all_texts, 1 << 22):
                columns: tuple[list, ...] = ([], [], [], [])
                for i, positions, hashes in _batch_anchors(all_texts[first:last]):
                    kept = in_bits(shared.value, hashes)
                    text, positions = all_texts[first + i], positions[kept]
                    starts = np.maximum(positions - (_STARTS - 1), 0)
                    columns[0].append(hashes[kept].view(np.int64))
                    columns[1].append(np.full(len(starts), ids[first + i], dtype=np.int64))
                    columns[2].append(starts)
                    columns[3].extend(text[s : p + LENGTH] for s, p in zip(starts.tolist(), positions.tolist()))
                if columns[3]:
                    (anchor, doc_ids, starts), around = (np.concatenate(c) for c in columns[:3]), columns[3]
                    which, first_doc, index = _first_holders(doc_ids, around)
                    held = first_doc[which] < doc_ids
                    every = (1 << (np.array([len(a) for a in index], dtype=np.int64) - LENGTH + 1)) - 1
                    anchor = np.where(held, mix(doc_ids.view(np.uint64) + starts.view(np.uint64)).view(np.int64), anchor)
                    sent = [b"" if gone else a for a, gone in zip(around, held.tolist())]
                    arrays = [pa.array(anchor), pa.array(doc_ids), pa.array(starts), pa.array(np.where(held, every[which], 0)), pa.array(sent, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, ["anchor", "doc_id", "start", "strings", "around"])

    return texts.mapInArrow(run, "anchor long, doc_id long, start long, strings long, around binary")


def repeated_starts(doc_ids: np.ndarray, around: list[bytes]) -> np.ndarray:
    """For each piece of text, which of its first strings of LENGTH bytes also stand
    in a piece of a smaller document: bit i for the string at i."""
    which, first_doc, index = _first_holders(doc_ids, around)
    lengths = np.array([len(a) for a in index])
    begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    data = np.frombuffer(b"".join(index), dtype=np.uint8)
    piece = np.repeat(np.arange(len(index)), lengths)
    inside = np.arange(len(data)) - begins[piece] + LENGTH <= lengths[piece]
    order = suffix_array(data, LENGTH)
    order = order[inside[order]]
    # Neighbours with a common prefix of LENGTH bytes belong to one string.
    words, apart = words_at(data), np.ones(len(order), dtype=bool)
    apart[1:] = False
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        here = words[order + at]
        apart[1:] |= here[1:] != here[:-1]
    strings = np.flatnonzero(apart)
    owner = np.repeat(np.minimum.reduceat(first_doc[piece[order]], strings), np.diff(np.append(strings, len(order))))
    owners = np.full((len(index), _STARTS), np.iinfo(np.int64).max)
    owners[piece[order], order - begins[piece[order]]] = owner
    return ((owners[which] < doc_ids[:, None]) * (1 << np.arange(_STARTS))).sum(axis=1)


def _repeats(texts: DataFrame) -> DataFrame:
    """(doc_id, start, strings): repeated strings of each text, 27 starts a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            ids, strings = rows.column("doc_id").to_numpy(), rows.column("strings").to_numpy().copy()
            # What stands alone at its anchor repeats nothing.
            _, anchor, sizes = np.unique(rows.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
            asked = np.flatnonzero((strings == 0) & (sizes[anchor] > 1))
            if len(asked):
                strings[asked] = repeated_starts(ids[asked], rows.column("around").take(pa.array(asked)).to_pylist())
            some = strings > 0
            columns = [ids[some], rows.column("start").to_numpy()[some], strings[some]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "strings"])

        # An anchor may go on in the next batch: its rows wait for it.
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("anchor").to_numpy()
            at = int(np.argmax(keys == keys[-1]))
            if at or waiting and waiting[-1].column("anchor")[-1].as_py() != keys[-1]:
                rows = [*waiting, batch.slice(0, at)]
                waiting = []
                yield found(pa.Table.from_batches(rows))
            waiting.append(batch.slice(at))
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    around = _surroundings(texts).repartition("anchor").sortWithinPartitions("anchor")
    return around.mapInArrow(run, "doc_id long, start long, strings long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that a document with a smaller
    id holds: each byte inside a string of 50 bytes that also starts there goes.

    One row per row: doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``,
    the remaining bytes.  Strings are judged on the texts as given.  A missing text
    is empty, and a missing id is smallest.  An id stands for one text; rows that
    repeat both are treated alike.  Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    digests = materialize(spark, rows.select("doc_id", "text_sha256"))
    repeated = materialize(spark, repeated_positions(digests, FILTER_BITS))
    # Whole copies go by their digest; one text of each group is searched.
    suspects = with_suspicion(digests, repeated, FILTER_BITS).where("suspect").select("doc_id", "text_sha256")
    firsts = suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"))
    copies = suspects.join(firsts, "text_sha256").where("doc_id > first_id").select("doc_id").distinct()
    marked = with_suspicion(rows, repeated, FILTER_BITS)
    texts = marked.where("not suspect").select("doc_id", "text").unionByName(
        marked.where("suspect").groupBy("text_sha256").agg(F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("doc_id")).select("doc_id", "text")
    )
    found = _repeats(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("repeats"))
    whole = copies.select("doc_id", F.array(F.struct(F.lit(-1).cast("long").alias("start"), F.lit(0).cast("long").alias("strings"))).alias("repeats"))
    found = found.unionByName(whole).withColumnRenamed("doc_id", "found_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, repeats in zip(batch.column("doc_id").to_pylist(), byte_texts(batch), batch.column("repeats")):
                gone = np.zeros(len(text) + 1, dtype=np.int64)
                if repeats.is_valid and len(text) >= LENGTH:
                    start, strings = (repeats.values.field(i).to_numpy() for i in range(2))
                    if start[0] < 0:
                        gone[[0, len(text)]] = 1, -1
                    else:
                        at, which = np.nonzero((strings[:, None] >> np.arange(_STARTS)) & 1)
                        at = np.unique(start[at] + which)
                        at = at[at + LENGTH <= len(text)]
                        gone[at] += 1
                        gone[at + LENGTH] -= 1
                removed = np.cumsum(gone)[:-1] > 0
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                kept = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes() if spans else text
                out.append((None if doc_id == _NO_ID else doc_id, len(text), int(removed.sum()), spans, kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.select("doc_id", "text").join(found, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
