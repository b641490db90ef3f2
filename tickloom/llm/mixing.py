"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and read as one endless stream of words,
cut into equal blocks.  The golden-ratio sequence, mapped through the cumulative
weights, gives every slot of the mix a source, and a slot's rank within its
source names the block that fills it.  Any stretch of the mix therefore holds
the sources close to their weights.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.plans.storage import materialize

BLOCK_WORDS = 1024
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: A source's documents are shuffled into this many runs, so that no task
#: orders a whole source.
SHUFFLE_RUNS = 4096
_SLOT_CHUNK = 1 << 16
_GOLDEN = (math.sqrt(5) - 1) / 2


class SourceShare(NamedTuple):
    source: str | None
    source_size: int
    target: float
    share_end: float


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_shares(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> list[SourceShare]:
    """Words the mix takes of each source: all sizes shared by weight, where no
    source gives more than ``repeats`` times its size and the others share what
    it leaves.  Sources go by code point, a missing one last, and take the
    weights in turn."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), list(order), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if repeats * sizes[s] <= level * weight[s]]
        if not full:
            targets |= {s: level * weight[s] for s in open_sources}
            break
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    ends = np.cumsum([targets[s] for s in order]) / max(1.0, sum(targets.values()))
    return [SourceShare(s, sizes[s], targets[s], float(e)) for s, e in zip(order, ends)]


def schedule(spark: SparkSession, shares: list[SourceShare], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots: (slot, source_no, block).  Slots that the sequence
    leaves short of a source's target follow at the end; those beyond it have no
    block and are left out."""
    ends = np.array([s.share_end for s in shares])
    blocks = [math.ceil(round(s.target) / block_words) for s in shares]

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        high, low = np.divmod(slot.to_numpy(), _SLOT_CHUNK)
        point = (high * (_SLOT_CHUNK * _GOLDEN % 1) + low * _GOLDEN) % 1
        return pd.Series(np.minimum(np.searchsorted(ends, point, side="right"), len(ends) - 1).astype("int32"))

    slots = spark.range(sum(blocks)).select(F.col("id").alias("slot"), source_at("id").alias("source_no"))
    slots = slots.withColumn("chunk", F.expr(f"slot div {_SLOT_CHUNK}"))
    counts = slots.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("source_no", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_chunk = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = slots.join(earlier, ["source_no", "chunk"]).select(
        "slot", "source_no", (F.col("earlier") + F.row_number().over(in_chunk) - 1).alias("block")
    )
    wanted = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "source_no int, blocks long")
    given = counts.groupBy("source_no").agg(F.sum("n").alias("given"))
    short = wanted.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < blocks")
    rest = short.select(
        (F.lit(sum(blocks)) + F.col("source_no")).alias("slot"), "source_no", F.explode(F.expr("sequence(given, blocks - 1)")).alias("block")
    )
    return ranked.join(wanted, "source_no").where("block < blocks").select("slot", "source_no", "block").unionByName(rest)


class Mix(NamedTuple):
    """``documents``: doc_id, source, size, source_size, target, source_no, and
    ``start``, the document's place in its source's stream.  ``pieces``: slot,
    source_no, start, and the words [piece_start, piece_start + words) of the
    document that fill part of the slot."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> Mix:
    """Mix ``docs`` (doc_id, text, source) to the source weights.

    Sizes are words; a missing text has none and is never taken.  A missing
    source is a source.  Rows may repeat: each counts.  Other columns are
    ignored; no rows give an empty mix.  The same rows give the same mix.
    """
    spark = docs.sparkSession
    # A source's name alone decides its place, whatever type the column has.
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    key = F.xxhash64("doc_id", "size", F.lit(seed))
    sized = materialize(spark, sized.withColumns({"key": key, "run": F.pmod(key, F.lit(SHUFFLE_RUNS))}))
    runs = materialize(spark, sized.groupBy("source", "run").agg(F.sum("size").alias("run_size")))
    # One row per source, whatever the number of documents.
    shares = source_shares({r["source"]: r["size"] for r in runs.groupBy("source").agg(F.sum("run_size").alias("size")).collect()})
    rows = [(i, s.source, s.source_size, s.target, round(s.target)) for i, s in enumerate(shares)]
    sources = spark.createDataFrame(rows, "source_no int, of string, source_size long, target double, wanted long")
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("source").alias("run_source"), F.col("run").alias("run_no"), F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start")
    )
    in_run = Window.partitionBy("source", "run").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(in_run), F.lit(0)))
    placed = placed.join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("run") == F.col("run_no")))
    placed = placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of")))
    documents = materialize(spark, placed.select(
        "doc_id", "source", "size", "source_size", "target", "wanted", "source_no", (F.col("run_start") + F.col("before")).alias("start")
    ))
    if not shares:
        return Mix(documents, documents.select(F.lit(0).cast("long").alias("slot"), "source_no", "start", F.lit(0).alias("piece_start"), F.lit(0).alias("words")))
    # A document stands in the stream once per pass; the target ends the stream.
    passes = documents.where("size > 0 and start < wanted").withColumn(
        "at", F.explode(F.expr("transform(sequence(0, (wanted - start - 1) div source_size), p -> start + p * source_size)"))
    )
    passes = passes.withColumn("end", F.expr("least(at + size, wanted)"))
    blocks = passes.withColumn("block", F.explode(F.expr(f"sequence(at div {block_words}, (end - 1) div {block_words})")))
    low, high = F.expr(f"greatest(at, block * {block_words})"), F.expr(f"least(end, (block + 1) * {block_words})")
    blocks = blocks.select("source_no", "start", "block", (low - F.col("at")).alias("piece_start"), (high - low).alias("words"))
    pieces = blocks.join(schedule(spark, shares, block_words), ["source_no", "block"])
    return Mix(documents, pieces.select("slot", "source_no", "start", "piece_start", "words"))


def words_taken(mix: Mix) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and
    ``taken``, the words that the mix takes of it, repeats counted."""
    taken = mix.pieces.groupBy("source_no", "start").agg(F.sum("words").alias("words"))
    # Only documents with words have a place in the stream of their own.
    taken = taken.withColumn("has_words", F.lit(True))
    documents = mix.documents.withColumn("has_words", F.col("size") > 0)
    return documents.join(taken, ["source_no", "start", "has_words"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in no order: the places that
    the schedule gives them are those of ``mix_sources``.  A document begun by its last
    pass counts as taken; all columns are kept.  Rows that repeat id,
    source and size share their passes evenly."""
    taken = words_taken(mix_sources(docs)).where("taken > 0")
    copies = taken.groupBy("doc_id", "source", "size").agg(
        F.ceil(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    ).select(F.struct("doc_id", "source", "size").alias("taken_key"), "copies")
    key = F.struct("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    rows = rows.join(copies, F.col("key").eqNullSafe(F.col("taken_key")))
    return rows.select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy")).select("row.*")
