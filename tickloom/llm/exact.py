"""Exact de-duplication with a two-pass Bloom filter.

The first pass counts, per filter position, how many documents hash to it and
keeps the positions that were hit more than once.  It moves filter positions
only, summed before they are shuffled, never a text.  The second pass tests
every document against that filter: a document with an untouched position is
unique and goes straight through; only the rest is grouped by digest.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.plans.storage import materialize

#: Positions of the filter.  It is broadcast, at 16 bytes for each 64 positions
#: or less: 16 MB at most.  Fewer than about ten positions a document let more
#: unique documents into the grouping, which costs time but changes no result.
FILTER_BITS = 1 << 26
_PROBES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)), 256)


def _positions(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in range(_PROBES)]


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(64)).cast("int"))


def repeated_positions(digests: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The filter: (word, mask) for each 64 positions of which some were hit
    more than once by ``text_sha256``."""
    hit = digests.select(F.explode(F.array(*_positions(F.col("text_sha256"), bits))).alias("position"))
    twice = hit.groupBy("position").count().where("count > 1")
    return twice.groupBy(F.expr("position div 64").alias("word")).agg(F.bit_or(_bit(F.col("position"))).alias("mask"))


def with_suspicion(rows: DataFrame, repeated: DataFrame, bits: int) -> DataFrame:
    """Add ``suspect``: every filter position of the row's digest was hit more
    than once.  ``rows`` has ``text_sha256`` and no column of the filter's."""
    suspect = F.lit(True)
    for i, position in enumerate(_positions(F.col("text_sha256"), bits)):
        words = repeated.select(F.col("word").alias(f"word_{i}"), F.col("mask").alias(f"mask_{i}"))
        rows = rows.withColumn(f"position_{i}", position)
        rows = rows.join(F.broadcast(words), F.expr(f"position_{i} div 64") == F.col(f"word_{i}"), "left")
        suspect = suspect & (F.coalesce(F.col(f"mask_{i}").bitwiseAND(_bit(F.col(f"position_{i}"))), F.lit(0)) != 0)
    return rows.withColumn("suspect", suspect)


def copy_groups(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the group of equal texts it
    belongs to and whether it stays.

    Texts are equal when they are the same after lower-casing A-Z; a missing
    text counts as empty.  The row with the largest ``doc_id`` stays, missing
    ids being smallest.  Rows that repeat both id and text share one verdict.
    Other columns are ignored; no rows give no rows.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    digests = materialize(docs.sparkSession, docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")))
    rows = with_suspicion(digests, repeated_positions(digests, bits), bits)
    suspects = rows.where("suspect").select("doc_id", "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    together = suspects.join(groups, "text_sha256").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    alone = rows.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return alone.select(*columns).unionByName(together.select(*columns))


def without_copies(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that of the largest
    ``doc_id``.  All columns are kept, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("text_sha256"))
    digests = materialize(docs.sparkSession, rows.select("text_sha256"))
    rows = with_suspicion(rows, repeated_positions(digests, bits), bits)
    last = rows.where("suspect").groupBy("text_sha256").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return rows.where("not suspect").select("row").unionByName(last.select("row")).select("row.*")
