"""Best-fit-decreasing packing of token sequences.

Where the pieces go depends only on how many there are of each length, and
there are at most as many lengths as a sequence has tokens.  So the packing is
decided once for the whole corpus from those counts: lengths go by decreasing
size, and a segment tree over the remaining capacities finds the tightest open
sequence for each in logarithmic time.  Sequences that look alike are handled as
runs, and the documents then find their places by their rank within their length.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import byte_texts, in_small_parts
from tickloom.plans.storage import materialize

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose tokens a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 3 << 19
#: Pieces of one length are ranked in this many parts, so that no task ranks them all.
RANK_PARTS = 256
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _word_parts(tokenizer: Tokenizer) -> Callable[[bytes], tuple[bytes, ...]]:
    """Cuts a word into parts that have the same tokens alone, where the vocabulary allows
    it: the punctuation at its end apart, and plain letters small.  Words repeat more often
    without them."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    cuts = all(ids(x + mark) == ids(x) + ids(mark) for x in "az09" for mark in string.punctuation)
    folds = ids(string.ascii_uppercase) == ids(string.ascii_lowercase)
    # These are found before a text is cut.
    added = "|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    uncut = re.compile((added or "(?!)").encode(), re.IGNORECASE)
    marks = string.punctuation.encode()

    def parts(word: bytes) -> tuple[bytes, ...]:
        if uncut.search(word):
            return (word,)
        core = word.rstrip(marks) if cuts else word
        if not core[-1:].isalnum():
            # Other letters can turn into one with a mark, which joins the punctuation.
            core = word
        small = core.lower() if folds and core.isascii() else core
        return (small, word[len(core) :]) if core != word else (small,)

    return parts


def _part_ids(tokenizer: Tokenizer) -> Callable[[set[bytes]], dict[bytes, bytes]]:
    """Token ids of words.  Those of small plain letters go straight to the model if the
    vocabulary neither changes nor cuts them first."""
    model = tokenizer.model
    letters = string.ascii_lowercase
    direct = [t.id for t in model.tokenize(letters)] == tokenizer.encode(letters, add_special_tokens=False).ids

    def ids(words: set[bytes]) -> dict[bytes, bytes]:
        plain = {w for w in words if direct and w.isalpha() and w.islower()}
        found = {w: [t.id for t in model.tokenize(w.decode())] for w in plain}
        rest = list(words - plain)
        for at in range(0, len(rest), 1000):
            part = rest[at : at + 1000]
            encoded = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            found.update(zip(part, (e.ids for e in encoded)))
        return {w: struct.pack(f"<{len(x)}I", *x) for w, x in found.items()}

    return ids


@functools.cache
def word_tokenizer(path: str, remembered: int = REMEMBERED_WORDS) -> Callable[[bytes], bytes]:
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    For vocabularies that never join characters across white space: a text's
    tokens are then those of its words, and words repeat.  The tasks of a worker
    process share what they remember."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    parts_of, ids_of = _word_parts(tokenizer), _part_ids(tokenizer)
    known: dict[bytes, bytes] = {}

    def encode(text: bytes) -> bytes:
        words = text.split()
        new = set(words).difference(known)
        if len(known) + len(new) > remembered:
            known.clear()
            new = set(words)
        parts = {w: parts_of(w) for w in new}
        known.update(ids_of({p for of_word in parts.values() for p in of_word if p not in known}))
        for word, of_word in parts.items():
            known[word] = b"".join([known[p] for p in of_word])
        return b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Tokens of ``docs`` (doc_id, text), an end mark after each text, cut where
    they exceed ``capacity``.  A missing text is empty and has its end mark only.

    Columns: doc_id, piece, start, length, ids_crc32 (checksum of the ids, by
    which a loader can verify what it reads)."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = word_tokenizer(path, remembered)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in in_small_parts(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch)):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


class OpenCapacities:
    """Segment tree over remaining capacities: which have an open sequence."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self._leaves
        self._any[node] = is_open
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least ``length``."""
        node = length + self._leaves
        if self._any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._any[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if self._any[2 * node] else 2 * node + 1
                return node - self._leaves
            node //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length into sequences.

    Returns runs (length, rank, sequence, offset): the pieces of that length from
    ``rank`` up to the next run's go to consecutive sequences from ``sequence``
    on, each at ``offset``."""
    tree, open_runs, runs, sequences = OpenCapacities(capacity), {}, [], 0

    def leave_open(remaining: int, first: int, n: int) -> None:
        if remaining and n:
            open_runs.setdefault(remaining, []).append((first, n))
            tree.set(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                n = -(-left // (room // length))
                sequences += n
            else:
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    tree.set(room, False)
            # A sequence stays the tightest until no further piece fits.
            fit = room // length
            full = min(n, left // fit)
            rest = min(fit, left - full * fit) if full < n else 0
            for i in range(fit if full else 0):
                runs.append((length, rank, first, capacity - room + i * length))
                rank += full
            for i in range(rest):
                runs.append((length, rank, first + full, capacity - room + i * length))
                rank += 1
            left = counts[length] - rank
            leave_open(room - fit * length, first, full)
            if rest:
                leave_open(room - rest * length, first + full, 1)
            leave_open(room, first + full + bool(rest), n - full - bool(rest))
    return runs


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of at most
    ``capacity``.  A worker remembers the tokens of ``remembered`` words.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, its place in the sequence.  Places are gapless from 0.  Repeated rows
    and rows without an id are packed like any other; other columns are ignored;
    no rows give no rows.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, vocabulary, capacity, remembered)
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS))
    pieces = materialize(spark, pieces.withColumn("part", part))
    counts = materialize(spark, pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    # At most `capacity` rows, whatever the corpus.
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(best_fit_decreasing(by_length, capacity)), dtype=np.int64).reshape(-1, 4)
    # Runs of a length follow each other by rank.
    starts = {length: i for length, i in zip(*np.unique(runs[:, 0], return_index=True))}
    ends = {length: i for length, i in zip(starts, [*list(starts.values())[1:], len(runs)])}
    shared = spark.sparkContext.broadcast((runs, starts, ends))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, starts, ends = shared.value
        at = np.empty(len(length), dtype=np.int64)
        for value, rows in length.groupby(length).indices.items():
            first, last = starts[value], ends[value]
            at[rows] = first + np.searchsorted(runs[first:last, 1], rank.to_numpy()[rows], side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 2] + rank.to_numpy() - runs[at, 1], "offset": runs[at, 3]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_part = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("in_part", F.row_number().over(in_part) - 1).join(earlier, ["length", "part"])
    placed = ranked.withColumn("place", place("length", (F.col("earlier") + F.col("in_part")).cast("long")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
