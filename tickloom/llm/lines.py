"""Lines that differ from others by a few edits.

A line is cut into one segment more than edits are allowed, so that a line within
that many edits holds at least one segment unchanged and nearly in place.  Segments
are indexed with the line's length; every line then looks up those of its substrings
that can be such a segment of a line as long or slightly shorter.  Pairs that meet
there are verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import byte_texts, group_bounds, whole_groups
from tickloom.llm.graph import components
from tickloom.llm.hashing import SpanHasher, mix, slices
from tickloom.llm.membership import bits_among, in_bits
from tickloom.llm.tables import sized
from tickloom.plans.storage import materialize

MAX_EDITS = 2
#: Bytes that the shorter of two lines has for each edit between them: a few edits can
#: make any short word into another.
BYTES_AN_EDIT = 5
#: Lines that share a segment and are compared with each other in one task.
LINES_A_PART = 2048


def edits_within(a: bytes, b: bytes, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` changed, added or missing
    bytes.  One small number per count of edits holds the band of alignments."""
    if abs(len(a) - len(b)) > most:
        return False
    places: dict[int, int] = {}
    for i, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << (i + most)
    band = (1 << (2 * most + 1)) - 1
    # Bit i: the first `at + i - most` bytes of a match the first `at` of b.
    states = [((1 << (edits + 1)) - 1) << most for edits in range(most + 1)]
    for at, byte in enumerate(b):
        same = places.get(byte, 0) >> at & band
        new = [states[0] & same]
        for edits in range(1, most + 1):
            fewer = states[edits - 1]
            new.append((states[edits] & same | fewer | fewer >> 1 | new[-1] << 1) & band)
        states = new
        if not states[-1]:
            return False
    return bool(states[-1] >> (len(a) - len(b) + most) & 1)


def _segment(length: np.ndarray, number: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment of lines of this length; the last are longer."""
    size, longer = np.divmod(length, most + 1)
    extra = np.maximum(number - (most + 1 - longer), 0)
    return number * size + extra, size + (number >= most + 1 - longer)


def _line_spans(texts: list[bytes]) -> Iterator[tuple[int, SpanHasher, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: the first text's number, a hasher, and of each line that
    is not empty the text it stands in, its number there and its span."""
    for first, last in slices(texts):
        data = np.frombuffer(b"\n".join(texts[first:last]) + b"\n", dtype=np.uint8)
        ends = np.flatnonzero(data == 10)
        starts = np.concatenate(([0], ends[:-1] + 1))
        text_ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
        of = np.searchsorted(text_ends, starts, side="right")
        numbers = np.arange(len(starts)) - np.searchsorted(of, of)
        some = ends > starts
        yield first, SpanHasher(data), of[some], numbers[some], starts[some], ends[some]


def _signatures(docs: DataFrame, most: int) -> DataFrame:
    """(key, line_id, indexed) of the segments and substrings of each line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hasher, _, _, starts, ends in _line_spans(byte_texts(batch)):
                ids, at = np.unique(hasher.spans(starts, ends), return_index=True)
                keys, lines, indexed = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
                # The shorter line of a pair decides on the edits and so on the segments.
                for shorter, edits in ((s, e) for s in range(most + 1) for e in range(max(1, s), most + 1)):
                    length = ends[at] - starts[at]
                    chosen = np.minimum((length - shorter) // BYTES_AN_EDIT, most) == edits
                    length, begins, own = length[chosen], starts[at][chosen], ids[chosen]
                    for number in range(edits + 1):
                        place, size = _segment(length - shorter, number, edits)
                        low, high = max(-number, shorter - (edits - number)), min(number, shorter + edits - number)
                        for shift in range(low, high + 1):
                            begin = place + shift
                            fits = (begin >= 0) & (begin + size <= length)
                            part = hasher.spans(begins[fits] + begin[fits], begins[fits] + begin[fits] + size[fits])
                            keys.append(mix(part + mix((length[fits] - shorter).astype(np.uint64) * np.uint64(most + 1) + np.uint64(number))))
                            lines.append(own[fits])
                            # A line's own segments are both indexed and looked up.
                            indexed.append(np.full(int(fits.sum()), shorter == 0 and shift == 0))
                columns = [np.concatenate(keys).view(np.int64), np.concatenate(lines).view(np.int64), np.concatenate(indexed)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "line_id", "indexed"])

    return docs.select("text").mapInArrow(run, "key long, line_id long, indexed boolean")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line_id, line) of the wanted lines."""
    shared = docs.sparkSession.sparkContext.broadcast(bits_among(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = byte_texts(batch), {}
            for first, hasher, of, _, starts, ends in _line_spans(texts):
                ids = hasher.spans(starts, ends)
                kept = in_bits(shared.value, ids)
                ids = ids.view(np.int64)
                begins = np.cumsum([0, *(len(t) + 1 for t in texts[first:])])[of]
                for i in np.flatnonzero(kept):
                    found[int(ids[i])] = texts[first + of[i]][starts[i] - begins[i] : ends[i] - begins[i]]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["line_id", "line"])

    return docs.select("text").mapInArrow(run, "line_id long, line binary").join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"])


def _places(docs: DataFrame) -> DataFrame:
    """(line_id, doc_id, line_number) of every line that is not empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, hasher, of, numbers, starts, ends in _line_spans(byte_texts(batch)):
                ids = hasher.spans(starts, ends).view(np.int64)
                columns = [pa.array(ids), doc_ids.take(pa.array(first + of)), pa.array(numbers, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["line_id", "doc_id", "line_number"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "line_id long, doc_id long, line_number long")


def _shared_segments(docs: DataFrame, most: int) -> DataFrame:
    """(key, line_id, indexed, lead) of the keys that several lines meet at.  The lead is
    the least line that is indexed there."""
    of_key = Window.partitionBy("key")
    found = _signatures(docs, most).withColumns({
        "lead": F.min(F.when(F.col("indexed"), F.col("line_id"))).over(of_key),
        "least": F.min("line_id").over(of_key),
        "largest": F.max("line_id").over(of_key),
    })
    return found.where("lead is not null and least != largest").groupBy("key", "line_id", "lead").agg(F.max("indexed").alias("indexed"))


def _edits_allowed(a: bytes, b: bytes, most: int) -> int:
    return min(most, len(a) // BYTES_AN_EDIT, len(b) // BYTES_AN_EDIT)


def _links_between_classes(entries: DataFrame, texts: DataFrame, classes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join different ``classes`` (node, component), at least one where
    there are any.  Lines of a key are compared inside a task; many lines in parts."""
    entries = entries.drop("lead").join(classes.withColumnRenamed("node", "line_id"), "line_id", "left")
    entries = entries.withColumn("component", F.coalesce("component", "line_id"))
    keys = entries.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.ceil(F.count("*") / LINES_A_PART).alias("parts"))
    entries = entries.join(sized(keys.where("one != other").select("key", "parts")), "key")
    entries = entries.withColumns({"part": F.pmod(F.xxhash64("line_id"), "parts"), "with": F.explode(F.expr("sequence(0L, parts - 1)"))})
    entries = entries.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}).drop("parts", "with")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["key", "low", "high"]):
            lines, ids, component, indexed, part = (rows[c].to_pylist() for c in ("line", "line_id", "component", "indexed", "part"))
            joined: dict[int, int] = {}

            def class_of(i: int) -> int:
                at = component[i]
                while at in joined:
                    at = joined[at]
                return at

            links = []
            for start, end in group_bounds(rows, ["key", "low", "high"]):
                # Lines of one part are compared where the part meets itself.
                apart = rows["low"][start].as_py() != rows["high"][start].as_py()
                for i in range(start, end):
                    for j in range(i + 1, end):
                        if (indexed[i] or indexed[j]) and not (apart and part[i] == part[j]) and class_of(i) != class_of(j):
                            if edits_within(lines[i], lines[j], _edits_allowed(lines[i], lines[j], most)):
                                links.append((ids[i], ids[j]))
                                joined[class_of(i)] = class_of(j)
            yield pa.RecordBatch.from_arrays([pa.array([link[at] for link in links], pa.int64()) for at in (0, 1)], ["a", "b"])

    rows = entries.join(texts, "line_id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return rows.mapInArrow(run, "a long, b long")


def similar_lines(docs: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """Classes of the distinct lines of ``docs`` (doc_id, text) that are linked by at
    most ``most`` edits of bytes, and one edit for every ``BYTES_AN_EDIT`` bytes.

    One row per distinct line: line_id, doc_id (the smallest that holds it), n_copies and
    class_id (the smallest line_id reachable by links).  Lines end at line feeds; empty
    lines and missing texts are passed over, other columns are ignored, and no rows give
    no rows.

    First each line is compared with one lead line of each of its segments, then only
    lines of different classes with each other, so that a large group of similar lines
    costs a few comparisons a line, not one a pair.
    """
    return _classes(docs, _places(docs), most)


def _classes(docs: DataFrame, places: DataFrame, most: int) -> DataFrame:
    spark = docs.sparkSession
    copies = places.groupBy("line_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    entries = materialize(spark, _shared_segments(docs, most))
    texts = sized(_texts_of(docs, entries.select("line_id").distinct()))

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edits_within(x, y, _edits_allowed(x, y, most)) for x, y in zip(a, b)], dtype=bool)

    pairs = entries.where("lead != line_id").select(F.col("lead").alias("a"), F.col("line_id").alias("b")).distinct()
    one, other = (texts.select(F.col("line_id").alias(c), F.col("line").alias(f"line_{c}")) for c in ("a", "b"))
    links = sized(pairs.join(one, "a").join(other, "b").where(close("line_a", "line_b")).select("a", "b"))
    more = _links_between_classes(entries, texts, components(links), most)
    classes = components(links.unionByName(more))
    return copies.join(classes, F.col("line_id") == F.col("node"), "left").select(
        "line_id", "doc_id", "n_copies", F.coalesce("component", "line_id").alias("class_id")
    )


def line_members(docs: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """Every line of ``docs`` that is not empty, with its class of :func:`similar_lines`.

    Columns: doc_id, line_number (from 0, empty lines count), line_id, class_id and
    n_copies.
    """
    places = sized(_places(docs))
    classes = sized(_classes(docs, places, most).drop("doc_id"))
    return places.join(classes, "line_id").select("doc_id", "line_number", "line_id", "class_id", "n_copies")


def without_repeated_lines(docs: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with only the first line of each class left in the
    texts, by doc_id and line number.  Empty lines and all other columns stay.  Each
    doc_id names one text; texts without one stay whole and take no line from others."""
    members = sized(line_members(docs.where("doc_id is not null"), most).select("doc_id", "line_number", "class_id"))
    place = F.struct("doc_id", "line_number")
    first = sized(members.groupBy("class_id").agg(F.min(place).alias("first")))
    repeated = members.join(first, "class_id").where(place != F.col("first"))
    repeated = repeated.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("line_number").alias("repeated"))

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        out = []
        for text, numbers in zip(texts, repeated):
            if text is not None and numbers is not None:
                gone = set(numbers)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pd.Series(out, dtype=object)

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    rows = rows.join(repeated, F.col("id") == F.col("of"), "left")
    return rows.select(F.col("row").withField("text", remaining("row.text", "repeated")).alias("row")).select("row.*")
