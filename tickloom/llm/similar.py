"""Similarity join of documents on their word shingles.

Documents whose shingle sets have a Jaccard similarity over a threshold are
linked.  Equal sets are joined first.  Of every other set only the rarest shingles
are indexed: two linked sets must share one.  An index list is read in blocks by
size and position, and blocks that cannot hold a link are skipped.

Answers are derived from those of similar sets: at first every set is compared with
a few lead sets of its lists only, and takes over the component of a lead that it is
linked with.  Afterwards only sets of different components are compared, so that a
large group of near copies costs about one comparison a member, not one a pair.
Every link between components is still found: the result is exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import byte_texts, in_small_parts
from tickloom.llm.graph import components
from tickloom.llm.hashing import mix, shingles, slices, word_hashes
from tickloom.llm.membership import in_bits, maybe_among, merged_by_part, repeated_bits
from tickloom.llm.tables import sized
from tickloom.plans.storage import materialize

#: Shingle frequencies are counted in this many hashed cells, to order shingles
#: from rare to common.  Any order gives the same links; the more cells, the fewer
#: common shingles are indexed.
_CELL_BITS, _CELL_PARTS = 22, 16
#: Bits of a set's parity sketch: sets differ in at least as many shingles as
#: their sketches differ in bits.
_SKETCH_BITS = 512
#: The same for the sets that are compared in full, which can be long.
_WIDE_BITS = 1 << 14
#: Longer index lists are split into chunks that are compared pair by pair.
_CHUNK = 4096
#: Index entries whose lists are counted together, to bound a group's memory.
_TOKENS_A_GROUP = 1 << 21
_SMALL, _BLOCK, _LEADS = 32, 256, 64


def _text_shingles(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, A-Z in lower case."""
    texts = [t.lower() for t in texts]
    for first, last in slices(texts):
        words, offsets = word_hashes(texts[first:last])
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.unique(shingles(words[start:end], n))


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """For each cell of the hash space, how common its shingles are in ``docs``, in
    eighths of a power of two."""
    cells = 1 << _CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=np.uint32)
        for batch in in_small_parts(batches):
            for found in _text_shingles(byte_texts(batch), n):
                # Two shingles of a text in one cell may count once.
                total[(found >> np.uint64(64 - _CELL_BITS)).astype(np.int64)] += 1
        parts = [zlib.compress(p.astype("<u4").tobytes(), 1) for p in np.split(total, _CELL_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CELL_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def added(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(cells // _CELL_PARTS, dtype=np.int64)
        for counts in part["counts"]:
            total += np.frombuffer(zlib.decompress(counts), dtype="<u4")
        total = np.minimum(total, (1 << 32) - 1).astype("<u4")
        return pd.DataFrame({"part": part["part"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    counted = docs.select("text").mapInArrow(count, "part int, counts binary")
    found, size = np.zeros(cells, dtype=np.uint8), cells // _CELL_PARTS
    for row in merged_by_part(counted, added, "part int, counts binary").toLocalIterator():
        total = np.frombuffer(zlib.decompress(row["counts"]), dtype="<u4")
        found[row["part"] * size : (row["part"] + 1) * size] = np.minimum(8 * np.log2(1.0 + total), 255).astype(np.uint8)
    return found


def _set_id(found: np.ndarray) -> int | None:
    """Fingerprint of a set; equal sets have equal ones."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)) if len(found) else None


def _parity_sketch(found: np.ndarray, bits: int) -> bytes:
    parity = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def _indexed_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            sizes, ids, prefixes, sketches = [], [], [], []
            for found in _text_shingles(byte_texts(batch), n):
                level = frequencies.value[(found >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]
                size = len(found)
                kept = size - -(-percent * size // 100) + 1 if size else 0
                sizes.append(size)
                ids.append(_set_id(found))
                # A stable sort by frequency keeps ties in hash order.
                prefixes.append(found[np.argsort(level, kind="stable")[:kept]].view(np.int64))
                sketches.append(_parity_sketch(found, _SKETCH_BITS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "prefix", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, prefix array<long>, sketch binary")


class _Lists:
    """Index entries sorted by list; finds the pairs that may be linked."""

    def __init__(self, batch: pd.DataFrame, percent: int):
        self.percent = percent
        self.set_id = batch["set_id"].to_numpy()
        self.component = batch["component"].to_numpy()
        self.size = batch["n_shingles"].to_numpy()
        self.most_common = self.size - batch["position"].to_numpy()
        self.native = batch["native"].to_numpy()
        self.chunk = batch["chunk"].to_numpy()
        self.mixed = (batch["low"] != batch["high"]).to_numpy()
        self.sketch = np.frombuffer(b"".join(batch["sketch"]), dtype=np.uint64).reshape(len(batch), -1)

    def differing(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Lower bound of the shingles in which sets differ, and a large number
        where sizes, positions or components rule a new link out."""
        total = self.size[i] + self.size[j]
        common = -(-self.percent * total // (100 + self.percent))
        fits = (self.component[i] != self.component[j]) & (np.minimum(self.most_common[i], self.most_common[j]) >= common)
        fits &= self.native[i] | self.native[j]
        fits &= ~self.mixed[i] | (self.chunk[i] != self.chunk[j])
        out = np.full(fits.shape, 1 << 30)
        if fits.any():
            i, j = (np.broadcast_to(x, fits.shape)[fits] for x in (i, j))
            apart = np.bitwise_count(self.sketch[i] ^ self.sketch[j]).sum(axis=1)
            out[fits] = np.where(apart <= (total - 2 * common)[fits], apart, 1 << 30)
        return out

    def pairs(self, lists: np.ndarray, leads_only: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of the sets of each pair, and in how many shingles they differ at least."""
        starts = np.flatnonzero(np.concatenate(([True], lists[1:] != lists[:-1])))
        ends = np.append(starts[1:], len(lists))
        small = np.repeat(ends - starts <= _SMALL, ends - starts)
        for step in range(1, _SMALL):
            i = np.flatnonzero((lists[:-step] == lists[step:]) & small[step:])
            if not len(i):
                break
            apart = self.differing(i, i + step)
            found = apart < 1 << 30
            yield i[found], i[found] + step, apart[found]
        for start, end in zip(starts, ends):
            if end - start > _SMALL:
                yield from self._to_leads(start, end) if leads_only else self._between_blocks(start, end)

    def _to_leads(self, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each set with the lead that is most like it.  Leads are the sets of the
        smallest ids, so that lists agree on them."""
        leads = start + np.argsort(self.set_id[start:end])[:_LEADS]
        for at in range(start, end, _BLOCK):
            i = np.arange(at, min(at + _BLOCK, end))
            apart = self.differing(i[:, None], leads[None, :])
            apart[self.set_id[i][:, None] <= self.set_id[leads][None, :]] = 1 << 30
            best = apart.argmin(axis=1)
            apart = apart[np.arange(len(i)), best]
            found = apart < 1 << 30
            yield i[found], leads[best[found]], apart[found]

    def _between_blocks(self, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        blocks = [np.arange(a, min(a + _BLOCK, end)) for a in range(start, end, _BLOCK)]
        share = self.percent / (100 + self.percent)
        for k, one in enumerate(blocks):
            for other in blocks[k:]:
                least = share * (self.size[one].min() + self.size[other].min())
                if min(self.most_common[one].max(), self.most_common[other].max()) < least:
                    continue
                apart = self.differing(one[:, None], other[None, :])
                i, j = np.nonzero(apart < 1 << 30)
                yield one[i], other[j], apart[i, j]


def _candidates(entries: DataFrame, percent: int, leads_only: bool) -> DataFrame:
    """Pairs (a, b) of sets that share an index list and may be linked; with
    ``leads_only`` just one for each ``b``, its most similar ``a``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pd.DataFrame) -> pa.RecordBatch:
            lists = rows.groupby(["token", "low", "high"], sort=False).ngroup().to_numpy()
            index = _Lists(rows, percent)
            pairs = [np.stack([index.set_id[i], index.set_id[j], apart]) for i, j, apart in index.pairs(lists, leads_only)] or [np.zeros((3, 0), np.int64)]
            a, b, apart = np.concatenate(pairs, axis=1)
            a, b = np.minimum(a, b), np.maximum(a, b)
            order = np.lexsort((a, apart, b) if leads_only else (a, b))
            a, b, apart = a[order], b[order], apart[order]
            first = np.ones(len(b), dtype=bool)
            first[1:] = (b[1:] != b[:-1]) | (not leads_only and a[1:] != a[:-1])
            return pa.RecordBatch.from_arrays([pa.array(x[first]) for x in (a, b, apart)], ["a", "b", "apart"])

        # A list may go on in the next batch: its rows wait for it.
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            rows = batch.to_pandas()
            if not len(rows):
                continue
            last = rows[["token", "low", "high"]].iloc[-1]
            open_list = (rows["token"] == last["token"]) & (rows["low"] == last["low"]) & (rows["high"] == last["high"])
            at = int(np.argmax(open_list.to_numpy()))
            if at:
                yield found(pd.concat([*waiting, rows.iloc[:at]], ignore_index=True))
                waiting = []
            elif waiting and tuple(waiting[-1][["token", "low", "high"]].iloc[-1]) != tuple(last):
                yield found(pd.concat(waiting, ignore_index=True))
                waiting = []
            waiting.append(rows.iloc[at:])
        if waiting:
            yield found(pd.concat(waiting, ignore_index=True))

    lists = entries.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high", "n_shingles", "position")
    pairs = lists.mapInArrow(run, "a long, b long, apart long")
    if leads_only:
        return pairs.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best")).select("best.a", "b")
    return pairs.select("a", "b").distinct()


def _list_entries(batch: pa.RecordBatch, percent: int) -> dict[str, np.ndarray]:
    """Places of a batch of sets in the index lists.

    A list belongs to a shingle and a range of set sizes, each range reaching as far
    as similar sets can differ.  A set stands in the lists of its own range and, as
    the larger partner, of the next smaller one, unless its shingle stands too far
    behind for any partner there."""
    prefix, sizes = batch.column("prefix"), batch.column("n_shingles").to_numpy()
    counts = np.diff(prefix.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), counts)
    position = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    shingle = prefix.flatten().to_numpy().view(np.uint64)
    share, ratio = percent / (100 + percent), 100 / percent
    size = sizes[row]
    own = np.floor(np.log(size) / np.log(ratio) + 1e-9)
    out: dict[str, list] = {"token": [], "row": [], "position": [], "native": []}
    for back in (0, 1):
        smallest = np.maximum(np.power(ratio, own - back) - 1, size / ratio)
        kept = size - position >= np.floor(share * (size + smallest))
        out["token"].append(mix(shingle[kept] ^ mix((own[kept] - back + 2).astype(np.uint64))))
        out["row"].append(row[kept])
        out["position"].append(position[kept])
        out["native"].append(np.full(int(kept.sum()), not back))
    return {name: np.concatenate(parts) for name, parts in out.items()}


def _index_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Entries of the index lists that hold at least two sets, and few others."""
    spark = sets.sparkSession
    tokens = sets.agg(F.sum(F.size("prefix").cast("long"))).first()[0] or 0
    found = repeated_bits(sets, lambda batch: _list_entries(batch, percent)["token"], max(16, -(-tokens // _TOKENS_A_GROUP)))
    shared = spark.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = _list_entries(batch, percent)
            kept = in_bits(shared.value, lists["token"])
            rows = pa.array(lists["row"][kept])
            own = [batch.column(c).take(rows) for c in ("set_id", "n_shingles", "sketch")]
            columns = [pa.array(lists["token"][kept].view(np.int64)), pa.array(lists["native"][kept]), pa.array(lists["position"][kept]), *own]
            yield pa.RecordBatch.from_arrays(columns, ["token", "native", "position", "set_id", "n_shingles", "sketch"])

    entries = materialize(spark, sets.mapInArrow(run, "token long, native boolean, position long, set_id long, n_shingles long, sketch binary"))
    long_lists = entries.groupBy("token").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks")).where("chunks > 1")
    entries = entries.join(sized(long_lists), "token", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    entries = entries.withColumns({"chunk": F.pmod(F.xxhash64("set_id"), "chunks"), "other": F.explode(F.expr("sequence(0L, chunks - 1)"))})
    return entries.select(
        "token", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "native", "set_id", "n_shingles", "position", "sketch"
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """One row of each set.  Only sets that several rows have are brought together."""
    rows = rows.where("set_id is not null").drop("doc_id")
    several = sized(rows.groupBy("set_id").count().where("count > 1").select("set_id"))
    one_each = materialize(rows.sparkSession, rows.join(several, "set_id", "left_semi").dropDuplicates(["set_id"]))
    return rows.join(several, "set_id", "left_anti").unionByName(one_each)


def _linked_pairs(docs: DataFrame, rows: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    pairs = sized(pairs)

    def sets_of(pairs: DataFrame, *columns: str) -> DataFrame:
        return _shingles_of(docs, rows, pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), n, columns)

    @F.pandas_udf("boolean")
    def may_link(total: pd.Series, one: pd.Series, other: pd.Series) -> pd.Series:
        apart = [int(np.bitwise_count(np.frombuffer(x, np.uint64) ^ np.frombuffer(y, np.uint64)).sum()) for x, y in zip(one, other)]
        return pd.Series(np.array(apart, dtype=np.int64) <= total.to_numpy() - 2 * -(-percent * total.to_numpy() // (100 + percent)))

    # Sketches are sent for every pair, whole sets only for those that remain.
    sketches = sets_of(pairs, "size", "wide")
    one, other = (sketches.select(F.col("set_id").alias(c), F.col("size").alias(f"n_{c}"), F.col("wide").alias(f"wide_{c}")) for c in ("a", "b"))
    pairs = pairs.join(one, "a").join(other, "b").where(may_link(F.col("n_a") + F.col("n_b"), "wide_a", "wide_b")).select("a", "b")
    pairs = sized(pairs)
    sets = sets_of(pairs, "shingles")
    one, other = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return joined.where(f"100 * common >= {percent} * (total - common)").select("a", "b")


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by shingle sets of similarity ``percent`` or more.

    One row per row of ``docs`` (doc_id, text): doc_id, n_shingles (distinct runs
    of ``n`` words; fewer words are one shingle) and component_id, the smallest
    doc_id reachable by links.  Texts without words, and missing texts, have no
    shingles and are linked with nothing.  Missing ids are passed over when the
    smallest is taken.  Other columns are ignored; no rows give no rows.

    Sets are told apart by 64-bit fingerprints: among a billion documents, less
    than one pair in thirty such corpora would be taken for equal by chance.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = materialize(spark, _indexed_sets(docs, n, percent))
    sets = _distinct_sets(rows)
    entries = _index_entries(sets, percent)
    alone = entries.withColumn("component", F.col("set_id"))
    # One partner a set is enough to join it to its group.
    leads = _candidates(alone, percent, leads_only=True)
    links = sized(_linked_pairs(docs, rows, leads, n, percent))
    groups = components(links)
    labelled = entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    rest = _linked_pairs(docs, rows, _candidates(labelled, percent, leads_only=False), n, percent)
    groups = components(links.unionByName(rest))
    placed = rows.select("doc_id", "n_shingles", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = materialize(spark, placed.withColumn("component", F.coalesce("component", "set_id")))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _shingles_of(docs: DataFrame, rows: DataFrame, wanted: DataFrame, n: int, columns: tuple[str, ...]) -> DataFrame:
    """set_id and ``columns`` (shingles, size, wide sketch) of the wanted sets, taken again from one text of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            found = list(_text_shingles(byte_texts(batch), n))
            columns = [pa.array([_set_id(x) for x in found], pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))]
            columns.append(pa.array([_parity_sketch(x, _WIDE_BITS) for x in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "shingles", "wide"])

    one_each = rows.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = maybe_among(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(0))), "doc_id", one_each.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id")))
    found = texts.select("text").mapInArrow(run, "set_id long, shingles array<long>, wide binary")
    found = found.withColumn("size", F.size("shingles")).select("set_id", *columns)
    return sized(found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the
    smallest ``doc_id``; all columns are kept.  Rows without an id are kept, and
    rows that repeat an id stay or go together."""
    groups = similar_documents(docs, n, percent)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    return rows.join(gone, F.col("row_id") == F.col("gone_id"), "left_anti").select("row.*")
