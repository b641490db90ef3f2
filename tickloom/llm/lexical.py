"""Ranked lexical search: the documents with the highest weighted term scores for each
of a set of items.

Documents are indexed in shards.  A shard keeps one posting list for each term that an
item uses, with a sparse table that names the posting of highest impact between any two
places in constant time.  An item starts with the whole shard as one interval.  The sum
of its terms' highest impacts bounds every score inside.  The most promising intervals
are split at the document of highest impact, which is scored, until no interval can
hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import byte_texts, in_small_parts
from tickloom.llm.hashing import SpanHasher, slices
from tickloom.session import fresh_run_path

#: Items that are searched together, and documents and postings of a shard at most.
ITEM_ROWS = 4096
SHARD_DOCUMENTS = 1 << 14
SHARD_POSTINGS = 1 << 20
#: Intervals that are split in one step.
_STEP = 256

# ASCII letters and digits and all bytes of other characters make up terms.
_TERM = np.zeros(256, dtype=bool)
_TERM[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of ``texts`` and the number of the text that holds each."""
    data = np.frombuffer((b" ".join(texts) + b" ").translate(_LOWER), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_TERM[data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return SpanHasher(data).spans(starts, ends), np.searchsorted(text_ends, starts, side="right")


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, terms, codes, counts): how many terms each document with a term has, and
    the places in the sorted ``vocabulary`` of those known there, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            texts, ids = byte_texts(batch), batch.column("doc_id").to_numpy()
            for start, end in slices(texts):
                hashes, text = term_hashes(texts[start:end])
                sizes = np.bincount(text, minlength=end - start)
                code = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[code] == hashes
                pairs, counts = np.unique(text[known] * len(vocabulary) + code[known], return_counts=True)
                full = np.flatnonzero(sizes)
                at = np.searchsorted(pairs, np.append(full, end - start) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:end][full]), pa.array(sizes[full]), *lists], ["doc_id", "terms", "codes", "counts"])

    return documents.mapInArrow(run, "doc_id long, terms long, codes array<int>, counts array<int>")


@dataclass(frozen=True)
class Collection:
    """Figures of all documents: how many have a term, how many terms they have, and the
    weight of each term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Impact of a term found ``counts`` times in a document of ``sizes`` terms."""
        # Sizes times documents leave 64 bits only for corpora of over 10**17 terms.
        length = 75 + 25 * sizes * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def collection_figures(counted: DataFrame, vocabulary: int) -> Collection:
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("terms"), F.lit(0))).first()
    found = counted.select(F.explode("codes").alias("code")).groupBy("code").count().toArrow()
    holding = np.zeros(vocabulary, dtype=np.int64)
    holding[found["code"].to_numpy()] = found["count"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Collection(documents, terms, np.array(weights, dtype=np.int64))


class Shard:
    """Posting lists of some documents, by ascending id."""

    def __init__(self, collection: Collection, rows: pa.Table):
        order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
        rows = rows.take(pa.array(order)).combine_chunks()
        self.ids = rows["doc_id"].to_numpy()
        codes, counts = (rows[name].chunk(0) for name in ("codes", "counts"))
        document = np.repeat(np.arange(len(self.ids)), np.diff(codes.offsets.to_numpy()))
        impact = collection.impacts(counts.flatten().to_numpy().astype(np.int64), rows["terms"].to_numpy()[document])
        codes = codes.flatten().to_numpy()
        by_term = np.argsort(codes, kind="stable")
        self.terms, starts, sizes = np.unique(codes[by_term], return_index=True, return_counts=True)
        self.weights = collection.weights[self.terms]
        self.document, self.impact = document[by_term], impact[by_term]
        # How many postings a list has before each run of 64 documents, and which of the run it holds.
        words = len(self.ids) // 64 + 1
        place = np.repeat(np.arange(len(self.terms)), sizes) * words + self.document // 64
        self._bits = np.zeros(len(self.terms) * words, dtype=np.uint64)
        np.bitwise_or.at(self._bits, place, np.uint64(1) << (self.document % 64).astype(np.uint64))
        held = np.bitwise_count(self._bits).astype(np.int64)
        self._before, self._words = np.cumsum(held) - held, words
        # Row n: place of the highest impact among the 2**n postings from each place on.
        best = np.arange(len(self.impact), dtype=np.int32)
        self._highest = [best]
        for level in range(int(sizes.max(initial=1)).bit_length() - 1):
            later = np.minimum(np.arange(len(best)) + (1 << level), len(best) - 1)
            best = np.where(self.impact[best[later]] > self.impact[best], best[later], best)
            self._highest.append(best)
        self._highest = np.stack(self._highest)

    def places(self, terms: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first posting at or after each document, and whether it is there."""
        word, bit = terms * self._words + documents // 64, (documents % 64).astype(np.uint64)
        bits = self._bits[word]
        before = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
        return self._before[word] + before, (bits >> bit) & np.uint64(1) == 1

    def highest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact of the postings from ``start`` to before ``end`` and its place."""
        some = end > start
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        first = self._highest[level, np.where(some, start, 0)]
        second = self._highest[level, np.where(some, end - (1 << level), 0)]
        best = np.where(self.impact[second] > self.impact[first], second, first)
        return np.where(some, self.impact[best], 0), best

    def best(self, codes: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best documents for the terms ``codes``, each of which
        counts ``repeats`` times.  Equal scores go by the smaller id."""
        at = np.searchsorted(self.terms, codes)
        known = np.flatnonzero((at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == codes))
        terms, weights = at[known], self.weights[at[known]] * repeats[known]
        terms, weights = terms[weights > 0], weights[weights > 0]
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if not len(terms):
            return found, scores
        # Intervals of documents (first, after last), and of each term's postings inside.
        low, high = np.array([0]), np.array([len(self.ids)])
        start, end = (self.places(terms[None, :], np.array([[edge]]))[0] for edge in (0, len(self.ids)))
        impact, place = self.highest(start, end)
        bound = (impact * weights).sum(axis=1)
        while len(bound):
            step = np.argpartition(-bound, _STEP)[:_STEP] if len(bound) > _STEP else np.arange(len(bound))
            # Split at the document of the interval's largest single contribution.
            top = np.argmax(impact[step] * weights, axis=1)
            split = self.document[place[step, top]]
            middle, there = self.places(terms[None, :], split[:, None])
            score = np.where(there, self.impact[np.minimum(middle, len(self.impact) - 1)] * weights, 0).sum(axis=1)
            found, scores = np.concatenate((found, split)), np.concatenate((scores, score))
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            rest = np.ones(len(bound), dtype=bool)
            rest[step] = False
            low_new, high_new = np.concatenate((low[step], split + 1)), np.concatenate((split, high[step]))
            start_new, end_new = np.concatenate((start[step], middle + there)), np.concatenate((middle, end[step]))
            impact_new, place_new = self.highest(start_new, end_new)
            low, high = np.concatenate((low[rest], low_new)), np.concatenate((high[rest], high_new))
            start, end = np.concatenate((start[rest], start_new)), np.concatenate((end[rest], end_new))
            impact, place = np.concatenate((impact[rest], impact_new)), np.concatenate((place[rest], place_new))
            bound = np.concatenate((bound[rest], (impact_new * weights).sum(axis=1)))
            needed, last = (scores[-1], found[-1]) if len(scores) == k else (1, len(self.ids))
            open_ = (bound > needed) | ((bound == needed) & (low < last))
            low, high, start, end, impact, place, bound = (x[open_] for x in (low, high, start, end, impact, place, bound))
        return self.ids[found], scores


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of a task in shards of bounded size."""
    waiting, documents, postings = [], 0, 0
    for batch in in_small_parts(batches, min(most, 1024)):
        waiting.append(batch)
        documents += batch.num_rows
        postings += len(batch.column("codes").flatten())
        if documents >= most or postings >= SHARD_POSTINGS:
            yield pa.Table.from_batches(waiting)
            waiting, documents, postings = [], 0, 0
    if documents:
        yield pa.Table.from_batches(waiting)


def _search_block(documents: DataFrame, items: list[tuple[int, bytes]], k: int, most: int, path: str) -> None:
    hashes, item = term_hashes([text for _, text in items])
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return
    codes = np.searchsorted(vocabulary, hashes)
    wanted = [(items[i][0], *np.unique(codes[item == i], return_counts=True)) for i in np.unique(item)]
    spark, stored = documents.sparkSession, fresh_run_path(documents.sparkSession, "steps")
    count_terms(documents, vocabulary).write.parquet(stored)
    counted = spark.read.parquet(stored)
    collection = collection_figures(counted, len(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches, most):
            shard = Shard(collection, rows)
            for number, (item_id, terms, repeats) in enumerate(wanted):
                ids, scores = shard.best(terms, repeats, k)
                if len(ids):
                    columns = [np.full(len(ids), number), pa.array([item_id] * len(ids), pa.int64()), ids, scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(run, "item long, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    best.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` documents with the highest
    scores above 0, ties to the smaller doc_id.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
    lower-cased.  A missing text has no terms, and documents and items without a term are
    in no result.  Equal rows of ``items`` are searched once, rows that share an id but no
    text each on its own.  Documents without an id are left out; documents that share one
    are ranked each on its own.  Items are taken in blocks of ITEM_ROWS, each a pass over
    all documents."""
    spark, path = documents.sparkSession, fresh_run_path(documents.sparkSession, "steps")
    spark.createDataFrame([], "item_id long, rank int, doc_id long, score long").write.parquet(path)
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    waiting = []
    for row in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        waiting.append((row["item_id"], row["text"].encode()))
        if len(waiting) == ITEM_ROWS:
            _search_block(documents, waiting, k, shard_documents, path)
            waiting = []
    if waiting:
        _search_block(documents, waiting, k, shard_documents, path)
    return spark.read.parquet(path)
