"""Hard negatives for training embeddings: rows of another label that are nearly as
close to an anchor as its positives, but not so close that they may be positives.

Each half of the components has a codebook of its own, and a pair of codes forms a
cell.  An anchor visits the cells by falling sum of the bounds of its two half scores.
A bound adds the cell's radius, so that no row of a later cell can score more; once the
windows asked for are filled above the next bound, the rest need not be read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.vectors import best_for_queries, finite_vectors, fit_centres, nearest_centre, sample_matrix, vector_matrix

#: Rows that a cell holds on average, up to MOST_CODES codes for each half.
CELL_ROWS = 2048
MOST_CODES = 64


def fit_codebooks(sample: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of the first and of the second half of the components."""
    codes = min(MOST_CODES, max(1, round((rows / CELL_ROWS) ** 0.5)))
    half = sample.shape[1] // 2
    return fit_centres(sample[:, :half], codes), fit_centres(sample[:, half:], codes)


def falling_sums(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(first[i] + second[j], i, j) of all pairs, by falling sum."""
    by_first, by_second = np.argsort(-first), np.argsort(-second)
    a, b = first[by_first].tolist(), second[by_second].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        negative, i, j = heapq.heappop(heap)
        yield -negative, by_first[i], by_second[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class Cells:
    """Rows of a task, ordered by their cell."""

    def __init__(self, codebooks: tuple[np.ndarray, np.ndarray], rows: pa.Table):
        vectors = vector_matrix(rows["vector"])
        half = codebooks[0].shape[1]
        self._codebooks, self._half, self._radii = codebooks, half, []
        codes = []
        for centres, part in zip(codebooks, (vectors[:, :half], vectors[:, half:])):
            code = nearest_centre(part, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.linalg.norm(part - centres[code], axis=1))
            codes.append(code)
            self._radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self._starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.vectors, self.ids = vectors[order], rows["id"].to_numpy()[order]
        self.labels = rows["label"].to_numpy()[order]

    def by_bound(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, start, end) of the cells with rows: none of rows start to end, nor of
        any later cell, has a larger product with ``query``."""
        halves = query[: self._half], query[self._half :]
        bounds = [c @ q + np.linalg.norm(q) * r for c, q, r in zip(self._codebooks, halves, self._radii)]
        slack = 1 + 1e-9 * (np.abs(bounds[0]).max() + np.abs(bounds[1]).max())
        for bound, i, j in falling_sums(*bounds):
            start, end = self._starts[(cell := i * len(self._codebooks[1]) + j)], self._starts[cell + 1]
            if start < end:
                yield bound + slack, start, end

    def best_in_windows(self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``low <= score <= high`` the (ids, scores) of its ``count``
        highest-scoring ``allowed`` rows, ties to the smaller id."""
        needed, top = low.min(), high.max()
        scores, places = np.zeros(0), np.zeros(0, dtype=np.int64)
        for bound, start, end in self.by_bound(query):
            if bound < needed:
                break
            score = self.vectors[start:end] @ query
            new = np.flatnonzero((score >= needed) & (score <= top) & allowed[start:end])
            if not len(new):
                continue
            scores, places = np.concatenate((scores, score[new])), np.concatenate((places, new + start))
            order = np.argsort(-scores)
            falling = scores[order]
            last = np.searchsorted(-falling, -high) + count - 1
            filled = last < len(falling)
            needed = np.where(filled, np.maximum(falling[np.minimum(last, len(falling) - 1)], low), low).min()
            keep = order[: np.searchsorted(-falling, -needed, side="right")]
            scores, places = scores[keep], places[keep]
        ids = self.ids[places]
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        inside = [np.flatnonzero((scores >= a) & (scores <= b))[:count] for a, b in zip(low, high)]
        return [(ids[i], scores[i]) for i in inside]


def _columns(found: list[tuple], names: list[str]) -> dict:
    """Columns of the rows (keys..., ids, scores), one row for each id."""
    sizes = [len(row[-1]) for row in found]
    keys = {name: np.repeat(np.array([row[at] for row in found], dtype=np.int64), sizes) for at, name in enumerate(names)}
    ids, scores = (np.concatenate([row[at] for row in found] or [np.zeros(0)]) for at in (-2, -1))
    return keys | {"id": ids.astype(np.int64), "score": scores.astype(np.int64)}


def _closest_of_label(codebooks: tuple[np.ndarray, np.ndarray], count: int, asked: pa.Table):
    anchors = list(zip(asked["id"].to_pylist(), asked["label"].to_pylist(), vector_matrix(asked["vector"])))
    low, high = np.array([-np.inf]), np.array([np.inf])

    def find(rows: pa.Table) -> dict:
        cells = Cells(codebooks, rows)
        found = [(i, *cells.best_in_windows(v, (cells.labels == label) & (cells.ids != i), low, high, count)[0]) for i, label, v in anchors]
        return _columns(found, ["anchor_id"])

    return find


def _below_positives(codebooks: tuple[np.ndarray, np.ndarray], count: int, percent: tuple[int, int], asked: pa.Table):
    anchors = list(zip(asked["id"].to_pylist(), asked["label"].to_pylist(), vector_matrix(asked["vector"]), asked["scores"].to_pylist()))

    def find(rows: pa.Table) -> dict:
        cells, found = Cells(codebooks, rows), []
        for i, label, vector, scores in anchors:
            low = np.array([-(-percent[0] * s // 100) for s in scores], dtype=np.float64)
            high = np.array([percent[1] * s // 100 for s in scores], dtype=np.float64)
            windows = cells.best_in_windows(vector, cells.labels != label, low, high, count)
            found += [(i, s, *window) for s, window in zip(scores, windows)]
        return _columns(found, ["anchor_id", "positive_score"])

    return find


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_name: str = "vec_id",
    vector_name: str = "embedding",
    label_name: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the components times ``scale``, rounded down.  The
    positives of an anchor, a row where ``anchors`` holds, are the ``positives`` other
    rows of its label with the highest scores.  For each, the ``negatives`` best rows of
    other labels follow whose score lies between ``percent`` of the positive's.  Equal
    scores go by the smaller id.  Results are exact.

    Rows without an id, a label or a whole finite vector take no part, nor do vectors of
    an unusual length.  An anchor without positives, or a positive with nothing in its
    window, gives no rows, as an empty table does.  Repeated ids are rows of their own
    when they are found, and one anchor."""
    marked = rows.where(F.col(label_name).isNotNull()).select(
        F.col(id_name), F.col(vector_name), F.col(label_name).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("asking")
    )
    vectors = finite_vectors(marked, id_name, vector_name, "label", "asking")
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")))
    asking = vectors.where("asking").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    sample = sample_matrix(vectors)
    codebooks = fit_codebooks(sample, vectors.count())
    near = best_for_queries(
        asking, vectors, lambda asked: _closest_of_label(codebooks, positives, asked), "anchor_id long, id long, score long", ["anchor_id"], positives
    )
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    hard = best_for_queries(
        asking.join(scores, "id"),
        vectors,
        lambda asked: _below_positives(codebooks, negatives, percent, asked),
        "anchor_id long, positive_score long, id long, score long",
        ["anchor_id", "positive_score"],
        negatives,
    )
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
