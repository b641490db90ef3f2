"""Approximate nearest neighbours by largest inner product.

Vectors belong to the list of their nearest centre, and a query probes only the lists
whose centres promise most.  How many it needs is measured on a sample.  Within a list
the vectors are turned by a random rotation and scanned a block of columns at a time:
after each block a test on the partial products drops the candidates that will hardly
reach the query's limit, so that few are computed in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.vectors import best_for_queries, finite_vectors, fit_centres, nearest_centre, sample_matrix, vector_matrix

#: Vectors that a list holds on average, up to MOST_LISTS lists.
LIST_ROWS = 800
MOST_LISTS = 1024
#: Share of the sample's neighbours that the probed lists must hold.
RECALL = 0.98
#: Standard deviations below the expected partial product at which a candidate is dropped.
DEVIATIONS = 3.0
#: Parts of the columns that are scanned one after the other.
COLUMN_BLOCKS = 4
_PAIRS = 1 << 20


@dataclass(frozen=True)
class Lists:
    """What was fitted on the sample: centres of lists, how many sampled vectors each
    holds, the random rotation, and how many lists a query probes."""

    centres: np.ndarray
    sizes: np.ndarray
    rotation: np.ndarray
    probes: int
    sample: np.ndarray


def _lists_by_promise(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(-(queries @ centres.T), axis=1, kind="stable")


def probed_lists(queries: np.ndarray, lists: Lists, k: int) -> np.ndarray:
    """Which lists (columns) each query probes: the most promising ones, and more where
    those hold too few vectors for ``k`` results."""
    order = _lists_by_promise(queries, lists.centres)
    sizes = lists.sizes[order]
    taken = (np.arange(len(lists.centres)) < lists.probes) | (np.cumsum(sizes, axis=1) - sizes <= 2 * k)
    probed = np.zeros(order.shape, dtype=bool)
    np.put_along_axis(probed, order, taken, axis=1)
    return probed


def fit_lists(sample: np.ndarray, rows: int, k: int, recall: float = RECALL) -> Lists:
    """Lists for ``rows`` vectors like those of ``sample``."""
    centres = fit_centres(sample, min(MOST_LISTS, max(1, rows // LIST_ROWS)))
    asked = sample[:512]
    promise = np.argsort(_lists_by_promise(asked, centres), axis=1)
    near = np.argsort(-(asked @ sample.T), axis=1)[:, : k + 1]
    in_list = nearest_centre(sample, centres)
    needed = np.take_along_axis(promise, in_list[near], axis=1)
    probes = int(np.quantile(needed, recall, method="higher")) + 1
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(sample.shape[1],) * 2))[0]
    return Lists(centres, np.bincount(in_list, minlength=len(centres)), rotation, probes, sample)


def reached_in_sample(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """For each query a product that at least ``2 * k`` other vectors reach: enough to
    fill its results even where a test drops a few of them."""
    place = 2 * k + 1
    if len(sample) < place:
        return np.full(len(queries), -np.inf)
    parts = np.array_split(queries, 1 + len(queries) * len(sample) // (1 << 23))
    return np.concatenate([np.partition(part @ sample.T, -place, axis=1)[:, -place] for part in parts])


def scan_columns(queries: np.ndarray, vectors: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) whose inner product reaches the query's limit, but for the
    few that the tests on partial products drop.  Both sides are rotated alike."""
    width = vectors.shape[1]
    lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    energy = np.cumsum(queries**2, axis=1) / np.maximum(lengths[0] ** 2, 1e-300)[:, None]
    edges = np.unique(np.linspace(0, width, COLUMN_BLOCKS + 1).astype(int))

    def promising(i: np.ndarray, j: np.ndarray, partial: np.ndarray, done: int) -> np.ndarray:
        # A random rotation spreads the product of a pair evenly over the columns.
        most = lengths[0][i] * lengths[1][j]
        limit = np.maximum(limits[i], -most)
        share = np.minimum(energy[i, done - 1], 1) if done < width else 1.0
        cosine = np.minimum(limit / np.maximum(most, 1e-300), 1)
        spread = np.sqrt((1 - cosine**2) * share * (1 - share) / max(width - 1, 1))
        return partial >= limit * share - most * (DEVIATIONS * spread + 1e-9)

    partial = queries[:, : edges[1]] @ vectors[:, : edges[1]].T
    i, j = np.nonzero(promising(np.arange(len(queries))[:, None], np.arange(len(vectors))[None, :], partial, edges[1]))
    partial = partial[i, j]
    for start, end in zip(edges[1:], edges[2:]):
        partial = partial + np.einsum("pc,pc->p", queries[i, start:end], vectors[j, start:end])
        keep = promising(i, j, partial, end)
        i, j, partial = i[keep], j[keep], partial[keep]
    return i, j


def exact_products(queries: np.ndarray, vectors: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (i, j), added column by column: equal vectors have
    equal products wherever they stand."""
    total = np.zeros(len(i))
    for column in range(queries.shape[1]):
        total += queries[i, column] * vectors[j, column]
    return total


def _search(lists: Lists, k: int, asked: pa.Table):
    ids, first = np.unique(asked["id"].to_numpy(), return_index=True)
    queries = vector_matrix(asked["vector"])[first]
    limits = reached_in_sample(queries, lists.sample, k)
    rotated = queries @ lists.rotation
    probed = probed_lists(queries, lists, k)

    def find(rows: pa.Table) -> dict:
        row_ids, vectors = rows["id"].to_numpy(), vector_matrix(rows["vector"])
        in_list = nearest_centre(vectors, lists.centres)
        turned = vectors @ lists.rotation
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for number in np.unique(in_list):
            members = np.flatnonzero(in_list == number)
            asking = np.flatnonzero(probed[:, number])
            for part in np.array_split(asking, 1 + len(asking) * len(members) // _PAIRS):
                i, j = scan_columns(rotated[part], turned[members], limits[part])
                pairs.append((part[i], members[j]))
        i, j = (np.concatenate(side) for side in zip(*pairs))
        other = ids[i] != row_ids[j]
        i, j = i[other], j[other]
        score = exact_products(queries, vectors, i, j)
        order = np.lexsort((row_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        best = place < k
        return {"query_id": ids[i[best]], "id": row_ids[j[best]], "score": score[best]}

    return find


def nearest_neighbours(rows: DataFrame, asking: Column, k: int = 20, id_name: str = "vec_id", vector_name: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``asking`` holds, the ``k``
    other rows found with the largest inner product, ties to the smaller id.

    Rows without an id and vectors that are missing, zero, of an unusual length or hold
    missing or non-finite components take no part.  Rows that share an id are candidates
    of their own and one query, which never finds them.  With fewer than ``k`` candidates
    all that the probed lists hold are returned; an empty table gives no rows."""
    marked = rows.select(F.col(id_name), F.col(vector_name), F.coalesce(asking, F.lit(False)).alias("asking"))
    vectors = finite_vectors(marked, id_name, vector_name, "asking").where(F.exists("vector", lambda x: x != 0))
    sample = sample_matrix(vectors)
    lists = fit_lists(sample, vectors.count(), k) if len(sample) else None
    found = best_for_queries(
        vectors.where("asking").select("id", "vector"),
        vectors.select("id", "vector"),
        lambda asked: _search(lists, k, asked),
        "query_id long, id long, score double",
        ["query_id"],
        k,
    )
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
