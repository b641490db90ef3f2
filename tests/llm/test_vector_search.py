"""Vector searches against brute force on small, odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.llm import negatives, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double, rank int"


def made_up_vectors(count: int, width: int, clusters: int) -> list[tuple]:
    """Clustered vectors with ties, copies, missing and non-finite components."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(clusters, width))
    rows = []
    for i in range(count):
        label = int(rng.integers(clusters))
        vector = (centres[label] + rng.normal(size=width) * 0.4).astype(np.float32) * (0.2, 1.0, 1.5)[i % 3] / width**0.5
        rows.append([i, vector.tolist(), label])
    for i in range(5, count, 37):
        rows[i][1] = rows[i - 5][1]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [1.0]]
    rows += [[count + i, vector, 1] for i, vector in enumerate(odd * 20)]
    rows += [[None, rows[0][1], 1], [count * 2 + 100, rows[0][1], None]]
    return [(*row, "x", 0.5, 1) for row in rows]


def usable(rows: list[tuple], width: int) -> list[tuple]:
    return [r for r in rows if r[0] is not None and r[1] is not None and len(r[1]) == width and all(x is not None and np.isfinite(x) for x in r[1])]


def test_neighbours_match_brute_force(spark):
    rows = made_up_vectors(4000, 24, 12)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    known = [r for r in usable(rows, 24) if any(r[1])]
    ids, vectors = np.array([r[0] for r in known]), np.array([r[1] for r in known], dtype=np.float64)
    position = {i: at for at, i in enumerate(ids)}
    hits = 0
    assert set(found["query_id"]) == {i for i in ids if i % 20 == 0}
    for query_id, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        products = vectors @ vectors[position[query_id]]
        products[position[query_id]] = -np.inf
        best = ids[np.lexsort((ids, -products))][:10]
        assert list(group["rank"]) == list(range(1, 11)) and query_id not in set(group["vec_id"])
        assert list(zip(-group["score"], group["vec_id"])) == sorted(zip(-group["score"], group["vec_id"]))
        assert np.allclose(group["score"], products[[position[i] for i in group["vec_id"]]], atol=1e-12)
        hits += len(set(best) & set(group["vec_id"]))
    assert hits >= 0.97 * 10 * found["query_id"].nunique()


def test_few_probes_and_partial_products_suffice_in_clustered_data():
    rows = usable(made_up_vectors(8000, 32, 10), 32)
    sample = np.array([r[1] for r in rows], dtype=np.float64)
    sample = sample[np.abs(sample).sum(1) > 0]
    lists = neighbours.fit_lists(sample, len(sample), 10)
    assert len(lists.centres) == 10 and lists.probes <= 6
    limits = neighbours.reached_in_sample(sample[:50], sample, 10)
    i, j = neighbours.scan_columns(sample[:50] @ lists.rotation, sample @ lists.rotation, limits)
    products = sample[:50] @ sample.T
    wanted = products >= limits[:, None] + 1e-9
    kept = np.zeros(wanted.shape, dtype=bool)
    kept[i, j] = True
    assert (wanted & kept).sum() >= 0.99 * wanted.sum() and (products[i, j] >= limits[i] - 1e-6).all()


def test_fewer_rows_than_asked_for(spark):
    rows = [(i, [float(i), 1.0], 0) for i in range(4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 2)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(2, 1, 3, 7.0), (2, 2, 1, 3.0), (2, 3, 0, 1.0)]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 2).count() == 0
    assert neighbours.nearest_neighbours(df, F.lit(None).cast("boolean")).count() == 0
    assert negatives.hard_negatives(df, F.col("vec_id") == 2).count() == 0
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") == 2).count() == 0


def brute_force_negatives(rows: list[tuple], anchor) -> set:
    known = [(r[0], r[2], np.floor(np.array(r[1], dtype=np.float64) * 256).astype(int)) for r in rows if r[2] is not None]
    ids, labels = np.array([r[0] for r in known]), np.array([r[1] for r in known])
    vectors = np.stack([r[2] for r in known])
    out = set()
    for at in (i for i in range(len(ids)) if anchor(ids[i])):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[at] and j != at][:5]:
            inside = [n for n in order if labels[n] != labels[at] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out |= {(ids[at], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(inside[:3])}
    return out


@pytest.mark.parametrize("cell_rows", [10, 2048])
def test_hard_negatives_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(negatives, "CELL_ROWS", cell_rows)
    rows = made_up_vectors(1200, 9, 6)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(df, F.col("vec_id") % 25 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force_negatives(usable(rows, 9), lambda i: i % 25 == 0)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected) > 100


def test_cells_are_visited_by_falling_bound():
    a, b = np.array([3.0, 9.0, 1.0]), np.array([5.0, 2.0])
    assert [s for s, _, _ in negatives.falling_sums(a, b)] == sorted((x + y for x in a for y in b), reverse=True)
    assert {(i, j) for _, i, j in negatives.falling_sums(a, b)} == {(i, j) for i in range(3) for j in range(2)}
