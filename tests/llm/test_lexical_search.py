"""Ranked lexical search against brute force on small, odd rows."""

import collections
import math
import random
import re

import pytest

from tickloom.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = {i: collections.Counter(terms(text)) for i, text in docs if terms(text)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holding = collections.Counter(t for c in counts.values() for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            length = 100 - 25 + 25 * c.total() * n // total
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcÉüñ0Z") for _ in range(rng.randrange(1, 5))) for _ in range(250)]
    words = [w for i, w in enumerate(vocabulary) for _ in range(1 + 300 // (i + 1))]
    docs = [(i, rng.choice((" ", "-", "\n")).join(rng.choice(words) for _ in range(rng.randrange(1, 90)))) for i in range(700)]
    docs += [(700 + i, docs[3][1]) for i in range(60)]
    docs += [(800, None), (801, ""), (802, " .,;"), (803, "abc " * 5000), (-4, docs[5][1])]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(25)]
    items += [(30, docs[3][1]), (31, None), (32, ""), (33, "unheard of"), (34, "a a a")]
    return docs, items


@pytest.mark.parametrize("shard", [64, 1 << 14])
def test_ranking_matches_brute_force(spark, texts, shard):
    docs, items = texts
    df = spark.createDataFrame([(*d, 1, 2, "x") for d in docs], "doc_id long, text string, item long, score long, codes string").repartition(3)
    # An equal row of items is searched once.
    asked = spark.createDataFrame([(*i, 0) for i in items + items[:1]], "item_id long, text string, doc_id long")
    found = lexical.best_documents(df, asked, shard_documents=shard)
    rows = [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]
    assert set(rows) == brute_force(docs, items, 20) and len(rows) == len(set(rows))


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert lexical.best_documents(docs.limit(0), items).count() == 0
    assert lexical.best_documents(docs, items.limit(0)).count() == 0
    assert lexical.best_documents(spark.createDataFrame([(1, None), (None, "a")], docs.schema), items).count() == 0
