"""All stages of the corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean"


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(900)]

    # Made up: "zork" stands for an insult.
    def text(size, toxic=False):
        chosen = [rng.choice(words) for _ in range(size)]
        if toxic:
            chosen[rng.randrange(size)] = "zork"
        return " ".join(chosen)

    plain = [(i, text(rng.randrange(30, 120))) for i in range(200)]
    toxic = [(1000 + i, text(60, toxic=True)) for i in range(80)]
    copies = [(2000 + i, plain[i][1].upper()) for i in range(10)]
    near = [(3000 + i, plain[i][1].rsplit(" ", 1)[0]) for i in range(20, 30)]
    odd = [(4000, None), (4001, ""), (4002, "word " * 9000), (4003, None), (4004, "x")]
    rows = [(i, t, (None, "en")[i % 2], (None, "web", "books")[i % 3], None, "x", False) for i, t in plain + toxic + copies + near + odd]
    labels = [(i, 1, int(1000 <= i < 2000)) for i, _ in plain + toxic]
    return rows, labels


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_keeps_what_it_should(spark, documents, tmp_path):
    rows, labels = documents
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{len(left)}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "packing" or docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    clean = {r[0] for r in rows if not 1000 <= r[0] < 2000}
    assert set(left["toxicity"]) == clean
    # Of equal texts the largest id stays, missing and empty ones being equal.
    unique = clean - set(range(10)) - {4000, 4001}
    assert sorted(left["exact copies"]) == sorted(unique)
    assert sorted(left["near copies"]) == sorted(unique - set(range(3020, 3030)))
    assert set(left["source mix"]) <= set(left["near copies"]) - {4003}
    packed = docs.toPandas().sort_values("offset")
    for _, sequence in packed.groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 4096
    assert set(packed["doc_id"]) == set(left["source mix"])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_documents_give_no_sequences(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
