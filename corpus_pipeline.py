"""From raw documents to packed training sequences.

Toxic documents, exact copies and near copies go; the rest is mixed to the source
weights and packed.  Each stage is stored before the next one reads it, so that a
lost executor repeats no more than the stage it worked on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import exact, mixing, packing, similar, toxicity
from tickloom.llm.queries import read_documents
from tickloom.session import apply_runtime_conf, fresh_run_path
from tickloom.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_settings(stage: Stage) -> Stage:
    """The stage under the library's session settings, which bound the texts that a
    Python worker gets at once."""

    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        apply_runtime_conf(spark)
        return stage(spark, docs, tables_dir)

    return run_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most runs of five words."""
    return similar.one_of_each_group(docs, n=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


#: Words whose tokens a worker remembers.  Its memory also serves the other stages.
PACKING_WORDS = 1 << 17


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, remembered=PACKING_WORDS)


STAGES = [
    ("toxicity", with_settings(drop_toxic)),
    ("exact copies", with_settings(drop_exact_copies)),
    ("near copies", with_settings(drop_near_copies)),
    ("source mix", with_settings(mix_sources)),
    ("packing", with_settings(pack_sequences)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.

    A missing text is empty: one of the empty documents passes the exact copies and none
    the mix, which takes documents by their words.  Missing languages and sources count as
    values of their own, and other columns pass all stages but the last.  No documents
    give no sequences."""
    docs = read_documents(spark, tables_dir)
    folder = fresh_run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
