"""Jobs over the text tables of a folder: one function of (spark, tables_dir)
for each operator of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import credentials, exact, lexical, lines, mixing, neighbours, packing, quality, repeats, similar, toxicity
from tickloom.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact.copy_groups(read_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like text, by thresholds of their language and source."""
    return quality.quality_verdicts(read_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes of each document."""
    return mixing.words_taken(mixing.mix_sources(read_documents(spark, tables_dir)))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in full training sequences."""
    return packing.pack_documents(read_documents(spark, tables_dir))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    documents = read_documents(spark, tables_dir)
    return credentials.secret_report(credentials.find_secrets(documents, credentials.fit_scorer(documents)))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.train(read_documents(spark, tables_dir), labels.where(~toxicity.held_out()))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and how many of its words are."""
    scores = toxicity.toxicity_scores(read_documents(spark, tables_dir), toxicity_model(spark, tables_dir))
    return scores.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"), "spans"
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are nearly the same, directly or through others."""
    return similar.similar_documents(read_documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document an earlier one already holds, and what remains."""
    found = repeats.without_repeats(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where lines of the corpus repeat, exactly or but for a few edits."""
    return lines.line_members(read_documents(spark, tables_dir))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, by weighted terms."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return lexical.best_documents(read_documents(spark, tables_dir), items)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth one."""
    return neighbours.nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
