"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import sized
from tickloom.plans.storage import materialize

#: Links that one task takes in a step.  A graph of fewer needs no shuffle.
_LINKS_A_TASK = 100_000


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to its least one.
    All links lead from the larger node ``a`` to the smaller ``b``."""
    if larger:
        near = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")
    else:
        near = edges.select("a", F.explode(F.array("b", "a")).alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    tied = near.join(least, "a").where("b > a" if larger else "b != least")
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b): the least node that it
    is connected with.  Each step at least halves the longest paths; the links are
    stored between steps."""
    spark = edges.sparkSession
    edges = materialize(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges = edges.coalesce(1 + seen[0] // _LINKS_A_TASK)
        if seen == state:
            break
        state = seen
        edges = materialize(spark, _star(_star(edges, larger=True), larger=False))
    return sized(edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct())
