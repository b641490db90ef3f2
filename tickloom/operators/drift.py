"""How far the distribution of a feature has moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.windows import with_earlier_sums

PARTS = ("earlier", "recent")


def feature_drift(rows: DataFrame, features: Sequence[str], is_recent: Column) -> DataFrame:
    """Per feature: the rows and median of each part, and the largest distance between
    the shares of both parts at or below any value (values rounded to 6 decimals).

    Values are counted first and summed up by ranges, so that no task sorts a whole
    feature.  Without rows in both parts there is no output."""
    counted = rows.select(is_recent.alias("recent"), *[F.col(f).cast("double") for f in features])
    counted = counted.unpivot(["recent"], list(features), "feature", "value").groupBy("feature", "value").agg(
        F.count_if(~F.col("recent")).alias("earlier"), F.count_if("recent").alias("recent")
    )
    summed = with_earlier_sums(counted, ("feature",), "value", {part: f"{part}_before" for part in PARTS})
    summed = summed.withColumns({f"{part}_upto": F.col(f"{part}_before") + F.col(part) for part in PARTS})
    totals = counted.groupBy("feature").agg(*[F.sum(part).alias(f"n_{part}") for part in PARTS]).where("n_earlier > 0 and n_recent > 0")
    summed = summed.join(F.broadcast(totals), "feature")

    def middle(part: str, place: Column) -> Column:
        """The value of the row at ``place`` of the part, counted from 0."""
        return F.max(F.when((F.col(f"{part}_before") <= place) & (place < F.col(f"{part}_upto")), F.col("value")))

    n = {part: F.col(f"n_{part}") for part in PARTS}
    medians = [
        ((middle(part, F.floor((n[part] - 1) / 2)) + middle(part, F.floor(n[part] / 2))) / 2).alias(f"median_{part}") for part in PARTS
    ]
    found = summed.groupBy("feature", "n_earlier", "n_recent").agg(*medians)
    # All values that round to one count as soon as the largest of them does.
    rounded = summed.groupBy("feature", "n_earlier", "n_recent", F.round("value", 6).alias("value")).agg(*[F.max(f"{part}_upto").alias(part) for part in PARTS])
    apart = F.max(F.abs(F.col("earlier") / F.col("n_earlier") - F.col("recent") / F.col("n_recent")))
    return found.join(rounded.groupBy("feature").agg(apart.alias("distance")), "feature").select(
        "feature", "n_earlier", "n_recent", "median_earlier", "median_recent", "distance"
    )
