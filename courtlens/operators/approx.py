"""Approximate season summaries computed in one pass with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch; the estimate
# stays well inside a 5% relative error.
DISTINCT_RSD = 0.01
# Quantiles reported for adjusted usage, and the sketch accuracy (rank error
# about 1 / accuracy of the count).
USAGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10000
# Opponents at or above this share of a season's rows are reported.
HEAVY_SHARE = 0.0075


def distinct_pairs(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per season, estimated distinct opponents and distinct (defender, opponent) pairs."""
    pair = F.when(
        F.col("def_player").isNotNull() & F.col("off_player").isNotNull(),
        F.struct("def_player", "off_player"),
    )
    return raw.groupBy("season").agg(
        F.approx_count_distinct("off_player", rsd).cast("double").alias("opponents"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("pairs"),
    )


def usage_quantiles(usage: DataFrame, qs=USAGE_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per season and q, a value of adjusted usage at about that quantile, and the exact count."""
    vals = usage.where(F.col("adj_usg").isNotNull())
    g = vals.groupBy("season").agg(
        F.percentile_approx("adj_usg", list(qs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return g.select(
        "season", "n", F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select("season", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "n")


def heavy_opponents(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Opponents holding at least ``share`` of a season's matchup rows, with their share.

    Counts are combined on the map side before the shuffle, so a hot opponent
    costs one partial count per task; the shares are exact.
    """
    per = raw.where(F.col("off_player").isNotNull()).groupBy("season", "off_player").agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = raw.groupBy("season").agg(F.count(F.lit(1)).alias("_t"))
    return (
        per.join(totals, "season")
        .select("season", "off_player", (F.col("_n") / F.col("_t")).alias("share"))
        .where(F.col("share") >= share)
    )
