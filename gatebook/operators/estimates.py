"""Approximate metrics from mergeable sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.functions.calendar import year_month_key
from gatebook.operators.joins import lookup
from gatebook.operators.segmentation import is_buyer, is_member


def approx_unique_buyers(
    sales: DataFrame, games: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct buyers by club and game month, with all subtotals.

    One HyperLogLog sketch is built per club and month, and subtotals merge those sketches. The
    standard error is about ``1.04 / sqrt(2 ** precision)``: 0.8% by default. ``rolled_up`` is the
    grouping ID, which adds 2 when the club is rolled up and 1 when the month is.
    """
    # HLL sketches ignore empty strings, so hash first to ensure an empty ID is counted.
    sketch = F.hll_sketch_agg(F.xxhash64("fan_id"), precision)
    return (
        lookup(sales.filter(F.isnotnull("fan_id")), games, ["game_id"], "inner")
        .groupBy("club_id", year_month_key("game_date").alias("month_sort"))
        .agg(F.count("*").alias("transactions"), sketch.alias("buyers"))
        .cube("club_id", "month_sort")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("rolled_up", "club_id", "month_sort", "transactions", "approx_buyers")
    )


def approx_rfm_cut_points(
    fans: DataFrame,
    percentiles: Sequence[int] = (20, 40, 60, 80),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of buyers' recency, frequency and spend in one pass, without a sort.

    ``fans`` must include purchase totals and recency. The rank error of each cut point is at most
    ``1 / accuracy`` of the population.
    """
    metrics = {
        "recency_days": F.col("recency_days"),
        "games_purchased": F.col("games_purchased"),
        "total_spend": F.col("total_spend"),
        "non_member_spend": F.when(~is_member(), F.col("total_spend")),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count(value).alias("population"),
            F.percentile_approx(value.cast("double"), fractions, accuracy).alias(
                "cuts"
            ),
        )
        for name, value in metrics.items()
    ]
    return (
        fans.filter(is_buyer())
        .agg(F.array(*metric_structs).alias("metrics"))
        .select(F.inline("metrics"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .select(
            "metric",
            "percentile",
            "population",
            F.get("cuts", "index").alias("cut_point"),
        )
    )
