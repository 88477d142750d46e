"""Rate-card valuation of sponsor activations and estimated losses from no-shows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import MONEY_TYPE, ratio
from gatebook.functions.text import map_label
from gatebook.operators.joins import lookup

# The rate card: each activation's price per thousand impressions, and the price per engagement.
CPM_RATES = {
    "Courtside LED Signage": Decimal("12"),
    "Halftime Contest": Decimal("38"),
    "Social Content Series": Decimal("9"),
    "Mobile App Banner": Decimal("7"),
    "Concourse Display": Decimal("6"),
    "Fan Zone Sampling": Decimal("45"),
}
RATE_PER_ENGAGEMENT = Decimal("0.35")

# These activations reach only fans in the arena, so their delivery scales with attendance.
IN_ARENA_ACTIVATIONS = ("Halftime Contest", "Concourse Display", "Fan Zone Sampling")


def value_sponsorship(
    sponsorship: DataFrame,
    cpm_rates: Mapping[str, Decimal] = CPM_RATES,
    rate_per_engagement: Decimal = RATE_PER_ENGAGEMENT,
) -> DataFrame:
    """Compute each activation's rate-card value and how much it exceeds the booked value."""
    cpm = map_label("activation_name", cpm_rates)
    impression_value = F.col("impressions") * cpm * F.lit(Decimal("0.001"))
    card_value = F.bround(
        impression_value + F.col("engagements") * F.lit(rate_per_engagement), 2
    ).cast(MONEY_TYPE)
    return sponsorship.select(
        "sponsorship_id",
        cpm.cast(MONEY_TYPE).alias("cpm"),
        card_value.alias("card_value"),
        (card_value - F.col("estimated_value")).cast(MONEY_TYPE).alias("value_gap"),
    )


def compute_no_show_losses(
    sponsorship: DataFrame,
    games: DataFrame,
    activations: Sequence[str] = IN_ARENA_ACTIVATIONS,
) -> DataFrame:
    """Estimate each sponsor's in-arena impressions, engagements and value lost to no-shows.

    ``games`` must be game summaries with a ``soft`` flag. Each loss is the metric times the game's
    ratio of unused to scanned tickets: with 100 sold and 80 scanned, 40 engagements imply 10 lost.
    An activation is unmeasured if its game is unknown or has no scans.
    """
    sold = F.col("tickets_sold")
    scanned = F.col("tickets_scanned")
    shortfall = F.greatest(ratio(sold - scanned, scanned), F.lit(0.0)).alias(
        "shortfall"
    )
    game_shortfalls = games.filter(scanned > 0).select("game_id", "soft", shortfall)
    is_measured = F.isnotnull("shortfall")
    delivered_engagements = F.sum(F.when(is_measured, F.col("engagements")))

    def sum_losses(metric: str, condition: Column = is_measured) -> Column:
        return F.zeroifnull(
            F.sum(F.when(condition, F.col(metric).cast("double") * F.col("shortfall")))
        )

    return (
        lookup(
            sponsorship.filter(F.col("activation_name").isin(*activations)),
            game_shortfalls,
            ["game_id"],
        )
        .groupBy("sponsor_id", "sponsor_name")
        .agg(
            F.count_if(is_measured).alias("measured_rows"),
            F.count_if(~is_measured).alias("unmeasured_rows"),
            F.zeroifnull(delivered_engagements).alias("delivered_engagements"),
            sum_losses("impressions").alias("lost_impressions"),
            sum_losses("engagements").alias("lost_engagements"),
            sum_losses("estimated_value").alias("lost_value"),
            sum_losses("engagements", F.col("soft")).alias("soft_lost_engagements"),
            sum_losses("estimated_value", F.col("soft")).alias("soft_lost_value"),
        )
    )
