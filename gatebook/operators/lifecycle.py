"""Fan age bands, acquisition dates and conversion. ``sales`` must contain only valid sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.functions.calendar import year_month_key
from gatebook.operators.joins import lookup
from gatebook.operators.summaries import with_totals

# Inclusive upper bound of each age band. Minors are assigned to the youngest band.
AGE_BANDS = {
    "18-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
    "55-64": 64,
    "65+": 200,
}


def age_band(age: Column, bands: Mapping[str, int] = AGE_BANDS) -> Column:
    """Return the first band whose upper bound is at least ``age``, or null if out of range."""
    band = F.when(age < 1, F.lit(None))
    for label, max_age in bands.items():
        band = band.when(age <= max_age, label)
    return band


def age_bands(fans: DataFrame, bands: Mapping[str, int] = AGE_BANDS) -> DataFrame:
    """Derive each fan's ``age_band`` and use it to fill a null ``age_group``."""
    band = age_band(F.col("age"), bands)
    return fans.select(
        "fan_id",
        "age",
        band.alias("age_band"),
        F.coalesce("age_group", band).alias("age_group"),
    )


def first_seen_date(
    fans: DataFrame, sales: DataFrame, fallback_col: str = "join_date"
) -> DataFrame:
    """Return each fan's first purchase date, and the earlier of that and ``fallback_col``."""
    fan_dates = with_totals(
        fans, sales, F.min("purchase_date").alias("first_purchase_date")
    )
    first_seen = F.least("first_purchase_date", fallback_col).alias("first_seen_date")
    return fan_dates.select("fan_id", "first_purchase_date", first_seen)


def second_game_conversion(
    sales: DataFrame, games: DataFrame, offer_days: int = 14
) -> DataFrame:
    """Count new buyers by first-game month and by how soon after that game they bought another."""
    eligible_sales = sales.filter(
        F.isnotnull("fan_id")
        & F.isnotnull("purchase_date")
        & (F.col("ticket_type") != labels.SEASON_TICKET)
    )
    game = F.struct("game_date", "game_id")
    first_game = F.col("first_game")
    # Pre-aggregate by fan and purchase date to keep window partitions small. A date includes a game
    # other than the fan's first if and only if its latest game differs from the first game.
    other_purchase_date = F.when(F.col("latest") != first_game, F.col("purchase_date"))
    buyers = (
        lookup(eligible_sales, games, ["game_id"], "inner")
        .groupBy("fan_id", "purchase_date")
        .agg(F.min(game).alias("earliest"), F.max(game).alias("latest"))
        .withColumn("first_game", F.min("earliest").over(Window.partitionBy("fan_id")))
        .groupBy("fan_id", first_game["game_date"].alias("first_date"))
        .agg(F.min(other_purchase_date).alias("next_purchase"))
    )
    days_to_convert = F.datediff("next_purchase", "first_date")
    return buyers.groupBy(year_month_key("first_date").alias("first_month")).agg(
        F.count("*").alias("new_buyers"),
        F.count_if(days_to_convert <= 0).alias("bought_ahead"),
        F.count_if(days_to_convert.between(1, offer_days)).alias(
            f"within_{offer_days}_days"
        ),
        F.count_if(days_to_convert > offer_days).alias(f"after_{offer_days}_days"),
        F.count_if(days_to_convert.isNull()).alias("no_second_game"),
    )
