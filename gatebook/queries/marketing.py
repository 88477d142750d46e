"""Queries for audiences, attribution, and campaign and sponsorship reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook.operators import attribution, audiences, cleaning, sponsorship
from gatebook.plans.season import RawSeason


def _get_targeting_inputs(season: RawSeason) -> tuple[DataFrame, DataFrame, DataFrame]:
    return season.fans, season.valid_sales, season.feeds["campaign_windows"]


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fans eligible for each campaign, based on their history as of its start."""
    return audiences.campaign_audiences(
        *_get_targeting_inputs(RawSeason.open(spark, data_dir))
    )


def attribute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to at most one campaign, resolving overlaps by priority."""
    return attribution.attribute_sales(
        *_get_targeting_inputs(RawSeason.open(spark, data_dir))
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute single-game sales to the last campaign message the buyer clicked."""
    season = RawSeason.open(spark, data_dir)
    return attribution.last_touch_attribution(
        season.valid_sales, season.campaign_responses, season.feeds["campaign_windows"]
    )


def sample_audience(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible weighted sample per campaign, excluding fans it already contacted."""
    season = RawSeason.open(spark, data_dir)
    eligible_fans = audiences.get_eligible_fans(*_get_targeting_inputs(season))
    return audiences.sample_audience(eligible_fans, season.campaign_responses, seed)


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase rates of contacted and uncontacted eligible fans during each campaign."""
    season = RawSeason.open(spark, data_dir)
    fans, sales, campaign_windows = _get_targeting_inputs(season)
    eligible_fans = audiences.get_eligible_fans(fans, sales, campaign_windows)
    return audiences.campaign_lift(
        eligible_fans, season.campaign_responses, campaign_windows
    )


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored campaign totals with those recomputed from responses and tagged sales."""
    season = RawSeason.open(spark, data_dir)
    sales = cleaning.compute_revenue_totals(season.valid_sales, ["campaign_id"])
    return attribution.campaign_rollup(
        season.campaigns, season.campaign_responses, sales
    )


def value_sponsorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sponsor activation's rate-card value with its booked value."""
    return sponsorship.value_sponsorship(RawSeason.open(spark, data_dir).sponsorship)
