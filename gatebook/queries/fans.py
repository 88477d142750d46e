"""Queries for fan profiles, purchase history, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.operators import estimates, lifecycle, segmentation, summaries
from gatebook.plans.season import RawSeason, SkipOptions, UnpricedSeason


def fan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases, attendance and campaign responses per fan."""
    return RawSeason.open(spark, data_dir).fan_summary


def fan_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's recency and an engagement score based on attendance and open rates."""
    season = UnpricedSeason.open(spark, data_dir)
    return (
        segmentation.with_recency(season.fan_summary, season.games)
        .transform(segmentation.with_engagement)
        .select(
            "fan_id", "recency_days", "attendance_rate", "open_rate", "engagement_score"
        )
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's exact recency, frequency and spend quintiles. Non-buyers score 0."""
    profiles = RawSeason.open(
        spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES
    ).profiles
    score_columns = segmentation.rfm_columns(profiles)
    return profiles.withColumns(score_columns).select("fan_id", *score_columns)


def half_season_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the season halves for which each fan bought tickets, excluding season plans."""
    season = RawSeason.open(spark, data_dir)
    fans = season.feeds["fans"].select("fan_id").distinct()
    return segmentation.with_half_season_flags(
        fans, season.valid_sales, season.schedule
    )


def spend_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-quintile spend threshold for non-member buyers and how many meet it."""
    profiles = RawSeason.open(
        spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES
    ).profiles
    threshold = segmentation.get_spend_threshold(profiles)
    return profiles.filter(segmentation.is_non_member_buyer()).agg(
        threshold.cast("double").alias("high_value_spend"),
        F.count("*").alias("non_member_buyers"),
        F.count_if(F.col("total_spend") >= threshold).alias("at_or_above"),
    )


def fan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's totals, scores, segment and plan-candidate flag."""
    return RawSeason.open(spark, data_dir).fan_segments


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's age group, deriving it from their age when missing."""
    return lifecycle.age_bands(RawSeason.open(spark, data_dir).fans)


def first_seen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earlier of each fan's first purchase date and signup date."""
    season = RawSeason.open(spark, data_dir)
    return lifecycle.first_seen_date(season.fans, season.valid_sales)


def second_game_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new buyers who bought a second game within 14 days of their first, by month."""
    season = RawSeason.open(spark, data_dir)
    return lifecycle.second_game_conversion(season.valid_sales, season.games)


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts by club and month, with all subtotals."""
    season = RawSeason.open(spark, data_dir)
    return estimates.approx_unique_buyers(season.valid_sales, season.games)


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintile boundaries for recency, frequency and spend without ranking fans."""
    season = RawSeason.open(spark, data_dir, SkipOptions.GATES)
    buyers = summaries.with_purchases(season.fans, season.sales, season.games)
    return estimates.approx_rfm_cut_points(
        segmentation.with_recency(buyers, season.games)
    )
