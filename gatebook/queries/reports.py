"""Queries that compute the standard reports directly from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook.plans.season import (
    GameTotalsSeason,
    HeadlineSeason,
    RawSeason,
    SkipOptions,
)
from gatebook.reports import standard


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets sold, tickets scanned and revenue per game with sales and attendance records."""
    return GameTotalsSeason.open(spark, data_dir).game_summary


def season_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season's ticketing, campaign and sponsorship KPIs."""
    return standard.season_kpis(HeadlineSeason.open(spark, data_dir))


def game_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game with the season average and rank it by revenue."""
    return standard.game_performance(GameTotalsSeason.open(spark, data_dir))


def tier_day_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game averages by opponent tier and day type."""
    return standard.tier_day_performance(GameTotalsSeason.open(spark, data_dir))


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, revenue and engagement of each fan segment."""
    return standard.segment_value(RawSeason.open(spark, data_dir, SkipOptions.HALVES))


def repeat_and_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat purchase and in-season retention metrics for non-member buyers."""
    return standard.repeat_and_retention(
        RawSeason.open(spark, data_dir, SkipOptions.GATES)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response, conversion and ROI per campaign, ranked by ROI."""
    return standard.campaign_performance(RawSeason.open(spark, data_dir))


def campaign_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion, cost and ROI by campaign type."""
    return standard.campaign_type_performance(RawSeason.open(spark, data_dir))


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign response and conversion by the recipient's end-of-season segment."""
    return standard.conversion_by_segment(
        RawSeason.open(spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES)
    )


def sponsor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, engagement and value per sponsor, ranked by engagements."""
    return standard.sponsor_performance(RawSeason.open(spark, data_dir))


def activation_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics by sponsor activation type, highest engagement first."""
    return standard.activation_performance(RawSeason.open(spark, data_dir))


def at_risk_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapsed repeat buyers to target in a retention campaign."""
    return standard.at_risk_fans(RawSeason.open(spark, data_dir, SkipOptions.HALVES))


def upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan candidates (non-members with five or more games) and their spend deciles."""
    return standard.upsell_candidates(
        RawSeason.open(spark, data_dir, SkipOptions.HALVES | SkipOptions.RFM)
    )
