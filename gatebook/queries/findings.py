"""Queries for season insights and revenue opportunity estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook import scratch
from gatebook.operators import bundles, findings, sponsorship
from gatebook.plans import figures
from gatebook.plans.season import (
    GameTotalsSeason,
    RawSeason,
    SkipOptions,
    UnpricedSeason,
)
from gatebook.reports.views import aggregate_sponsors


def _get_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.with_percentages(
        GameTotalsSeason.open(spark, data_dir, SkipOptions.PRICES).game_summary
    )


def tier_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend sell-through and no-show rates by opponent tier."""
    return findings.tier_day_pivot(_get_game_rates(spark, data_dir))


def soft_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games to promote: those over five percentage points below mean sell-through."""
    return findings.soft_games(_get_game_rates(spark, data_dir))


def game_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bundle candidates for each soft game by co-purchase affinity."""
    season = UnpricedSeason.open(spark, data_dir)
    soft_game_rates = findings.filter_soft_games(
        findings.with_percentages(season.game_summary)
    )
    return bundles.game_bundles(soft_game_rates, season.games, season.sales)


def soft_game_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue from selling 25% of the soft games' unsold seats at a 20% discount."""
    games = findings.with_percentages(
        GameTotalsSeason.open(spark, data_dir).game_summary
    )
    return findings.soft_game_opportunity(games)


def lowest_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five games with the lowest sell-through."""
    return findings.lowest_sell_through(_get_game_rates(spark, data_dir))


def no_show_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average per-game no-show rate for weekdays and weekends."""
    return findings.no_show_by_day_type(_get_game_rates(spark, data_dir))


def best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst game slots, campaigns, segments, activations and sponsor."""
    return figures.get_best_and_worst(
        RawSeason.open(spark, data_dir, SkipOptions.HALVES)
    )


def win_back_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue from recovering 15% of at-risk fans' spend."""
    season = RawSeason.open(spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES)
    return findings.win_back_opportunity(season.segments)


def upsell_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue if 10% of plan candidates each buy three more games."""
    season = RawSeason.open(spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES)
    return findings.upsell_opportunity(season.profiles)


def low_usage_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who use under 75% of their tickets, with their combined revenue."""
    members = findings.find_low_usage_members(RawSeason.open(spark, data_dir).members)
    return findings.with_low_usage_totals(scratch.checkpoint(members))


def owned_vs_paid_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled ROI of owned channels (email, SMS and push) with paid media."""
    return findings.owned_vs_paid_roi(RawSeason.open(spark, data_dir).campaigns)


def weak_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sponsors by ascending engagement; flag the bottom two and any far below the median."""
    return findings.weak_sponsors(
        aggregate_sponsors(RawSeason.open(spark, data_dir).sponsorship)
    )


def sponsor_no_show_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sponsor's in-arena activation loss from no-shows, overall and at soft games."""
    season = GameTotalsSeason.open(spark, data_dir, SkipOptions.PRICES)
    games = findings.flag_soft_games(findings.with_percentages(season.game_summary))
    return sponsorship.compute_no_show_losses(season.sponsorship, games)


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six recommended actions, each with a target, audience size and impact estimate."""
    return figures.recommended_actions(
        RawSeason.open(spark, data_dir, SkipOptions.HALVES)
    )
