"""Queries for dashboard datasets and ad hoc measures. Each reads only the feeds it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatebook import labels
from gatebook.jobs.dashboard import RETENTION_AGE_GROUPS
from gatebook.operators import cleaning, dashboards, measures, segmentation
from gatebook.operators.catalogue import MEASURES
from gatebook.operators.measures import Filters
from gatebook.plans.season import (
    FullSeason,
    GameTotalsSeason,
    RawSeason,
    SkipOptions,
    SeasonTables,
    UnpricedSeason,
)

_YOUNG_WEEKEND_FAN_FILTERS = {
    "games.day_type": [labels.WEEKEND],
    "fans.age_group": ["18-24", "25-34"],
}


def _open_tables(
    spark: SparkSession,
    data_dir: str,
    skip: SkipOptions = SkipOptions.NOTHING,
    **lighter: str,
) -> SeasonTables:
    return SeasonTables(
        RawSeason.open(spark, data_dir, skip), ticket_sales="sales", **lighter
    )


def _open_game_tables(
    spark: SparkSession, data_dir: str, skip: SkipOptions = SkipOptions.NOTHING
) -> SeasonTables:
    return SeasonTables(
        GameTotalsSeason.open(spark, data_dir, skip), ticket_sales="sales"
    )


def measure_table(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("games.opponent_tier", "fans.age_group"),
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate measures per group. Defaults to all 42, by opponent tier and age group."""
    return measures.evaluate_measures(
        SeasonTables(FullSeason.open(spark, data_dir)), names, by, filters
    )


def measure_matrix(
    spark: SparkSession,
    data_dir: str,
    name: str = "avg_ticket_price",
    rows: Sequence[str] = ("ticket_sales.seat_section",),
    columns: str = "games.day_type",
    filters: Filters | None = None,
) -> DataFrame:
    """Pivot a measure. Defaults to average ticket price by seat section and day type."""
    tables = SeasonTables(FullSeason.open(spark, data_dir))
    return measures.pivot_measure(tables, name, rows, columns, filters)


def cross_filtered_measures(
    spark: SparkSession, data_dir: str, filters: Filters = _YOUNG_WEEKEND_FAN_FILTERS
) -> DataFrame:
    """Return each fact table's measures by segment. Defaults to fans aged 18-34 at weekend games."""
    tables = _open_tables(spark, data_dir, SkipOptions.HALVES, fan_segments="segments")
    return dashboards.segment_overview(tables, filters)


def executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight KPIs for the first dashboard page."""
    return dashboards.executive_cards(
        _open_tables(spark, data_dir, fan_segments="segments")
    )


def ticketing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticketing measures for each combination of opponent tier, day type and month."""
    return dashboards.ticketing_cards(_open_game_tables(spark, data_dir))


def fan_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fan measures for each combination of city and age group."""
    return dashboards.fan_cards(
        _open_tables(spark, data_dir, SkipOptions.GATES, fan_segments="segments")
    )


def marketing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing measures for each combination of campaign type and channel."""
    return dashboards.marketing_cards(_open_tables(spark, data_dir))


def sponsorship_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsorship measures for each combination of sponsor and opponent tier."""
    return dashboards.sponsorship_cards(_open_tables(spark, data_dir))


def game_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, attendance and sponsor engagement per game."""
    return dashboards.game_board(_open_game_tables(spark, data_dir))


def sell_through_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seat-weighted sell-through by opponent tier and day of week."""
    season = UnpricedSeason.open(spark, data_dir, SkipOptions.GATES)
    return dashboards.sell_through_matrix(SeasonTables(season, ticket_sales="sales"))


def no_show_by_tier_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket-weighted no-show rate by opponent tier and day type."""
    return dashboards.no_show_by_tier_day(
        _open_game_tables(spark, data_dir, SkipOptions.PRICES)
    )


def revenue_by_ticket_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by ticket type."""
    sales = cleaning.compute_revenue_totals(
        RawSeason.open(spark, data_dir).valid_sales, ["ticket_type"]
    )
    return dashboards.revenue_by_ticket_type({"ticket_sales": sales})


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buyer spend, games and engagement by segment."""
    return dashboards.segment_profile(
        _open_tables(spark, data_dir, SkipOptions.HALVES | SkipOptions.RFM)
    )


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by recency score and frequency score."""
    profiles = RawSeason.open(
        spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES
    ).profiles
    scored_profiles = profiles.withColumns(segmentation.rfm_columns(profiles))
    return dashboards.rfm_grid({"fan_segments": scored_profiles})


def retention_targets(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] | None = None,
    age_groups: Sequence[str] | None = RETENTION_AGE_GROUPS,
) -> DataFrame:
    """Return at-risk fans in the given cities and age groups, highest spend first."""
    tables = _open_tables(
        spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES, fan_segments="segments"
    )
    return dashboards.retention_targets(tables, cities, age_groups)


def campaign_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's response metrics with its stored cost and revenue."""
    return dashboards.campaign_board(_open_tables(spark, data_dir))


def roi_by_campaign_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded ROI by campaign type."""
    return dashboards.roi_by_campaign_type(_open_tables(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment conversion rates for each combination of campaign type and channel."""
    tables = _open_tables(
        spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES, fan_segments="segments"
    )
    return dashboards.segment_conversion(tables)


def sponsor_activation_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sponsorship measures by sponsor, by activation and by both."""
    return dashboards.sponsor_activation_board(_open_tables(spark, data_dir))


def sponsor_activation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagements by sponsor and activation."""
    return dashboards.sponsor_activation_matrix(_open_tables(spark, data_dir))


def engagement_vs_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance and sponsor engagements per game."""
    return dashboards.engagement_vs_attendance(
        _open_game_tables(spark, data_dir, SkipOptions.PRICES)
    )
