"""Datasets for the dashboard pages.

Each function takes the published tables it uses, with calendar labels on ``games``, and optional
filters as in :func:`~gatebook.operators.measures.evaluate_measures`. KPI card datasets precompute
a row for every combination of their page's slicers, so a front end only needs a lookup.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.functions.arithmetic import ratio
from gatebook.functions.text import map_label
from gatebook.operators import catalogue
from gatebook.operators.catalogue import MEASURES, Measure
from gatebook.operators.joins import null_safe_isin, scalar_aggregate
from gatebook.operators.measures import (
    ROLLED_UP,
    Field,
    Filters,
    Tables,
    cube_grouping_sets,
    pivot_measure,
    evaluate_measures,
)
from gatebook.operators.ranking import add_row_numbers
from gatebook.operators.sponsorship import CPM_RATES

GAME_SLICERS = ("games.opponent_tier", "games.day_type", "games.month_label")
FAN_SLICERS = ("fans.city", "fans.age_group")
CAMPAIGN_SLICERS = ("campaigns.campaign_type", "campaigns.channel")
SPONSOR_SLICERS = ("sponsorship.sponsor_name", "games.opponent_tier")

_SEGMENT_FIELD = "fan_segments.segment"
_SPONSOR = "sponsorship.sponsor_name"
_ACTIVATION = "sponsorship.activation_name"

_SPONSOR_MEASURES = {
    "impressions": MEASURES["sponsor_impressions"],
    "engagements": MEASURES["sponsor_engagements"],
    "engagement_rate": MEASURES["engagement_rate"],
    "partner_value": MEASURES["partner_value"],
}


def _build_kpi_cards(
    tables: Tables,
    measures: Mapping[str, Measure],
    slicers: Sequence[str],
    filters: Filters | None,
    known_only: bool = True,
) -> DataFrame:
    return evaluate_measures(
        tables,
        measures,
        slicers,
        filters,
        groupings=cube_grouping_sets(slicers),
        known_only=known_only,
        keep_blank=True,
    )


def _build_dimension_summary(
    tables: Tables,
    measures: Sequence[str],
    dimension: str,
    columns: Sequence[str],
    filters: Filters | None,
) -> DataFrame:
    """Evaluate measures for every group of a dimension, including groups with no fact rows."""
    group_fields = [f"{dimension}.{column}" for column in columns]
    return evaluate_measures(
        tables, measures, group_fields, filters, known_only=True, keep_blank=True
    )


def executive_cards(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return the eight headline KPIs as a single row."""
    headline_measures = [
        "ticket_revenue",
        "attendance_rate",
        "avg_ticket_price",
        "sell_through",
        "repeat_purchase_rate",
        "fan_retention_rate",
        "conversion_rate",
        "sponsor_engagements",
    ]
    return evaluate_measures(tables, headline_measures, filters=filters)


def ticketing_cards(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return ticketing measures for every combination of opponent tier, day type and month."""
    return _build_kpi_cards(tables, catalogue.TICKETING_MEASURES, GAME_SLICERS, filters)


def game_board(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return sales, attendance and sponsor engagement for each game."""
    measures = [
        "capacity",
        "ticket_revenue",
        "tickets_sold",
        "tickets_scanned",
        "sponsor_engagements",
        "avg_ticket_price",
        "sell_through",
        "unsold_seats",
        "no_show_tickets",
        "no_show_rate",
    ]
    columns = ["game_id", "game_label", "opponent_tier", "weekday"]
    return _build_dimension_summary(tables, measures, "games", columns, filters)


def sell_through_matrix(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Pivot seat-weighted sell-through by opponent tier and weekday, starting with Monday."""
    return pivot_measure(
        tables,
        "sell_through",
        ["games.opponent_tier"],
        "games.weekday",
        filters,
        headings={day.lower(): day for day in labels.WEEKDAYS},
        total="all_days",
        known_only=True,
        keep_blank=True,
    )


def no_show_by_tier_day(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return the ticket-weighted no-show rate by opponent tier and day type."""
    return _build_dimension_summary(
        tables, ["no_show_rate"], "games", ["opponent_tier", "day_type"], filters
    )


def revenue_by_ticket_type(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return each ticket type's revenue and its share of total revenue."""
    revenue_df = evaluate_measures(
        tables,
        ["ticket_revenue"],
        ["ticket_sales.ticket_type"],
        filters,
        keep_blank=True,
    )
    total_revenue = scalar_aggregate(revenue_df, F.sum("ticket_revenue"))
    return revenue_df.withColumn(
        "revenue_share", ratio("ticket_revenue", total_revenue)
    )


def fan_cards(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return fan measures for every combination of city and age group that has a buyer."""
    profile_only = ("avg_games_per_fan", "avg_engagement_score")
    measures = {
        name: MEASURES[name]
        for name in catalogue.FAN_MEASURES
        if name not in profile_only
    }
    filtered_fields = [
        Field.named(name)
        for name, values in (filters or {}).items()
        if values is not None
    ]
    if all(
        field.reaches("fan_segments")
        for field in filtered_fields
        if field.reaches("ticket_sales")
    ):
        # Count buyers from fan_segments to avoid a distinct count over all sales.
        measures["unique_buyers"] = catalogue.count(
            "fan_segments", "tickets_purchased > 0"
        )
    grouping_sets = cube_grouping_sets(FAN_SLICERS)
    cards_df = evaluate_measures(
        tables, measures, FAN_SLICERS, filters, groupings=grouping_sets
    )
    return cards_df.dropna(subset="unique_buyers")


def segment_profile(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return each segment's buyer count, revenue, and average spend, games and engagement."""
    measures = [
        "buyers",
        "segment_revenue",
        "avg_spend_per_fan",
        "avg_games_per_fan",
        "avg_engagement_score",
    ]
    return evaluate_measures(tables, measures, [_SEGMENT_FIELD], filters)


def segment_overview(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return sales, scans and campaign responses by segment, plus segment-independent totals."""
    measures = [
        "ticket_revenue",
        "tickets_sold",
        "unique_buyers",
        "tickets_scanned",
        "messages_sent",
        "conversion_rate",
        "capacity",
        "sponsor_engagements",
        "campaign_cost",
        "sell_through",
    ]
    overview_df = evaluate_measures(
        tables, measures, [_SEGMENT_FIELD], filters, known_only=True, keep_blank=True
    )
    return overview_df.filter(F.col(ROLLED_UP) == 0).drop(ROLLED_UP)


def rfm_grid(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Pivot buyer counts by recency score and frequency score."""
    return pivot_measure(
        tables,
        "buyers",
        ["fan_segments.r_score"],
        "fan_segments.f_score",
        filters,
        headings={f"f_{score}": score for score in range(1, 6)},
        total="buyers",
    )


def retention_targets(
    tables: Tables,
    cities: Sequence[str] | None = None,
    age_groups: Sequence[str] | None = None,
) -> DataFrame:
    """Rank at-risk fans by descending spend, optionally filtered by city and age group."""
    fans = tables["fans"]
    for column, selected_values in {"city": cities, "age_group": age_groups}.items():
        if selected_values is not None:
            fans = fans.filter(null_safe_isin(column, selected_values))
    output_cols = ["city", "games_purchased", "total_spend", "recency_days"]
    at_risk_df = tables["fan_segments"].filter(F.col("segment") == labels.AT_RISK)
    targets_df = at_risk_df.join(fans.select("fan_id", "city"), "fan_id").select(
        "fan_id", *output_cols
    )
    ranked_df = add_row_numbers(targets_df, [F.desc("total_spend"), "fan_id"]).rows
    return ranked_df.select("fan_id", "position", *output_cols)


def marketing_cards(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return marketing measures for every combination of campaign type and channel."""
    return _build_kpi_cards(
        tables, catalogue.MARKETING_MEASURES, CAMPAIGN_SLICERS, filters
    )


def campaign_board(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return each campaign's response measures with its recorded cost and revenue."""
    measures = [
        name
        for name in catalogue.MARKETING_MEASURES
        if name not in ("clicks", "conversions")
    ]
    columns = [
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "channel",
        "target_segment",
    ]
    return _build_dimension_summary(tables, measures, "campaigns", columns, filters)


def roi_by_campaign_type(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return the unrounded ROI of each campaign type."""
    return _build_dimension_summary(
        tables, ["campaign_roi"], "campaigns", ["campaign_type"], filters
    )


def segment_conversion(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return each segment's conversion rate for every combination of campaign type and channel."""
    rates_df = evaluate_measures(
        tables,
        ["messages_sent", "conversion_rate"],
        [_SEGMENT_FIELD, *CAMPAIGN_SLICERS],
        filters,
        groupings=[
            (_SEGMENT_FIELD, *grouping_set)
            for grouping_set in cube_grouping_sets(CAMPAIGN_SLICERS)
        ],
        known_only=True,
    )
    return rates_df.select("segment", *rates_df.drop("segment").columns)


def sponsorship_cards(tables: Tables, filters: Filters | None = None) -> DataFrame:
    """Return sponsorship measures for every combination of sponsor and opponent tier."""
    measures = {"active_partners": MEASURES["active_partners"], **_SPONSOR_MEASURES}
    return _build_kpi_cards(
        tables, measures, SPONSOR_SLICERS, filters, known_only=False
    )


def sponsor_activation_board(
    tables: Tables, filters: Filters | None = None
) -> DataFrame:
    """Aggregate sponsorship measures by sponsor, by activation and by both, labeled by ``grain``."""
    group_fields = [_SPONSOR, _ACTIVATION]
    summary_df = evaluate_measures(
        tables,
        _SPONSOR_MEASURES,
        group_fields,
        filters,
        groupings=[group_fields, [_SPONSOR], [_ACTIVATION]],
        keep_blank=True,
    )
    grain = map_label(ROLLED_UP, {0: "both", 1: "sponsor", 2: "activation"})
    return summary_df.withColumn(ROLLED_UP, grain).withColumnRenamed(ROLLED_UP, "grain")


def sponsor_activation_matrix(
    tables: Tables, filters: Filters | None = None
) -> DataFrame:
    """Pivot engagements by sponsor and activation; activations without a CPM rate share a column."""
    listed_activation = F.when(
        F.col("activation_name").isin(*CPM_RATES), F.col("activation_name")
    )
    headings = {name.lower().replace(" ", "_"): name for name in CPM_RATES}
    sponsorship = tables["sponsorship"].withColumn(
        "listed_activation", listed_activation
    )
    return pivot_measure(
        ChainMap({"sponsorship": sponsorship}, tables),
        "sponsor_engagements",
        [_SPONSOR],
        "sponsorship.listed_activation",
        filters,
        headings={**headings, "other_activations": None},
        total="all_activations",
        keep_blank=True,
    )


def engagement_vs_attendance(
    tables: Tables, filters: Filters | None = None
) -> DataFrame:
    """Return tickets scanned and sponsor engagements for each game."""
    measures = ["tickets_scanned", "sponsor_engagements"]
    return _build_dimension_summary(
        tables, measures, "games", ["game_id", "game_label", "opponent_tier"], filters
    )
