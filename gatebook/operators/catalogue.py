"""Dashboard measures, each defined once and evaluated under any grouping and filter.

A measure is either an aggregate over one table or derived from other measures. Aggregates can be
computed partially and merged, so large tables can be pre-aggregated before a join or shuffle.
An aggregate over no rows is null, not 0, so that empty dashboard cells stay blank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.functions.arithmetic import MONEY_TYPE, ratio


@dataclass(frozen=True)
class AggregateMeasure:
    """The sum or distinct count of a SQL expression over a table."""

    table: str
    expression: str
    distinct: bool = False

    def totals(self) -> list[AggregateMeasure]:
        """Return the aggregates that this measure depends on."""
        return [self]

    def evaluate(self, column_names: Mapping[AggregateMeasure, str]) -> Column:
        """Return the measure as a column, given the column name of each aggregate."""
        return F.col(column_names[self])


@dataclass(frozen=True)
class DerivedMeasure:
    """A function of other measures, applied after aggregation."""

    combine: Callable[..., Column]
    inputs: tuple[Measure, ...]

    def totals(self) -> list[AggregateMeasure]:
        """Return the aggregates that this measure depends on."""
        return [aggregate for measure in self.inputs for aggregate in measure.totals()]

    def evaluate(self, column_names: Mapping[AggregateMeasure, str]) -> Column:
        """Return the measure as a column, given the column name of each aggregate."""
        return self.combine(
            *[measure.evaluate(column_names) for measure in self.inputs]
        )


Measure = AggregateMeasure | DerivedMeasure


def money(table: str, column: str) -> Measure:
    """Define a measure that sums a monetary column."""
    return DerivedMeasure(
        lambda amount: amount.cast(MONEY_TYPE), (AggregateMeasure(table, column),)
    )


def count(table: str, condition: str = "true") -> Measure:
    """Define a measure that counts the rows matching a SQL condition."""
    return AggregateMeasure(table, f"CASE WHEN {condition} THEN 1 END")


def ratio_measure(numerator: Measure, denominator: Measure) -> Measure:
    """Define a ratio that is null if either operand is null or the denominator is zero."""
    return DerivedMeasure(ratio, (numerator, denominator))


def difference_measure(minuend: Measure, subtrahend: Measure) -> Measure:
    """Define a difference that treats a null operand as 0, and is null if both are null."""
    operands = (minuend, subtrahend)
    return DerivedMeasure(
        lambda left, right: F.coalesce(left - right, left, -right), operands
    )


def _ticketing_measures() -> dict[str, Measure]:
    revenue = money("ticket_sales", "ticket_revenue")
    sold = AggregateMeasure("ticket_sales", "quantity")
    games = count("games")
    capacity = AggregateMeasure("games", "capacity")
    scanned = AggregateMeasure("attendance", "tickets_scanned")
    return {
        "games_played": games,
        "capacity": capacity,
        "ticket_revenue": revenue,
        "tickets_sold": sold,
        "tickets_scanned": scanned,
        "avg_ticket_price": ratio_measure(revenue, sold),
        "revenue_per_game": ratio_measure(revenue, games),
        "sell_through": ratio_measure(sold, capacity),
        "attendance_rate": ratio_measure(scanned, sold),
        "unsold_seats": difference_measure(capacity, sold),
        "no_show_tickets": difference_measure(sold, scanned),
        "no_show_rate": DerivedMeasure(
            lambda rate: 1 - F.zeroifnull(rate), (ratio_measure(scanned, sold),)
        ),
    }


def _fan_measures() -> dict[str, Measure]:
    def count_fans(*conditions: str) -> Measure:
        return count("fan_segments", " AND ".join(conditions))

    def mean_for_buyers(column: str) -> Measure:
        return ratio_measure(
            AggregateMeasure("fan_segments", f"CASE WHEN {is_buyer} THEN {column} END"),
            count_fans(is_buyer),
        )

    is_buyer = "games_purchased > 0"
    is_non_member = f"segment != '{labels.MEMBER}'"
    non_member_buyers = count_fans(is_buyer, is_non_member)
    repeat_buyers = count_fans("games_purchased >= 2", is_non_member)
    first_half_buyers = count_fans("bought_first_half = 1")
    retained_buyers = count_fans("bought_first_half = 1", "bought_second_half = 1")
    spend = DerivedMeasure(
        lambda total: F.when(total > 0, total), (money("fan_segments", "total_spend"),)
    )
    return {
        "unique_buyers": AggregateMeasure("ticket_sales", "fan_id", distinct=True),
        "buyers": count_fans(is_buyer),
        "non_member_buyers": non_member_buyers,
        "repeat_buyers": repeat_buyers,
        "first_half_buyers": first_half_buyers,
        "retained_buyers": retained_buyers,
        "high_value_fans": count_fans(f"segment = '{labels.HIGH_VALUE}'"),
        "at_risk_fans": count_fans(f"segment = '{labels.AT_RISK}'"),
        "first_time_buyers": count_fans(f"segment = '{labels.FIRST_TIME}'"),
        "plan_candidates": count_fans("plan_candidate = 1"),
        "segment_revenue": spend,
        "avg_spend_per_fan": ratio_measure(spend, count_fans(is_buyer)),
        "repeat_purchase_rate": ratio_measure(repeat_buyers, non_member_buyers),
        "fan_retention_rate": ratio_measure(retained_buyers, first_half_buyers),
        "avg_games_per_fan": mean_for_buyers("games_purchased"),
        "avg_engagement_score": mean_for_buyers("engagement_score"),
    }


def _marketing_measures() -> dict[str, Measure]:
    messages = count("campaign_responses")
    clicks = AggregateMeasure("campaign_responses", "clicked")
    conversions = AggregateMeasure("campaign_responses", "converted")
    cost = money("campaigns", "cost")
    revenue = money("campaigns", "revenue_generated")
    return {
        "messages_sent": messages,
        "clicks": clicks,
        "conversions": conversions,
        "response_rate": ratio_measure(clicks, messages),
        "conversion_rate": ratio_measure(conversions, messages),
        "campaign_cost": cost,
        "campaign_revenue": revenue,
        # Use the stored conversions because, like the cost, they are unaffected by fan filters.
        "cost_per_conversion": ratio_measure(
            cost, AggregateMeasure("campaigns", "conversions")
        ),
        "campaign_roi": ratio_measure(difference_measure(revenue, cost), cost),
    }


def _sponsorship_measures() -> dict[str, Measure]:
    impressions = AggregateMeasure("sponsorship", "impressions")
    engagements = AggregateMeasure("sponsorship", "engagements")
    return {
        "active_partners": AggregateMeasure("sponsorship", "sponsor_id", distinct=True),
        "sponsor_impressions": impressions,
        "sponsor_engagements": engagements,
        "engagement_rate": ratio_measure(engagements, impressions),
        "partner_value": money("sponsorship", "estimated_value"),
    }


TICKETING_MEASURES = _ticketing_measures()
FAN_MEASURES = _fan_measures()
MARKETING_MEASURES = _marketing_measures()
SPONSORSHIP_MEASURES = _sponsorship_measures()

MEASURES: dict[str, Measure] = {
    **TICKETING_MEASURES,
    **FAN_MEASURES,
    **MARKETING_MEASURES,
    **SPONSORSHIP_MEASURES,
}
