"""Write the season's executive summary: headlines, insights, actions with estimated impact, and segments."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from gatebook import labels
from gatebook.sources import exports, storage
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.schemas import DOUBLE, INT, TEXT, columns

SUMMARY_SCHEMA = columns(
    section=TEXT, position=INT, title=TEXT, text=TEXT, figure=DOUBLE
)

# (title, metric name, format string). The format string is filled in from the season's metrics.
_LineTemplate = tuple[str, str, str]

_HEADLINE_TEMPLATES: Sequence[_LineTemplate] = (
    (
        "Ticket revenue",
        "ticket_revenue",
        "{ticket_revenue:$,.0f} from {home_games:,} games",
    ),
    ("Revenue per game", "revenue_per_game", "{revenue_per_game:$,.0f}"),
    ("Price per ticket", "avg_ticket_price", "{avg_ticket_price:$,.2f}"),
    ("Seats sold", "sell_through_pct", "{sell_through_pct:.1f}%"),
    ("Sold tickets used", "attendance_rate_pct", "{attendance_rate_pct:.1f}%"),
    ("Sold tickets unused", "no_show_pct", "{no_show_pct:.1f}%"),
    (
        "Non-members buying again",
        "repeat_purchase_rate_pct",
        "{repeat_purchase_rate_pct:.1f}%",
    ),
    (
        "Retained into the second half",
        "retention_rate_pct",
        "{retention_rate_pct:.1f}%",
    ),
    (
        "Messages that converted",
        "campaign_conversion_pct",
        "{campaign_conversion_pct:.2f}%",
    ),
    ("Sponsor engagements", "sponsor_engagements", "{sponsor_engagements:,}"),
)

_INSIGHT_TEMPLATES: Sequence[_LineTemplate] = (
    (
        "Empty seats",
        "soft_unsold_share_pct",
        "Games filled between {min_sell_through_pct:.0f}% and {max_sell_through_pct:.0f}% of "
        "their seats. Soft games: {soft_games:,}, with {soft_unsold_share_pct:.0f}% of the "
        "season's empty seats and {soft_weekday_share:.0%} played from Monday to Thursday.",
    ),
    (
        "Unused tickets",
        "no_show_pct",
        "The average weekday game loses {weekday_no_show_pct:.1f}% of its ticket holders before "
        "the gate and the average weekend game {weekend_no_show_pct:.1f}%.",
    ),
    (
        "Fans drifting away",
        "at_risk_revenue",
        "{at_risk_fans:,} fans bought several games and then stopped. They had spent "
        "{at_risk_revenue:$,.0f}, or {at_risk_avg_spend:$,.0f} each, against "
        "{repeat_avg_spend:$,.0f} for a repeat attendee who still comes.",
    ),
    (
        "Regulars without a plan",
        "plan_candidates",
        "{plan_candidates:,} non-members come often enough for a plan. A typical visit of theirs "
        "is {seats_per_game:.1f} seats, each costing {price_per_seat:$,.0f}.",
    ),
    (
        "What marketing returns",
        "owned_roi",
        "Net return per dollar is {owned_roi:.1f} in the clubs' own channels and {paid_roi:.1f} "
        "in paid media. Among campaign types, {best_campaign_type} leads with "
        "{best_campaign_type_roi:.1f}. The best single campaign, {best_campaign}, reaches "
        "{best_campaign_roi:.1f} at {best_campaign_cpa:$,.2f} for each conversion.",
    ),
)

_ACTION_TEMPLATES: Sequence[_LineTemplate] = (
    (
        "Win back at-risk fans",
        "at_risk_recover",
        "Work down the list of {at_risk_fans:,} at-risk fans, and invite the "
        "{first_time_buyers:,} newest buyers to a second game: a repeat attendee spends "
        "{repeat_avg_spend:$,.0f} and a first-time buyer {first_time_avg_spend:$,.0f}. "
        "If {recovery:.0%} of the at-risk spend returns: {at_risk_recover:$,.0f}.",
    ),
    (
        "Discount the soft games",
        "soft_gain",
        "Package the {soft_unsold_seats:,} empty seats of {soft_games:,} games for groups and "
        "weeknight bundles. If {soft_fill:.0%} of them go at {soft_discount:.0%} off: "
        "{soft_gain:$,.0f}.",
    ),
    (
        "Offer plans to regulars",
        "plan_gain",
        "Approach the {plan_candidates:,} plan candidates, top spend decile first. "
        "If {plan_take_up:.0%} of them buy {plan_extra_games} more games: {plan_gain:$,.0f}.",
    ),
    (
        "Review the paid media budget",
        "paid_cost",
        "{paid_campaigns:,} paid campaigns cost {paid_cost:$,.0f}. The most responsive audience "
        "is {top_segment_conv}, where {top_segment_conv_pct:.1f}% of messages convert.",
    ),
    (
        "Rework the weakest sponsorships",
        "top_activation_rate",
        "Start with {weak_sponsor_names}. Engagement ranges from {low_activation_rate:.2f}% "
        "({low_activation}) up to {top_activation_rate:.2f}% ({top_activation}).",
    ),
    (
        "Call members who stay home",
        "revenue_held",
        "Offer ticket exchange to the {low_usage_members:,} members whose attendance is below "
        "{low_usage_rate:.0%}. Revenue up for renewal: {revenue_held:$,.0f}.",
    ),
)

_SEGMENT_TEMPLATE = (
    "{fans:,} fans spent {total_revenue:$,.0f} ({pct_of_revenue:.1f}% of the total). Per fan: "
    "{avg_spend_per_fan:$,.0f}, {avg_games:.1f} games, engagement {avg_engagement_score:.0f}."
)

_CAVEAT = (
    "Scenarios multiply observed totals by assumed response rates and predict nothing. Campaign "
    "returns come from the marketing tool's own totals, which don't show what a campaign caused."
)


class _SummaryFormatter(string.Formatter):
    """Formatter that treats a leading ``$`` in a format spec as currency and renders nulls as n/a."""

    def format_field(self, value: Any, format_spec: str) -> str:
        if value is None:
            return "n/a"
        if format_spec.startswith("$"):
            return f"{'-' if value < 0 else ''}${abs(value):{format_spec[1:]}}"
        return format(value, format_spec)


def build_summary_lines(
    metrics: Mapping[str, Any], segments: Sequence[Mapping[str, Any]]
) -> list[Row]:
    """Build the summary lines from the season's metrics and the segment report rows."""
    avg_spend_by_segment = {
        segment["segment"]: segment["avg_spend_per_fan"] for segment in segments
    }
    season_values = {
        **metrics,
        "weak_sponsor_names": " and ".join(metrics["weak_sponsors"]) or None,
        "repeat_avg_spend": avg_spend_by_segment.get(labels.REPEAT),
        "first_time_avg_spend": avg_spend_by_segment.get(labels.FIRST_TIME),
    }
    segments_with_revenue = [
        segment for segment in segments if segment["total_revenue"] > 0
    ]
    sections = {
        "Headlines": [(template, season_values) for template in _HEADLINE_TEMPLATES],
        "Insights": [(template, season_values) for template in _INSIGHT_TEMPLATES],
        "Actions": [(template, season_values) for template in _ACTION_TEMPLATES],
        "Segments": [
            ((row["segment"], "total_revenue", _SEGMENT_TEMPLATE), row)
            for row in segments_with_revenue
        ],
    }
    return [
        Row(
            section=section,
            position=position,
            title=title,
            text=_SummaryFormatter().format(format_string, **values),
            figure=None if values[metric_name] is None else float(values[metric_name]),
        )
        for section, lines in sections.items()
        for position, ((title, metric_name, format_string), values) in enumerate(
            lines, start=1
        )
    ]


def _render_markdown(lines: Sequence[Row]) -> str:
    parts = ["# The season in brief"]
    for section, rows in groupby(lines, key=lambda line: line.section):
        cells = [(row.position, row.title, row.text) for row in rows]
        parts += [
            f"## {section}",
            exports.format_markdown_table(["#", "Topic", "Detail"], cells),
        ]
    return "\n\n".join([*parts, _CAVEAT]) + "\n"


def run(metrics: DataFrame, segment_value: DataFrame, output_dir: str) -> None:
    """Write the summary of the single-row ``metrics`` and the seven segments as Markdown and JSON."""
    spark = metrics.sparkSession
    lines = build_summary_lines(
        metrics.first().asDict(), [row.asDict() for row in segment_value.collect()]
    )
    with VersionedDirectory(spark, output_dir).draft() as staging_dir:
        storage.write_text(spark, f"{staging_dir}/summary.md", _render_markdown(lines))
        exports.write_records(spark, lines, f"{staging_dir}/summary.json")


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines of the current summary."""
    return exports.read_json(
        spark,
        f"{VersionedDirectory(spark, output_dir).current()}/summary.json",
        SUMMARY_SCHEMA,
    )
