"""Season-level findings, combined from several reports into a single row or summary table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.concurrency import map_concurrently
from gatebook.operators import findings
from gatebook.operators.joins import combine_single_rows, union_by_name
from gatebook.plans.season import Season
from gatebook.reports import standard, views

MetricQuery = Callable[[Season], DataFrame]


@dataclass(frozen=True)
class ReportRanking:
    """A ranking of a report's rows by one metric.

    ``places`` maps finding names to ranks: 1 is the best row, 2 the next and -1 the worst.
    """

    report: MetricQuery
    metric: str
    label: str
    places: dict[str, int]
    ids: tuple[str, ...] = ()

    def winners(self, season: Season) -> DataFrame:
        """Return the report row at each finding's rank, if there is one."""
        report_df = self.report(season)
        if len(self.places) > 1:
            report_df = scratch.checkpoint(report_df)
        select_by_rank = partial(
            findings.pick, report_df, self.metric, F.expr(self.label), ids=self.ids
        )
        return union_by_name(
            select_by_rank(lowest=rank < 0, place=abs(rank)).withColumn(
                "finding", F.lit(finding)
            )
            for finding, rank in self.places.items()
        )

    def figures(self, season: Season, **columns: str) -> DataFrame:
        """Pivot to one row with each finding's label and ``columns`` as ``<finding>_<keyword>``."""
        columns_by_suffix = {
            "": "label",
            **{f"_{suffix}": column for suffix, column in columns.items()},
        }
        aggregates = [
            _value_for_label("finding", finding, column).alias(finding + suffix)
            for finding in self.places
            for suffix, column in columns_by_suffix.items()
        ]
        return self.winners(season).agg(*aggregates)


def _value_for_label(key: str, label: str, value_column: str) -> Column:
    """Build an aggregate for the value in the single row with ``label``, or null if absent."""
    return F.max(F.when(F.col(key) == label, F.col(value_column)))


def _get_sponsor_totals(season: Season) -> DataFrame:
    return views.aggregate_sponsors(season.sponsorship)


GAME_SLOT_RANKING = ReportRanking(
    standard.tier_day_performance,
    "avg_sell_through_pct",
    "opponent_tier || if(day_type = 'Weekend', ' weekend', ' weekday')",
    {"best_tier_day": 1, "worst_tier_day": -1},
)
CAMPAIGN_RANKING = ReportRanking(
    standard.campaign_performance,
    "roi",
    "campaign_name",
    {"best_campaign": 1, "worst_campaign": -1},
    ids=("campaign_id",),
)
CAMPAIGN_TYPE_RANKING = ReportRanking(
    standard.campaign_type_performance,
    "roi",
    "campaign_type",
    {"best_campaign_type": 1},
)
SEGMENT_RANKING = ReportRanking(
    standard.conversion_by_segment,
    "conversion_rate_pct",
    "segment",
    {"top_segment_conv": 1, "second_segment_conv": 2},
)
ACTIVATION_RANKING = ReportRanking(
    standard.activation_performance,
    "engagement_rate_pct",
    "activation_name",
    {"top_activation": 1, "low_activation": -1},
)
SPONSOR_RANKING = ReportRanking(
    _get_sponsor_totals,
    "engagements",
    "sponsor_name",
    {"top_sponsor": 1},
    ("sponsor_id",),
)


def _evaluate_concurrently(
    season: Season, queries: Sequence[MetricQuery]
) -> list[DataFrame]:
    """Checkpoint small query results as concurrent jobs; one plan would be slow to optimize."""
    return map_concurrently(
        season.spark, lambda query: scratch.checkpoint(query(season)), queries
    )


def get_best_and_worst(season: Season) -> DataFrame:
    """Return the best and worst game slots, campaigns, segments, activations and sponsor."""
    rankings = (
        GAME_SLOT_RANKING,
        CAMPAIGN_RANKING,
        CAMPAIGN_TYPE_RANKING,
        SEGMENT_RANKING,
        ACTIVATION_RANKING,
        SPONSOR_RANKING,
    )
    results = _evaluate_concurrently(season, [ranking.winners for ranking in rankings])
    return union_by_name(df.select("finding", "label", "metric") for df in results)


def _soft_game_metrics(season: Season) -> DataFrame:
    games = findings.with_percentages(season.game_summary)
    return findings.soft_game_opportunity(games, season.assumptions)


def _no_show_metrics(season: Season) -> DataFrame:
    return findings.with_percentages(season.game_summary).agg(
        findings.mean_percentage("no_show_pct", labels.WEEKDAY).alias(
            "weekday_no_show_pct"
        ),
        findings.mean_percentage("no_show_pct", labels.WEEKEND).alias(
            "weekend_no_show_pct"
        ),
    )


def _win_back_metrics(season: Season) -> DataFrame:
    return findings.win_back_opportunity(season.segments, season.assumptions)


def _upsell_metrics(season: Season) -> DataFrame:
    return findings.upsell_opportunity(season.segments, season.assumptions)


def _low_usage_metrics(season: Season) -> DataFrame:
    return findings.low_usage_totals(
        findings.find_low_usage_members(season.members, season.assumptions)
    )


def _member_share_metrics(season: Season) -> DataFrame:
    return findings.member_revenue_share(season.segments)


def _channel_roi_metrics(season: Season) -> DataFrame:
    aggregates = [
        _value_for_label("channel_group", group, metric).alias(f"{group}_{metric}")
        for group in ("owned", "paid")
        for metric in ("campaigns", "cost", "roi")
    ]
    return findings.owned_vs_paid_roi(season.campaigns).agg(*aggregates)


def _weak_sponsor_metrics(season: Season) -> DataFrame:
    return findings.weakest_sponsor_names(_get_sponsor_totals(season))


_ACTION_QUERIES: tuple[MetricQuery, ...] = (
    _soft_game_metrics,
    _win_back_metrics,
    _low_usage_metrics,
    _channel_roi_metrics,
    _weak_sponsor_metrics,
    partial(ACTIVATION_RANKING.figures, rate="metric"),
    _upsell_metrics,
    partial(SEGMENT_RANKING.figures, pct="metric"),
)

_HEADLINE_QUERIES: tuple[MetricQuery, ...] = (
    partial(
        CAMPAIGN_RANKING.figures,
        roi="roi",
        conv="conversion_rate_pct",
        cpa="cost_per_conversion",
    ),
    partial(CAMPAIGN_TYPE_RANKING.figures, roi="roi"),
    partial(SPONSOR_RANKING.figures, engagements="engagements"),
    *_ACTION_QUERIES,
    standard.season_kpis,
    standard.repeat_and_retention,
    partial(GAME_SLOT_RANKING.figures, pct="metric"),
    _no_show_metrics,
    _member_share_metrics,
)


def compute_season_metrics(season: Season) -> DataFrame:
    """Return all headline metrics, findings and assumptions in one row; missing values are null."""
    assumption_columns = {
        name: F.lit(value) for name, value in asdict(season.assumptions).items()
    }
    return combine_single_rows(
        *_evaluate_concurrently(season, _HEADLINE_QUERIES)
    ).withColumns(assumption_columns)


def recommended_actions(season: Season) -> DataFrame:
    """Return six actions, each with a target, an audience size and an opportunity estimate."""
    return findings.recommended_actions(
        combine_single_rows(*_evaluate_concurrently(season, _ACTION_QUERIES))
    )
