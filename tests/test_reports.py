"""Tests for report sort order and for edge cases in reports and findings."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.operators import findings
from gatebook.operators.findings import Assumptions
from gatebook.plans.season import UnpricedSeason
from gatebook.reports import standard
from tests.building import day, feeds, make_df, sale


def descending_nulls_last_key(column):
    return lambda row: (row[column] is None, -(row[column] or 0))


def by_tier_then_day_type(row):
    tier_rank = {"Marquee": 0, "Standard": 1, None: 3}.get(row.opponent_tier, 2)
    return tier_rank, row.opponent_tier or "", row.day_type


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("report", "order"),
    [
        (standard.game_performance, lambda row: row.game_date),
        (standard.tier_day_performance, by_tier_then_day_type),
        (standard.segment_value, descending_nulls_last_key("total_revenue")),
        (standard.campaign_performance, descending_nulls_last_key("roi")),
        (standard.campaign_type_performance, descending_nulls_last_key("roi")),
        (
            standard.conversion_by_segment,
            descending_nulls_last_key("conversion_rate_pct"),
        ),
        (standard.sponsor_performance, descending_nulls_last_key("engagements")),
        (
            standard.activation_performance,
            descending_nulls_last_key("engagement_rate_pct"),
        ),
    ],
)
def test_reports_are_sorted_in_display_order(awkward, report, order):
    rows = report(awkward).collect()
    assert len(rows) > 2
    assert rows == sorted(rows, key=order)


@pytest.mark.parametrize("report", [standard.at_risk_fans, standard.upsell_candidates])
def test_call_lists_are_sorted_by_unrounded_spend(sample, report):
    spend_by_fan = dict(sample.segments.select("fan_id", "total_spend").collect())
    fan_ids = [row.fan_id for row in report(sample).collect()]
    assert fan_ids == sorted(
        fan_ids, key=lambda fan_id: (-spend_by_fan[fan_id], fan_id)
    )


def test_game_percentage_is_derived_from_rounded_rate(spark):
    raw_feeds = feeds(
        spark,
        games=[
            {"game_id": game_id, "game_date": day(0), "capacity": 20_000}
            for game_id in ("G1", "G2")
        ],
        ticket_sales=[sale("T1", quantity=19_999)],
        attendance=[
            {"transaction_id": "T1", "game_id": "G1", "tickets_scanned": 17_069}
        ],
    )
    season = UnpricedSeason(spark, raw_feeds)
    [game] = standard.game_performance(season).collect()
    [kpis] = standard.season_kpis(season).collect()
    assert (game.no_show_pct, kpis.no_show_pct) == (14.6, 14.7)
    assert (kpis.home_games, kpis.sell_through_pct) == (2, 50.0)


def test_equal_roi_shares_rank_and_zero_cost_campaign_ranks_last(spark):
    amounts = [
        ("0.10", "0.30"),
        ("100", "300"),
        ("1000", "3000.01"),
        ("0", "50"),
        ("10", "0"),
    ]
    campaigns = [
        {
            "campaign_id": f"C{i}",
            "cost": Decimal(cost),
            "revenue_generated": Decimal(revenue),
        }
        for i, (cost, revenue) in enumerate(amounts)
    ]
    report_df = standard.campaign_performance(
        UnpricedSeason(spark, feeds(spark, campaigns=campaigns))
    )
    assert report_df.select("campaign_id", "roi", "roi_rank").collect() == [
        ("C2", 2.0, 1),
        ("C0", 2.0, 2),
        ("C1", 2.0, 2),
        ("C4", -1.0, 4),
        ("C3", None, 5),
    ]


def test_game_exactly_at_threshold_is_not_soft(spark):
    games_df = make_df(
        spark,
        "sell_through_pct double, unsold_seats int, ticket_revenue int, tickets_sold int, "
        "day_type string",
        [(pct, 100, 500, 10, labels.WEEKDAY) for pct in (65.0, 65.1, 75.1, 75.2, None)],
    )
    [opportunity] = findings.soft_game_opportunity(games_df).collect()
    assert opportunity == (1, 100, 20.0, 1.0, 50.0, pytest.approx(1000), 65.0, 75.2)
    narrower_margin = Assumptions(soft_margin=4.9)
    assert (
        findings.soft_game_opportunity(games_df, narrower_margin).first().soft_games
        == 2
    )


def test_pick_breaks_highest_and_lowest_ties_by_label(spark):
    df = make_df(
        spark, "name string, score int", [("b", 1), ("B", 1), (None, 5), ("a", None)]
    )
    for lowest in (False, True):
        assert (
            findings.pick(df, "score", F.col("name"), lowest=lowest).first().label
            == "B"
        )
    assert findings.pick(df, "score", F.col("name"), place=2).first().label == "b"
    assert findings.pick(df, "score", F.col("name"), place=3).collect() == []


def test_win_back_is_a_share_of_at_risk_spend(spark):
    segments_df = make_df(
        spark,
        "segment string, total_spend decimal(18,2)",
        [(labels.AT_RISK, 100), (labels.AT_RISK, 300), (labels.FIRST_TIME, 50)],
    )
    opportunity_df = findings.win_back_opportunity(
        segments_df, Assumptions(recovery=0.5)
    )
    assert opportunity_df.collect() == [(2, 400.0, 200.0, 200.0, 1)]
