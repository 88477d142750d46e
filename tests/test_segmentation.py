"""Boundary tests for fan scoring and segmentation."""

import pytest
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.operators import segmentation
from gatebook.operators.segmentation import SegmentRules
from gatebook.plans.season import UnpricedSeason
from tests.building import day, make_feed_df, feeds, make_df, sale


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("wanted", [[], [1], [1, 5], [1, 3, 5], [1, 1, 2, 3, 4, 5, 5]])
def test_rfm_scores_break_ties_by_fan_id(spark, wanted):
    buyers = [(f"F{i}", day(0), 1, 10) for i in range(len(wanted))]
    profiles_df = make_df(
        spark,
        "fan_id string, last_game_date date, games_purchased bigint, total_spend decimal(18,2)",
        [*buyers, ("prospect", None, 0, 0)],
    )
    score_cols = segmentation.rfm_columns(profiles_df)
    actual = (
        profiles_df.withColumns(score_cols)
        .orderBy("fan_id")
        .select(*score_cols)
        .collect()
    )
    assert actual == [(score, score, score, 3 * score) for score in [*wanted, 0]]


PROFILE_SCHEMA = (
    "membership_status string, games_purchased bigint, recency_days int, "
    "total_spend decimal(18,2), wanted string"
)

# Among these eleven non-member buyers the 80th percentile of spend is exactly 500.
PROFILES = [
    (labels.MEMBER, 0, None, 0, labels.MEMBER),
    (labels.MEMBER, 9, 90, 9000, labels.MEMBER),
    (None, 0, None, 9000, labels.PROSPECT),
    (None, 1, 60, 10, labels.FIRST_TIME),
    (None, 1, None, 10, labels.FIRST_TIME),
    (None, 1, 61, 10, labels.LAPSED),
    (None, 2, 60, 10, labels.REPEAT),
    (None, 2, None, 10, labels.REPEAT),
    (None, 2, 61, 10, labels.AT_RISK),
    ("Waiting List", 4, 0, 10, labels.REPEAT),
    (labels.NON_MEMBER, 4, 0, 499, labels.REPEAT),
    (labels.NON_MEMBER, 4, 0, 500, labels.HIGH_VALUE),
    (labels.NON_MEMBER, 3, 0, 900, labels.REPEAT),
    (labels.NON_MEMBER, 5, 61, 900, labels.AT_RISK),
]


def test_first_matching_rule_determines_segment(spark):
    segments_df = segmentation.assign_segments(make_df(spark, PROFILE_SCHEMA, PROFILES))
    rows = segments_df.withColumn("plan", segmentation.plan_candidate()).collect()
    assert [row.segment for row in rows] == [row.wanted for row in rows]
    assert [row.segment for row in rows if row.plan] == [labels.AT_RISK]


def test_segment_rules_are_configurable(spark):
    rules = SegmentRules(lapse_days=61)
    segments_df = segmentation.assign_segments(
        make_df(spark, PROFILE_SCHEMA, PROFILES), rules
    )
    assert not {labels.AT_RISK, labels.LAPSED} & {
        row.segment for row in segments_df.collect()
    }


def test_engagement_score_rounds_half_to_even_and_is_zero_for_non_buyers(spark):
    fans_df = make_df(
        spark,
        "games_purchased int, tickets_purchased int, tickets_scanned int, "
        "messages_received int, messages_opened int",
        [(1, 8, 7, 0, 0), (1, 8, 5, 0, 0), (1, 2, 2, 4, 1), (0, 0, 0, 3, 3)],
    )
    scored_rows = segmentation.with_engagement(fans_df).collect()
    assert [row.engagement_score for row in scored_rows] == [52, 38, 70, 0]


@pytest.mark.parametrize(("count", "wanted"), [(0, []), (1, []), (5, ["G2", "G4"])])
def test_split_season_rounds_first_half_down_and_breaks_ties_by_id(
    spark, count, wanted
):
    games = [{"game_id": f"G{i}", "game_date": day(-(i // 2))} for i in range(count)]
    schedule_df = segmentation.split_season(make_feed_df(spark, "games", games))
    assert (
        sorted(row.game_id for row in schedule_df.filter("first_half").collect())
        == wanted
    )


def test_two_sales_for_same_game_count_as_one_purchased_and_two_attended(spark):
    scan = {"fan_id": "F1", "tickets_scanned": 1, "scanned_flag": 1}
    raw_feeds = feeds(
        spark,
        fans=[{"fan_id": "F1"}],
        ticket_sales=[sale("T1"), sale("T2")],
        attendance=[{"transaction_id": "T1", **scan}, {"transaction_id": "T2", **scan}],
    )
    [fan] = UnpricedSeason(spark, raw_feeds).fan_summary.collect()
    assert (fan.games_purchased, fan.games_attended, fan.last_game_date) == (1, 2, None)


def test_segments_reconcile_with_fan_count_and_known_fan_spend(awkward):
    segment_totals = awkward.fan_segments.agg(
        F.count("*"), F.sum("total_spend")
    ).first()
    matched_spend = (
        awkward.sales.join(awkward.fans, "fan_id").agg(F.sum("ticket_revenue")).first()
    )
    assert segment_totals == (awkward.fans.count(), matched_spend[0])
