"""Check reports against hand-computed results. Each covers a null and a tie or half rounding."""

from decimal import Decimal
from types import SimpleNamespace

from gatebook.operators import findings, sponsorship
from gatebook.reports import standard, views
from tests.building import make_df
from tests.comparing import assert_same_rows

SPONSORSHIP_SCHEMA = (
    "sponsor_id string, sponsor_name string, activation_name string, game_id string, "
    "impressions bigint, engagements bigint, estimated_value decimal(18,2)"
)
CONTEST = "Halftime Contest"
DISPLAY = "Concourse Display"
BANNER = "Mobile App Banner"
ACTIVATIONS = [
    ("S1", "Acorn", CONTEST, "G1", 1000, 40, Decimal("10.25")),
    ("S1", "Acorn", CONTEST, "G2", 600, 11, Decimal("10.25")),
    ("S2", "Birch", CONTEST, "G3", None, 50, None),
    ("S2", "Birch", DISPLAY, None, 8000, 1, Decimal("3.49")),
    ("S3", "Cedar", BANNER, "G1", 0, 6, Decimal("1.00")),
    ("S4", None, None, "G1", 50, None, Decimal("2.00")),
]


def report(report_fn, spark, **tables):
    season = SimpleNamespace(
        spark=spark, **{name: make_df(spark, *tables[name]) for name in tables}
    )
    return list(map(tuple, report_fn(season).collect()))


def test_tier_day_averages_ignore_nulls(spark):
    schema = (
        "opponent_tier string, day_type string, sell_through double, no_show_rate double, "
        "avg_ticket_price double, ticket_revenue decimal(18,2), unsold_seats bigint"
    )
    games = [
        ("Value", "Weekday", 0.8, 0.1, 10.0, 100, 2),
        ("Value", "Weekday", 0.701, 0.201, 10.01, 101, 3),
        ("Value", "Weekday", None, None, None, None, None),
        (None, "Weekend", 0.5, 0.0, 5.0, 7, -1),
        ("Marquee", "Weekend", 1.0, -0.25, 30.0, 300, 0),
    ]
    assert report(
        standard.tier_day_performance, spark, game_summary=(schema, games)
    ) == [
        ("Marquee", "Weekend", 1, 100.0, -25.0, 30.0, 300.0, 0.0),
        ("Value", "Weekday", 3, 75.1, 15.1, 10.01, 101.0, 3.0),
        (None, "Weekend", 1, 50.0, 0.0, 5.0, 7.0, -1.0),
    ]


def test_segment_value_counts_prospects_and_orders_ties_by_name(spark):
    schema = (
        "segment string, total_spend decimal(18,2), games_purchased bigint, "
        "tickets_purchased bigint, tickets_scanned bigint, engagement_score int, rfm_score int"
    )
    fans = [
        ("Repeat", 60, 2, 5, 1, 50, 9),
        ("Repeat", 41, 3, 11, 0, 51, 10),
        ("First", 101, 1, 3, 2, 40, 7),
        ("Prospect", 0, 0, 0, 0, 0, 0),
    ]
    assert report(standard.segment_value, spark, fan_segments=(schema, fans)) == [
        ("First", 1, 101.0, 50.0, 101.0, 1.0, 66.7, 40.0, 7.0),
        ("Repeat", 2, 101.0, 50.0, 51.0, 2.5, 6.3, 51.0, 9.5),
        ("Prospect", 1, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0),
    ]


def test_campaign_type_performance_uses_ratio_of_sums_and_sorts_null_roi_last(spark):
    schema = (
        "campaign_type string, impressions bigint, conversions bigint, cost decimal(18,2), "
        "revenue_generated decimal(18,2)"
    )
    campaigns = [
        ("Upsell", 700, 1, 150, 1),
        ("Upsell", 100, None, 50, 200),
        ("Promotion", 0, 0, 100, 101),
        (None, 10, 5, 0, Decimal("2.50")),
    ]
    assert report(
        standard.campaign_type_performance, spark, campaigns=(schema, campaigns)
    ) == [
        ("Promotion", 1, 0, 0, None, 100.0, 101.0, 0.01),
        ("Upsell", 2, 800, 1, 0.13, 200.0, 201.0, 0.01),
        (None, 1, 10, 5, 50.0, 0.0, 3.0, None),
    ]


def test_conversion_by_segment_counts_null_flag_messages_and_excludes_unmatched_fans(
    spark,
):
    fans = [
        ("F1", "Repeat"),
        ("F2", "Repeat"),
        ("F3", "First"),
        ("F4", "Silent"),
        ("F5", "Blank"),
    ]
    messages = [
        ("F1", 1, 1),
        ("F1", None, None),
        ("F2", 1, 0),
        ("F5", None, None),
        ("F9", 1, 1),
    ]
    messages += [("F3", 1, 1), ("F3", 0, 0), ("F3", 0, 0), (None, 1, 1)]
    assert report(
        standard.conversion_by_segment,
        spark,
        segments=("fan_id string, segment string", fans),
        campaign_responses=("fan_id string, clicked int, converted int", messages),
    ) == [
        ("First", 3, 33.3, 1, 33.33),
        ("Repeat", 3, 66.7, 1, 33.33),
        ("Blank", 1, None, None, None),
    ]


def test_sponsors_with_equal_engagements_share_a_rank(spark):
    assert report(
        standard.sponsor_performance,
        spark,
        sponsorship=(SPONSORSHIP_SCHEMA, ACTIVATIONS),
    ) == [
        ("S1", "Acorn", 1, 1600, 51, 3.188, 21.0, 1),
        ("S2", "Birch", 2, 8000, 51, 0.638, 3.0, 1),
        ("S3", "Cedar", 1, 0, 6, None, 1.0, 3),
        ("S4", None, 0, 50, None, None, 2.0, 4),
    ]


def test_activation_performance_counts_distinct_sponsors(spark):
    actual_rows = report(
        standard.activation_performance,
        spark,
        sponsorship=(SPONSORSHIP_SCHEMA, ACTIVATIONS),
    )
    assert actual_rows == [
        (CONTEST, 2, 1600, 101, 6.313, 21.0, 51.0),
        (DISPLAY, 1, 8000, 1, 0.013, 3.0, 1.0),
        (BANNER, 1, 0, 6, None, 1.0, 6.0),
        (None, 1, 50, None, None, 2.0, None),
    ]


def test_sponsor_at_exactly_one_fifth_of_median_is_not_flagged_far_below(spark):
    engagements = {"E": 9, "D": 10, "C": 10, "B": 90, "A": 100, "F": 500, "G": None}
    rows = [
        (name, name, None, None, None, count, None)
        for name, count in engagements.items()
    ]
    flagged_df = findings.weak_sponsors(
        views.aggregate_sponsors(make_df(spark, SPONSORSHIP_SCHEMA, rows))
    )
    assert [row[1:] for row in flagged_df.orderBy("position").collect()] == [
        ("E", 9, 1, True, True),
        ("C", 10, 2, True, False),
        ("D", 10, 3, False, False),
        ("B", 90, 4, False, False),
        ("A", 100, 5, False, False),
        ("F", 500, 6, False, False),
    ]


def test_no_show_losses_apply_only_to_in_arena_activations_at_games_with_scans(spark):
    games = [("G1", 100, 80, True), ("G2", 10, 12, False), ("G3", 5, 0, True)]
    games += [("G4", 3, 2, None)]
    rows = [*ACTIVATIONS, ("S1", "Acorn", DISPLAY, "G4", None, 4, Decimal(2))]
    losses_df = sponsorship.compute_no_show_losses(
        make_df(spark, SPONSORSHIP_SCHEMA, rows),
        make_df(
            spark,
            "game_id string, tickets_sold int, tickets_scanned int, soft boolean",
            games,
        ),
    )
    assert_same_rows(
        losses_df.collect(),
        [
            ("S1", "Acorn", 3, 0, 55, 250.0, 12.0, 3.5625, 10.0, 2.5625),
            ("S2", "Birch", 0, 2, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
