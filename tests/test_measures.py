"""Test measures and filter propagation against a row-by-row reference implementation."""

import pytest

from gatebook import labels, scratch
from gatebook.operators import catalogue, dashboards
from gatebook.operators.catalogue import MEASURES
from gatebook.operators.measures import (
    cube_grouping_sets,
    pivot_measure,
    evaluate_measures,
)
from gatebook.plans.season import SeasonTables
from tests import plans
from tests.comparing import assert_same_rows

DIMENSION_KEYS = {
    "fans": "fan_id",
    "fan_segments": "fan_id",
    "games": "game_id",
    "campaigns": "campaign_id",
}


@pytest.fixture(scope="module")
def tables(awkward):
    return {name: scratch.stage(df) for name, df in SeasonTables(awkward).items()}


@pytest.fixture(scope="module")
def records(tables):
    return {name: [row.asDict() for row in df.collect()] for name, df in tables.items()}


def apply_cross_filters(records, filters):
    """Apply each filter to its source table and to every table containing that dimension's key."""
    filtered = dict(records)
    for field, values in filters:
        source_table, column = field.split(".")
        key = DIMENSION_KEYS.get(source_table)
        value_by_key = (
            {row[key]: row[column] for row in records[source_table]} if key else {}
        )
        for name, rows in filtered.items():
            if name == source_table:
                filtered[name] = [row for row in rows if row[column] in values]
            elif key in records[name][0]:
                filtered[name] = [
                    row for row in rows if value_by_key.get(row[key]) in values
                ]
    return filtered


def reference_measures(records):
    def get_non_null(rows, column):
        return [row[column] for row in rows if row[column] is not None]

    def sum_column(rows, column):
        return sum(get_non_null(rows, column)) if get_non_null(rows, column) else None

    def safe_divide(numerator, denominator):
        return (
            None
            if numerator is None or not denominator
            else float(numerator) / float(denominator)
        )

    def safe_subtract(left, right):
        return None if left is None and right is None else (left or 0) - (right or 0)

    def count(rows, **criteria):
        return (
            sum(
                all(row[name] == value for name, value in criteria.items())
                for row in rows
            )
            or None
        )

    sales = records["ticket_sales"]
    fans = records["fan_segments"]
    games = records["games"]
    responses = records["campaign_responses"]
    campaigns = records["campaigns"]
    sponsors = records["sponsorship"]
    revenue = sum_column(sales, "ticket_revenue")
    sold = sum_column(sales, "quantity")
    capacity = sum_column(games, "capacity")
    scanned = sum_column(records["attendance"], "tickets_scanned")
    buyers = [fan for fan in fans if fan["games_purchased"]]
    non_members = [fan for fan in buyers if fan["segment"] != labels.MEMBER]
    repeat_count = count(fan for fan in non_members if fan["games_purchased"] > 1)
    retained_count = count(fans, bought_first_half=1, bought_second_half=1)
    spend = max(sum_column(fans, "total_spend") or 0, 0) or None
    cost = sum_column(campaigns, "cost")
    campaign_revenue = sum_column(campaigns, "revenue_generated")
    return {
        "games_played": count(games),
        "capacity": capacity,
        "ticket_revenue": revenue,
        "tickets_sold": sold,
        "tickets_scanned": scanned,
        "avg_ticket_price": safe_divide(revenue, sold),
        "revenue_per_game": safe_divide(revenue, len(games)),
        "sell_through": safe_divide(sold, capacity),
        "attendance_rate": safe_divide(scanned, sold),
        "unsold_seats": safe_subtract(capacity, sold),
        "no_show_tickets": safe_subtract(sold, scanned),
        "no_show_rate": safe_subtract(1.0, safe_divide(scanned, sold)),
        "unique_buyers": count(set(get_non_null(sales, "fan_id"))),
        "buyers": count(buyers),
        "non_member_buyers": count(non_members),
        "repeat_buyers": repeat_count,
        "first_half_buyers": count(fans, bought_first_half=1),
        "retained_buyers": retained_count,
        "high_value_fans": count(fans, segment=labels.HIGH_VALUE),
        "at_risk_fans": count(fans, segment=labels.AT_RISK),
        "first_time_buyers": count(fans, segment=labels.FIRST_TIME),
        "plan_candidates": count(fans, plan_candidate=1),
        "segment_revenue": spend,
        "avg_spend_per_fan": safe_divide(spend, len(buyers)),
        "repeat_purchase_rate": safe_divide(repeat_count, len(non_members)),
        "fan_retention_rate": safe_divide(
            retained_count, count(fans, bought_first_half=1)
        ),
        "avg_games_per_fan": safe_divide(
            sum_column(buyers, "games_purchased"), len(buyers)
        ),
        "avg_engagement_score": safe_divide(
            sum_column(buyers, "engagement_score"), len(buyers)
        ),
        "messages_sent": count(responses),
        "clicks": sum_column(responses, "clicked"),
        "conversions": sum_column(responses, "converted"),
        "response_rate": safe_divide(sum_column(responses, "clicked"), len(responses)),
        "conversion_rate": safe_divide(
            sum_column(responses, "converted"), len(responses)
        ),
        "campaign_cost": cost,
        "campaign_revenue": campaign_revenue,
        "cost_per_conversion": safe_divide(cost, sum_column(campaigns, "conversions")),
        "campaign_roi": safe_divide(safe_subtract(campaign_revenue, cost), cost),
        "active_partners": count(set(get_non_null(sponsors, "sponsor_id"))),
        "sponsor_impressions": sum_column(sponsors, "impressions"),
        "sponsor_engagements": sum_column(sponsors, "engagements"),
        "engagement_rate": safe_divide(
            sum_column(sponsors, "engagements"), sum_column(sponsors, "impressions")
        ),
        "partner_value": sum_column(sponsors, "estimated_value"),
    }


@pytest.mark.parametrize(
    "filters",
    [
        {},
        {"fans.city": ["Elm", "", None]},
        {"games.day_type": ["Weekday"], "campaigns.channel": ["Email", "SMS"]},
        {
            "ticket_sales.ticket_type": ["Group"],
            "fan_segments.segment": [labels.REPEAT],
        },
        {"fans.city": []},
    ],
)
def test_all_measures_match_reference_under_filters(tables, records, filters):
    expected = reference_measures(apply_cross_filters(records, filters.items()))
    result_df = evaluate_measures(tables, list(MEASURES), filters=filters)
    assert len(result_df.columns) == 42
    assert_same_rows(
        result_df.collect(), [[expected[name] for name in result_df.columns]]
    )


def test_cube_subtotals_match_filtered_reference(tables, records):
    group_by = ["games.day_type", "fans.age_group"]
    result_df = evaluate_measures(
        tables, list(MEASURES), group_by, groupings=cube_grouping_sets(group_by)
    )
    plans.assert_scalable(result_df)
    rows = result_df.collect()
    assert len({row[:3] for row in rows}) == len(rows) == (3 + 1) * (5 + 1)
    for rolled_up, day_type, age_group, *values in rows:
        dimensions = [(2, group_by[0], day_type), (1, group_by[1], age_group)]
        filters = [
            (field, [value]) for bit, field, value in dimensions if not rolled_up & bit
        ]
        assert_same_rows(
            [values],
            [list(reference_measures(apply_cross_filters(records, filters)).values())],
        )


def compute_measure_by_label(records, measure, field):
    """Compute a measure for each distinct value of a column, omitting null results."""
    table, column = field.split(".")
    values = {row[column] for row in records[table]}
    results = {
        value: reference_measures(apply_cross_filters(records, [(field, [value])]))[
            measure
        ]
        for value in values
    }
    return [(label, amount) for label, amount in results.items() if amount is not None]


@pytest.mark.parametrize(
    ("measures", "by", "filters"),
    [
        (
            ["capacity", "campaign_cost"],
            ["games.opponent_tier", "campaigns.channel"],
            {},
        ),
        (
            ["capacity", "campaign_cost"],
            ["games.opponent_tier", "campaigns.channel"],
            {"ticket_sales.ticket_type": ["Group"]},
        ),
        (
            ["sponsor_engagements", "tickets_sold"],
            ["sponsorship.activation_name", "ticket_sales.ticket_type"],
            {},
        ),
    ],
)
def test_unrelated_dimensions_produce_separate_rows_per_measure(
    tables, records, measures, by, filters
):
    result_df = evaluate_measures(tables, measures, by, filters)
    plans.assert_scalable(result_df)
    first, second = (
        compute_measure_by_label(records, *pair)
        for pair in zip(measures, by, strict=True)
    )
    expected = [(1, label, None, amount, None) for label, amount in first]
    expected += [(2, None, label, None, amount) for label, amount in second]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("others", [[], ["tickets_sold"]])
def test_cost_is_reported_for_campaigns_without_sales(tables, records, others):
    group_by = ["campaigns.campaign_id", "games.day_type"]
    rows = evaluate_measures(tables, ["campaign_cost", *others], group_by).collect()
    rows_with_cost = [row for row in rows if row.campaign_cost is not None]
    assert {(row.campaign_id, row.campaign_cost) for row in rows_with_cost} == set(
        compute_measure_by_label(records, "campaign_cost", group_by[0])
    )
    campaigns_with_sales = {
        row["campaign_id"] for row in records["ticket_sales"] if others
    }
    assert all(
        row.rolled_up == (row.campaign_id not in campaigns_with_sales)
        for row in rows_with_cost
    )


def test_pivot_repeats_measure_across_unrelated_dimension(tables, records):
    pivot_df = pivot_measure(
        tables, "campaign_cost", ["campaigns.channel"], "games.day_type"
    )
    expected = compute_measure_by_label(records, "campaign_cost", "campaigns.channel")
    assert_same_rows(
        pivot_df.collect(), [(channel, cost, cost, cost) for channel, cost in expected]
    )

    [row] = pivot_measure(tables, "capacity", ["fans.city"], "games.day_type").collect()
    capacity = dict(compute_measure_by_label(records, "capacity", "games.day_type"))
    assert row == (
        1,
        None,
        capacity["Weekday"],
        capacity["Weekend"],
        sum(capacity.values()),
    )


@pytest.mark.parametrize(
    "filters", [{"games.day_type": ["Weekend"]}, {"fans.age_group": ["18-24", "65+"]}]
)
def test_filtered_fan_cards_match_unique_buyers_measure(tables, records, filters):
    card = dashboards.fan_cards(tables, filters).filter("rolled_up = 3").first()
    assert (
        card.unique_buyers
        == reference_measures(apply_cross_filters(records, filters.items()))[
            "unique_buyers"
        ]
    )


def test_evaluates_custom_measure(tables, records):
    large_orders = catalogue.count("ticket_sales", "quantity >= 6")
    actual = (
        evaluate_measures(tables, {"large_orders": large_orders}).first().large_orders
    )
    assert actual == sum(row["quantity"] >= 6 for row in records["ticket_sales"])


def test_column_colliding_with_measure_name_gets_table_prefix(tables):
    result_df = evaluate_measures(tables, ["capacity"], ["games.capacity"])
    assert result_df.columns == ["games__capacity", "capacity"]


@pytest.mark.parametrize(
    ("column", "key"), [("day_name", "day_sort"), ("month_label", "month_sort")]
)
def test_pivot_columns_are_in_calendar_order(tables, records, column, key):
    pivot_df = pivot_measure(
        tables, "games_played", ["games.opponent_tier"], f"games.{column}"
    )
    expected = [
        label
        for _, label in sorted({(game[key], game[column]) for game in records["games"]})
    ]
    assert pivot_df.columns == ["opponent_tier", *expected, "total"]


def test_pivot_total_counts_distinct_buyers(tables, records):
    [row] = pivot_measure(tables, "unique_buyers", [], "games.day_type").collect()
    assert (
        row.total
        == reference_measures(records)["unique_buyers"]
        < row.Weekday + row.Weekend
    )


@pytest.mark.parametrize(
    ("measures", "by", "message"),
    [
        (["profit"], [], "Unknown measures: profit"),
        (["capacity"], ["city"], "<published table>.<column>"),
    ],
)
def test_invalid_requests_raise_descriptive_errors(tables, measures, by, message):
    with pytest.raises(ValueError, match=message):
        evaluate_measures(tables, measures, by)
