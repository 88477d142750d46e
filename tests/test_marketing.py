"""Test audiences, attribution and sampling with brute-force references and boundary cases."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.operators import attribution, audiences
from gatebook.plans.season import RawSeason
from gatebook.queries import expected, marketing
from tests import plans
from tests.building import day, make_feed_df, timestamp_at_hour, sale
from tests.comparing import connect_duckdb


def window(campaign_id, target_segment, start_day, end_day=None, priority=1):
    return {
        "campaign_id": campaign_id,
        "club_id": 1,
        "priority": priority,
        "target_segment": target_segment,
        "start_date": day(start_day),
        "end_date": None if end_day is None else day(end_day),
    }


def inputs(spark, fan_ids, sales, windows):
    fans = [
        {"fan_id": fan_id, "club_id": 1, "membership_status": labels.NON_MEMBER}
        for fan_id in fan_ids
    ]
    return (
        make_feed_df(spark, "fans", fans),
        make_feed_df(spark, "ticket_sales", sales),
        make_feed_df(spark, "campaign_windows", windows),
    )


def test_lapsed_requires_over_45_days_and_history_excludes_start_date(spark):
    purchase_days = {"F45": 55, "F46": 54, "F0": 100}
    sales = [
        sale(fan_id, fan_id=fan_id, purchase_date=day(offset))
        for fan_id, offset in purchase_days.items()
    ]
    windows = [window("lapsed", "Lapsed Buyers", 100), window("new", "Prospects", 100)]
    actual = audiences.campaign_audiences(
        *inputs(spark, purchase_days, sales, windows)
    ).collect()
    assert sorted(actual) == [("lapsed", "F46", 1, day(54)), ("new", "F0", 0, None)]


def test_lower_priority_campaign_falls_back_to_next_sale_in_its_window(spark):
    purchase_days = {"T2": 5, "T1": 5, "T3": 8, "T4": 30}
    sales = [
        sale(transaction_id, purchase_date=day(offset))
        for transaction_id, offset in purchase_days.items()
    ]
    end_days = {"C4": 9, "C3": None, "C2": 6, "C1": 8}
    windows = [
        window(campaign_id, "Prospects", 0, end, priority)
        for priority, (campaign_id, end) in enumerate(end_days.items())
    ]
    attributions = attribution.attribute_sales(
        *inputs(spark, ["F1"], sales, windows)
    ).collect()
    assert sorted(row[:2] for row in attributions) == [
        ("T1", "C4"),
        ("T2", "C3"),
        ("T3", "C1"),
    ]


def busy_club(spark):
    """Build 50 fans with two purchases each and a 3-day campaign per segment per day for 200 days."""
    segments = ("Prospects", "Past Buyers", "Lapsed Buyers", "Frequent Buyers")
    windows = [
        window(f"{segment} {start}", segment, start, start + 2)
        for segment in segments
        for start in range(200)
    ]
    fans = [f"F{i}" for i in range(50)]
    sales = [
        sale(f"{fan_id}-{offset}", fan_id=fan_id, purchase_date=day(offset))
        for fan_id in fans
        for offset in (190, 195)
    ]
    fans, sales, windows = inputs(spark, fans, sales, windows)
    return fans.withColumn("membership_status", F.lit(labels.MEMBER)), sales, windows


@pytest.mark.usefixtures("like_a_cluster")
def test_audience_join_emits_only_eligible_pairs_with_many_campaigns(spark):
    eligible_df = audiences.campaign_audiences(*busy_club(spark))
    assert len(eligible_df.collect()) == 50 * 9
    assert max(plans.get_node_metrics(eligible_df, "Join")) == 50 * 9
    assert not re.search(r"Join \[.*Inner, [^B]", plans.get_physical_plan(eligible_df))


@pytest.mark.usefixtures("like_a_cluster")
def test_attribution_join_excludes_fans_without_purchases_in_campaign_window(
    spark, monkeypatch
):
    join_results = []
    original_range_join = audiences.range_join

    def spy_range_join(*args, **kwargs):
        join_results.append(original_range_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(audiences, "range_join", spy_range_join)
    attributions = attribution.attribute_sales(*busy_club(spark)).collect()
    assert Counter(row.campaign_id for row in attributions) == {"Past Buyers 193": 50}
    assert {pair.start_date for pair in join_results[0].collect()} == {
        day(193),
        day(194),
        day(195),
    }


def reference_attribution(data_dir):
    with connect_duckdb(data_dir) as conn:
        eligible = conn.sql(expected.sql("campaign_audiences")).fetchall()
        sales = conn.sql(expected.sql("single_game_sales")).order("3, 1").fetchall()
        windows = conn.sql(
            "SELECT campaign_id, start_date, end_date FROM campaign_windows ORDER BY priority, 1"
        ).fetchall()
    unattributed, attributions = defaultdict(list), []
    for row in sales:
        unattributed[row[1]].append(row)
    for campaign_id, start, end in windows:
        for fan_id in (row[1] for row in eligible if row[0] == campaign_id):
            sales_in_window = (
                row
                for row in unattributed[fan_id]
                if start <= row[2] <= (end or row[2])
            )
            if matched_sale := next(sales_in_window, None):
                unattributed[fan_id].remove(matched_sale)
                attributions.append((matched_sale[0], campaign_id, *matched_sale[1:]))
    return sorted(attributions)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("season", ["awkward_dir", "sample_dir"])
def test_attribution_matches_sequential_reference(spark, request, monkeypatch, season):
    data_dir = request.getfixturevalue(season)
    plans.check_every_plan(monkeypatch)
    expected_rows = reference_attribution(data_dir)
    assert expected_rows
    assert sorted(marketing.attribute_sales(spark, data_dir).collect()) == expected_rows


def test_last_touch_includes_messages_sent_on_purchase_date(spark):
    sent_hours = {"R1": 1, "R2": 24 * 5 + 23, "R3": 24 * 5 + 23, "R4": 24 * 6}
    clicks = [
        {
            "response_id": response_id,
            "campaign_id": "C1",
            "fan_id": "F1",
            "clicked": 1,
            "sent_at": timestamp_at_hour(hour),
        }
        for response_id, hour in sent_hours.items()
    ]
    attributed_df = attribution.last_touch_attribution(
        make_feed_df(spark, "ticket_sales", [sale("T1", purchase_date=day(5))]),
        make_feed_df(spark, "campaign_responses", clicks),
        make_feed_df(spark, "campaign_windows", [window("C1", "Prospects", 2, 5)]),
    )
    assert attributed_df.collect() == [("T1", "F1", "C1", "R3", 3, 0)]


def test_audience_sample_fills_quota_from_uncontacted_fans(
    spark, awkward_dir, monkeypatch
):
    plans.check_every_plan(monkeypatch)
    uncontacted_sql = """
        SELECT campaign_id, fan_id, prior_purchases + 1, audience_size
        FROM campaign_audiences ANTI JOIN campaign_responses USING (campaign_id, fan_id)
        JOIN campaign_windows USING (campaign_id)
    """
    with connect_duckdb(awkward_dir) as conn:
        pool = conn.sql(expected.inline_dependencies(uncontacted_sql)).fetchall()
    pool_sizes = Counter(campaign_id for campaign_id, *_ in pool)
    expected_draws = {
        (campaign_id, n + 1)
        for campaign_id, _, _, quota in pool
        for n in range(min(quota, pool_sizes[campaign_id]))
    }

    sampled_rows = marketing.sample_audience(spark, awkward_dir).collect()
    assert sampled_rows
    assert sorted((row.campaign_id, row.draw_no) for row in sampled_rows) == sorted(
        expected_draws
    )
    members = {(row.campaign_id, row.fan_id, row.weight) for row in sampled_rows}
    assert len(members) == len(sampled_rows)
    assert members <= {row[:3] for row in pool}
    assert all(row.pool_size == pool_sizes[row.campaign_id] for row in sampled_rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_sample_depends_on_seed_not_partitioning(spark, awkward):
    def draw_sample(seed, num_partitions):
        feeds = awkward.feeds.read(["fans", "ticket_sales", "campaign_windows"])
        feeds = {name: df.repartition(num_partitions) for name, df in feeds.items()}
        season = RawSeason(spark, feeds)
        eligible = audiences.get_eligible_fans(
            season.fans, season.valid_sales, feeds["campaign_windows"]
        )
        return set(
            audiences.sample_audience(
                eligible, awkward.campaign_responses, seed
            ).collect()
        )

    assert draw_sample(0, 1) == draw_sample(0, 7) != draw_sample(1, 7)


def test_weighted_sample_follows_weights_without_replacement(spark):
    num_groups, weights = 20_000, [1, 2, 7]
    pool_df = spark.range(num_groups).select(
        "id", F.explode(F.lit(weights)).alias("weight")
    )
    pool_df = pool_df.withColumn("size", F.lit(2))
    sampled_df = audiences.weighted_sample(pool_df, "id", "weight", "weight", "size")
    draw_order_df = sampled_df.groupBy("id").agg(
        F.min_by("weight", "draw_no"), F.max_by("weight", "draw_no")
    )
    counts = Counter(row[1:] for row in draw_order_df.collect())
    for first, second in permutations(weights, 2):
        expected_count = (
            num_groups * first / sum(weights) * second / (sum(weights) - first)
        )
        assert abs(counts[first, second] - expected_count) < 4 * math.sqrt(
            expected_count
        )
