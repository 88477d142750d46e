"""Test that sales join to attendance in one shuffle and reports shuffle only the rows they need."""

import re

import pytest
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.operators import admission, cleaning, joins
from gatebook.plans.season import (
    FullSeason,
    GameTotalsSeason,
    HeadlineSeason,
    RawSeason,
    SkipOptions,
)
from gatebook.queries import expected
from gatebook.queries.index import QUERIES
from gatebook.sources import storage
from tests import plans
from tests.building import day, make_feed_df, timestamp_at_hour, sale, write_feeds
from tests.comparing import assert_matches_sql, assert_same_rows


def get_shuffle_source_columns(plan, key):
    """Return the columns of each file scan whose next shuffle is hash-partitioned on `key`."""
    sources, exchanges = [], []
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        exchanges = [(level, on_key) for level, on_key in exchanges if level < depth]
        if "Exchange" in line:
            exchanges.append(
                (depth, bool(re.search(rf"hashpartitioning\(.*{key}#", line)))
            )
        elif "FileScan" in line and exchanges and exchanges[-1][1]:
            sources.append(set(re.findall(r"(\w+)#", line.partition("]")[0])))
    return sources


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("kind", "exchanges"),
    [(RawSeason, 2), (FullSeason, 2), (GameTotalsSeason, 1), (HeadlineSeason, 1)],
)
def test_each_feed_is_shuffled_on_transaction_id_once(
    spark, tidy_dir, monkeypatch, kind, exchanges
):
    captured_plans, season = [], kind.open(spark, tidy_dir)
    plans.check_every_plan(
        monkeypatch, lambda df: captured_plans.append(plans.get_physical_plan(df))
    )
    assert season.sales.collect() and season.attendance.collect()
    # Ignore hot key detection, which only shuffles a small sample.
    captured_plans = [plan for plan in captured_plans if "Sample" not in plan]
    shuffled = [
        columns
        for plan in captured_plans
        for columns in get_shuffle_source_columns(plan, "transaction_id")
    ]
    assert sorted("quantity" in columns for columns in shuffled) == [False, True]
    key_exchanges = re.findall(
        r"Exchange hashpartitioning\(.*transaction_id#", "\n".join(captured_plans)
    )
    assert len(key_exchanges) == exchanges


@pytest.mark.parametrize(
    "name", ["game_summary", "game_performance", "ticketing_cards"]
)
def test_game_reports_stage_only_aggregates(spark, tmp_path, name):
    sales = [sale(f"T{i}", ticket_revenue=[40, 50, None][i % 3]) for i in range(300)]
    scans = [{**row, "tickets_scanned": 1} for row in sales]
    games = [{"game_id": "G1", "game_date": day(1)}]
    data_dir = write_feeds(
        tmp_path, {"ticket_sales": sales, "attendance": scans, "games": games}
    )
    existing_dirs = set(storage.find(spark, scratch.get_root_dir(spark), "staged-*"))
    assert QUERIES[name](spark, data_dir).first().ticket_revenue == 300 * 45
    new_dirs = (
        set(storage.find(spark, scratch.get_root_dir(spark), "staged-*"))
        - existing_dirs
    )
    assert max(spark.read.parquet(path).count() for path in new_dirs) == 4


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name", ["clean_attendance", "game_summary", "fan_summary", "season_kpis"]
)
def test_skew_join_matches_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "HOT_ROWS", 3)
    assert joins.find_hot_keys(
        spark.read.parquet(f"{awkward_dir}/attendance.parquet"),
        admission.TRANSACTION_KEY,
    )
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), expected.sql(name), awkward_dir
    )


def test_aggregate_feeds_counts_deduplicated_valid_sales_and_stages_only_aggregates(
    spark,
):
    bulk_sales = [
        sale(f"T{i}", ticket_revenue=[40, 50, None][i % 3]) for i in range(300)
    ]
    edge_cases = [
        sale("anonymous", fan_id=None, game_id="G2", quantity=2, ticket_revenue=30),
        sale("void", fan_id="refunded", quantity=0, loaded_at=timestamp_at_hour(1)),
        sale("void", fan_id="too late", loaded_at=timestamp_at_hour(2)),
    ]
    scans = [
        {"transaction_id": key, "game_id": "G1", "tickets_scanned": 1}
        for key in ("T0", "T0", "anonymous", "void", "unknown", None)
    ]
    existing_dirs = set(storage.find(spark, scratch.get_root_dir(spark), "staged-*"))
    sales_totals_df, scan_totals_df, buyers_df = admission.aggregate_feeds(
        make_feed_df(spark, "ticket_sales", bulk_sales + edge_cases),
        make_feed_df(spark, "attendance", scans),
    )
    game_totals_df = sales_totals_df.groupBy("game_id").sum(
        "quantity", "ticket_revenue"
    )
    assert sorted(game_totals_df.collect()) == [("G1", 300, 300 * 45), ("G2", 2, 30)]
    assert (scan_totals_df.collect(), buyers_df.collect()) == ([("G1", 3)], [("F1",)])
    new_dirs = (
        set(storage.find(spark, scratch.get_root_dir(spark), "staged-*"))
        - existing_dirs
    )
    assert max(spark.read.parquet(path).count() for path in new_dirs) == 7


def test_hot_key_attendance_rows_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    sales_df = make_feed_df(
        spark, "ticket_sales", [sale("hot"), sale("void", quantity=0), sale("usual")]
    )
    keys = ["hot"] * 1000 + ["void"] * 1000 + ["usual", None]
    scans_df = make_feed_df(
        spark, "attendance", [{"transaction_id": key} for key in keys]
    )
    valid_df = admission.get_valid_attendance(sales_df, scans_df)
    assert len(valid_df.collect()) == 1001
    assert (
        sum(plans.get_node_metrics(valid_df, "^Exchange", "shuffleRecordsWritten")) <= 4
    )


def test_find_unpriced_sales_matches_filtering_all_valid_sales(awkward):
    raw_df = awkward.feeds["ticket_sales"]
    valid_df = cleaning.standardize_sales(
        cleaning.deduplicate_by_arrival(raw_df, "transaction_id")
    ).kept
    expected_rows = valid_df.filter(F.isnull("ticket_revenue")).collect()
    assert expected_rows
    assert_same_rows(cleaning.find_unpriced_sales(raw_df).collect(), expected_rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_shuffles_only_candidate_activity_but_threshold_uses_all_buyers(
    spark, tmp_path
):
    purchases = [("keen", game, 10) for game in range(5)] + [
        (f"F{i}", 4, 500) for i in range(200)
    ]
    sales = [
        sale(f"T{i}", fan_id=fan, game_id=f"G{game}", ticket_revenue=price)
        for i, (fan, game, price) in enumerate(purchases)
    ]
    tables = {
        "fans": [
            {"fan_id": fan, "loaded_at": timestamp_at_hour(0)} for fan, *_ in purchases
        ],
        "games": [{"game_id": f"G{game}", "game_date": day(game)} for game in range(5)],
        "ticket_sales": sales,
        "attendance": [{**row, "tickets_scanned": 1} for row in sales],
        "campaign_responses": [{**row, "opened": 1} for row in sales],
    }
    season = RawSeason.open(
        spark, write_feeds(tmp_path, tables), SkipOptions.HALVES | SkipOptions.RFM
    )
    candidates_df = season.chosen_fans(F.col("plan_candidate") == 1)
    [candidate] = candidates_df.collect()
    assert (candidate.segment, candidate.engagement_score) == (labels.REPEAT, 100)
    assert (
        max(plans.get_node_metrics(candidates_df, "^Exchange", "shuffleRecordsWritten"))
        == 5
    )
