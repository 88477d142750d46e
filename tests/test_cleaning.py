"""Test edge cases of the cleaning rules and failure cases of each data quality check."""

import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.operators import checks, cleaning, quality
from gatebook.plans.season import RawSeason, SeasonTables
from gatebook.queries.cleaning import validation_checks
from gatebook.sources import schemas
from gatebook.sources.feeds import FeedReader
from tests import plans
from tests.building import make_feed_df, make_df, timestamp_at_hour, sale


def collect_revenue_by_transaction(spark, sales):
    valid_df = cleaning.clean_ticket_sales(
        make_feed_df(spark, "ticket_sales", sales)
    ).kept
    return {row.transaction_id: row.ticket_revenue for row in valid_df.collect()}


def test_deduplication_keeps_earliest_record_even_if_incomplete_or_invalid(spark):
    sales = [
        sale("T1", fan_id="F2", loaded_at=timestamp_at_hour(2)),
        sale("T1", fan_id=None, loaded_at=timestamp_at_hour(1)),
        sale("T2", quantity=3, loaded_at=timestamp_at_hour(2)),
        sale("T2", quantity=0, loaded_at=timestamp_at_hour(1)),
        sale("T3", quantity=None),
        sale("T4", quantity=-2),
    ]
    valid_df, rejected_df = cleaning.deduplicate_and_validate_sales(
        make_feed_df(spark, "ticket_sales", sales).repartition(3)
    )
    assert valid_df.select("transaction_id", "fan_id").collect() == [("T1", None)]
    assert sorted(row.transaction_id for row in rejected_df.collect()) == [
        "T2",
        "T3",
        "T4",
    ]


def test_revenue_imputation_falls_back_from_game_to_section(spark):
    actual = collect_revenue_by_transaction(
        spark,
        [
            sale("T1", ticket_revenue=10),
            sale("T2", ticket_revenue=40, quantity=2),
            sale("T3", ticket_revenue=90, game_id=None),
            sale("same game", ticket_revenue=None, quantity=3),
            sale("other game", ticket_revenue=None, game_id="G2"),
            sale("no game", ticket_revenue=None, game_id=None),
            sale("other section", ticket_revenue=None, seat_section="Roof"),
        ],
    )
    imputed = [
        actual[name] for name in ("same game", "other game", "no game", "other section")
    ]
    assert imputed == [45, 20, 20, None]


def test_imputed_revenue_rounds_half_even_without_floating_point_error(spark):
    actual = collect_revenue_by_transaction(
        spark,
        [
            sale("T1", ticket_revenue=Decimal("10.01"), quantity=6),
            sale("down", ticket_revenue=None, quantity=3),
            sale("T2", ticket_revenue=Decimal("10.03"), quantity=6, game_id="G2"),
            sale("up", ticket_revenue=None, quantity=3, game_id="G2"),
        ],
    )
    assert (actual["down"], actual["up"]) == (Decimal("5.00"), Decimal("5.02"))


def test_imputed_revenue_is_null_on_overflow(spark):
    actual = collect_revenue_by_transaction(
        spark, [sale("T1"), sale("absurd", ticket_revenue=None, quantity=10**17)]
    )
    assert actual["absurd"] is None


@pytest.mark.usefixtures("like_a_cluster")
def test_imputed_revenue_matches_exact_arithmetic(awkward):
    sales = awkward.valid_sales.collect()

    def get_group_keys(row):
        keys = [
            tuple(row[name] for name in level)
            for level in cleaning.PRICE_IMPUTATION_LEVELS
        ]
        return [key for key in keys if None not in key]

    prices = defaultdict(list)
    for row in sales:
        for key in get_group_keys(row) if row.ticket_revenue is not None else ():
            prices[key].append(Fraction(row.ticket_revenue) / row.quantity)

    def compute_expected_revenue(row):
        group_prices = next(
            (prices[key] for key in get_group_keys(row) if prices[key]), None
        )
        if row.ticket_revenue is not None or not group_prices:
            return row.ticket_revenue
        return (
            Decimal(round(statistics.median(group_prices) * row.quantity * 100)) / 100
        )

    actual = cleaning.impute_revenue(
        awkward.valid_sales, keep=["transaction_id"]
    ).collect()
    assert {row.transaction_id: row.ticket_revenue for row in actual} == {
        row.transaction_id: compute_expected_revenue(row) for row in sales
    }


def test_revenue_totals_match_aggregated_imputed_sales(awkward):
    group_cols = ["game_id", "campaign_id"]
    expected_df = awkward.sales.groupBy(*group_cols).agg(
        F.sum("quantity"), F.sum("ticket_revenue")
    )
    assert set(
        cleaning.compute_revenue_totals(awkward.valid_sales, group_cols).collect()
    ) == set(expected_df.collect())


def test_cleaning_is_idempotent(awkward):
    fans_df, sales_df = (
        df.withColumn(schemas.LOADED_AT, F.lit(timestamp_at_hour(0)))
        for df in (awkward.fans, awkward.ticket_sales)
    )
    assert set(cleaning.clean_fans(fans_df).collect()) == set(awkward.fans.collect())
    recleaned_df = cleaning.clean_ticket_sales(sales_df).kept
    assert set(recleaned_df.collect()) == set(awkward.ticket_sales.collect())


@pytest.fixture(scope="module")
def tidy_tables(spark, tidy_dir):
    tables = SeasonTables(RawSeason.open(spark, tidy_dir))
    return {name: scratch.checkpoint(df) for name, df in tables.items()}


def test_valid_season_passes_all_checks(tidy_tables):
    results = sorted(quality.validation_checks(tidy_tables).collect())
    assert [row.result for row in results] == ["PASS"] * 16
    assert results[10].detail == "highest sell-through 30.0%"
    quality.raise_on_failed_checks(results)


def test_every_check_can_fail_and_is_listed_in_validation_error(tidy_tables):
    invalid_tables = {name: df.union(df) for name, df in tidy_tables.items()}
    invalid_tables["ticket_sales"] = invalid_tables["ticket_sales"].withColumns(
        {"fan_id": F.lit("nobody"), "quantity": F.lit(50), "ticket_revenue": F.lit(0)}
    )
    orphan_cols = {"transaction_id": F.lit("unknown"), "tickets_scanned": F.lit(999)}
    invalid_tables["attendance"] = invalid_tables["attendance"].union(
        tidy_tables["attendance"].withColumns(orphan_cols)
    )

    results = sorted(quality.validation_checks(invalid_tables).collect())
    violations = [row.violations for row in results]
    assert violations == [2, 2, 1, 3, 3, 1, 1, 6, 3, 3, 4, 2, 6, 2, 1, 4]
    with pytest.raises(quality.ValidationError) as exc_info:
        quality.raise_on_failed_checks(results)
    assert exc_info.value.failed == [row.check_name for row in results]


def test_strict_validation_of_raw_feeds_reports_failed_checks(spark, awkward_dir):
    with pytest.raises(
        quality.ValidationError, match="known fans and games.*positive revenue"
    ):
        validation_checks(spark, awkward_dir, strict=True)


@pytest.mark.parametrize(
    ("found", "violations"), [("100.99", 0), ("101", 1), ("99", 1)]
)
def test_revenue_tolerance_is_exclusive(spark, found, violations):
    sales_df = make_feed_df(
        spark, "ticket_sales", [sale("T1", ticket_revenue=Decimal(found))]
    )
    campaigns_df = make_feed_df(spark, "campaigns", [{"revenue_generated": 100}])
    result_df = quality.check_total_within_tolerance(
        sales_df, campaigns_df, "ticket_revenue", "revenue_generated"
    )
    assert result_df.collect() == [(violations,)]


def test_builtin_and_custom_checks_share_three_scans_per_large_table(spark, tidy_dir):
    tables = FeedReader(spark, tidy_dir).read(schemas.SEASON_FEEDS)
    tables["fan_segments"] = make_df(spark, "fan_id string", [("F1",), ("F2",)])
    custom_checks = {
        "Orders are small": checks.every_row("ticket_sales", "quantity < 2"),
        "Holders are known": checks.foreign_keys("attendance", {"game_id": "games"}),
        "One record a sale": checks.unique_key("attendance", "transaction_id"),
    }
    results_df = quality.validation_checks(tables, custom_checks)
    scans = Counter(
        re.findall(r"Location:.*/(\w+)\.parquet", plans.explained(results_df))
    )
    assert (scans["ticket_sales"], scans["attendance"], scans["fans"]) == (3, 3, 1)
    assert [row.violations for row in results_df.collect()] == [0] * 16 + [1, 0, 0]


def test_checks_run_standalone_and_never_match_null_keys(spark):
    df = make_df(
        spark, "key string, value int", [("a", 2), ("a", 3), ("b", None), (None, 9)]
    )
    limits_df = make_df(spark, "key string, most int", [("a", 4), ("c", 0), (None, 9)])
    results = [
        quality.check_unique(df, "key"),
        quality.check_references(df, {"key": limits_df}),
        quality.check_same_row_count(limits_df, df),
        quality.check_one_to_one(limits_df, df, "key"),
        quality.check_rows(df, F.col("value") > 2),
        quality.check_group_totals(df, limits_df, "key", "value", "most"),
        quality.check_group_bound(df, limits_df, "key", "value", "most"),
    ]
    expected = [(1,), (2,), (1,), (3,), (2,), (2,), (2, "highest share 125.0%")]
    assert [result_df.first() for result_df in results] == expected
