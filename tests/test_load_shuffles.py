"""Tests for shuffle volume while the load job cleans the feeds."""

from collections import Counter
from decimal import Decimal

import pytest

from gatebook.jobs import load
from gatebook.operators import cleaning
from gatebook.sources.feeds import FeedReader
from gatebook.sources.published import TableLayout
from tests import plans
from tests.building import make_feed_df, timestamp_at_hour, sale


@pytest.mark.usefixtures("like_a_cluster")
def test_cleaning_shuffles_only_duplicate_sales_and_orphans(
    spark, tmp_path, monkeypatch
):
    sales = [sale(f"T{i}", loaded_at=timestamp_at_hour(2)) for i in range(300)]
    sales += [
        sale("T0", quantity=0, loaded_at=timestamp_at_hour(1)),
        sale("T1", quantity=0, loaded_at=timestamp_at_hour(3)),
    ]
    scanned_ids = [*(f"T{i}" for i in range(301)), None]
    attendance = [
        {"attendance_id": f"A{key}", "transaction_id": key} for key in scanned_ids
    ]
    shuffle_counts = [
        plans.track_shuffled_rows(monkeypatch, column)
        for column in ("purchase_channel", "scanned_flag")
    ]

    layout = TableLayout(spark, str(tmp_path))
    feeds = make_feed_df(spark, "ticket_sales", sales), make_feed_df(
        spark, "attendance", attendance
    )
    load._write_sales_and_attendance(layout, *feeds)
    assert 0 < sum(map(sum, shuffle_counts)) < 20
    for name in ("ticket_sales", "attendance"):
        written_ids = [row.transaction_id for row in layout.read(name).collect()]
        assert sorted(written_ids) == sorted(scanned_ids[1:300])


@pytest.mark.usefixtures("like_a_cluster")
def test_revenue_imputation_shuffles_only_groups_with_missing_prices(
    spark, monkeypatch
):
    prices = [Decimal(70), *[Decimal(40)] * 299]
    priced = [
        sale(f"T{i}", game_id=f"G{i}", ticket_revenue=price)
        for i, price in enumerate(prices)
    ]
    unpriced = [
        sale(f"U{game_id}", game_id=game_id, ticket_revenue=None)
        for game_id in ("G0", "G300", None)
    ]
    shuffle_counts = plans.track_shuffled_rows(monkeypatch, "ticket_revenue")

    imputed_df = cleaning.impute_revenue_from_priced(
        *(make_feed_df(spark, "ticket_sales", rows) for rows in (unpriced, priced))
    )
    revenue_by_game = {row.game_id: row.ticket_revenue for row in imputed_df.collect()}
    assert revenue_by_game == {"G0": 70, "G300": 40, None: 40}
    assert 0 < sum(shuffle_counts) < len(priced) / 2


def test_fan_segments_are_scored_and_written_per_bucket_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shuffle_counts = plans.track_shuffled_rows(monkeypatch, "messages_received")
    season = load.write_tables(FeedReader(spark, awkward_dir), str(tmp_path)).season
    assert shuffle_counts and not any(shuffle_counts)
    assert 1 < len(season.fan_segments.inputFiles()) <= season.layout.bucket_count
    assert season.fan_segments.count() == season.fans.count()


@pytest.mark.usefixtures("like_a_cluster")
def test_single_key_shuffle_detects_duplicates_and_orphans(
    spark, tmp_path, monkeypatch
):
    sold_ids = [f"T{i}" for i in range(300)]
    sales = [
        *map(sale, [*sold_ids, "T0", None]),
        sale("X", quantity=-1),
        sale("Y", quantity=None),
    ]
    scanned_ids = [*sold_ids, "T1", "X", "Y", "Z", None]
    attendance = [
        {"attendance_id": f"A{i}", "transaction_id": key}
        for i, key in enumerate(scanned_ids)
    ]
    shuffle_counts = [
        plans.track_shuffled_rows(monkeypatch, column)
        for column in ("transaction_id", "digest")
    ]

    layout = TableLayout(spark, str(tmp_path))
    feeds = make_feed_df(spark, "ticket_sales", sales), make_feed_df(
        spark, "attendance", attendance
    )
    load._write_sales_and_attendance(layout, *feeds)
    assert sum(map(sum, shuffle_counts)) < 1.1 * (len(sales) + len(attendance))
    for name, extra_id in {"ticket_sales": None, "attendance": "T1"}.items():
        id_counts = Counter(row.transaction_id for row in layout.read(name).collect())
        assert id_counts == Counter([*sold_ids, extra_id])
