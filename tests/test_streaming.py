"""Compare streaming tables with a full recomputation of their input across crashes and restarts."""

from collections import defaultdict
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gatebook import labels
from gatebook.sources import storage
from gatebook.sources.keyed_table import Partitioning
from gatebook.streaming.base import read_feed_stream
from gatebook.streaming.campaigns import CampaignFunnel
from gatebook.streaming.gates import SoldVsScanned
from gatebook.streaming.sales import FanProfiles, GameSales
from tests import building, plans
from tests.building import day, make_feed_df, timestamp_at_hour, sale
from tests.comparing import assert_same_rows

SEASON = building.make_edge_case_season()
GAMES = {game["game_id"]: game for game in SEASON["games"]}


def get_earliest_records(rows, key):
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: row["loaded_at"], reverse=True)
    }


def group_valid_sales(sales, key):
    groups = defaultdict(list)
    for row in get_earliest_records(sales, "transaction_id").values():
        if (row["quantity"] or 0) > 0 and row[key] is not None:
            groups[row[key]].append(row)
    return groups.items()


def total(rows, column):
    return sum(row[column] or 0 for row in rows)


def game_sales(ticket_sales):
    for game_id, rows in group_valid_sales(ticket_sales, "game_id"):
        if game_id in GAMES:
            sold = total(rows, "quantity")
            capacity = GAMES[game_id]["capacity"]
            unpriced_count = sum(row["ticket_revenue"] is None for row in rows)
            sell_through = sold / capacity if capacity else None
            yield game_id, len(rows), sold, total(
                rows, "ticket_revenue"
            ), unpriced_count, sell_through


def fan_profiles(ticket_sales):
    fans = get_earliest_records(SEASON["fans"], "fan_id")
    for fan_id, rows in group_valid_sales(ticket_sales, "fan_id"):
        if fan_id in fans:
            game_ids = {row["game_id"] for row in rows} - {None}
            last_game_date = max(
                (GAMES[game_id]["game_date"] for game_id in game_ids & set(GAMES)),
                default=None,
            )
            is_plan_candidate = (
                len(game_ids) >= 5
                and fans[fan_id]["membership_status"] != labels.MEMBER
            )
            tickets = total(rows, "quantity")
            spend = total(rows, "ticket_revenue")
            yield fan_id, len(game_ids), tickets, spend, last_game_date, int(
                is_plan_candidate
            )


def sold_vs_scanned(ticket_sales, attendance):
    scans = {}
    for row in attendance:
        scans[row["transaction_id"]] = scans.get(row["transaction_id"], 0) + total(
            [row], "tickets_scanned"
        )
    for game_id, rows in group_valid_sales(ticket_sales, "game_id"):
        scan_counts = [scans.get(row["transaction_id"]) for row in rows]
        overscanned = sum(
            (n or 0) > row["quantity"] for n, row in zip(scan_counts, rows, strict=True)
        )
        sold = total(rows, "quantity")
        scanned = sum(filter(None, scan_counts))
        yield game_id, len(rows), sold, scanned, scan_counts.count(
            None
        ), scan_counts.count(0), overscanned


def funnel(campaign_responses):
    daily_responses = defaultdict(list)
    for row in campaign_responses:
        if row["campaign_id"] is not None:
            daily_responses[row["campaign_id"], row["sent_at"].date()].append(row)
    for key, rows in daily_responses.items():
        stage_counts = [
            total(rows, stage) for stage in ("opened", "clicked", "converted")
        ]
        yield *key, len(rows), *stage_counts, stage_counts[-1] / len(rows)


JOBS = {
    "games": (
        lambda season, path: GameSales(season.spark, path, season.games),
        game_sales,
    ),
    "fans": (
        lambda season, path: FanProfiles(season.spark, path, season.fans, season.games),
        fan_profiles,
    ),
    "gates": (lambda season, path: SoldVsScanned(season.spark, path), sold_vs_scanned),
    "funnel": (lambda season, path: CampaignFunnel(season.spark, path), funnel),
}
FEEDS = {
    "games": ["ticket_sales"],
    "fans": ["ticket_sales"],
    "gates": ["ticket_sales", "attendance"],
    "funnel": ["campaign_responses"],
}


def crash_after_commit(patch, commit_number):
    """Fail the job right after commit ``commit_number``, before Spark checkpoints the batch."""
    original_write_text = storage.write_text
    commit_counter = count(1)

    def write_then_crash(*args):
        original_write_text(*args)
        if next(commit_counter) == commit_number:
            raise OSError("stopped on purpose")

    patch.setattr(storage, "write_text", write_then_crash)


@pytest.mark.parametrize(
    ("name", "tables"), [("games", 2), ("fans", 3), ("gates", 2), ("funnel", 1)]
)
def test_streaming_tables_stay_correct_with_late_data_and_restarts(
    spark, awkward, tmp_path, monkeypatch, configure, name, tables
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    build_job, compute_expected = JOBS[name]
    delivered = {feed_name: [] for feed_name in FEEDS[name]}

    def run_and_collect():
        job = build_job(awkward, str(tmp_path / "table"))
        job.catch_up(
            *[read_feed_stream(spark, feed, str(tmp_path / feed)) for feed in delivered]
        )
        return job.read().collect()

    for part in range(3):
        for feed_name, rows in delivered.items():
            new_rows = SEASON[feed_name][part::3]
            building.write_feed_file(
                tmp_path / feed_name / f"{part}.parquet", feed_name, new_rows
            )
            rows += new_rows
        for commit_number in range(1, tables + 1) if part == 1 else ():
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                crash_after_commit(patch, commit_number)
                run_and_collect()
        assert_same_rows(run_and_collect(), list(compute_expected(**delivered)))


def test_late_arriving_earlier_invalid_version_retracts_sale(spark, tmp_path):
    fans_df = make_feed_df(spark, "fans", [{"fan_id": "F1"}])
    games_df = make_feed_df(spark, "games", [{"game_id": "G1", "game_date": day(0)}])
    jobs = [
        GameSales(spark, str(tmp_path / "games"), games_df),
        FanProfiles(spark, str(tmp_path / "fans"), fans_df, games_df),
    ]
    versions = {
        1: sale("T1", loaded_at=timestamp_at_hour(2)),
        0: sale("T1", quantity=0, loaded_at=timestamp_at_hour(1)),
    }
    for expected_count, version in versions.items():
        building.write_feed_file(
            tmp_path / f"inbox/{expected_count}.parquet", "ticket_sales", [version]
        )
        for job in jobs:
            job.catch_up(
                read_feed_stream(spark, "ticket_sales", str(tmp_path / "inbox"))
            )
            assert job.read().count() == expected_count


@pytest.mark.usefixtures("like_a_cluster")
def test_new_sale_does_not_shuffle_buyer_purchase_history(spark, tmp_path, monkeypatch):
    fans_df = make_feed_df(spark, "fans", [{"fan_id": "F1"}])
    games_df = make_feed_df(
        spark, "games", [{"game_id": "G1", "game_date": day(0)}]
    ).hint("broadcast")
    job = FanProfiles(spark, str(tmp_path), fans_df, games_df, Partitioning(buckets=2))
    *previous_sales, new_sale = (
        sale(f"T{i}") | {"game_id": f"G{i}"} for i in range(300)
    )
    job.apply_batch(make_feed_df(spark, "ticket_sales", previous_sales), 0)
    shuffled_row_counts = plans.track_shuffled_rows(monkeypatch, "tickets")
    job.apply_batch(make_feed_df(spark, "ticket_sales", [new_sale]), 1)
    assert 0 < sum(shuffled_row_counts) < 10
    assert [(row.fan_id, row.games_purchased) for row in job.read().collect()] == [
        ("F1", 300)
    ]
