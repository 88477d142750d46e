"""Tests for the jobs and CLI: persisted outputs, failure handling and restarts."""

import csv
import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gatebook import cli, scratch
from gatebook.concurrency import map_concurrently
from gatebook.jobs import box_office, dashboard, incremental, load, query_pack, summary
from gatebook.jobs.load import Gate
from gatebook.jobs.refresh import STAGES, RefreshPipeline, StageError
from gatebook.operators import dashboards
from gatebook.plans.season import PublishedSeason, RawSeason, SeasonTables
from gatebook.queries import expected, jobs
from gatebook.sources import schemas
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader
from tests import building
from tests.building import make_feed_df, sale
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb


def command(spark, *argv):
    return cli.execute(spark, cli.parse_args([str(argument) for argument in argv]))


def current(spark, directory):
    return Path(urlparse(VersionedDirectory(spark, str(directory)).current()).path)


def read_csv_rows(directory):
    rows = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def refreshed(spark, tidy_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    assert command(spark, "refresh", tidy_dir, output_dir) == 0
    return output_dir


def test_refresh_writes_outputs_for_every_stage(spark, refreshed):
    sales = read_csv_rows(current(spark, refreshed / "tables") / "csv/ticket_sales.csv")
    assert [row["transaction_id"] for row in sales] == ["T1", "T2", "T3"]

    quality_report = (current(spark, refreshed / "quality") / "report.md").read_text()
    assert quality_report.count("| PASS |") == 16
    assert "highest sell-through 30.0%" in quality_report

    [json_path] = (current(spark, refreshed / "key_numbers") / "key_numbers.json").glob(
        "*.json"
    )
    key_numbers = json.loads(json_path.read_text())
    assert (key_numbers["weak_sponsors"], key_numbers["paid_roi"]) == (
        ["Acorn Bank"],
        None,
    )

    summary_text = (current(spark, refreshed / "summary") / "summary.md").read_text()
    assert "$120 from 2 games" in summary_text
    assert "a repeat attendee spends $80 and a first-time buyer n/a" in summary_text
    assert "The best single campaign, Autumn, reaches 3.0 at $10.00" in summary_text
    assert "If 25% of them go at 20% off: $72." in summary_text
    assert len(list(current(spark, refreshed / "results").glob("*.csv"))) == 12
    assert (
        len(list(current(spark, refreshed / "dashboard").glob("*.parquet"))) == 16 + 3
    )

    weakest_games = read_csv_rows(
        current(spark, refreshed / "report") / "weakest_games.csv"
    )
    assert [row["opponent"] for row in weakest_games] == [
        ' Söder, "the Herons"',
        "Owls",
    ]


def test_loading_csv_exports_reproduces_tables_and_sql_views(
    spark, refreshed, tmp_path
):
    assert (
        command(spark, "load", current(spark, refreshed / "tables") / "csv", tmp_path)
        == 0
    )
    original, reloaded = (
        PublishedSeason.open(spark, f"{root}/tables") for root in (refreshed, tmp_path)
    )
    for name, df in SeasonTables(reloaded).items():
        assert_same_rows(df.collect(), SeasonTables(original)[name].collect())
    totals_df = spark.sql(
        "SELECT sum(tickets_sold), (SELECT sum(tickets_purchased) FROM v_fan_summary), "
        "(SELECT sum(quantity) FROM ticket_sales) FROM v_game_summary"
    )
    assert totals_df.collect() == [(4, 4, 4)]


@pytest.mark.usefixtures("like_a_cluster")
def test_load_audit_counts_match_reference_sql(spark, awkward_dir, tmp_path):
    assert command(spark, "load", awkward_dir, tmp_path) == 1
    assert VersionedDirectory(spark, str(tmp_path / "tables")).latest() is None
    lines = (
        (current(spark, tmp_path / "quality") / "cleaning_audit.json")
        .read_text()
        .splitlines()
    )
    with connect_duckdb(awkward_dir) as conn:
        expected_rows = conn.sql(expected.sql("cleaning_audit")).fetchall()
    assert [tuple(json.loads(line).values()) for line in lines] == sorted(expected_rows)


def test_refresh_resumes_reruns_stale_stages_and_enforces_quality_gate(
    spark, tmp_path, monkeypatch
):
    season = building.make_valid_season()
    feeds = FeedReader(spark, building.write_feeds(tmp_path / "raw", season))
    output_dir = tmp_path / "out"
    pipeline = RefreshPipeline(feeds, str(output_dir))

    def simulate_cluster_failure(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StageError, match="dashboard stage"
    ):
        patch.setattr(
            dashboard.figures, "recommended_actions", simulate_cluster_failure
        )
        pipeline.run()
    assert VersionedDirectory(spark, str(output_dir / "dashboard")).latest() is None
    assert not (output_dir / "report").exists()
    assert pipeline.run() == ["dashboard", "report"]
    assert pipeline.run() == []

    published_dir = current(spark, output_dir / "tables")
    orphan_sale = sale("T4", fan_id="nobody")
    building.write_feed_file(
        tmp_path / "raw/ticket_sales.parquet",
        "ticket_sales",
        [*season["ticket_sales"], orphan_sale],
    )
    with pytest.raises(
        StageError, match="load stage.*fans and games; Gate records and sales"
    ):
        pipeline.run()
    assert current(spark, output_dir / "tables") == published_dir
    assert (current(spark, output_dir / "quality") / "report.md").read_text().count(
        "| FAIL |"
    ) == 2

    assert RefreshPipeline(feeds, str(output_dir), Gate.WARN).run() == list(STAGES)
    assert ("ticket_sales", 4, 4) in load.manifest(spark, str(output_dir)).collect()


def test_query_pack_exports_results_and_logs_failing_sql_file(
    spark, refreshed, tmp_path, caplog
):
    sql_dir = tmp_path / "sql"
    output_dir = tmp_path / "out"
    sql_dir.mkdir()
    (sql_dir / "00_notes.sql").write_text("not a report")
    (sql_dir / "20_seats.sql").write_text(
        "SELECT round_ratio(sum(quantity), 3, 2) FROM Ticket_Sales;"
    )
    (sql_dir / "21_nobody.sql").write_text(
        "SELECT fan_id, city FROM fans WHERE age > 500"
    )
    (sql_dir / "22_blank.sql").write_text("SELECT age FROM fans")
    args = ["query-pack", refreshed / "tables", output_dir, "--sql", sql_dir]
    expected_manifest = [("20_seats", 1, 1), ("21_nobody", 0, 2), ("22_blank", 2, 1)]

    assert command(spark, *args) == 0
    assert (
        sorted(query_pack.manifest(spark, str(output_dir)).collect())
        == expected_manifest
    )
    (sql_dir / "23_typo.sql").write_text("SELECT colour FROM fans")
    assert command(spark, *args) == 1
    assert "23_typo.sql failed" in caplog.text
    assert (
        sorted(query_pack.manifest(spark, str(output_dir)).collect())
        == expected_manifest
    )


def test_query_pack_stops_after_first_failure(spark, refreshed, tmp_path):
    statements = {
        "03_later": "SELECT 1",
        "02_bad": "SELECT string(raise_error(fan_id)) FROM fans",
        "01_good": "SELECT game_id FROM v_game_summary",
    }
    season = PublishedSeason.open(spark, f"{refreshed}/tables")
    with pytest.raises(query_pack.ReportError, match="02_bad.sql"):
        query_pack.run_statements(season, statements, str(tmp_path))
    assert [path.parent.name for path in tmp_path.glob("*/*/_SUCCESS")] == [
        "01_good.csv"
    ]
    assert not list(tmp_path.glob("*/03_later.csv"))


def test_sliced_pages_match_pages_built_from_filtered_tables(
    spark, awkward_dir, tmp_path
):
    season = load.write_tables(
        FeedReader(spark, awkward_dir), f"{tmp_path}/tables"
    ).season
    slicers = dashboard.Slicers(
        day_types=["Weekday"],
        age_groups=["18-24", "65+"],
        channels=["Email", "SMS"],
        sponsor_tiers=["Marquee", "Standard"],
    )
    filters_by_page = {
        2: ("games", "day_type = 'Weekday'"),
        3: ("fans", "age_group IN ('18-24', '65+')"),
        4: ("campaigns", "channel IN ('Email', 'SMS')"),
        5: ("games", "opponent_tier IN ('Marquee', 'Standard')"),
    }
    dashboard.run_sliced(season, f"{tmp_path}/out", slicers)

    def assert_dataset_matches(dataset):
        name, page = dataset
        (dimension, condition), tables = filters_by_page[page], dict(
            SeasonTables(season)
        )
        key = schemas.PRIMARY_KEYS[dimension]
        key_filter = F.col(key).isin(
            [row[key] for row in tables[dimension].filter(condition).collect()]
        )
        tables |= {
            table: df.filter(key_filter)
            for table, df in tables.items()
            if key in df.columns
        }
        stored_rows = spark.read.parquet(
            f"{tmp_path}/out/current/{name}.parquet"
        ).collect()
        assert stored_rows
        assert_same_rows(stored_rows, getattr(dashboards, name)(tables).collect())

    map_concurrently(
        spark,
        assert_dataset_matches,
        (dashboard.SLICED_DATASET_PAGES | dashboard.EXTRA_DATASET_PAGES).items(),
    )
    totals = dashboard.control_totals(spark, f"{tmp_path}/out").collect()
    comparable_totals = [
        row
        for row in totals
        if row[0] not in ("sell_through_matrix", "retention_targets")
    ]
    assert len(totals) == 14
    assert all(row.control_total > 0 for row in totals)
    # Messages to unknown fans have no segment, so only page 4 has two different totals.
    assert sorted(
        page for page, _ in {(row.page, row[-1]) for row in comparable_totals}
    ) == [2, 3, 4, 4, 5]


def test_slicers_matching_no_rows_produce_zero_totals(spark, refreshed, tmp_path):
    no_match_args = [
        "--months",
        "May 1999",
        "--cities",
        "Nowhere",
        "--campaign-types",
        "None",
    ]
    args = [refreshed / "tables", tmp_path, *no_match_args, "--sponsors", "Nobody"]
    assert command(spark, "slice-dashboard", *args) == 0
    totals = dashboard.control_totals(spark, str(tmp_path)).collect()
    assert sorted(totals) == sorted(
        (*dataset, 0, 0) for dataset in dashboard.SLICED_DATASET_PAGES.items()
    )


@pytest.mark.parametrize(
    ("model", "shown", "scored"),
    [
        ("retention", "auc", ["F1"]),
        ("no-show", "auc", ["T1", "T2", "T3", "T4"]),
        ("conversion", "auc", ["R1", "R2"]),
        ("clusters", "z_spend", ["F1", "F2"]),
        ("demand", "factor", ["G1", "G2"]),
        ("forecast", "absolute_error", ["G1", "G2"]),
    ],
)
def test_saved_model_scores_new_rows_after_scratch_cleanup(
    spark, sample_dir, tmp_path, capsys, model, shown, scored
):
    with scratch.scope(spark):
        assert command(spark, "fit", model, sample_dir, tmp_path / "model") == 0
    assert shown in capsys.readouterr().out

    new_season = building.make_valid_season()
    new_season["ticket_sales"].append(sale("T4", game_id="G2"))
    new_season["campaign_responses"].append(
        {"response_id": "R2", "campaign_id": "C1", "fan_id": "F2"}
    )
    paths = [building.write_feeds(tmp_path / "newer", new_season), tmp_path / "model"]
    assert (
        command(spark, "score", model, *paths, "--save", tmp_path / "scores.parquet")
        == 0
    )
    rows = spark.read.parquet(str(tmp_path / "scores.parquet")).collect()
    assert sorted(row[0] for row in rows) == scored
    assert all(row[-1] > 0 for row in rows)


def test_cli_runs_measures_and_queries(spark, refreshed, tidy_dir, tmp_path):
    slice_args = ["--by", "games.day_type", "--filter", "fans.city", "Alder", "Elm"]
    args = ["measures", refreshed / "tables", "tickets_sold", *slice_args]
    assert command(spark, *args, "--save", tmp_path / "sold.csv") == 0
    actual = {
        row["day_type"]: row["tickets_sold"]
        for row in read_csv_rows(tmp_path / "sold.csv")
    }
    assert actual == {"Weekday": "2", "Weekend": "1"}
    assert command(spark, "query", "demand_index", tidy_dir) == 0
    assert command(spark, "query", "demand_index", tmp_path) == 1


@pytest.mark.parametrize(
    ("name", "source"),
    [("key-numbers", "tables"), ("summary", "tables"), ("report", "results")],
)
def test_individual_stages_run_from_stored_outputs(
    spark, refreshed, tmp_path, name, source
):
    assert command(spark, name, refreshed / source, tmp_path) == 0
    output_names = {path.name for path in current(spark, tmp_path).iterdir()}
    refresh_dir = current(spark, refreshed / name.replace("-", "_"))
    assert output_names == {path.name for path in refresh_dir.iterdir()}


def test_cli_stream_processes_files_in_micro_batches(
    spark, refreshed, tmp_path, capsys
):
    for i, row in enumerate(building.make_valid_season()["ticket_sales"]):
        building.write_feed_file(
            tmp_path / f"in/ticket_sales/{i}.parquet", "ticket_sales", [row]
        )
    paths = [tmp_path / "in", refreshed / "tables", tmp_path / "live"]
    assert command(spark, "live-games", *paths, "--files-per-batch", 2) == 0
    assert (
        len(VersionedDirectory(spark, str(tmp_path / "live/games/commits")).complete())
        == 2
    )
    assert "|G2|2|3|80.00|0|0.3|" in capsys.readouterr().out.replace(" ", "")


def test_quarantined_box_office_rows_preserve_source_file_and_raw_text(
    spark, awkward_dir, tmp_path
):
    assert command(spark, "box-office", awkward_dir, tmp_path) == 0
    quarantined = (
        box_office.read(spark, str(tmp_path)).rejected.drop("status").collect()
    )
    assert quarantined
    assert set(quarantined) <= set(
        FeedReader(spark, awkward_dir)["box_office_csv"].collect()
    )


@pytest.mark.parametrize(("season", "segments"), [("awkward_dir", 7), ("empty_dir", 0)])
def test_summary_figures_match_recommended_actions(spark, request, season, segments):
    data_dir = request.getfixturevalue(season)
    summary_df = jobs.executive_summary(spark, data_dir)
    assert summary_df.schema == summary.SUMMARY_SCHEMA
    sections = [row.section for row in summary_df.collect()]
    counts = [
        sections.count(name)
        for name in ("Headlines", "Insights", "Actions", "Segments")
    ]
    assert counts == [10, 5, 6, segments]
    expected_sql = (
        "SELECT action_no AS position, sizing AS figure FROM recommended_actions"
    )
    actions_df = summary_df.filter("section = 'Actions'").select("position", "figure")
    assert_matches_sql(actions_df, expected.inline_dependencies(expected_sql), data_dir)


def test_merge_keeps_earliest_records_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    rows = sorted(
        building.make_edge_case_season()["ticket_sales"],
        key=lambda row: row["loaded_at"],
    )
    table = incremental.get_sales_table(spark, str(tmp_path))
    for batch in (rows[800:], [], rows[:300], rows[200:900]):
        incremental.merge_first_seen(table, make_feed_df(spark, "ticket_sales", batch))
    assert incremental.merge_first_seen(
        table, make_feed_df(spark, "ticket_sales", rows)
    ).isEmpty()
    expected_sql = expected.inline_dependencies(
        "SELECT * EXCLUDE (loaded_at) FROM first_sales"
    )
    assert_matches_sql(table.read().drop("loaded_at"), expected_sql, awkward_dir)


def test_segment_upsert_reports_changes_and_is_idempotent(spark, awkward_dir, tmp_path):
    feeds = FeedReader(spark, awkward_dir)
    table = incremental.get_segment_table(spark, str(tmp_path))
    table.merge(incremental.get_season_as_of(feeds, date(2024, 2, 1)).segments)
    existing = {fan_id: tuple(values) for fan_id, *values in table.read().collect()}
    with connect_duckdb(awkward_dir) as conn:
        latest_rows = (
            conn.sql(expected.sql("fan_segments"))
            .select(*table.schema.names)
            .fetchall()
        )

    def get_expected_change(fan_id, *values):
        if fan_id not in existing:
            return None, "inserted"
        return existing[fan_id][0], (
            "unchanged" if existing[fan_id] == values else "updated"
        )

    segments_df = RawSeason(spark, feeds).segments
    changes = incremental.upsert_segments(table, segments_df).collect()
    assert {row.change for row in changes} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        changes, [(*row, *get_expected_change(*row)) for row in latest_rows]
    )
    rerun_changes = incremental.upsert_segments(table, segments_df).collect()
    assert_same_rows(
        rerun_changes, [(*row, row[1], "unchanged") for row in latest_rows]
    )
