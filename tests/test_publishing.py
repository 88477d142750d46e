"""Tests for published table layout, catalog registration, and lookups by fan and game."""

import subprocess
import sys
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gatebook import cli
from gatebook.jobs import catalog, load, records
from gatebook.operators import joins, summaries
from gatebook.operators.measures import evaluate_measures
from gatebook.plans.season import PublishedSeason, SeasonTables
from gatebook.queries import expected
from gatebook.sources import schemas, storage
from gatebook.sources.buckets import BucketSpec
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader
from gatebook.sources.published import FILE_SORT_COLUMNS, AccountType, TableLayout
from tests import plans
from tests.comparing import assert_matches_sql, assert_same_rows


def load_with_skew_threshold(spark, data_dir, output_dir, hot_rows=joins.HOT_ROWS):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_ROWS", hot_rows)
        patch.delattr(storage, "move")
        return load.write_tables(FeedReader(spark, data_dir), str(output_dir)).season


@pytest.fixture(scope="module")
def even(spark, awkward_dir, tmp_path_factory):
    """Load a season with `storage.move` removed, so it cannot rely on directory renames."""
    return load_with_skew_threshold(
        spark, awkward_dir, tmp_path_factory.mktemp("even") / "it's a load"
    )


@pytest.fixture(scope="module")
def lopsided(spark, awkward_dir, tmp_path_factory):
    """Load the same season with a low skew threshold, making its largest accounts hot keys."""
    return load_with_skew_threshold(
        spark, awkward_dir, tmp_path_factory.mktemp("lopsided"), hot_rows=50
    )


def fan_totals(season):
    purchases_df = summaries.aggregate_sales_by_fan_game(season.ticket_sales)
    totals_df = summaries.with_totals(
        season.fans, purchases_df, *summaries.purchase_aggregates()
    )
    totals_df = summaries.with_attendance(totals_df, season.attendance)
    return summaries.with_responses(totals_df, season.campaign_responses)


@pytest.mark.usefixtures("like_a_cluster")
def test_fan_totals_from_published_tables_need_no_shuffle(
    spark, even, lopsided, awkward
):
    ordinary_season = PublishedSeason(spark, lopsided.edition, AccountType.ORDINARY)
    for season in (even, ordinary_season):
        assert "Exchange" not in plans.get_physical_plan(fan_totals(season))
    expected_rows = fan_totals(awkward).collect()
    for season in (even, lopsided):
        assert_same_rows(season.per_fan(fan_totals).collect(), expected_rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_measures_use_bucketed_join_on_fan_id(even, lopsided):
    def aggregate_revenue(season):
        dimensions = ["fan_segments.segment", "fans.age_group"]
        return evaluate_measures(SeasonTables(season), ["ticket_revenue"], dimensions)

    assert plans.count_shuffled_rows(aggregate_revenue(even), "fan_id") == 0
    assert_same_rows(
        aggregate_revenue(even).collect(), aggregate_revenue(lopsided).collect()
    )


def test_large_tables_use_zstd_compression(even, lopsided):
    for season in (even, lopsided):
        files = [
            file
            for name in FILE_SORT_COLUMNS
            for file in getattr(season, name).inputFiles()
        ]
        assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_heavy_accounts_are_stored_separately_without_changing_table_contents(
    even, lopsided
):
    heavy_accounts = set(lopsided.layout.heavy_accounts)
    assert {"F000", None} <= heavy_accounts
    for account_type in AccountType:
        fan_ids = {
            row.fan_id
            for row in lopsided.layout.read("ticket_sales", account_type).collect()
        }
        assert fan_ids and all(
            (fan_id in heavy_accounts) == (account_type is AccountType.HEAVY)
            for fan_id in fan_ids
        )
    for name, df in SeasonTables(lopsided).items():
        assert_same_rows(df.collect(), SeasonTables(even)[name].collect())


def test_large_bucket_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    df = spark.range(0, 40_000, numPartitions=8).select(
        F.lit(1).alias("key"), F.xxhash64("id")
    )
    bucket_spec = BucketSpec("key", 4)
    bucket_spec.append(bucket_spec.gather(df.toDF("key", "payload")), str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) > 4
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("layout", ["even", "lopsided"])
def test_new_session_sees_published_schemas_and_summary_views(
    spark, request, awkward_dir, tmp_path, layout
):
    catalog.run(request.getfixturevalue(layout), str(tmp_path), layout)
    new_session = spark.newSession()
    for name, schema in schemas.PUBLISHED_SCHEMAS.items():
        assert new_session.table(f"{layout}.{name}").schema == schema
    for name in ("game_summary", "fan_summary"):
        assert new_session.catalog.getTable(f"{layout}.v_{name}").tableType == "VIEW"
        assert_matches_sql(
            new_session.table(f"{layout}.v_{name}"), expected.sql(name), awkward_dir
        )
    sales_table = "ticket_sales" if layout == "even" else "ticket_sales_ordinary"
    totals_df = new_session.sql(
        f"SELECT fan_id, sum(quantity) FROM {layout}.{sales_table} GROUP BY fan_id"
    )
    assert "Exchange" not in plans.get_physical_plan(totals_df)


READER_SCRIPT = """
import sys
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
for statement in open(sys.argv[1]).read().split(";")[:-1]:
    spark.sql(statement)
print(*spark.sql("SELECT count(*), sum(total_spend) FROM season.v_fan_summary").first())
"""


def test_republish_replaces_tables_for_current_and_new_processes(
    spark, lopsided, tidy_dir, tmp_path
):
    script_uri = catalog.run(lopsided, str(tmp_path), "season")
    assert (
        cli.execute(
            spark, cli.parse_args(["publish", tidy_dir, str(tmp_path), "season"])
        )
        == 0
    )
    table_names = {
        table.name for table in spark.newSession().catalog.listTables("season")
    }
    assert table_names == set(catalog.CONTROL_TOTAL_EXPRS)
    assert lopsided.ticket_sales.count() > 3

    spark.sql("DROP TABLE season.ticket_sales")
    catalog.restore_catalog(spark, str(tmp_path), "season")
    assert spark.newSession().table("season.ticket_sales").count() == 3

    command = [sys.executable, "-c", READER_SCRIPT, urlparse(script_uri).path]
    stdout = subprocess.check_output(command, cwd=tmp_path, text=True, timeout=300)
    assert stdout.split()[-2:] == ["2", "120.00"]


def test_publish_never_drops_managed_table(spark, even, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.games")
    with pytest.raises(ValueError, match="its own games"):
        catalog.run(even, str(tmp_path), "occupied")
    with pytest.raises(ValueError, match="only letters"):
        catalog.run(even, str(tmp_path), "a`; DROP")
    assert spark.table("occupied.games").count() == 3


@pytest.mark.parametrize("layout", ["even", "lopsided"])
def test_lookup_returns_each_matching_record_once(request, awkward, layout):
    fan_ids = [None, "nobody", "F000", *(f"F{i:03d}" for i in range(0, 60, 2))]
    requested_ids = {"fan": fan_ids, "game": ["G001", "G001", "g002", None]}
    expected_rows = [
        (entity, table, row[0], row.fan_id)
        for entity, tables in records.SOURCE_TABLES.items()
        for table in tables
        for row in getattr(awkward, table).collect()
        if row[f"{entity}_id"] in set(requested_ids[entity]) - {None}
    ]
    season = request.getfixturevalue(layout)
    result_df = records.fetch_records(season, *requested_ids.values())
    assert_same_rows([row[:4] for row in result_df.collect()], expected_rows)
    assert "Exchange" not in plans.get_physical_plan(result_df)
    assert records.fetch_records(season).collect() == []


def test_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    layout = TableLayout(spark, str(tmp_path), 16)
    row_count = 800_000
    key_exprs = {"fan_id": F.col("id") % 99_991, "game_id": F.col("id") % 997}
    columns = [
        key_exprs.get(field.name, F.lit(None)).cast(field.dataType)
        for field in schemas.RAW_SCHEMAS["attendance"]
    ]
    df = (
        spark.range(row_count)
        .select(*columns)
        .toDF(*schemas.RAW_SCHEMAS["attendance"].names)
    )
    layout.append("attendance", layout.gather("attendance", df))
    for key in key_exprs:
        single_id_df = layout.read("attendance").filter(F.col(key) == "17")
        assert (
            single_id_df.collect()
            and plans.get_scan_metric(single_id_df) < row_count / 10
        )
    distant_ids = [str(i) for i in (*range(100, 108), *range(980, 988))]
    multi_id_df = layout.read("attendance").filter(
        records._build_id_filter("game_id", distant_ids)
    )
    assert (
        len(multi_id_df.collect()) > 800 * len(distant_ids)
        and plans.get_scan_metric(multi_id_df) < row_count / 4
    )


def test_lookup_command_saves_records(spark, tidy_dir, tmp_path):
    tables_dir = tmp_path / "tables"
    output_path = tmp_path / "records.parquet"
    with VersionedDirectory(spark, str(tables_dir)).draft() as version_dir:
        load.write_tables(FeedReader(spark, tidy_dir), version_dir)
    args = [
        "lookup",
        str(tables_dir),
        "--fans",
        "F2",
        "--games",
        "G1",
        "--save",
        str(output_path),
    ]
    assert cli.execute(spark, cli.parse_args(args)) == 0
    actual_rows = (
        spark.read.parquet(str(output_path)).select("lookup_by", "record_id").collect()
    )
    assert sorted(actual_rows) == [
        ("fan", "A3"),
        ("fan", "T3"),
        ("game", "A1"),
        ("game", "T1"),
    ]
