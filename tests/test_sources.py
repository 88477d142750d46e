"""Tests for feed ingestion, CSV exports and versioned table storage."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.jobs import load
from gatebook.jobs.retention import find_superseded_paths
from gatebook.operators import cleaning
from gatebook.queries.index import QUERIES
from gatebook.sources import exports, footers, schemas, storage
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader
from gatebook.sources.keyed_table import KeyedTable, Partitioning
from tests import plans
from tests.building import (
    make_feed_df,
    make_df,
    sale,
    make_valid_season,
    write_feeds,
    write_feed_file,
)

FAN_HEADER = (
    "city,fan_id,age_group,acquisition_channel,membership_status,join_date,note\n"
)


def test_csv_columns_are_matched_by_name_and_only_empty_fields_are_null(
    spark, tmp_path
):
    text = (
        "\ufeff" + FAN_HEADER + '"Söder, ""Old"" \\",F1,NA,,"",2023-10-01,ignored\r\n'
    )
    (tmp_path / "fans.csv").write_text(text, "utf-8")
    [fan] = (
        FeedReader(spark, str(tmp_path))["fans"]
        .select(*schemas.RAW_SCHEMAS["fans"].names)
        .collect()
    )
    assert fan == (
        "F1",
        "NA",
        'Söder, "Old" \\',
        None,
        None,
        date(2023, 10, 1),
        None,
        None,
        None,
    )


def test_deduplication_uses_file_order_without_load_timestamps(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "fans.csv").mkdir()
    for name, row_count in {"a": 300, "b": 500}.items():
        lines = [
            f"Elm,F{n % (row_count // 3)},{name}{n},,,,\n" for n in range(row_count)
        ]
        (tmp_path / "fans.csv" / f"{name}.csv").write_text(FAN_HEADER + "".join(lines))
    fans_df = cleaning.clean_fans(FeedReader(spark, str(tmp_path))["fans"])
    assert fans_df.columns == schemas.PUBLISHED_SCHEMAS["fans"].names
    expected = {f"F{n}": f"a{n}" if n < 100 else f"b{n}" for n in range(166)}
    assert dict(fans_df.select("fan_id", "age_group").collect()) == expected


def test_multiline_option_preserves_newlines_in_csv_fields(spark, tmp_path):
    (tmp_path / "fans.csv").write_text(FAN_HEADER + '"Elm\nPark",F1,,,,,\n')
    assert (
        FeedReader(spark, str(tmp_path), multiline=True)["fans"].first().city
        == "Elm\nPark"
    )


def test_missing_or_malformed_feeds_raise(spark, tmp_path):
    reader = FeedReader(spark, str(tmp_path))
    (tmp_path / "games.csv").write_text("game_id,opponent\n")
    (tmp_path / "fans.csv").write_text(FAN_HEADER + "Elm,F1,,,,last spring,\n")
    with pytest.raises(FileNotFoundError, match="campaigns"):
        reader["campaigns"]
    with pytest.raises(ValueError, match="game_date"):
        reader["games"]
    no_loaded_at_df = make_feed_df(spark, "ticket_sales", []).drop("loaded_at")
    no_loaded_at_df.write.parquet(str(tmp_path / "ticket_sales.parquet"))
    with pytest.raises(ValueError, match="loaded_at"):
        reader["ticket_sales"]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        reader["fans"].collect()


@pytest.mark.parametrize("name", ["clean_ticket_sales", "soft_games", "run_query_pack"])
def test_query_raises_when_parquet_feed_is_missing_column(spark, tmp_path, name):
    data_dir = write_feeds(tmp_path, make_valid_season())
    sales_path = tmp_path / "ticket_sales.parquet"
    pq.write_table(
        pq.read_table(sales_path).rename_columns({"quantity": "seats"}), sales_path
    )
    with pytest.raises(ValueError, match="lacks the columns quantity"):
        QUERIES[name](spark, data_dir)


@pytest.mark.parametrize("faulty", range(3))
def test_read_raises_when_any_part_file_is_missing_column(spark, tmp_path, faulty):
    (tmp_path / "whole").mkdir()
    source_dir = write_feeds(tmp_path / "whole", make_valid_season())
    sales = pq.read_table(f"{source_dir}/ticket_sales.parquet")
    parts_dir = tmp_path / "ticket_sales.parquet"
    parts_dir.mkdir()
    for part in range(3):
        pq.write_table(sales, parts_dir / f"{part}.parquet")
    assert FeedReader(spark, str(tmp_path))["ticket_sales"].count() == 3 * len(sales)

    pq.write_table(
        sales.rename_columns({"quantity": "seats"}), parts_dir / f"{faulty}.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns quantity"):
        FeedReader(spark, str(tmp_path))["ticket_sales"]


@pytest.mark.parametrize("name", ["ticket_sales", "campaign_responses"])
def test_distributed_footer_scan_detects_any_missing_column(spark, tmp_path, name):
    df = make_feed_df(spark, name, make_valid_season()[name])
    schema = schemas.RAW_SCHEMAS[name]
    df.repartition(3).write.partitionBy("fan_id").parquet(str(tmp_path / "sound"))
    no_timestamp_schema = StructType(
        [field for field in schema if field.dataType != schemas.TIMESTAMP]
    )
    missing_df = footers.scan_missing_columns(
        spark, str(tmp_path / "sound"), no_timestamp_schema
    )
    assert missing_df.collect() == [] and plans.get_scan_metric(missing_df) == 0
    assert footers.find_missing_columns(spark, str(tmp_path / "sound"), schema) == []

    (tmp_path / "faulty").mkdir()
    one_row = df.limit(1).toArrow()
    for column in schema.names:
        pq.write_table(
            one_row.drop_columns(column), tmp_path / f"faulty/{column}.parquet"
        )
    missing_df = footers.scan_missing_columns(spark, str(tmp_path / "faulty"), schema)
    assert sorted(row.lacking for row in missing_df.collect()) == sorted(
        [c] for c in schema.names
    )


def test_file_arriving_mid_load_is_deferred_to_next_load(spark, tmp_path, monkeypatch):
    season = make_valid_season()
    reader = FeedReader(spark, str(tmp_path))
    for name in schemas.SEASON_FEEDS:
        (tmp_path / f"{name}.parquet").mkdir()
        write_feed_file(tmp_path / f"{name}.parquet/early.parquet", name, season[name])
    original_write_tables = load.write_tables

    def add_late_file_then_write(*args):
        write_feed_file(
            tmp_path / "ticket_sales.parquet/late.parquet",
            "ticket_sales",
            [sale("late")],
        )
        return original_write_tables(*args)

    monkeypatch.setattr(load, "write_tables", add_late_file_then_write)
    counts_df = load.run(reader, str(tmp_path / "out"), load.Gate.WARN)
    sales_counts = counts_df.filter(F.col("table_name") == "ticket_sales").first()
    assert sales_counts.raw_rows == len(season["ticket_sales"])
    assert (
        spark.table("ticket_sales").filter(F.col("transaction_id") == "late").isEmpty()
    )
    assert reader.snapshot()["ticket_sales"].count() == sales_counts.raw_rows + 1


def test_new_snapshot_validates_newly_added_files(spark, tmp_path):
    reader = FeedReader(spark, str(tmp_path))
    games_df = make_feed_df(spark, "games", make_valid_season()["games"])
    games_df.write.parquet(str(tmp_path / "games.parquet"))
    old_snapshot = reader.snapshot()
    assert old_snapshot["games"].count() == reader["games"].count() == 2

    games_df.drop("capacity").write.mode("append").parquet(
        str(tmp_path / "games.parquet")
    )
    assert old_snapshot["games"].count() == 2
    with pytest.raises(ValueError, match="lacks the columns capacity"):
        reader.snapshot()["games"]


def test_feed_directory_without_parquet_files_raises(spark, tmp_path):
    (tmp_path / "games.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match="no Parquet file"):
        FeedReader(spark, str(tmp_path))["games"]


def test_partitioned_feed_includes_partition_column(spark, tmp_path):
    games_df = make_feed_df(spark, "games", make_valid_season()["games"])
    games_df.write.partitionBy("opponent_tier").parquet(str(tmp_path / "games.parquet"))
    tiers_df = FeedReader(spark, str(tmp_path))["games"].select(
        "game_id", "opponent_tier"
    )
    assert dict(tiers_df.collect()) == {"G1": "Value", "G2": "Marquee"}


def test_csv_exports_round_trip(spark, tmp_path):
    texts = [
        "a,b",
        ' "quoted" ',
        "back\\slash\\",
        "two\r\nlines\n",
        "霧町",
        "#",
        "NA",
        "",
        None,
    ]
    rows = [(text, n, n / 7, Decimal("0.10")) for n, text in enumerate(texts)]
    df = make_df(spark, "text string, id int, rate double, amount decimal(18,2)", rows)
    exports.write_csv(df, str(tmp_path / "out"))
    assert set(
        exports.read_csv(spark, str(tmp_path / "out"), df.schema).collect()
    ) == set(rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_ordered_export_is_sorted_across_part_files(spark, tmp_path):
    exports.write_csv(spark.range(500), str(tmp_path / "out"), [F.desc("id")])
    parts = [
        part.read_text().split() for part in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert len(parts) > 1
    assert [int(value) for part in parts for value in part[1:]] == list(
        range(499, -1, -1)
    )


def test_only_committed_version_becomes_current(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path / "odd [name] {1}"))
    with pytest.raises(FileNotFoundError):
        versioned_dir.current()
    with versioned_dir.draft() as first_path:
        pass
    with pytest.raises(KeyboardInterrupt), versioned_dir.draft() as aborted_path:
        Path(aborted_path).mkdir()
        raise KeyboardInterrupt
    assert versioned_dir.current().endswith(first_path)
    assert find_superseded_paths(spark, versioned_dir.folder) == []

    with versioned_dir.draft() as second_path:
        assert versioned_dir.current().endswith(first_path)
    assert versioned_dir.current().endswith(second_path)
    superseded = [
        Path(path).name for path in find_superseded_paths(spark, str(tmp_path))
    ]
    assert superseded == [Path(first_path).name, Path(aborted_path).name]


def test_pin_uses_fixed_path_and_preserves_all_versions(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    for version in (1, 2, 3):
        with versioned_dir.draft() as draft_path:
            storage.write_text(spark, f"{draft_path}/note", str(version))
        assert versioned_dir.pin() == versioned_dir.pin() == f"{tmp_path}/current"
        assert (tmp_path / "current/note").read_text() == str(version)
    notes = {
        v: storage.read_text(spark, f"{path}/note")
        for v, path in versioned_dir.complete().items()
    }
    assert notes == {1: "1", 2: "2", 3: "3"}
    assert len(find_superseded_paths(spark, str(tmp_path))) == 2


def test_pin_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with VersionedDirectory(spark, str(tmp_path)).draft():
        pass
    with pytest.raises(FileExistsError, match="in the way"):
        VersionedDirectory(spark, str(tmp_path)).pin()


def make_stock_table(spark, table_dir, **options):
    schema = schemas.columns(item=schemas.TEXT, stock=schemas.INT)
    return KeyedTable(spark, str(table_dir), schema, ["item"], **options)


def make_stock_df(spark, **levels):
    return make_df(spark, "item string, stock int", levels.items())


def test_merge_upserts_and_returns_only_changed_rows(spark, tmp_path):
    table = make_stock_table(spark, tmp_path)
    assert table.read().collect() == []
    table.merge(make_stock_df(spark, cap=1, scarf=None, pin=3))
    changes_df = table.merge(make_stock_df(spark, cap=None, scarf=None, flag=4))
    assert set(changes_df.collect()) == {("cap", None, ("cap", 1)), ("flag", 4, None)}
    assert dict(table.read().collect()) == {
        "cap": None,
        "scarf": None,
        "pin": 3,
        "flag": 4,
    }
    assert dict(table.read(as_of=1).collect()) == {"cap": 1, "scarf": None, "pin": 3}


def test_failed_merge_leaves_table_readable(spark, tmp_path):
    table = make_stock_table(spark, tmp_path)
    table.merge(make_stock_df(spark, cap=1))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            make_stock_df(spark, cap=2, pin=5),
            lambda existing, update: F.raise_error("lost"),
        )
    assert dict(table.read().collect()) == {"cap": 1}
    table.merge(make_stock_df(spark, cap=2, pin=5))
    assert dict(table.read().collect()) == {"cap": 2, "pin": 5}


def get_input_dirs(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_read_uses_one_version_per_partition_and_superseded_paths_are_removable(
    spark, tmp_path
):
    table = make_stock_table(spark, tmp_path, partitioning=Partitioning(prefix=1))
    expected = {}
    for i in range(6):
        levels = {"cap": i, f"item{i}": 1}
        table.merge(make_stock_df(spark, **levels))
        expected |= levels
        assert len(get_input_dirs(table.read())) == 2
        assert sorted(table.read().collect()) == sorted(expected.items())

        superseded = {
            Path(urlparse(path).path)
            for path in find_superseded_paths(spark, str(tmp_path))
        }
        assert not superseded & (
            get_input_dirs(table.read()) | get_input_dirs(table.read(as_of=i))
        )
    assert Counter(path.parent.name == "commits" for path in superseded) == {
        True: 4,
        False: 8,
    }


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_stock_table(spark, tmp_path, partitioning=Partitioning(prefix=6))
    initial = {f"item{i:03d}": 0 for i in range(50)}
    table.merge(make_stock_df(spark, **initial))
    original_dirs = get_input_dirs(table.read())
    assert len(original_dirs) == 5

    late_new_and_unchanged = {"item005": 1, "item900": 1, "item020": 0}
    batch_df = make_stock_df(spark, **late_new_and_unchanged)
    matched_df = table.read(among=batch_df.select("item"))
    assert re.search(
        r"PartitionFilters: \[prefix_of_6\S* IN", plans.explained(matched_df)
    )
    assert (
        len(matched_df.collect()) == 2
        and plans.get_scan_metric(matched_df, "numPartitions") == 2
    )

    table.merge(batch_df)
    assert len(get_input_dirs(table.read()) & original_dirs) == 4
    assert sorted(table.read().collect()) == sorted(
        (initial | late_new_and_unchanged).items()
    )
    with pytest.raises(ValueError, match="partitioned by prefix_of_6"):
        make_stock_table(spark, tmp_path).read()


@pytest.mark.usefixtures("like_a_cluster")
def test_merge_does_not_shuffle_unaffected_rows(spark, tmp_path, monkeypatch):
    table = make_stock_table(spark, tmp_path, partitioning=Partitioning(buckets=2))
    initial = {f"item{i}": 0 for i in range(500)}
    batch = {"item7": 1, "new": 1}
    table.merge(make_stock_df(spark, **initial))
    shuffled_row_counts = plans.track_shuffled_rows(monkeypatch, "stock")
    table.merge(make_stock_df(spark, **batch))
    assert 0 < sum(shuffled_row_counts) < 10
    assert sorted(table.read().collect()) == sorted((initial | batch).items())


def test_merge_is_correct_despite_bitmap_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gatebook.operators.joins.BITMAP_WORDS", 1)
    table = make_stock_table(spark, tmp_path, partitioning=Partitioning(buckets=2))
    initial = {f"item{i}": 0 for i in range(200)}
    batch = {f"item{i}": 1 for i in range(160, 300)}
    table.merge(make_stock_df(spark, **initial))
    updates_df = make_stock_df(spark, **batch).union(
        make_stock_df(spark, item160=None, item299=2)
    )
    assert table.merge(updates_df, first_by=F.col("stock")).count() == len(batch)
    assert sorted(table.read().collect()) == sorted((initial | batch).items())
