"""Tests for the scalability, skew handling and fault tolerance that the jobs rely on."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.concurrency import map_concurrently, shared_property
from gatebook.jobs import load
from gatebook.operators import audiences, cleaning, segmentation
from gatebook.operators.joins import lookup
from gatebook.plans.season import RawSeason
from gatebook.queries import fans, marketing
from gatebook.queries.index import QUERIES
from gatebook.sources import storage
from gatebook.sources.feeds import FeedReader
from tests import plans


def test_assert_scalable_rejects_unscalable_plans(spark):
    df = spark.range(0, 10, numPartitions=2)
    global_window_df = df.withColumn(
        "n", F.row_number().over(Window.orderBy(F.desc("id")))
    )
    for unscalable_df in (global_window_df, df.crossJoin(df), df.coalesce(1)):
        with pytest.raises(AssertionError):
            plans.assert_scalable(unscalable_df)


def test_duplicate_keys_are_dropped_before_shuffle(spark, awkward_dir):
    deduped_df = cleaning.deduplicate_by_arrival(
        FeedReader(spark, awkward_dir)["ticket_sales"], "transaction_id"
    )
    pre_shuffle_plan = plans.get_physical_plan(deduped_df).split(
        "Exchange hashpartitioning"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(5000).groupBy((F.col("id") % 500).alias("key")).count()
    joined_df = lookup(skewed_df, lookup_df, ["key"], how)
    result_df = joined_df.groupBy("key").agg(
        *[F.max(name) for name in joined_df.columns]
    )
    result_df.collect()
    assert "skew=true" in plans.get_physical_plan(result_df)


def test_scans_prune_unused_columns(spark, awkward_dir):
    plan = plans.explained(fans.first_seen_date(spark, awkward_dir))
    assert "purchase_date" in plan
    assert not any(
        column in plan for column in ("city", "purchase_channel", "ticket_revenue")
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_fans_are_shuffled_once_for_cleaning_and_join(spark, awkward_dir):
    plan = plans.get_physical_plan(fans.first_seen_date(spark, awkward_dir))
    # One shuffle for the fans, one to deduplicate the sales and one to aggregate them.
    assert plan.count("Exchange ") == 3


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    plan = plans.explained(marketing.last_touch_attribution(spark, awkward_dir))
    assert "EqualTo(clicked,1)" in plan


def list_staged_dirs(spark):
    return set(storage.find(spark, scratch.get_root_dir(spark), "staged-*"))


def get_staged_columns(spark, action):
    """Run `action` and return the column names of all tables it leaves staged in scratch."""
    dirs_before = list_staged_dirs(spark)
    action()
    new_dirs = list_staged_dirs(spark) - dirs_before
    return {name for path in new_dirs for name in spark.read.parquet(path).columns}


@pytest.mark.parametrize("name", ["revenue_by_ticket_type", "campaign_rollup"])
def test_revenue_totals_stage_counts_instead_of_sales(spark, awkward_dir, name):
    staged_columns = get_staged_columns(
        spark, lambda: QUERIES[name](spark, awkward_dir)
    )
    assert "count" in staged_columns
    assert not staged_columns & {"transaction_id", "fan_id"}


def test_load_writes_sales_without_staging(spark, awkward_dir, tmp_path):
    feeds = FeedReader(spark, awkward_dir)
    staged_columns = get_staged_columns(
        spark, lambda: load.write_tables(feeds, str(tmp_path))
    )
    assert not staged_columns & {"transaction_id", "ticket_revenue"}


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("upsell_candidates", ["rfm_columns", "split_season"]),
        ("segment_profile", ["rfm_columns", "split_season"]),
        ("win_back_opportunity", ["rfm_columns", "split_season"]),
        ("segment_value", ["split_season"]),
        ("rfm_scores", ["split_season"]),
    ],
)
def test_query_skips_unnecessary_sorts(spark, tidy_dir, monkeypatch, name, unused):
    for step in unused:
        monkeypatch.delattr(segmentation, step)
    QUERIES[name](spark, tidy_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_cleaning_audit_scans_each_feed_once(spark, awkward_dir):
    plan = plans.get_physical_plan(QUERIES["cleaning_audit"](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("hashpartitioning(transaction_id")) == (
        3,
        1,
    )


@pytest.mark.parametrize("name", ["game_bound_violations", "fan_engagement"])
def test_reused_sales_are_deduplicated_upfront(spark, tidy_dir, name):
    assert "ticket_sales.parquet" not in plans.explained(QUERIES[name](spark, tidy_dir))


def test_weighted_sample_prefilters_rows_before_sorting(spark, monkeypatch):
    sorted_row_counts = []
    original_running_total = audiences.running_total

    def running_total_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_running_total(df, *args)

    monkeypatch.setattr(audiences, "running_total", running_total_spy)
    candidates_df = spark.range(100_000).selectExpr(
        "id", "0 AS list", "1 AS weight", "200 AS size"
    )
    assert (
        audiences.weighted_sample(candidates_df, "list", "id", "weight", "size").count()
        == 200
    )
    assert 200 <= sum(sorted_row_counts) < 230


def test_closing_season_removes_only_its_own_staged_tables(spark, tidy_dir):
    unrelated_df = scratch.stage(spark.range(3))
    dirs_before = list_staged_dirs(spark)
    with RawSeason.open(spark, tidy_dir) as season:
        assert season.fan_segments.count() == 2
        assert list_staged_dirs(spark) > dirs_before
    assert list_staged_dirs(spark) == dirs_before
    assert unrelated_df.count() == 3


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_root_dir(cluster_session) == "hdfs:///shared"


def test_cluster_never_falls_back_to_local_scratch_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_root_dir(make_fake_session("yarn", {}))


def test_staged_table_is_deleted_on_context_exit(spark):
    with scratch.staged(spark.range(3)) as df:
        files = df.inputFiles()
        assert df.count() == 3
    assert files
    assert not any(storage.exists(spark, file) for file in files)


def test_checkpoint_chain_keeps_only_latest_checkpoint(spark):
    chain = scratch.CheckpointChain()
    df = spark.range(3)
    dirs_before = list_staged_dirs(spark)
    for _ in range(3):
        df = chain.stage(df.union(df))
    assert (df.count(), len(list_staged_dirs(spark) - dirs_before)) == (24, 1)


def test_shared_property_is_computed_once_across_threads(spark):
    barrier = threading.Barrier(4)

    class Owner:
        @shared_property
        def table(self):
            threading.Event().wait(0.05)
            return object()

    def read_property(owner):
        barrier.wait()
        return owner.table

    assert len(set(map_concurrently(spark, read_property, [Owner()] * 4))) == 1


def test_map_concurrently_raises_first_failure_in_input_order(spark):
    with pytest.raises(ValueError, match="'two'"):
        map_concurrently(spark, int, ["1", "two", "three"])
