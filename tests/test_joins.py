"""Test the range join, bitmap prefilter and hot key detection against plain Python results."""

import random

import pytest
from pyspark.sql import functions as F

from gatebook.operators import joins
from tests.building import day, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_range_join_matches_nested_loop_reference(spark):
    rng = random.Random(0)
    keys = ["a", "b", None]
    days = [None, *map(day, range(12))]
    intervals = [(i, rng.choice(keys), *rng.choices(days, k=2)) for i in range(80)]
    points = [(i, rng.choice(keys), rng.choice(days)) for i in range(60)]
    joined_df = joins.range_join(
        make_df(spark, "span int, key string, opens date, closes date", intervals),
        make_df(spark, "point int, key string, on date", points),
        ["key"],
        first="opens",
        last="closes",
        day="on",
    )
    assert sorted(joined_df.select("span", "point").collect()) == [
        (interval_id, point_id)
        for interval_id, key, start, end in intervals
        for point_id, point_key, date in points
        if key
        and key == point_key
        and date
        and (start or date) <= date <= (end or date)
    ]


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1 << 12, 130)])
def test_bitmap_prefilter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    candidates = joins.prefilter_by_bitmap(
        spark.range(10_000), spark.range(0, 10_000, 100), "id"
    ).collect()
    assert set(range(0, 10_000, 100)) <= {row.id for row in candidates}
    assert len(candidates) <= most


def test_sampling_detects_hot_keys_including_null(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 5000)
    skewed_key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 5 > 0, F.col("id"))
    df = spark.range(120_000).select(skewed_key.alias("key"))
    assert joins.find_hot_keys(df, "key") == [-1, None]
    counts = [
        df.filter(~joins.null_safe_isin("key", hot_keys)).count()
        for hot_keys in ([], [-1], [-1, None])
    ]
    assert counts == [120_000, 80_000, 64_000]
