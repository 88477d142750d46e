"""Check distributed ranks, totals and quantiles against brute force, across many partitions."""

import math
import random
from collections import Counter
from fractions import Fraction
from statistics import median_high, median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatebook.operators import quantiles, ranking
from tests import plans
from tests.building import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

DDL = "id bigint, queue string, value bigint, amount bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    queues = ["hot"] * 5 + ["a", "b", "c", None, None]
    values = [7] * 4 + [None, -1, 0, 3, 9]
    return [
        (n, rng.choice(queues), rng.choice(values), rng.randint(0, 5))
        for n in range(900)
    ]


def test_add_row_numbers_breaks_ties_by_last_column(spark, rows):
    order_by = [F.desc_nulls_last("value"), "id"]
    numbered_df, row_count = ranking.add_row_numbers(
        make_df(spark, DDL, rows).repartition(5), order_by
    )
    expected_rows = sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    )
    assert row_count == len(rows)
    assert {row.id: row.position for row in numbered_df.collect()} == {
        row[0]: position for position, row in enumerate(expected_rows, start=1)
    }


def test_add_row_numbers_spreads_skewed_value_across_partitions(spark, rows):
    numbered_df = ranking.add_row_numbers(
        make_df(spark, DDL, rows), ["value", "id"]
    ).rows
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in numbered_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(rows) / 5


def test_add_row_numbers_handles_empty_input(spark):
    numbered_df, row_count = ranking.add_row_numbers(make_df(spark, DDL, []), ["id"])
    assert (numbered_df.collect(), row_count) == ([], 0)


def test_rank_descending_ranks_ties_equally_and_puts_nulls_last(spark, rows):
    ranked_df = ranking.rank_descending(
        make_df(spark, DDL, rows), F.col("value"), ["id"], "rank"
    )
    values = [row[2] for row in rows if row[2] is not None]
    expected = {
        n: 1 + sum(value is None or other > value for other in values)
        for n, _, value, _ in rows
    }
    assert {row.id: row.rank for row in ranked_df.collect()} == expected


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None] * 40,
        [math.nan, math.inf, 0.0, -0.0, None] * 60 + [n / 7 for n in range(99)] * 2,
    ],
    ids=["nothing", "nulls", "odd doubles"],
)
def test_rank_descending_matches_window_rank_without_join(spark, values):
    df = make_df(spark, "id bigint, value double", list(enumerate(values)))
    ranked_df = ranking.rank_descending(df, F.col("value"), ["id"], "rank").drop(
        "value"
    )
    expected_df = df.select(
        "id", F.rank().over(Window.orderBy(F.desc_nulls_last("value")))
    )
    assert dict(ranked_df.collect()) == dict(expected_df.collect())
    assert "Join" not in plans.get_physical_plan(ranked_df)


def test_running_total_carries_across_range_partitions(spark, rows):
    totals_df = ranking.running_total(
        make_df(spark, DDL, rows), ["queue"], [F.desc("id")], F.col("amount"), "total"
    )
    running_totals, expected = Counter(), {}
    for row_id, queue, _, amount in reversed(rows):
        running_totals[queue] += amount
        expected[row_id] = running_totals[queue]
    assert sorted((row.id, row.total) for row in totals_df.collect()) == sorted(
        expected.items()
    )


def random_clustered_value(rng):
    """Return a random value that is often a duplicate or in the same bucket as many others."""
    return rng.choice(
        [rng.randint(-3, 3), 10**12 + rng.randint(0, 9), rng.randint(1, 10**9)]
    )


@pytest.mark.parametrize("copies", [None, "count"])
def test_find_median_rows_returns_low_and_high_median(spark, copies):
    rng = random.Random(2)
    groups = {
        size: [random_clustered_value(rng) for _ in range(size)]
        for size in [*range(1, 30), 700]
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = make_df(spark, "size int, value bigint", [*rows, (None, 1), (3, None)])
    df = df.groupBy("size", "value").count() if copies else df
    medians_df = quantiles.find_median_rows(
        df, ["size"], F.col("value"), ["value"], copies
    )
    assert sorted(medians_df.collect()) == [
        (size, median_low(values), median_high(values))
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("size", [1, 2, 12, 500])
def test_quantile_matches_linear_interpolation_of_sorted_values(spark, size):
    rng = random.Random(size)
    values = sorted(
        [10**12 + 10**6, *(random_clustered_value(rng) for _ in range(size - 1))]
    )
    df = make_df(spark, "value decimal(18,2)", [(value,) for value in [*values, None]])
    for fraction in (Fraction(0), Fraction(1, 3), Fraction(4, 5), Fraction(1)):
        index, weight = divmod(fraction * (size - 1), 1)
        expected = values[index] + weight * (
            values[index + bool(weight)] - values[index]
        )
        assert quantiles.quantile(df, "value", fraction) == expected


@pytest.mark.parametrize(
    ("values", "wanted"), [([1, 2, 4, 10], Fraction("6.4")), ([], None)]
)
def test_quantile_interpolates(spark, values, wanted):
    spend_df = make_df(spark, "spend decimal(18,2)", [(value,) for value in values])
    assert quantiles.quantile(spend_df, "spend", Fraction(4, 5)) == wanted
