"""Test that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatebook.operators import estimates
from gatebook.queries import expected, fans
from tests.building import day, make_feed_df
from tests.comparing import connect_duckdb

SEASON_FIXTURES = ["awkward_dir", "sample_dir", "empty_dir"]

EXACT_BUYERS_SQL = """
SELECT grouping(club_id, month_sort), club_id, month_sort, count(*), count(DISTINCT fan_id)
FROM valid_sales JOIN labelled_games USING (game_id)
WHERE fan_id IS NOT NULL
GROUP BY CUBE (club_id, month_sort)
HAVING count(*) > 0
"""

BUYER_METRICS_SQL = """
SELECT recency_days, games_purchased, total_spend::DOUBLE AS total_spend,
       if(segment = 'Season Ticket Member', NULL, total_spend::DOUBLE) AS non_member_spend
FROM purchase_segments
WHERE games_purchased > 0
"""


@pytest.mark.parametrize("season", SEASON_FIXTURES)
def test_approx_unique_buyers_within_five_percent(spark, request, season):
    data_dir = request.getfixturevalue(season)
    with connect_duckdb(data_dir) as conn:
        exact = {
            row[:4]: row[4]
            for row in conn.sql(
                expected.inline_dependencies(EXACT_BUYERS_SQL)
            ).fetchall()
        }
    actual = {
        row[:4]: row[4] for row in fans.approx_unique_buyers(spark, data_dir).collect()
    }
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_subtotals_count_distinct_buyers_at_high_cardinality(spark):
    games = [{"game_id": str(n), "game_date": day(0), "club_id": n} for n in range(3)]
    sales_df = spark.range(600_000).select(
        (F.col("id") % 3).cast("string").alias("game_id"),
        (F.col("id") % 200_000).cast("string").alias("fan_id"),
    )
    rows = estimates.approx_unique_buyers(
        sales_df, make_feed_df(spark, "games", games)
    ).collect()
    assert [row.approx_buyers for row in rows] == pytest.approx([200_000] * 8, rel=0.05)


@pytest.mark.parametrize("season", SEASON_FIXTURES)
def test_cut_point_rank_error_within_half_a_percent(spark, request, season):
    data_dir = request.getfixturevalue(season)
    with connect_duckdb(data_dir) as conn:
        buyers_pdf = conn.sql(expected.inline_dependencies(BUYER_METRICS_SQL)).df()
    rows = fans.approx_rfm_cut_points(spark, data_dir).collect()
    assert len(rows) == 16
    for metric, percentile, population, cut_point in rows:
        values = buyers_pdf[metric].dropna().to_numpy(float)
        quantile = percentile / 100
        assert population == len(values)
        if not population:
            assert cut_point is None
            continue
        assert np.sum(values < cut_point) <= (quantile + 0.005) * population + 1
        assert np.sum(values <= cut_point) >= (quantile - 0.005) * population - 1
