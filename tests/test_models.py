"""Model tests: holdout accuracy, data leakage, reproducibility and degenerate input."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.models import clusters, demand, forecast, propensity, scorecard
from gatebook.queries import expected, models
from gatebook.sources.editions import VersionedDirectory
from tests import plans
from tests.building import day, make_feed_df, make_df, sale
from tests.comparing import assert_matches_sql, assert_same_rows

OUTCOME_QUERIES = {
    "retention_model": """
        SELECT fan_id, bought_second_half AS returned
        FROM half_season_flags JOIN first_fans USING (fan_id)
        WHERE bought_first_half = 1 AND membership_status IS DISTINCT FROM 'Season Ticket Member'
    """,
    "no_show_model": """
        SELECT transaction_id, s.game_id, (sum(tickets_scanned) = 0)::INT AS no_show
        FROM valid_sales AS s JOIN game_halves USING (game_id)
        JOIN attendance USING (transaction_id)
        WHERE NOT early AND tickets_scanned IS NOT NULL
        GROUP BY ALL
    """,
    "conversion_model": """
        SELECT response_id, campaign_id, converted
        FROM campaign_responses
        SEMI JOIN (
            SELECT campaign_id FROM campaigns WHERE send_date IS NOT NULL
            QUALIFY 2 * row_number() OVER (ORDER BY send_date, campaign_id) > count(*) OVER ()
        ) USING (campaign_id)
        WHERE converted IN (0, 1)
    """,
}


def as_pandas(rows):
    return pd.DataFrame(rows.collect(), columns=rows.columns)


def area_under_curve(outcomes, scores):
    positives = outcomes.sum()
    u_statistic = scores.rank()[outcomes == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(outcomes) - positives)


@pytest.mark.parametrize(
    ("name", "size", "lowest_area"),
    [
        ("retention_model", "sf0.01", 0.64),
        ("no_show_model", "sf0.01", 0.70),
        ("conversion_model", "sf0.1", 0.70),
        # This scale factor has only fifteen campaigns to train on.
        ("conversion_model", "sf0.01", 0.60),
    ],
)
def test_holdout_scores_meet_min_auc_and_match_outcome_mean(
    spark, data_root, tmp_path, name, size, lowest_area
):
    scored_pdf = as_pandas(
        getattr(models, name)(spark, str(data_root / size), str(tmp_path))
    )
    outcomes = scored_pdf.iloc[:, -2]
    scores = scored_pdf.iloc[:, -1]
    auc = area_under_curve(outcomes, scores)
    assert auc >= lowest_area
    assert scores.mean() == pytest.approx(outcomes.mean(), abs=0.03)
    metrics = scorecard.load_metrics(spark, str(tmp_path))
    assert (metrics["rows"], metrics["auc"]) == (
        len(scored_pdf),
        pytest.approx(auc, abs=1e-12),
    )
    assert metrics["mean_predicted"] == pytest.approx(scores.mean(), abs=1e-12)


@pytest.mark.parametrize("season", ["awkward_dir", "tidy_dir", "empty_dir"])
@pytest.mark.parametrize("name", OUTCOME_QUERIES)
def test_scores_every_row_regardless_of_data_quality(
    spark, request, monkeypatch, name, season
):
    data_dir = request.getfixturevalue(season)
    plans.check_every_plan(monkeypatch)
    scored_df = getattr(models, name)(spark, data_dir)
    assert_matches_sql(
        scored_df.drop(scored_df.columns[-1]),
        expected.inline_dependencies(OUTCOME_QUERIES[name]),
        data_dir,
    )
    assert all(0 <= row[-1] <= 1 for row in scored_df.collect())


def update_where(rows, condition, **values):
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


@pytest.fixture(scope="module")
def late_games(awkward):
    return [row.game_id for row in awkward.schedule.where("NOT first_half").collect()]


def test_retention_features_do_not_leak_second_half_data(awkward, late_games):
    def collect_features(sales_df, attendance_df):
        examples_df = propensity.build_retention_examples(
            awkward.fans, awkward.schedule, sales_df, attendance_df
        )
        return examples_df.drop("returned").collect()

    fact_dfs = (awkward.valid_sales, awkward.feeds["attendance"])
    first_half_dfs = [df.where(~F.col("game_id").isin(late_games)) for df in fact_dfs]
    assert_same_rows(collect_features(*first_half_dfs), collect_features(*fact_dfs))


def test_no_show_features_do_not_leak_second_half_scans(awkward, late_games):
    sales_df = awkward.valid_sales
    attendance_df = awkward.feeds["attendance"]

    def collect_features(scans_df):
        examples_df = propensity.build_no_show_examples(
            awkward.fans, awkward.schedule, sales_df, scans_df
        )
        return update_where(examples_df, ~F.col("training"), no_show=None).collect()

    holdout_ids = [
        row.transaction_id
        for row in sales_df.where(F.col("game_id").isin(late_games)).collect()
    ]
    zeroed_scans_df = update_where(
        attendance_df,
        F.col("transaction_id").isin(holdout_ids),
        tickets_scanned=F.col("tickets_scanned") * 0,
    )
    assert_same_rows(collect_features(zeroed_scans_df), collect_features(attendance_df))


def test_conversion_features_do_not_leak_future_responses_or_purchases(awkward):
    def build_examples(sales_df, responses_df):
        return propensity.build_conversion_examples(
            awkward.fans, sales_df, awkward.campaigns, responses_df
        )

    baseline_rows = (
        build_examples(awkward.valid_sales, awkward.campaign_responses)
        .drop("converted")
        .collect()
    )
    is_holdout = F.col("campaign_id").isin(
        {row.campaign_id for row in baseline_rows if not row.training}
    )
    flipped_flags = {
        name: 1 - F.col(name) for name in ("opened", "clicked", "converted")
    }
    last_send_date = awkward.campaigns.agg(F.max("send_date")).first()[0]
    altered_df = build_examples(
        awkward.valid_sales.where(F.col("purchase_date") < F.lit(last_send_date)),
        update_where(awkward.campaign_responses, is_holdout, **flipped_flags),
    )
    assert_same_rows(altered_df.drop("converted").collect(), baseline_rows)


def test_scores_are_reproducible_after_repartition_or_model_reload(
    spark, sample, tmp_path
):
    examples_df = scratch.checkpoint(
        propensity.build_no_show_examples(
            sample.fans, sample.schedule, sample.valid_sales, sample.feeds["attendance"]
        )
    )
    scored_df = propensity.no_show_model(examples_df, str(tmp_path))
    [loaded_model] = scorecard.load(spark, str(tmp_path))
    rescored_df = examples_df.where("NOT training").withColumn(
        "p_no_show", loaded_model.probability()
    )
    refitted_df = propensity.no_show_model(examples_df.repartition(5), str(tmp_path))
    assert set(rescored_df.select(*scored_df.columns).collect()) == set(
        scored_df.collect()
    )
    assert set(refitted_df.collect()) == set(scored_df.collect())


def test_rare_level_of_high_cardinality_feature_affects_score(spark):
    is_rare = F.col("id") < 20
    train_df = spark.range(15_020).select(
        F.when(is_rare, "rare")
        .otherwise(F.format_string("c%d", F.col("id") % 300))
        .alias("channel"),
        (is_rare | (F.floor(F.col("id") / 300) % 10 == 0)).cast("int").alias("bought"),
    )
    model = scorecard.fit(
        train_df, "bought", scorecard.FeatureSpec(numbers=(), labels=("channel",))
    )
    assert len(model.levels) == 301
    assert (
        max(model.levels, key=lambda level: level.weight).shown_as == "channel = rare"
    )
    test_df = make_df(
        spark, "channel string", [("rare",), ("c7",), ("unseen",), (None,)]
    )
    rare_score, *other_scores = (
        score for (score,) in test_df.select(model.probability()).collect()
    )
    assert rare_score > 0.4
    assert other_scores == pytest.approx([0.1] * 3, abs=0.02)


def test_clustering_raises_when_not_converged(awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        clusters.fit_fan_clusters(awkward.segments, str(tmp_path))


def test_clusters_are_compact_converged_and_numbered_by_spend(spark, sample, tmp_path):
    clustered_pdf = as_pandas(clusters.fit_fan_clusters(sample.segments, str(tmp_path)))
    points = clustered_pdf[list(clusters.FEATURE_COLUMNS)].to_numpy()
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1)

    centroids = clustered_pdf.groupby("cluster")[list(clusters.FEATURE_COLUMNS)].mean()
    assert list(centroids.sort_values("z_spend").index) == [1, 2, 3, 4, 5]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered_pdf)), clustered_pdf.cluster - 1
    ]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.28 * (points**2).sum()

    saved_centroids = spark.read.json(
        f"{VersionedDirectory(spark, str(tmp_path)).current()}/cluster_means.json"
    )
    saved_centroids = as_pandas(
        saved_centroids.orderBy("cluster").select(*clusters.FEATURE_COLUMNS)
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids.to_numpy(), abs=1e-8)

    refitted_df = clusters.fit_fan_clusters(
        sample.segments.repartition(7), str(tmp_path)
    )
    assert dict(refitted_df.select("fan_id", "cluster").collect()) == dict(
        zip(clustered_pdf.fan_id, clustered_pdf.cluster, strict=True)
    )


@pytest.mark.parametrize(
    ("spends", "wanted"),
    [
        ([], []),
        ([-5, 0, 0], [1, 1, 1]),
        ([10, 10, 900], [1, 1, 2]),
        ([0, 900_000, 900_001, 900_002, 900_003, 900_003], [1, 2, 3, 4, 5, 5]),
    ],
)
def test_few_or_close_points_use_max_possible_clusters(spark, tmp_path, spends, wanted):
    segments_df = make_df(
        spark,
        "fan_id int, segment string, recency_days int, games_purchased int, total_spend int",
        [(fan_id, "", 3, 7, spend) for fan_id, spend in enumerate(spends)],
    )
    actual_rows = sorted(
        clusters.fit_fan_clusters(segments_df, str(tmp_path)).collect()
    )
    assert [row.cluster for row in actual_rows] == wanted
    assert all(row.z_games == 0 for row in actual_rows)


def assert_margins_fit(spark, games_df, sales_df, output_dir: Path):
    fitted_pdf = as_pandas(
        demand.fit_demand_factors(games_df, sales_df, str(output_dir)).join(
            games_df, "game_id"
        )
    )
    is_regular_game = fitted_pdf.game_type.isna() | (
        fitted_pdf.game_type == "Regular Season"
    )
    levels = {
        "opponent_tier": fitted_pdf.opponent_tier.fillna("none"),
        "weekday": pd.to_datetime(fitted_pdf.game_date).dt.day_name(),
        "theme": is_regular_game.map({True: "Regular Season", False: "Theme Night"}),
    }
    factors_df = spark.read.parquet(
        f"{VersionedDirectory(spark, str(output_dir)).current()}/factors.parquet"
    )
    factors = (
        as_pandas(factors_df).fillna("none").set_index(["dimension", "level"]).factor
    )
    product = fitted_pdf.capacity
    for dimension, level in levels.items():
        totals = fitted_pdf.groupby(level)[["tickets_sold", "fitted_tickets"]].sum()
        assert list(totals.fitted_tickets) == pytest.approx(
            list(totals.tickets_sold), rel=1e-8
        )
        product = product * level.map(factors[dimension])
    assert list(product) == pytest.approx(list(fitted_pdf.fitted_tickets))


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_fitted_demand_matches_sales_for_every_level(spark, request, tmp_path, name):
    season = request.getfixturevalue(name)
    assert_margins_fit(spark, season.games, season.valid_sales, tmp_path)


@pytest.mark.parametrize("count", [1, 4, 12, 30])
def test_demand_fits_sparse_schedules_with_skewed_sales(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    games = [
        {
            "game_id": f"G{i}",
            "game_date": day(int(rng.integers(7))),
            "opponent_tier": rng.choice(["a", "b", "c", None]),
            "game_type": rng.choice(["Retro Night", None]),
            "capacity": int(10 ** rng.uniform(0, 5)),
        }
        for i in range(count)
    ]
    sales = [
        sale("T", game_id=game["game_id"], quantity=int(10 ** rng.uniform(0, 6)))
        for game in games
    ]
    games, sales = make_feed_df(spark, "games", games), make_feed_df(
        spark, "ticket_sales", sales
    )
    assert_margins_fit(spark, games, sales, tmp_path)


def test_demand_is_empty_for_season_without_games(spark, empty_dir):
    assert models.fit_demand_factors(spark, empty_dir).collect() == []


SALES_TO_DATE_SQL = """
    SELECT game_id,
           coalesce(sum(quantity) FILTER (purchase_date <= games.game_date - 14), 0)::BIGINT
               AS sold_by_cutoff,
           coalesce(sum(quantity), 0)::BIGINT AS tickets_sold
    FROM games JOIN game_halves USING (game_id) LEFT JOIN valid_sales USING (game_id)
    WHERE NOT early
    GROUP BY game_id
"""


def test_forecast_errors_are_within_tolerance_and_reported(spark, data_root, tmp_path):
    forecast_pdf = as_pandas(
        models.sell_through_forecast(spark, str(data_root / "sf0.1"), str(tmp_path))
    )
    errors = (
        forecast_pdf.forecast_tickets - forecast_pdf.tickets_sold
    ) / forecast_pdf.tickets_sold.sum()
    assert errors.abs().sum() <= 0.07
    assert abs(errors.sum()) <= 0.02
    metrics = spark.read.json(
        f"{VersionedDirectory(spark, str(tmp_path)).current()}/error.json"
    ).first()
    assert metrics.asDict() == pytest.approx(
        {
            "games": len(forecast_pdf),
            "absolute_error": errors.abs().sum(),
            "bias": errors.sum(),
        }
    )


@pytest.mark.parametrize("season", ["awkward_dir", "tidy_dir", "empty_dir"])
def test_forecast_covers_every_second_half_game(spark, request, monkeypatch, season):
    data_dir = request.getfixturevalue(season)
    plans.check_every_plan(monkeypatch)
    forecast_df = models.sell_through_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.select(*forecast_df.columns[:3]),
        expected.inline_dependencies(SALES_TO_DATE_SQL),
        data_dir,
    )
    assert all(
        row.sold_by_cutoff <= row.forecast_tickets < np.inf
        for row in forecast_df.collect()
    )


def test_forecast_ignores_post_cutoff_and_undated_sales(sample, tmp_path):
    game = sample.schedule.where("NOT first_half").orderBy("game_date").first()
    sales_by_cutoff_df = sample.valid_sales.where(
        F.datediff(F.lit(game.game_date), "purchase_date") >= 14
    )
    full_result, cutoff_result = (
        forecast.backtest(sample.schedule, sales_df, str(tmp_path))
        .where(F.col("game_id") == game.game_id)
        .first()
        for sales_df in (sample.valid_sales, sales_by_cutoff_df.repartition(5))
    )
    assert (
        full_result.forecast_tickets
        == cutoff_result.forecast_tickets
        > full_result.sold_by_cutoff
    )
