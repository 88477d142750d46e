"""Fit models and return their scores. Artifacts go to ``output_dir`` (default: a temp directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook import scratch
from gatebook.models import clusters, demand, forecast, propensity
from gatebook.plans.season import RawSeason, SkipOptions


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch.new_temp_path(spark, "model")


def fit_demand_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit tier, day-of-week and theme factors and compare actual with predicted sales per game."""
    season = RawSeason.open(spark, data_dir)
    return demand.fit_demand_factors(
        season.games, season.valid_sales, _resolve_output_dir(spark, output_dir)
    )


def sell_through_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a two-week-ahead forecast of final sales for each second-half game."""
    season = RawSeason.open(spark, data_dir)
    return forecast.backtest(
        season.schedule, season.valid_sales, _resolve_output_dir(spark, output_dir)
    )


def fan_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five buyer clusters and return them alongside the rule-based segments."""
    segments = RawSeason.open(
        spark, data_dir, SkipOptions.GATES | SkipOptions.HALVES
    ).segments
    return clusters.fit_fan_clusters(segments, _resolve_output_dir(spark, output_dir))


def retention_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each first-half buyer's second-half repurchase probability as of mid-season."""
    season = RawSeason.open(spark, data_dir)
    examples = propensity.build_retention_examples(
        season.fans, season.schedule, season.valid_sales, season.feeds["attendance"]
    )
    return propensity.retention_model(examples, _resolve_output_dir(spark, output_dir))


def no_show_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the no-show probability of each sale for a second-half game."""
    season = RawSeason.open(spark, data_dir)
    examples = propensity.build_no_show_examples(
        season.fans, season.schedule, season.valid_sales, season.feeds["attendance"]
    )
    return propensity.no_show_model(examples, _resolve_output_dir(spark, output_dir))


def conversion_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the conversion probability of each message in the later campaigns."""
    season = RawSeason.open(spark, data_dir)
    examples = propensity.build_conversion_examples(
        season.fans, season.valid_sales, season.campaigns, season.campaign_responses
    )
    return propensity.conversion_model(examples, _resolve_output_dir(spark, output_dir))
