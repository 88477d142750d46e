"""Model registry: maps each model name to its fit, report and score functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gatebook.models import clusters, demand, forecast, propensity
from gatebook.plans.season import RawSeason
from gatebook.queries import models
from gatebook.sources.editions import VersionedDirectory


class ModelSpec(NamedTuple):
    """A model's functions. All take the model directory last; ``fit`` first takes a session and feed directory."""

    fit: Callable[[SparkSession, str, str], DataFrame]
    report: Callable[[SparkSession, str], DataFrame]
    score: Callable[[RawSeason, str], DataFrame]


def _read_model_json(
    name: str, spark: SparkSession, model_dir: str, **options: bool
) -> DataFrame:
    return spark.read.json(
        f"{VersionedDirectory(spark, model_dir).current()}/{name}", **options
    )


def _score_retention(season: RawSeason, model_dir: str) -> DataFrame:
    examples = propensity.build_retention_examples(
        season.fans, season.schedule, season.valid_sales, season.feeds["attendance"]
    )
    return propensity.score_with_saved_model(
        examples, propensity.RETENTION_FEATURES, "p_return", model_dir
    )


def _score_no_shows(season: RawSeason, model_dir: str) -> DataFrame:
    tables = (
        season.fans,
        season.schedule,
        season.valid_sales,
        season.feeds["attendance"],
    )
    examples = propensity.build_no_show_examples(*tables, with_undecided=True)
    return propensity.score_with_saved_model(
        examples, propensity.NO_SHOW_FEATURES, "p_no_show", model_dir
    )


def _score_conversions(season: RawSeason, model_dir: str) -> DataFrame:
    tables = (
        season.fans,
        season.valid_sales,
        season.campaigns,
        season.campaign_responses,
    )
    examples = propensity.build_conversion_examples(*tables, with_undecided=True)
    return propensity.score_with_saved_model(
        examples, propensity.CONVERSION_FEATURES, "p_convert", model_dir
    )


_read_quality_metrics = partial(_read_model_json, "quality.json", multiLine=True)

MODELS = {
    "retention": ModelSpec(
        models.retention_model, _read_quality_metrics, _score_retention
    ),
    "no-show": ModelSpec(models.no_show_model, _read_quality_metrics, _score_no_shows),
    "conversion": ModelSpec(
        models.conversion_model, _read_quality_metrics, _score_conversions
    ),
    "clusters": ModelSpec(
        models.fan_clusters,
        partial(_read_model_json, clusters.MEANS_FILE),
        lambda season, model_dir: clusters.assign_clusters(season.segments, model_dir),
    ),
    "demand": ModelSpec(
        models.fit_demand_factors,
        demand.load_factors,
        lambda season, model_dir: demand.predict_demand(season.games, model_dir),
    ),
    "forecast": ModelSpec(
        models.sell_through_forecast,
        partial(_read_model_json, forecast.ERROR_FILE),
        lambda season, model_dir: forecast.forecast_games(
            season.games, season.valid_sales, model_dir
        ),
    ),
}
