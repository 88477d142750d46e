"""Forecast a game's final ticket sales while there is still time to promote it.

Tickets sold after a game's cutoff are regressed on its sales pace to date and on its capacity by
type of game. The regression is refitted for every cutoff, using only the games played and the
sales dated by then, which prevents look-ahead bias. ``sales`` must contain only valid sales.
"""

from __future__ import annotations

import json
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.functions import calendar
from gatebook.functions.arithmetic import WHOLE_DECIMAL_TYPE, flag, ratio
from gatebook.operators.joins import lookup, union_by_name
from gatebook.sources import exports, storage
from gatebook.sources.editions import VersionedDirectory

LEAD_DAYS = 14
ERROR_FILE = "error.json"

_MODEL_FILE = "model.json"

# A small ridge penalty, scaled to each feature's magnitude, stabilizes the fit on few games.
_RIDGE_PENALTY = 0.003


def _features() -> list[Column]:
    """Return the regression features. Pace excludes season plans, which sell before the season."""
    pace = F.col("pace")
    seats = F.greatest("capacity", F.lit(0))
    indicators = [
        calendar.day_name("game_date").isin(*labels.WEEKEND_DAYS),
        calendar.is_theme_night("game_type"),
        F.col("opponent_tier") == labels.TIERS[0],
        F.col("opponent_tier") == labels.TIERS[-1],
    ]
    return [
        pace,
        pace * flag(seats == 0),
        seats,
        *(seats * flag(indicator) for indicator in indicators),
    ]


def _build_cutoff_snapshots(
    games: DataFrame, sales: DataFrame, lead_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return a snapshot of each game as of its ``cutoff``, and the tickets sold by game and day."""
    with_cutoff = games.withColumn("cutoff", F.date_sub("game_date", lead_days))
    outside_plan = ~F.col("ticket_type").eqNullSafe(labels.SEASON_TICKET)
    daily_totals = sales.groupBy("game_id", "purchase_date").agg(
        F.sum("quantity").alias("tickets"),
        F.sum(F.when(outside_plan, F.col("quantity"))).alias("outside_plan"),
    )
    daily_sales = scratch.stage(
        lookup(
            daily_totals, with_cutoff.select("game_id", "cutoff"), ["game_id"], "inner"
        )
    )
    is_by_cutoff = F.col("purchase_date") <= F.col("cutoff")
    totals = daily_sales.groupBy("game_id").agg(
        F.sum(F.when(is_by_cutoff, F.col("tickets"))).alias("sold_by_cutoff"),
        F.sum(F.when(is_by_cutoff, F.col("outside_plan"))).alias("pace"),
        F.sum("tickets").alias("tickets_sold"),
    )
    snapshots = with_cutoff.join(totals, "game_id", "left").fillna(
        0, totals.columns[1:]
    )
    return scratch.stage(snapshots), daily_sales.drop("cutoff")


def _fit_weights_by_cutoff(
    snapshots: DataFrame, daily_sales: DataFrame
) -> dict[str, list[float]]:
    """Solve the regression as of every cutoff, collecting only daily aggregates to the driver.

    A game's features enter the fit on its game date, and each post-cutoff sale on the later of the
    game date and its purchase date. The sums are exact integers, so summation order has no effect.
    """
    features = [feature.cast(WHOLE_DECIMAL_TYPE) for feature in _features()]
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    late_sales = lookup(daily_sales, snapshots, ["game_id"], "inner").filter(
        "purchase_date > cutoff"
    )
    events = union_by_name(
        [
            snapshots.groupBy(F.col("game_date").alias("day")).agg(
                F.array(*[F.sum(features[i] * features[j]) for i, j in pairs]).alias(
                    "products"
                )
            ),
            late_sales.groupBy(
                F.greatest("game_date", "purchase_date").alias("day")
            ).agg(
                F.array(
                    *[F.sum(feature * F.col("tickets")) for feature in features]
                ).alias("outcomes")
            ),
            snapshots.select(
                F.col("cutoff").alias("day"), F.lit(True).alias("due")
            ).distinct(),
        ]
    )

    xtx_upper = np.zeros((len(features),) * 2)
    xty = np.zeros(len(features))
    weights = {}
    for event in sorted(
        events.collect(), key=lambda event: (event.day, bool(event.due))
    ):
        if event.products:
            xtx_upper[np.triu_indices(len(features))] += np.array(event.products, float)
        elif event.outcomes:
            xty += np.array(event.outcomes, float)
        else:
            xtx_ridge = (
                xtx_upper
                + np.triu(xtx_upper, 1).T
                + np.diag(_RIDGE_PENALTY * xtx_upper.diagonal() + 1e-9)
            )
            weights[event.day.isoformat()] = np.linalg.solve(xtx_ridge, xty).tolist()
    return weights


def _forecast(snapshots: DataFrame, weights: Column) -> DataFrame:
    terms = F.zip_with(
        F.array(*_features()), weights, lambda feature, weight: feature * weight
    )
    remaining_tickets = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    forecast_tickets = F.col("sold_by_cutoff") + F.greatest(
        remaining_tickets, F.lit(0.0)
    )
    return snapshots.select(
        "game_id",
        "sold_by_cutoff",
        "tickets_sold",
        forecast_tickets.alias("forecast_tickets"),
        ratio(forecast_tickets, "capacity").alias("forecast_sell_through"),
    )


def backtest(
    schedule: DataFrame, sales: DataFrame, output_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Forecast every second-half game as of its cutoff; save the error metrics and latest weights.

    A forecast is never below the tickets sold by the cutoff, and equals that number if no game has
    been played yet. Both error metrics are fractions of the total tickets sold.
    """
    spark = schedule.sparkSession
    snapshots, daily_sales = _build_cutoff_snapshots(schedule, sales, lead_days)
    weights = _fit_weights_by_cutoff(snapshots, daily_sales)
    weights_map = F.from_json(F.lit(json.dumps(weights)), "map<string, array<double>>")
    forecasts = _forecast(
        snapshots.filter("NOT first_half"), weights_map[F.col("cutoff").cast("string")]
    )

    error = F.col("forecast_tickets") - F.col("tickets_sold")
    total_sold = F.sum("tickets_sold")
    metrics = forecasts.agg(
        F.count("*").alias("games"),
        ratio(F.sum(F.abs(error)), total_sold).alias("absolute_error"),
        ratio(F.sum(error), total_sold).alias("bias"),
    )
    latest_weights = weights[max(weights)] if weights else [0.0] * len(_features())
    with VersionedDirectory(spark, output_dir).draft() as version_dir:
        exports.write_records(spark, metrics.collect(), f"{version_dir}/{ERROR_FILE}")
        model = json.dumps({"lead_days": lead_days, "weights": latest_weights})
        storage.write_text(spark, f"{version_dir}/{_MODEL_FILE}", model)
    return forecasts


def forecast_games(games: DataFrame, sales: DataFrame, model_dir: str) -> DataFrame:
    """Forecast games from their sales up to their cutoffs, using a saved model's weights."""
    spark = games.sparkSession
    version_dir = VersionedDirectory(spark, model_dir).current()
    model = json.loads(storage.read_text(spark, f"{version_dir}/{_MODEL_FILE}"))
    snapshots, _ = _build_cutoff_snapshots(games, sales, model["lead_days"])
    return _forecast(snapshots, F.lit(model["weights"]))
