"""Fit opponent tier, weekday and theme-night demand factors to actual ticket sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.functions.arithmetic import ratio
from gatebook.functions.calendar import day_name, is_theme_night
from gatebook.operators.joins import lookup
from gatebook.operators.summaries import tickets_sold_per_game
from gatebook.sources.editions import VersionedDirectory

THEME_LEVELS = (labels.REGULAR_SEASON, "Theme Night")

# A slot is a (weekday, theme level) pair. Each design matrix row one-hot encodes one slot's levels.
_LEVELS = [
    *[("weekday", day) for day in labels.WEEKDAYS],
    *[("theme", theme) for theme in THEME_LEVELS],
]
_DESIGN_MATRIX = np.array(
    [
        [level in (("weekday", day), ("theme", theme)) for level in _LEVELS]
        for day in labels.WEEKDAYS
        for theme in THEME_LEVELS
    ],
    dtype=float,
)
_SLOTS = range(len(_DESIGN_MATRIX))

_MAX_ITERATIONS = 200


def _slot_index() -> Column:
    return F.weekday("game_date") * len(THEME_LEVELS) + is_theme_night(
        "game_type"
    ).cast("int")


def _weighted_seats(factors: np.ndarray) -> Column:
    """Return the sum of a tier's seats per slot, weighted by the slot factors."""
    weighted = F.zip_with("seats", F.lit(factors), lambda seats, factor: seats * factor)
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def _evaluate_fit(
    tiers: DataFrame, log_factors: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, the fitted tickets per slot and their Jacobian in one pass over the tiers.

    Each tier's factor is solved in closed form to match its total, so it needs no optimization.
    """
    factors = np.exp(_DESIGN_MATRIX @ log_factors)
    sold, weighted = F.col("sold"), F.col("weighted")
    slot_weight = F.col("slot_seats") * sold / weighted / weighted
    slot_stats = (
        tiers.withColumn("weighted", _weighted_seats(factors))
        .select("*", F.posexplode("seats").alias("slot", "slot_seats"))
        .groupBy("slot")
        .agg(
            F.sum(sold * F.log(weighted)),
            F.array(
                *[
                    F.sum(slot_weight * F.col("seats")[other_slot])
                    for other_slot in _SLOTS
                ]
            ),
        )
    )
    _, losses, products = zip(*sorted(slot_stats.collect()), strict=True)
    cross_terms = np.array(products) * np.outer(factors, factors)
    fitted = cross_terms.sum(axis=1)
    return losses[0], fitted, np.diag(fitted) - cross_terms


def _fit_log_factors(
    tiers: DataFrame, sold_by_slot: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the nine log factors that reproduce the total of every weekday and theme level.

    These are the score equations of a Poisson regression. Newton's method solves them in a few
    passes, where iterative proportional fitting can take hundreds. A step that overshoots is halved.
    """
    targets = _DESIGN_MATRIX.T @ sold_by_slot
    scale = 1 / np.sqrt(np.maximum(targets, 1))
    log_factors = np.zeros(len(_LEVELS))
    step = np.zeros(len(_LEVELS))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, fitted, jacobian = _evaluate_fit(tiers, log_factors + step)
        loss = (loss - targets @ (log_factors + step)) / sold_by_slot.sum()
        if loss > best_loss + tolerance:
            step /= 2
            continue
        log_factors = log_factors + step
        best_loss = loss
        residuals = targets - _DESIGN_MATRIX.T @ fitted
        if np.all(np.abs(residuals) <= tolerance * targets):
            return log_factors
        hessian = (_DESIGN_MATRIX.T @ jacobian @ _DESIGN_MATRIX) * np.outer(
            scale, scale
        )
        # The factors' common scale is not identifiable; a small ridge term keeps it fixed.
        step = scale * np.linalg.solve(
            hessian + 1e-11 * np.eye(len(_LEVELS)), residuals * scale
        )
        step /= max(1.0, np.abs(step).max() / 2)
    raise ArithmeticError(
        f"The demand factors did not settle in {_MAX_ITERATIONS} passes"
    )


def fit_demand_factors(
    games: DataFrame, sales: DataFrame, output_dir: str, tolerance: float = 1e-10
) -> DataFrame:
    """Fit tickets sold as capacity times three factors, and return actual vs. fitted sales per game.

    Fitted and actual tickets agree, within a relative ``tolerance``, for every tier, weekday and
    theme level. The factors are saved as ``factors.parquet``.
    """
    game_sales = scratch.checkpoint(
        games.filter(F.col("capacity") > 0)
        .join(tickets_sold_per_game(sales), "game_id")
        .select(
            "game_id",
            "opponent_tier",
            _slot_index().alias("slot"),
            "capacity",
            "tickets_sold",
        )
    )

    def sum_by_slot(column: str) -> Column:
        sums = [F.sum(F.when(F.col("slot") == slot, F.col(column))) for slot in _SLOTS]
        return F.array(*map(F.zeroifnull, sums)).cast("array<double>")

    tiers = scratch.checkpoint(
        game_sales.groupBy("opponent_tier").agg(
            F.sum("tickets_sold").alias("sold"), sum_by_slot("capacity").alias("seats")
        )
    )
    sold_by_slot = np.array(game_sales.agg(sum_by_slot("tickets_sold")).first()[0])
    observed = _DESIGN_MATRIX.T @ sold_by_slot > 0
    log_factors = (
        _fit_log_factors(tiers, sold_by_slot, tolerance)
        if observed.any()
        else np.zeros(len(_LEVELS))
    )

    slot_factors = np.exp(_DESIGN_MATRIX @ log_factors)
    tier_factors = tiers.select(
        "opponent_tier", (F.col("sold") / _weighted_seats(slot_factors)).alias("factor")
    )
    _save_factors(
        tier_factors, np.where(observed, np.exp(log_factors), np.nan), output_dir
    )

    fill_rate = F.col("factor") * F.lit(slot_factors)[F.col("slot")]
    fitted = fill_rate * F.col("capacity")
    return lookup(game_sales, tier_factors, ["opponent_tier"], match_nulls=True).select(
        "game_id",
        "tickets_sold",
        fitted.alias("fitted_tickets"),
        fill_rate.alias("fitted_fill"),
        ratio("tickets_sold", fitted).alias("sold_vs_fitted"),
    )


def load_factors(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the saved factors, keyed by ``dimension`` and ``level``."""
    return spark.read.parquet(
        f"{VersionedDirectory(spark, model_dir).current()}/factors.parquet"
    )


def predict_demand(games: DataFrame, model_dir: str) -> DataFrame:
    """Predict demand from the saved factors; the result is null for a game with an unseen level."""
    factors = load_factors(games.sparkSession, model_dir)
    levels = {
        "opponent_tier": F.col("opponent_tier"),
        "weekday": day_name("game_date"),
        "theme": F.lit(list(THEME_LEVELS))[is_theme_night("game_type").cast("int")],
    }
    predictions = games.withColumn("fitted_fill", F.lit(1.0))
    fill_rate = F.col("fitted_fill")
    for dimension, level in levels.items():
        level_factors = factors.filter(F.col("dimension") == dimension).drop(
            "dimension"
        )
        joined = lookup(
            predictions.withColumn("level", level),
            level_factors,
            ["level"],
            match_nulls=True,
        )
        predictions = joined.withColumn(
            "fitted_fill", fill_rate * F.col("factor")
        ).drop("level", "factor")
    return predictions.select(
        "game_id", (fill_rate * F.col("capacity")).alias("fitted_tickets"), fill_rate
    )


def _save_factors(
    tier_factors: DataFrame, level_factors: np.ndarray, output_dir: str
) -> None:
    """Write one row per tier, weekday and theme level that had a game."""
    spark = tier_factors.sparkSession
    level_structs = [
        F.struct(F.lit(dimension), F.lit(level), F.lit(float(factor)))
        for (dimension, level), factor in zip(_LEVELS, level_factors, strict=True)
    ]
    levels = spark.range(1, numPartitions=1).select(F.inline(F.array(*level_structs)))
    tiers = tier_factors.select(F.lit("opponent_tier"), "opponent_tier", "factor")
    factors = (
        tiers.union(levels).toDF("dimension", "level", "factor").dropna(subset="factor")
    )
    with VersionedDirectory(spark, output_dir).draft() as version_dir:
        factors.write.parquet(f"{version_dir}/factors.parquet")
