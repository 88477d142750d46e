"""Recommend game bundles by buyer affinity. ``sales`` must contain only valid sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.functions.arithmetic import WHOLE_DECIMAL_TYPE, ratio
from gatebook.operators.joins import lookup
from gatebook.operators.ranking import running_total


def game_bundles(
    soft_games: DataFrame, games: DataFrame, sales: DataFrame
) -> DataFrame:
    """For each soft (low-demand) game, rank its club's other games that share a single-game buyer.

    ``affinity`` is the lift: the ratio of shared buyers to the number expected if the club's
    buyers chose games independently. Ties in ``position`` are broken by the lower game ID.

    Games are only paired within a club, and pair counts are aggregated map-side before the shuffle.
    This limits skew, as an account that buys from many clubs is split across multiple join keys.
    """
    single_game_sales = sales.filter(
        (F.col("ticket_type") == labels.SINGLE_GAME) & F.isnotnull("fan_id")
    )
    game_clubs = games.select("game_id", "club_id")
    fan_games = scratch.stage(
        lookup(
            single_game_sales.select("fan_id", "game_id").distinct(),
            game_clubs,
            ["game_id"],
            "inner",
        )
    )
    club_buyers = fan_games.groupBy("club_id").agg(
        F.count_distinct("fan_id").alias("club_buyers")
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"game_id": f"{prefix}_game_id", "count": f"{prefix}_buyers"}
        )

    soft_fan_games = prefix_columns(
        lookup(fan_games, soft_games.select("game_id"), ["game_id"], "left_semi"),
        "soft",
    )
    pairs = (
        lookup(
            soft_fan_games,
            prefix_columns(fan_games, "partner"),
            ["club_id", "fan_id"],
            "inner",
        )
        .filter(F.col("soft_game_id") != F.col("partner_game_id"))
        .groupBy("club_id", "soft_game_id", "partner_game_id")
        .agg(F.count("*").alias("shared_buyers"))
    )
    pairs = lookup(pairs, club_buyers, ["club_id"])
    for prefix in ("soft", "partner"):
        pairs = lookup(
            pairs,
            prefix_columns(fan_games.groupBy("game_id").count(), prefix),
            [f"{prefix}_game_id"],
        )

    # For a given soft game, affinity depends only on this ratio. High-precision decimals avoid false ties.
    partner_buyers = F.col("partner_buyers").cast("decimal(12,0)")
    overlap_ratio = F.col("shared_buyers").cast("decimal(38,26)") / partner_buyers
    order_by = [overlap_ratio.desc(), "partner_game_id"]
    count_cols = ["soft_buyers", "partner_buyers", "shared_buyers", "club_buyers"]
    n_soft, n_partner, n_shared, n_club = (
        F.col(name).cast(WHOLE_DECIMAL_TYPE) for name in count_cols
    )
    return running_total(
        pairs, ["soft_game_id"], order_by, F.lit(1), "position"
    ).select(
        "soft_game_id",
        "partner_game_id",
        F.col("position").cast("int"),
        *count_cols,
        ratio(n_shared * n_club, n_soft * n_partner).alias("affinity"),
    )
