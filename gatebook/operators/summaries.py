"""Per-game and per-fan aggregates.

Each fact table is aggregated before it is joined to another. This avoids join fan-out and
reduces a very large account to a single row before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gatebook import labels
from gatebook.functions.arithmetic import round_ratio, sum_money
from gatebook.operators.joins import lookup


def tickets_sold_per_game(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sales by game into ``tickets_sold`` and any extra aggregates."""
    return sales.groupBy("game_id").agg(
        F.sum("quantity").alias("tickets_sold"), *extra_aggs
    )


def game_summary(
    games: DataFrame, sales: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Summarize sales, scans and rates for every game with both sales and attendance records."""
    sales_totals = tickets_sold_per_game(
        sales, sum_money("ticket_revenue").alias("ticket_revenue")
    )
    scan_totals = attendance.groupBy("game_id").agg(
        F.sum("tickets_scanned").alias("tickets_scanned")
    )
    return compute_game_metrics(games, sales_totals.join(scan_totals, "game_id"))


def compute_game_metrics(games: DataFrame, totals: DataFrame) -> DataFrame:
    """Derive game metrics from ``tickets_sold``, ``tickets_scanned`` and ``ticket_revenue``."""
    sold = F.col("tickets_sold")
    scanned = F.col("tickets_scanned")
    return games.join(totals, "game_id").select(
        "game_id",
        "game_date",
        "opponent",
        "opponent_tier",
        "weekday",
        "day_type",
        "game_type",
        "capacity",
        sold,
        scanned,
        "ticket_revenue",
        round_ratio("ticket_revenue", sold, 2).alias("avg_ticket_price"),
        round_ratio(sold, "capacity", 4).alias("sell_through"),
        round_ratio(scanned, sold, 4).alias("attendance_rate"),
        round_ratio(sold - scanned, sold, 4).alias("no_show_rate"),
        (F.col("capacity") - sold).alias("unsold_seats"),
    )


def with_totals(fans: DataFrame, facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Left join per-fan aggregates of ``facts``, filling null numeric aggregates with 0."""
    totals = facts.groupBy("fan_id").agg(*aggregates)
    numeric_fields = [
        field for field in totals.schema[1:] if isinstance(field.dataType, NumericType)
    ]
    zero_filled = {
        field.name: F.zeroifnull(field.name).cast(field.dataType)
        for field in numeric_fields
    }
    return fans.join(totals, "fan_id", "left").withColumns(zero_filled)


def aggregate_sales_by_fan_game(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per fan and game; a null ``game_id`` forms its own group."""
    return sales.groupBy("fan_id", "game_id").agg(
        F.sum("quantity").alias("quantity"),
        sum_money("ticket_revenue").alias("ticket_revenue"),
        F.bool_or(F.col("ticket_type") != labels.SEASON_TICKET).alias("outside_plan"),
    )


def purchase_aggregates() -> list[Column]:
    """Return the game, ticket and spend aggregates over :func:`aggregate_sales_by_fan_game`."""
    return [
        F.count("game_id").alias("games_purchased"),
        F.sum("quantity").alias("tickets_purchased"),
        sum_money("ticket_revenue").alias("total_spend"),
    ]


def with_purchases(
    fans: DataFrame, sales: DataFrame, games: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add purchase totals, the date of the last purchased game and any extra aggregates."""
    purchases = lookup(aggregate_sales_by_fan_game(sales), games, ["game_id"])
    last_game_date = F.max("game_date").alias("last_game_date")
    return with_totals(
        fans, purchases, *purchase_aggregates(), last_game_date, *extra_aggs
    )


def with_attendance(fans: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add each fan's counts of scanned sales and scanned tickets."""
    return with_totals(
        fans,
        attendance,
        F.sum("scanned_flag").alias("games_attended"),
        F.sum("tickets_scanned").alias("tickets_scanned"),
    )


def with_responses(fans: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each fan's counts of messages received, messages opened and conversions."""
    return with_totals(
        fans,
        responses,
        F.count("*").alias("messages_received"),
        F.sum("opened").alias("messages_opened"),
        F.sum("converted").alias("campaign_conversions"),
    )


def fan_summary(
    fans: DataFrame,
    games: DataFrame,
    sales: DataFrame,
    attendance: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Summarize purchases, attendance and campaign responses per fan, including non-buyers."""
    return (
        with_purchases(fans, sales, games)
        .transform(with_attendance, attendance)
        .transform(with_responses, responses)
        .select(
            "fan_id",
            "membership_status",
            "games_purchased",
            "tickets_purchased",
            "games_attended",
            "tickets_scanned",
            "total_spend",
            "last_game_date",
            "messages_received",
            "messages_opened",
            "campaign_conversions",
        )
    )
