"""Seat allocation, ticket pricing, demand scoring and the sales ledger."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.functions import calendar
from gatebook.functions.arithmetic import MONEY_TYPE
from gatebook.functions.text import map_label
from gatebook.operators.cleaning import is_valid_sale
from gatebook.operators.joins import lookup, union_by_name
from gatebook.operators.ranking import add_row_numbers, running_total


@dataclass(frozen=True)
class RateCard:
    """Base prices by section and the multipliers used to derive list prices."""

    sections: Mapping[str, Decimal]
    tiers: Mapping[str, Decimal]
    day_types: Mapping[str, Decimal]
    ticket_types: Mapping[str, Decimal]
    season_ticket: Decimal


RATE_CARD = RateCard(
    sections={
        "Courtside & Premium": Decimal("395"),
        "Lower Level": Decimal("138"),
        "Club Level": Decimal("176"),
        "Upper Level": Decimal("44"),
    },
    tiers={
        "Marquee": Decimal("1.45"),
        "Standard": Decimal("1"),
        "Value": Decimal("0.8"),
    },
    day_types={labels.WEEKDAY: Decimal("0.96"), labels.WEEKEND: Decimal("1.08")},
    ticket_types={labels.SINGLE_GAME: Decimal("1"), labels.GROUP: Decimal("0.85")},
    season_ticket=Decimal("0.80"),
)


@dataclass(frozen=True)
class DemandFactors:
    """Demand multipliers for a game, with the baseline and minimum fill rates."""

    tiers: Mapping[str, float]
    weekdays: Mapping[str, float]
    theme_night: float
    base_fill: float
    lowest_fill: float


DEMAND_FACTORS = DemandFactors(
    tiers={"Marquee": 1.24, "Standard": 1.0, "Value": 0.8},
    weekdays={
        "Monday": 0.86,
        "Tuesday": 0.86,
        "Wednesday": 0.90,
        "Thursday": 0.92,
        "Friday": 1.10,
        "Saturday": 1.16,
        "Sunday": 1.03,
    },
    theme_night=1.08,
    base_fill=0.74,
    lowest_fill=0.30,
)


def price_tickets(
    sales: DataFrame, games: DataFrame, rate_card: RateCard = RATE_CARD
) -> DataFrame:
    """Compute each sale's list price, list revenue and the amount paid above list.

    Season tickets cost the same for every game. Values missing from the card give a null price.
    """
    game_multiplier = (
        map_label("opponent_tier", rate_card.tiers)
        * map_label(calendar.day_type("weekday"), rate_card.day_types)
        * map_label("ticket_type", rate_card.ticket_types)
    )
    is_season_ticket = F.col("ticket_type") == labels.SEASON_TICKET
    multiplier = F.when(is_season_ticket, F.lit(rate_card.season_ticket)).otherwise(
        game_multiplier
    )
    list_price = map_label("seat_section", rate_card.sections) * multiplier
    list_revenue = F.bround(list_price * F.col("quantity"), 2).cast(MONEY_TYPE)
    return lookup(sales, games, ["game_id"]).select(
        "transaction_id",
        list_price.cast("double").alias("list_price"),
        list_revenue.alias("list_revenue"),
        (F.col("ticket_revenue") - list_revenue).cast(MONEY_TYPE).alias("revenue_gap"),
    )


def demand_index(
    games: DataFrame, factors: DemandFactors = DEMAND_FACTORS
) -> DataFrame:
    """Compute each game's demand relative to an average game, and its expected fill rate."""
    demand_index = (
        map_label("opponent_tier", factors.tiers)
        * map_label(calendar.day_name("game_date"), factors.weekdays)
        * F.when(calendar.is_theme_night("game_type"), factors.theme_night).otherwise(
            1.0
        )
    )
    fill_rate = F.least(
        F.greatest(demand_index * factors.base_fill, F.lit(factors.lowest_fill)),
        F.lit(1.0),
    )
    return games.select(
        "game_id",
        demand_index.alias("demand_index"),
        F.when(demand_index.isNotNull(), fill_rate).alias("expected_fill"),
    )


def allocate_capacity(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate seats per game and section in request order, until a request exceeds capacity.

    Requests are never partially filled, and retried requests are deduplicated.
    """
    partition_by = ["game_id", "seat_section"]
    order_by = ["requested_at", "request_id"]
    open_seats = (F.col("seats") - F.zeroifnull("held_seats")).alias("open_seats")
    unique_requests = requests.select(*partition_by, *order_by, "quantity").distinct()
    joined_df = lookup(
        unique_requests, inventory.select(*partition_by, open_seats), partition_by
    )

    is_valid = F.zeroifnull("quantity") > 0
    is_eligible = is_valid & F.isnotnull("open_seats")
    requested_seats = F.when(is_eligible, F.col("quantity")).otherwise(0)
    status = (
        F.when(~is_valid, "invalid")
        .when(~is_eligible, "no_inventory")
        .when(F.col("running_quantity") <= F.col("open_seats"), "accepted")
        .otherwise("sold_out")
    )
    return running_total(
        joined_df, partition_by, order_by, requested_seats, "running_quantity"
    ).select(
        "request_id",
        *partition_by,
        "quantity",
        F.when(is_eligible, F.col("running_quantity")).alias("running_quantity"),
        status.alias("status"),
    )


def merge_and_number(
    dfs: Iterable[DataFrame],
    order_by: Sequence[str],
    id_column: str,
    prefix: str,
    width: int,
) -> DataFrame:
    """Union DataFrames and assign consecutive, zero-padded ids sorted by ``order_by``, nulls last.

    Numbers with more than ``width`` digits produce longer ids and are never truncated.
    """
    union_df = union_by_name(dfs)
    numbered_df = add_row_numbers(
        union_df, [F.asc_nulls_last(column) for column in order_by], "_number"
    ).rows
    digits = F.col("_number").cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    return numbered_df.select(
        F.concat(F.lit(prefix), padded).alias(id_column), *union_df.columns
    )


def build_sales_ledger(sales: DataFrame, till_sales: DataFrame) -> DataFrame:
    """Union valid feed and till sales and assign ledger ids in purchase order."""
    columns = ["transaction_id", "fan_id", "game_id", "purchase_date"]
    valid_till_sales = till_sales.filter(is_valid_sale())
    till_df = valid_till_sales.select(
        F.lit("till").alias("source"), "line_id", *columns
    )
    feed_df = sales.select(F.lit("feed").alias("source"), *columns)
    order_by = [
        "purchase_date",
        "game_id",
        "fan_id",
        "source",
        "transaction_id",
        "line_id",
    ]
    return merge_and_number(
        [till_df, feed_df], order_by, "ledger_id", prefix="T", width=10
    )
