"""Queries for presale allocation, list prices, expected demand and the sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook.operators import box_office, ticketing
from gatebook.plans.season import RawSeason
from gatebook.sources.feeds import FeedReader


def allocate_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate seats in queue order up to capacity and return each presale request's outcome."""
    feeds = FeedReader(spark, data_dir)
    return ticketing.allocate_capacity(feeds["seat_requests"], feeds["seat_inventory"])


def price_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's rate-card price with the price paid."""
    season = RawSeason.open(spark, data_dir)
    return ticketing.price_tickets(season.valid_sales, season.games)


def demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's expected demand from its opponent tier, day of week and theme."""
    return ticketing.demand_index(FeedReader(spark, data_dir)["games"])


def merge_and_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union feed and box office sales and assign consecutive ledger IDs in purchase order."""
    season = RawSeason.open(spark, data_dir)
    box_office_sales = box_office.parse_lines(season.feeds["box_office_csv"])
    return ticketing.build_sales_ledger(season.valid_sales, box_office_sales)
