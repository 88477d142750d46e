"""Queries for cleaned tables, rejected records and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.operators import admission, cleaning, quality
from gatebook.plans.season import (
    FullSeason,
    GameTotalsSeason,
    RawSeason,
    SkipOptions,
    SeasonTables,
    UnpricedSeason,
)
from gatebook.sources import schemas
from gatebook.sources.feeds import FeedReader


def clean_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fans, keeping each fan's first record, and normalize city names."""
    return RawSeason.open(spark, data_dir).fans


def clean_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each sale's first version if valid, normalize channels and fill missing revenue."""
    return RawSeason.open(spark, data_dir).ticket_sales


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rejected for a null or non-positive quantity."""
    return cleaning.deduplicate_and_validate_sales(
        FeedReader(spark, data_dir)["ticket_sales"]
    ).rejected


def clean_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance records that match a valid sale."""
    feeds = FeedReader(spark, data_dir)
    return admission.get_valid_attendance(feeds["ticket_sales"], feeds["attendance"])


def orphan_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance records rejected for having no matching valid sale."""
    season = RawSeason.open(spark, data_dir)
    return cleaning.clean_attendance(
        season.feeds["attendance"], season.valid_sales
    ).rejected


def game_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's day type, display labels and sort keys."""
    return cleaning.with_calendar_labels(RawSeason.open(spark, data_dir).games).select(
        "game_id",
        "game_date",
        "day_type",
        "day_name",
        "day_sort",
        "game_label",
        "month_label",
        "month_sort",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the seven cleaning rules."""
    feeds = FeedReader(spark, data_dir)
    return cleaning.cleaning_audit(
        feeds["fans"], feeds["ticket_sales"], feeds["attendance"]
    )


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's row count before and after cleaning, without publishing anything."""
    feeds = FeedReader(spark, data_dir).read(schemas.SEASON_FEEDS)
    clean_tables = SeasonTables(
        UnpricedSeason(spark, feeds, skip=SkipOptions.BUYERS), ticket_sales="sales"
    )
    return quality.row_count_report(feeds, {name: clean_tables[name] for name in feeds})


def validation_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the sixteen load validation checks. With ``strict``, raise if any check fails."""
    season = RawSeason.open(spark, data_dir, SkipOptions.HALVES)
    tables = SeasonTables(season, ticket_sales="sales", fan_segments="segments")
    check_results = quality.validation_checks(tables)
    if strict:
        check_results = scratch.checkpoint(check_results)
        quality.raise_on_failed_checks(sorted(check_results.collect()))
    name_with_detail = F.concat_ws(": ", "check_name", "detail")
    return check_results.withColumn("check_name", name_with_detail).drop("detail")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw feeds, distinguishing exact duplicates from conflicts."""
    return quality.duplicate_keys(
        FeedReader(spark, data_dir).read(quality.DELIVERY_KEYS)
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each foreign key in the raw feeds."""
    return quality.broken_references(
        FeedReader(spark, data_dir).read(schemas.SEASON_FEEDS)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that violate each not-null and positive-value constraint."""
    return quality.constraint_violations(SeasonTables(FullSeason.open(spark, data_dir)))


def game_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games where tickets sold exceed capacity or tickets scanned exceed tickets sold."""
    season = GameTotalsSeason.open(spark, data_dir, SkipOptions.PRICES)
    return quality.game_bound_violations(season.games, season.sales, season.attendance)
