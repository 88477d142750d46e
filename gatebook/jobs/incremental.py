"""Tables maintained by incremental merges instead of full rebuilds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.calendar import to_utc_date
from gatebook.operators.cleaning import arrival_key
from gatebook.plans.season import RawSeason, SkipOptions
from gatebook.sources import schemas
from gatebook.sources.feeds import FeedReader
from gatebook.sources.keyed_table import PREVIOUS, KeyedTable, Partitioning
from gatebook.sources.schemas import INT, LOADED_AT, TEXT

SEGMENTS_SCHEMA = schemas.columns(fan_id=TEXT, segment=TEXT, plan_candidate=INT)


def get_sales_table(
    spark: SparkSession, table_dir: str, partitioning: Partitioning = Partitioning()
) -> KeyedTable:
    """Return the table that holds the earliest-loaded raw record for each transaction."""
    return KeyedTable(
        spark,
        table_dir,
        schemas.RAW_SCHEMAS["ticket_sales"],
        ["transaction_id"],
        partitioning,
    )


def _pick_earliest_loaded(stored: Column, update: Column) -> Column:
    return F.when(update[LOADED_AT] < stored[LOADED_AT], update).otherwise(stored)


def merge_first_seen(
    table: KeyedTable, batch_df: DataFrame, commit_id: int | None = None
) -> DataFrame:
    """Merge a batch, keeping the earliest-loaded record per key, and return the changed rows.

    The resulting table is the same regardless of how batches are split, ordered or replayed.
    """
    return table.merge(
        batch_df, _pick_earliest_loaded, commit_id, first_by=arrival_key(batch_df)
    )


def get_segment_table(
    spark: SparkSession, table_dir: str, partitioning: Partitioning = Partitioning()
) -> KeyedTable:
    """Return the table that holds each fan's latest segment and plan-candidate flag."""
    return KeyedTable(spark, table_dir, SEGMENTS_SCHEMA, ["fan_id"], partitioning)


def get_season_as_of(feeds: FeedReader, cutoff: date) -> RawSeason:
    """Return fans, sales and played games as of 00:00 UTC on ``cutoff``, for backfills."""
    loaded_before_cutoff = to_utc_date(LOADED_AT) < F.lit(cutoff)
    snapshot_feeds = {
        "fans": feeds["fans"].filter(loaded_before_cutoff),
        "ticket_sales": feeds["ticket_sales"].filter(loaded_before_cutoff),
        "games": feeds["games"].filter(F.col("game_date") < F.lit(cutoff)),
    }
    return RawSeason(
        feeds.spark, snapshot_feeds, skip=SkipOptions.GATES | SkipOptions.HALVES
    )


def upsert_segments(table: KeyedTable, segments_df: DataFrame) -> DataFrame:
    """Upsert new and changed segments; return every stored fan's old segment and change type."""
    changed_df = table.merge(segments_df).select(
        "fan_id", PREVIOUS, F.lit(True).alias("changed")
    )
    is_unchanged = F.isnull("changed")
    previous = F.col(PREVIOUS)
    old_segment = F.when(is_unchanged, F.col("segment")).otherwise(previous["segment"])
    change_type = (
        F.when(is_unchanged, "unchanged")
        .when(previous.isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(changed_df, "fan_id", "left")
        .select(
            *SEGMENTS_SCHEMA.names,
            old_segment.alias("old_segment"),
            change_type.alias("change"),
        )
    )
