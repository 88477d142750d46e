"""Streaming sales aggregates per game and per fan.

Each job deduplicates sales, keeping the earliest version seen so far. If an earlier version
arrives, the stored one is retracted from the totals, so only the batch's sales are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook import scratch
from gatebook.concurrency import shared_property
from gatebook.functions.arithmetic import ratio, sum_money
from gatebook.jobs.incremental import merge_first_seen
from gatebook.operators.cleaning import is_valid_sale
from gatebook.operators.joins import lookup
from gatebook.operators.segmentation import plan_candidate
from gatebook.sources import schemas
from gatebook.sources.keyed_table import KeyedTable, Partitioning
from gatebook.sources.schemas import BIGINT, DATE, INT, MONEY, TEXT, columns
from gatebook.streaming.base import (
    StreamingTable,
    update_running_totals,
    to_signed_changes,
)


def _get_deduplicated_sales_table(
    job: StreamingTable, *extra_columns: str
) -> KeyedTable:
    column_names = [
        "transaction_id",
        *extra_columns,
        "quantity",
        "ticket_revenue",
        schemas.LOADED_AT,
    ]
    schema = StructType(
        [schemas.RAW_SCHEMAS["ticket_sales"][name] for name in column_names]
    )
    return job.table("sales", schema, "transaction_id")


class GameSales(StreamingTable):
    """Sales, tickets, revenue and sell-through per known game. Missing revenue is not imputed."""

    TOTALS = columns(
        game_id=TEXT,
        transactions=BIGINT,
        tickets_sold=BIGINT,
        known_revenue=MONEY,
        unpriced_sales=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        games: DataFrame,
        partitioning: Partitioning = Partitioning(),
    ):
        super().__init__(spark, folder, partitioning)
        self.games = games
        self.sales = _get_deduplicated_sales_table(self, "game_id")
        self.totals = self.table("games", self.TOTALS, "game_id")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = to_signed_changes(merge_first_seen(self.sales, batch_df, batch_id))
        update_running_totals(
            self.totals,
            changes.filter(is_valid_sale() & F.isnotnull("game_id")),
            batch_id,
            transactions=F.lit(1),
            tickets_sold=F.col("quantity"),
            known_revenue=F.col("ticket_revenue"),
            unpriced_sales=F.isnull("ticket_revenue").cast("int"),
        )

    def read(self) -> DataFrame:
        # Join games at read time so that new games and capacity changes need no replay.
        return (
            self.totals.read()
            .filter(F.col("transactions") > 0)
            .join(self.games, "game_id")
            .select(
                *self.TOTALS.names,
                ratio("tickets_sold", "capacity").alias("sell_through"),
            )
        )


class FanProfiles(StreamingTable):
    """Games, tickets, spend, last game date and plan-candidate flag per known buyer.

    Aggregating by fan and game keeps the distinct game count exact when a sale is retracted,
    and reduces skew by spreading a very large account over many keys.
    """

    PURCHASES = columns(
        fan_id=TEXT, game=columns(game_id=TEXT), tickets=BIGINT, spend=MONEY
    )
    PROFILES = columns(
        fan_id=TEXT,
        games_purchased=BIGINT,
        tickets_purchased=BIGINT,
        known_spend=MONEY,
        last_game_date=DATE,
        plan_candidate=INT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fans: DataFrame,
        games: DataFrame,
        partitioning: Partitioning = Partitioning(),
    ):
        """Initialize the job. ``fans`` must have one row per fan."""
        super().__init__(spark, folder, partitioning)
        self.fans = fans
        self.games = games
        self.sales = _get_deduplicated_sales_table(self, "fan_id", "game_id")
        self.purchases = self.table("purchases", self.PURCHASES, "fan_id", "game")
        self.profiles = self.table("fans", self.PROFILES, "fan_id")

    @shared_property
    def _statuses(self) -> DataFrame:
        return scratch.stage(self.fans.select("fan_id", "membership_status"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = to_signed_changes(merge_first_seen(self.sales, batch_df, batch_id))
        valid_changes = changes.filter(is_valid_sale() & F.isnotnull("fan_id"))
        updated_purchases = update_running_totals(
            self.purchases,
            # Wrap game_id in a struct so that a null ID is still a valid merge key.
            valid_changes.withColumn("game", F.struct("game_id")),
            batch_id,
            tickets=F.col("quantity"),
            spend=F.col("ticket_revenue"),
        )

        # Aggregate purchases in their existing partitions, then filter to the affected fans.
        purchases = self.purchases.read_around(updated_purchases, batch_id)
        purchases = purchases.withColumn(
            "game_id", F.when(F.col("tickets") > 0, F.col("game.game_id"))
        )
        profiles = (
            lookup(purchases, self.games, ["game_id"])
            .groupBy("fan_id")
            .agg(
                F.count("game_id").alias("games_purchased"),
                F.sum("tickets").alias("tickets_purchased"),
                sum_money("spend").alias("known_spend"),
                F.max("game_date").alias("last_game_date"),
            )
            .join(updated_purchases.select("fan_id").distinct(), "fan_id", "left_semi")
            .join(self._statuses, "fan_id")
            .withColumn("plan_candidate", plan_candidate())
        )
        self.profiles.merge(profiles, commit=batch_id)

    def read(self) -> DataFrame:
        return self.profiles.read().filter(F.col("tickets_purchased") > 0)
