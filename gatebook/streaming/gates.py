"""Streaming reconciliation of tickets sold against tickets scanned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import flag
from gatebook.operators.cleaning import is_valid_sale
from gatebook.operators.joins import union_by_name
from gatebook.sources.keyed_table import Partitioning
from gatebook.sources.schemas import BIGINT, TEXT, TIMESTAMP, columns
from gatebook.streaming.base import (
    StreamingTable,
    update_running_totals,
    to_signed_changes,
)

# loaded_at is the first field, so the minimum struct is the earliest version of a sale.
_SALE_SCHEMA = columns(loaded_at=TIMESTAMP, game_id=TEXT, quantity=BIGINT)
_MATCH_SCHEMA = columns(
    transaction_id=TEXT, sale=_SALE_SCHEMA, records=BIGINT, scanned=BIGINT
)


def _merge_match_state(stored: Column, update: Column) -> Column:
    return (
        stored.withField("sale", F.least(stored["sale"], update["sale"]))
        .withField("records", stored["records"] + update["records"])
        .withField("scanned", stored["scanned"] + update["scanned"])
    )


class SoldVsScanned(StreamingTable):
    """Tickets sold and scanned per game, with counts of unmatched, no-show and overscanned sales.

    Sales and attendance records are merged into one state row per transaction, so they can
    arrive in either order and with any delay.
    """

    TOTALS = columns(
        game_id=TEXT,
        transactions=BIGINT,
        tickets_sold=BIGINT,
        tickets_scanned=BIGINT,
        unmatched_sales=BIGINT,
        no_show_sales=BIGINT,
        overscanned_sales=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = Partitioning(),
    ):
        super().__init__(spark, folder, partitioning)
        self.matches = self.table("matches", _MATCH_SCHEMA, "transaction_id")
        self.totals = self.table("games", self.TOTALS, "game_id")

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Union the sales and attendance feeds, which must be passed in that order."""
        sales, attendance = feeds
        events = [
            sales.select("transaction_id", F.struct(*_SALE_SCHEMA.names).alias("sale")),
            attendance.select(
                "transaction_id", F.lit(1).alias("record"), "tickets_scanned"
            ),
        ]
        return union_by_name(events).filter(F.isnotnull("transaction_id"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.groupBy("transaction_id").agg(
            F.min("sale").alias("sale"),
            F.count("record").alias("records"),
            F.zeroifnull(F.sum("tickets_scanned")).alias("scanned"),
        )
        changes = to_signed_changes(
            self.matches.merge(updates, _merge_match_state, batch_id)
        ).select("*", "sale.*")
        is_matched = F.col("records") > 0
        scanned = F.col("scanned")
        update_running_totals(
            self.totals,
            changes.filter(is_valid_sale() & F.isnotnull("game_id")),
            batch_id,
            transactions=F.lit(1),
            tickets_sold=F.col("quantity"),
            tickets_scanned=scanned,
            unmatched_sales=flag(~is_matched),
            no_show_sales=flag(is_matched & (scanned == 0)),
            overscanned_sales=flag(scanned > F.col("quantity")),
        )

    def read(self) -> DataFrame:
        return self.totals.read().filter(F.col("transactions") > 0)
