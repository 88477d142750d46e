"""Streaming daily funnel metrics per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import ratio
from gatebook.functions.calendar import to_utc_date
from gatebook.sources.keyed_table import Partitioning
from gatebook.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, columns
from gatebook.streaming.base import StreamingTable


class CampaignFunnel(StreamingTable):
    """Messages, opens, clicks and conversions per campaign and UTC send date.

    Spark's state store holds one row per campaign and day regardless of message volume,
    and each micro-batch upserts the rows it changed.
    """

    DAYS = columns(
        campaign_id=TEXT,
        send_day=DATE,
        messages=BIGINT,
        opens=BIGINT,
        clicks=BIGINT,
        conversions=BIGINT,
        conversion_rate=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = Partitioning(),
    ):
        super().__init__(spark, folder, partitioning)
        self.days = self.table("days", self.DAYS, "campaign_id", "send_day")

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Aggregate the response feed by campaign and day."""
        (responses,) = feeds
        funnel_steps = {
            "opens": "opened",
            "clicks": "clicked",
            "conversions": "converted",
        }
        return (
            responses.filter(F.isnotnull("campaign_id"))
            .groupBy("campaign_id", to_utc_date("sent_at").alias("send_day"))
            .agg(
                F.count("*").alias("messages"),
                *[
                    F.sum(F.zeroifnull(flag)).alias(name)
                    for name, flag in funnel_steps.items()
                ],
            )
            .withColumn("conversion_rate", ratio("conversions", "messages"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(batch_df, commit=batch_id)

    def read(self) -> DataFrame:
        return self.days.read()
