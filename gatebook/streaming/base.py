"""Shared code for streaming jobs: the file source, checkpointing and running totals."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gatebook.sources import schemas
from gatebook.sources.keyed_table import PREVIOUS, KeyedTable, Partitioning


def read_feed_stream(
    spark: SparkSession,
    feed_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the feed's declared schema."""
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[feed_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class StreamingTable(ABC):
    """Base class for a materialized result maintained by a streaming query.

    The checkpoint is stored in the same directory as the tables, and every table uses the
    batch ID as its commit ID. Replaying a micro-batch after a restart is therefore idempotent,
    even if only some of the tables had committed it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = spark
        self.folder = folder
        self.parts = partitioning

    def table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        """Return a keyed table stored under the job's directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, self.parts)

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`prepare`'s output to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Transform the input feeds into the single stream passed to :meth:`apply_batch`."""
        (feed,) = feeds
        return feed

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggered at an interval like '1 minute' or by availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*feeds)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all available data, blocking until the query finishes."""
        self.start(*feeds).awaitTermination()


def to_signed_changes(changes: DataFrame) -> DataFrame:
    """Return a merge's new rows with ``sign`` 1 and the rows they replaced with ``sign`` -1.

    Weighting a sum by the sign retracts the contribution of each replaced row.
    """
    additions = changes.drop(PREVIOUS).withColumn("sign", F.lit(1))
    retractions = changes.filter(F.isnotnull(PREVIOUS)).select(
        f"{PREVIOUS}.*", F.lit(-1).alias("sign")
    )
    return additions.unionByName(retractions)


def update_running_totals(
    table: KeyedTable, changes: DataFrame, batch_id: int, **metrics: Column
) -> DataFrame:
    """Add metrics from :func:`to_signed_changes` rows to the same-named totals; nulls count as 0."""
    deltas = changes.groupBy(*table.keys).agg(
        *[
            F.sum(F.zeroifnull(metrics[name]) * F.col("sign")).alias(name)
            for name in metrics
        ]
    )

    def add_deltas(stored: Column, update: Column) -> Column:
        total = stored
        for name in metrics:
            data_type = table.schema[name].dataType
            total = total.withField(name, (stored[name] + update[name]).cast(data_type))
        return total

    return table.merge(deltas, add_deltas, batch_id)
