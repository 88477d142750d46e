"""Storage layout of published tables, tuned for shuffle-free per-fan queries and data skipping.

The five fan tables are bucketed identically on ``fan_id``, so a fan's rows are in the same bucket
of each. Sales and attendance records are sorted by game within their files, so Parquet statistics
can prune a scan to the pages of one game.

Each task reads a whole bucket, so a hot key such as a resale marketplace would cause severe skew.
Rows for these *heavy* accounts are written to a separate partition and read without bucketing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from gatebook.concurrency import together
from gatebook.operators.joins import null_safe_isin, find_hot_keys, union_by_name
from gatebook.sources import schemas, storage
from gatebook.sources.buckets import MAX_BUCKETS, BucketSpec, build_table_ddl
from gatebook.sources.feeds import FeedReader

TARGET_BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 16

# The tables bucketed on fan_id, mapped to the columns their files are sorted by.
FILE_SORT_COLUMNS = {
    "fans": ("fan_id",),
    "ticket_sales": ("game_id", "fan_id"),
    "attendance": ("game_id", "fan_id"),
    "campaign_responses": ("fan_id",),
    "fan_segments": ("fan_id",),
}

_LAYOUT_FILE = "layout.json"


class AccountType(StrEnum):
    """Account types, with their partition directory names as values."""

    ORDINARY = "heavy=false"
    HEAVY = "heavy=true"


@dataclass(frozen=True)
class TableLayout:
    """The layout of one load's tables in ``folder``. Without ``bucket_count`` they are unbucketed."""

    spark: SparkSession
    folder: str
    bucket_count: int | None = None
    heavy_accounts: tuple[str | None, ...] = ()

    @classmethod
    def create(cls, feeds: FeedReader, folder: str) -> TableLayout:
        """Choose a layout from the feeds' size and hot keys, and save it in a new directory."""
        fact_tables = ("ticket_sales", "attendance", "campaign_responses")
        sales_bytes, hot_keys = together(
            feeds.spark,
            lambda: feeds.stored_bytes("ticket_sales"),
            lambda: find_hot_keys(
                union_by_name(feeds[name].select("fan_id") for name in fact_tables),
                "fan_id",
            ),
        )
        bucket_count = min(
            max(1 << (sales_bytes // TARGET_BUCKET_BYTES).bit_length(), MIN_BUCKETS),
            MAX_BUCKETS,
        )
        metadata = json.dumps(
            {"bucket_count": bucket_count, "heavy_accounts": hot_keys}
        )
        storage.write_text(feeds.spark, f"{folder}/{_LAYOUT_FILE}", metadata)
        return cls(feeds.spark, folder, bucket_count, tuple(hot_keys))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TableLayout:
        """Load the layout saved in ``folder``, defaulting to unbucketed Parquet."""
        if not storage.exists(spark, f"{folder}/{_LAYOUT_FILE}"):
            return cls(spark, folder)
        metadata = json.loads(storage.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))
        return cls(
            spark, folder, metadata["bucket_count"], tuple(metadata["heavy_accounts"])
        )

    @property
    def account_kinds(self) -> list[AccountType]:
        """The account types present in this load."""
        return list(AccountType) if self.heavy_accounts else [AccountType.ORDINARY]

    def _buckets(self, name: str) -> BucketSpec | None:
        if self.bucket_count and name in FILE_SORT_COLUMNS:
            return BucketSpec(
                "fan_id", self.bucket_count, FILE_SORT_COLUMNS[name], storage.CODEC
            )
        return None

    def _place(
        self, name: str, account_type: AccountType | None
    ) -> tuple[str, BucketSpec | None]:
        """Return the path and bucket spec to read, omitting the spec if buckets may be skewed."""
        path = f"{self.folder}/{name}.parquet"
        if not (self.heavy_accounts and name in FILE_SORT_COLUMNS):
            return path, self._buckets(name)
        if account_type is None:
            return path, None
        return f"{path}/{account_type}", (
            self._buckets(name) if account_type is AccountType.ORDINARY else None
        )

    def gather(self, name: str, df: DataFrame) -> DataFrame:
        """Rebalance a bucketed table's rows by bucket in preparation for :meth:`append`."""
        bucket_spec = self._buckets(name)
        return bucket_spec.gather(df) if bucket_spec else df

    def align(self, fans_df: DataFrame) -> DataFrame:
        """Repartition one-row-per-fan data to match the buckets; no shuffle if it already does."""
        return (
            fans_df.repartition(self.bucket_count, "fan_id")
            if self.bucket_count
            else fans_df
        )

    def append(self, name: str, rebalanced_df: DataFrame) -> None:
        """Append rows directly to a table's final location."""
        path = f"{self.folder}/{name}.parquet"
        bucket_spec = self._buckets(name)
        df = rebalanced_df.select(*schemas.PUBLISHED_SCHEMAS[name].names)
        if not bucket_spec:
            df.write.mode("append").parquet(path)
        elif not self.heavy_accounts:
            bucket_spec.append(df, path)
        else:
            flagged_df = df.withColumn(
                "heavy", null_safe_isin("fan_id", self.heavy_accounts)
            )
            bucket_spec.append(flagged_df, path, partition="heavy")
            for account_type in AccountType:
                storage.ensure_dir(self.spark, f"{path}/{account_type}")

    def read(self, name: str, account_type: AccountType | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally for a single account type."""
        (path, bucket_spec), schema = (
            self._place(name, account_type),
            schemas.PUBLISHED_SCHEMAS[name],
        )
        if bucket_spec:
            return bucket_spec.read(self.spark, path, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def definitions(self) -> dict[str, str]:
        """Return the DDL to register each table in a catalog, keyed by table name.

        If there are heavy accounts, each fan table is also exposed as ``<name>_ordinary``, which is
        bucketed, and ``<name>_heavy``.
        """
        tables = {name: (name, None) for name in schemas.PUBLISHED_SCHEMAS}
        for name in FILE_SORT_COLUMNS if self.heavy_accounts else ():
            tables |= {
                f"{name}_{account_type.name.lower()}": (name, account_type)
                for account_type in AccountType
            }

        def build_ddl(name: str, account_type: AccountType | None) -> str:
            path, bucket_spec = self._place(name, account_type)
            location = storage.qualify_path(self.spark, path)
            return build_table_ddl(
                schemas.PUBLISHED_SCHEMAS[name], location, bucket_spec
            )

        return {alias: build_ddl(*table) for alias, table in tables.items()}
