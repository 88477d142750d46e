"""Read and write bucketed Parquet directories so that readers can avoid a shuffle.

Spark stores bucketing metadata in its catalog, not in the files, so each read or write temporarily
registers the directory as an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.sources import storage

# Spark's own limit is 100,000.
MAX_BUCKETS = 1 << 16
# A page is the smallest unit Parquet can skip, and holds 20,000 rows by default.
PAGE_ROWS = 2048


def to_sql_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def build_table_ddl(
    schema: StructType,
    location: str,
    bucket_spec: BucketSpec | None = None,
    partition: str | None = None,
) -> str:
    """Build the DDL that follows ``CREATE TABLE <name>`` for a Parquet directory.

    Without a ``partition`` column, files in subdirectories are included recursively.
    """
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    options = (
        f"recursiveFileLookup {not partition}, parquet.page.row.count.limit {PAGE_ROWS}"
    )
    if bucket_spec and bucket_spec.codec:
        options += f", compression {to_sql_literal(bucket_spec.codec)}"
    clauses = [
        f"({columns})",
        f"USING parquet OPTIONS ({options})",
        partition and f"PARTITIONED BY ({partition})",
        bucket_spec and bucket_spec.clause,
        f"LOCATION {to_sql_literal(location)}",
    ]
    return "\n".join(filter(None, clauses))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``key``, with each file sorted by ``order``."""

    key: str
    count: int
    order: tuple[str, ...] = ()
    codec: str | None = None

    @classmethod
    def like_a_shuffle(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Return a spec matching the session's shuffle partitioning on ``key``."""
        return cls(
            key, min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
        )

    @property
    def clause(self) -> str:
        """The ``CLUSTERED BY`` clause for this spec."""
        sort_clause = f" SORTED BY ({', '.join(self.order)})" if self.order else ""
        return f"CLUSTERED BY ({self.key}){sort_clause} INTO {self.count} BUCKETS"

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket to reduce the number of output files.

        Adaptive execution coalesces small buckets into one task and splits large ones across tasks.
        """
        with_bucket_df = df.withColumn(
            "_bucket", F.pmod(F.hash(self.key), F.lit(self.count))
        )
        return with_bucket_df.hint("rebalance", "_bucket").drop("_bucket")

    def append(
        self, df: DataFrame, location: str, partition: str | None = None
    ) -> None:
        """Append rows to a bucketed directory. The ``partition`` column, if any, must be last."""
        spark = df.sparkSession
        location = storage.qualify_path(df.sparkSession, location)
        storage.ensure_dir(spark, location)
        definition = build_table_ddl(df.schema, location, self, partition)
        with _temp_catalog_table(spark, definition) as table_name:
            df.write.insertInto(table_name)

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory so that Spark can reuse its partitioning and prune buckets."""
        definition = build_table_ddl(
            schema, storage.qualify_path(spark, location), self
        )
        with _temp_catalog_table(spark, definition) as table_name:
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession, definition: str) -> Iterator[str]:
    table_name = f"gatebook_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table_name} {definition}")
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
