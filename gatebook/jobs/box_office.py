"""Ingest CSV sales lines from offline point-of-sale terminals and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.concurrency import together
from gatebook.operators import box_office
from gatebook.operators.cleaning import SplitResult, split_by_rule
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.schemas import BIGINT, TEXT, columns

SALES_SCHEMA = StructType(
    [*columns(line_id=BIGINT, status=TEXT), *box_office.SALE_SCHEMA]
)
QUARANTINE_SCHEMA = columns(line_id=BIGINT, status=TEXT, file_name=TEXT, line_text=TEXT)


def run(lines_df: DataFrame, output_dir: str) -> None:
    """Atomically replace the sales and quarantine tables. Malformed lines never fail the job."""
    valid_df, rejected_df = split_by_rule(
        box_office.parse_lines(lines_df), F.col("status") == box_office.STATUS_OK
    )
    with VersionedDirectory(lines_df.sparkSession, output_dir).draft() as version_dir:
        together(
            lines_df.sparkSession,
            lambda: valid_df.select(*SALES_SCHEMA.names).write.parquet(
                f"{version_dir}/sales.parquet"
            ),
            lambda: rejected_df.select(*QUARANTINE_SCHEMA.names).write.parquet(
                f"{version_dir}/quarantine.parquet"
            ),
        )


def read(spark: SparkSession, output_dir: str) -> SplitResult:
    """Read the current version of the sales and quarantine tables."""
    version_dir = VersionedDirectory(spark, output_dir).current()
    return SplitResult(
        spark.read.schema(SALES_SCHEMA).parquet(f"{version_dir}/sales.parquet"),
        spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{version_dir}/quarantine.parquet"
        ),
    )
