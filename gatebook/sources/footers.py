"""Detect columns missing from any of a table's Parquet files, reading footers on the executors.

Spark reads a missing column as nulls, and schema inference reports either one file's columns or the
union across files. A column default, however, applies only to files that are missing the column.
Filtering on a sentinel default therefore returns only rows from invalid files, while valid files
are skipped using their footer statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gatebook.sources import schemas, storage

# One sentinel per type, outside the range of real data and distinct from common placeholders.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'\U0010ffff\U0010ffffabsent'",
    schemas.INT: "-2147480321",
    schemas.BIGINT: "-9223372036854770321",
    schemas.MONEY: "-9999999999990321.07",
    schemas.DATE: "DATE '9999-11-13'",
    schemas.TIMESTAMP: "TIMESTAMP '9999-11-13 03:21:07Z'",
}
_LAST_STORED = "_last_stored"


def find_missing_columns(
    spark: SparkSession, location: str, required_schema: StructType
) -> list[str]:
    """Return the required columns missing from both a file's footer and its partition path.

    The scan stops at the first invalid file, and only that file's missing columns are collected.
    """
    try:
        inferred_columns = spark.read.parquet(location).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise FileNotFoundError(f"There is no Parquet file in {location}") from error
    missing_columns = [
        name for name in required_schema.names if name not in inferred_columns
    ]
    if missing_columns or storage.is_file(spark, location):
        return missing_columns
    invalid_row = scan_missing_columns(spark, location, required_schema).first()
    return invalid_row.lacking if invalid_row else []


def scan_missing_columns(
    spark: SparkSession, location: str, required_schema: StructType
) -> DataFrame:
    """Return a ``lacking`` array of missing column names for each row of an invalid file."""
    sentinel_fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]},
        )
        for field in required_schema
    ]
    df = spark.read.schema(
        StructType(sentinel_fields).add(_LAST_STORED, schemas.INT)
    ).parquet(location)
    # Spark places partition columns after all data columns.
    data_fields = [
        required_schema[name] for name in df.columns[: df.columns.index(_LAST_STORED)]
    ]

    def scan_for_sentinels(fields: Sequence[StructField]) -> DataFrame:
        predicates = {
            field.name: f"`{field.name}` = {_MISSING_COLUMN_SENTINELS[field.dataType]}"
            for field in fields
        }
        missing_names = F.array(
            *[F.when(F.expr(predicate), name) for name, predicate in predicates.items()]
        )
        invalid_df = df.filter(" OR ".join(["false", *predicates.values()]))
        return invalid_df.select(
            F.array_compact(missing_names.cast("array<string>")).alias("lacking")
        )

    # Scan timestamps separately: INT96 has no statistics and would prevent skipping on the others.
    timestamp_fields = [
        field for field in data_fields if field.dataType == schemas.TIMESTAMP
    ]
    return scan_for_sentinels(
        [field for field in data_fields if field not in timestamp_fields]
    ).union(scan_for_sentinels(timestamp_fields))
