"""CSV, JSON and Markdown exports for consumers outside Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.sources import storage

# RFC 4180 in UTF-8, with a header row and quotes doubled inside quoted fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "timeZone": "UTC",
}

# By default Spark trims values, truncates timestamps to milliseconds and infers the line ending.
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = (), mode: str = "error"
) -> None:
    """Write a directory of CSV part files. Reading them in name order preserves the row order."""
    output_df = df.orderBy(*order_by) if order_by else df
    if len(df.columns) == 1:
        # A single null would be a blank line, which readers skip; write "" to preserve the row.
        value = F.coalesce(F.col("cell").cast("string"), F.lit(""))
        output_df = output_df.toDF("cell").select(value.alias(df.columns[0]))
    output_df.write.mode(mode).options(**CSV_OPTIONS, **_LOSSLESS_WRITE_OPTIONS).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export. Without a schema, all columns are read as strings."""
    # An unquoted empty field is always null. A custom nullValue preserves "" as an empty string.
    reader = spark.read.options(
        **CSV_OPTIONS, **_LOSSLESS_WRITE_OPTIONS, multiLine=True, nullValue="\0"
    )
    return (reader.schema(schema) if schema else reader).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write JSON Lines with explicit nulls so that every record has every field."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_records(spark: SparkSession, rows: Iterable[Row], path: str) -> None:
    """Write a small number of collected rows to a single JSON Lines file."""
    lines = (json.dumps(row.asDict(), ensure_ascii=False) + "\n" for row in rows)
    storage.write_text(spark, path, "".join(lines))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON export with the given schema, failing on malformed records."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def format_markdown_table(
    header: Sequence[str], rows: Iterable[Sequence[object]]
) -> str:
    """Format a small number of rows as a Markdown table."""

    def format_row(cells: Sequence[object]) -> str:
        texts = ("" if cell is None else " ".join(str(cell).split()) for cell in cells)
        return "| " + " | ".join(text.replace("|", r"\|") for text in texts) + " |"

    return "\n".join(map(format_row, [header, ["---"] * len(header), *rows]))
