"""Parse and validate CSV lines from offline point-of-sale terminals.

Spark's CSV reader repairs unclosed quotes and parses numbers and dates leniently. Lines with such
problems need manual review, so they are validated against strict patterns instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.sources import schemas

STATUS_OK = "ok"
SALE_SCHEMA = schemas.PUBLISHED_SCHEMAS["ticket_sales"]

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SALE_SCHEMA) - 1}}}\z"
)

_QUANTITY_PATTERN = r"\A-?[0-9]{1,18}\z"
_REVENUE_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if a line with quotes is malformed."""

    def unquote(field: Column) -> Column:
        inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, then add a ``status`` and, for valid lines, typed sale columns."""
    line = F.col("line_text")
    records = lines.filter((line != "") & ~line.startswith(f"{SALE_SCHEMA.names[0]},"))
    # explode() blocks predicate pushdown, which would make downstream filters split each line again.
    split_records = records.withColumn(
        "cells", F.explode(F.array(_split_csv_fields(line)))
    )
    raw_values = {
        name: F.nullif(F.get("cells", index), F.lit(""))
        for index, name in enumerate(SALE_SCHEMA.names)
    }

    date = raw_values["purchase_date"]
    is_valid_date = date.rlike(_DATE_PATTERN) & date.try_cast("date").isNotNull()
    status = (
        F.when(~F.array_size("cells").eqNullSafe(len(SALE_SCHEMA)), "bad_fields")
        .when(raw_values["transaction_id"].isNull(), "no_id")
        .when(~raw_values["quantity"].rlike(_QUANTITY_PATTERN), "bad_quantity")
        .when(~raw_values["ticket_revenue"].rlike(_REVENUE_PATTERN), "bad_revenue")
        .when(date.isNotNull() & ~is_valid_date, "bad_date")
        .otherwise(STATUS_OK)
    )
    typed_cols = [
        F.when(
            F.col("status") == STATUS_OK,
            raw_values[field.name].try_cast(field.dataType),
        ).alias(field.name)
        for field in SALE_SCHEMA
    ]
    return split_records.withColumn("status", status).select(
        *lines.columns, "status", *typed_cols
    )
