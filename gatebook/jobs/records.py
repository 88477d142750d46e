"""Look up full records by fan or game id in the published tables, scanning little data.

Fan lookups read one bucket of each table, and game lookups a few Parquet pages of each file; see
:mod:`gatebook.sources.published`. There is no shuffle, so even a very large account is returned
in full, spread over as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.operators.joins import union_by_name
from gatebook.plans.season import Season
from gatebook.sources import schemas

# The tables to search for each id type.
SOURCE_TABLES = {
    "fan": ("ticket_sales", "attendance", "campaign_responses"),
    "game": ("ticket_sales", "attendance"),
}
OUTPUT_COLUMNS = (
    "lookup_by",
    "table_name",
    "record_id",
    "fan_id",
    "game_id",
    "transaction_id",
    "campaign_id",
    "ticket_type",
    "seat_section",
    "quantity",
    "ticket_revenue",
    "purchase_date",
    "purchase_channel",
    "tickets_scanned",
    "scanned_flag",
    "opened",
    "clicked",
    "converted",
)

# Parquet pushdown skips pages per id for IN lists up to this size; longer lists only by min/max range.
_MAX_IN_LIST_SIZE = 10


def fetch_records(
    season: Season,
    fan_ids: Iterable[str | None] = (),
    game_ids: Iterable[str | None] = (),
) -> DataFrame:
    """Return every sale, attendance record and campaign response for the given fan or game ids.

    Attendance records match on their own ids, not their sale's. Duplicate ids are deduplicated, and
    null or unknown ids match nothing. A row that matches by both fan and game appears twice.
    Columns missing from a row's source table are null.
    """

    def find_records(source: Season, id_type: str, ids: list[str]) -> DataFrame:
        return union_by_name(
            getattr(source, table)
            .filter(_build_id_filter(f"{id_type}_id", ids))
            .withColumns(
                {
                    "lookup_by": F.lit(id_type),
                    "table_name": F.lit(table),
                    "record_id": F.col(schemas.PRIMARY_KEYS[table]),
                }
            )
            for table in SOURCE_TABLES[id_type]
        )

    sorted_fan_ids, sorted_game_ids = (
        sorted(set(ids) - {None}) for ids in (fan_ids, game_ids)
    )
    fan_records = season.per_fan(
        lambda source: find_records(source, "fan", sorted_fan_ids)
    )
    return union_by_name(
        [fan_records, find_records(season, "game", sorted_game_ids)]
    ).select(*OUTPUT_COLUMNS)


def _build_id_filter(column: str, ids: list[str]) -> Column:
    if len(ids) <= _MAX_IN_LIST_SIZE:
        return F.col(column).isin(ids)
    mid = len(ids) // 2
    in_lower_half = F.col(column) < ids[mid]
    return (in_lower_half & _build_id_filter(column, ids[:mid])) | (
        ~in_lower_half & _build_id_filter(column, ids[mid:])
    )
