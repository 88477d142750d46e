"""Clean and validate the raw feeds, segment the fans, and publish the season's eight tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from gatebook import scratch
from gatebook.concurrency import map_concurrently, together
from gatebook.operators import cleaning, quality, segmentation
from gatebook.operators.joins import union_by_name
from gatebook.operators.segmentation import DEFAULT_RULES, SegmentRules
from gatebook.operators.sieves import BitmapFilter
from gatebook.plans.season import PublishedSeason, SeasonTables
from gatebook.reports.views import TempViewRegistry
from gatebook.sources import exports, schemas, storage
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader
from gatebook.sources.published import AccountType, TableLayout

log = logging.getLogger(__name__)

TABLES_DIR = "tables"
QUALITY_DIR = "quality"

_ROW_COUNTS_SCHEMA = schemas.columns(
    table_name=schemas.TEXT, raw_rows=schemas.BIGINT, clean_rows=schemas.BIGINT
)
_PASSTHROUGH_TABLES = ("campaign_responses", "campaigns", "sponsorship")
_EXPORT_SORT_KEYS = {"ticket_sales": ["transaction_id"]}


class Gate(StrEnum):
    """Quality gate mode: whether a failed validation check logs a warning or fails the load."""

    WARN = "warn"
    STRICT = "strict"


class WriteResult(NamedTuple):
    """The newly written tables and the audit metrics observed while cleaning fans and sales."""

    season: PublishedSeason
    audits: tuple[Observation, ...]


def _write_table(layout: TableLayout, name: str, rows: DataFrame) -> None:
    layout.append(name, layout.gather(name, rows))


def _deduplicate_keep_first(
    rows: DataFrame, key: str, duplicate_filter: BitmapFilter
) -> DataFrame:
    """Keep the first-arriving row for each key. Only possible duplicates are shuffled."""
    deduplicated = cleaning.deduplicate_by_arrival(duplicate_filter.caught(rows), key)
    return deduplicated.union(
        duplicate_filter.passed(rows).select(*deduplicated.columns)
    )


def _filter_valid_attendance(
    attendance: DataFrame, sales: DataFrame, suspect_filter: BitmapFilter
) -> DataFrame:
    """Return the attendance records of valid sales. Only possible orphans are joined to sales."""
    valid_sales = cleaning.deduplicate_and_validate_sales(
        suspect_filter.caught(sales)
    ).kept
    matched = cleaning.clean_attendance(
        suspect_filter.caught(attendance), valid_sales
    ).kept
    return matched.union(suspect_filter.passed(attendance).select(*matched.columns))


def _write_fans(layout: TableLayout, fans: DataFrame) -> Observation:
    """Write the cleaned fans. Audit metrics come from the write tasks, which Spark never double-counts."""
    audit = Observation()
    duplicate_filter = BitmapFilter.of_repeats(["fan_id"], fans)
    deduplicated = layout.gather(
        "fans", _deduplicate_keep_first(fans, "fan_id", duplicate_filter)
    )
    layout.append("fans", cleaning.standardize_fans(deduplicated, audit))
    return audit


def _write_sales_and_attendance(
    layout: TableLayout, sales: DataFrame, attendance: DataFrame
) -> Observation:
    """Write the priced sales directly to their table, then append those with imputed revenue.

    Attendance is written concurrently. Sales that arrived without revenue are also kept, before
    imputation, in ``unpriced_sales`` next to the table.
    """
    spark = layout.spark
    name = "ticket_sales"
    key = "transaction_id"
    audit = Observation()
    suspect_filter = BitmapFilter.of_doubts(
        key, attendance, sales, cleaning.is_valid_sale()
    )
    deduplicated = layout.gather(
        name, _deduplicate_keep_first(sales, key, suspect_filter)
    )
    unpriced_path = f"{layout.folder}/unpriced_sales"

    def write_sales() -> None:
        together(
            spark,
            lambda: layout.append(
                name,
                _filter_priced_sales(
                    cleaning.standardize_sales(deduplicated, audit).kept
                ),
            ),
            lambda: cleaning.find_unpriced_sales(sales).write.parquet(unpriced_path),
        )
        unpriced_sales = spark.read.schema(schemas.PUBLISHED_SCHEMAS[name]).parquet(
            unpriced_path
        )
        _write_table(
            layout,
            name,
            cleaning.impute_revenue_from_priced(unpriced_sales, layout.read(name)),
        )

    valid_attendance = _filter_valid_attendance(attendance, sales, suspect_filter)
    together(
        spark, write_sales, lambda: _write_table(layout, "attendance", valid_attendance)
    )
    return audit


def _filter_priced_sales(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset="ticket_revenue")


def _write_segments(
    layout: TableLayout, schedule: DataFrame, rules: SegmentRules
) -> None:
    """Aggregate the newly written bucketed tables per fan, then score the fans and write segments."""

    def build_fan_profiles(account_type: AccountType) -> DataFrame:
        table_names = ("fans", "ticket_sales", "attendance", "campaign_responses")
        fans, sales, *activity = map_concurrently(
            layout.spark, lambda name: layout.read(name, account_type), table_names
        )
        profiles = segmentation.build_purchase_profiles(fans, sales, schedule, rules)
        return layout.align(segmentation.with_activity(profiles, *activity))

    fan_profiles = scratch.stage(
        union_by_name(map(build_fan_profiles, layout.account_kinds)), storage.CODEC
    )
    scored_fans = segmentation.score_fans(
        fan_profiles, segmentation.build_scoring_columns(fan_profiles, rules)
    )
    # Each staged file holds a single bucket, so there is no need to repartition again.
    layout.append("fan_segments", scored_fans)


def write_tables(
    feeds: FeedReader, folder: str, rules: SegmentRules = DEFAULT_RULES
) -> WriteResult:
    """Write the eight tables to a new folder. Each is computed once; downstream tables read it back."""
    spark, feeds = feeds.spark, feeds.snapshot()
    raw_tables = feeds.read(schemas.SEASON_FEEDS)
    layout = TableLayout.create(feeds, folder)

    def write_games() -> DataFrame:
        _write_table(layout, "games", cleaning.clean_games(raw_tables["games"]))
        return segmentation.split_season(layout.read("games"))

    sale_audit, fan_audit, schedule, *_ = together(
        spark,
        lambda: _write_sales_and_attendance(
            layout, raw_tables["ticket_sales"], raw_tables["attendance"]
        ),
        lambda: _write_fans(layout, raw_tables["fans"]),
        write_games,
        *[
            partial(_write_table, layout, name, raw_tables[name])
            for name in _PASSTHROUGH_TABLES
        ],
    )
    _write_segments(layout, schedule, rules)
    return WriteResult(PublishedSeason(spark, folder), (fan_audit, sale_audit))


def _export_csv(season: PublishedSeason) -> None:
    def export_table(name: str) -> None:
        path = f"{season.edition}/csv/{name}.csv"
        exports.write_csv(getattr(season, name), path, _EXPORT_SORT_KEYS.get(name, ()))

    map_concurrently(season.spark, export_table, schemas.PUBLISHED_SCHEMAS)


def _build_quality_report(
    raw_tables: Mapping[str, DataFrame], write_result: WriteResult
) -> dict[str, list[Row]]:
    """Collect the quality report's sections. Each has a small, fixed number of rows."""
    spark = write_result.season.spark
    clean_tables = SeasonTables(write_result.season)
    row_counts, check_results = together(
        spark,
        lambda: sorted(quality.row_count_report(raw_tables, clean_tables).collect()),
        lambda: sorted(quality.validation_checks(clean_tables).collect()),
    )
    counts_by_table = {row.table_name: row for row in row_counts}
    audit = cleaning.build_audit_from_observations(
        spark,
        write_result.audits,
        fans=counts_by_table["fans"].raw_rows,
        sales=counts_by_table["ticket_sales"].raw_rows,
        orphans=counts_by_table["attendance"].raw_rows
        - counts_by_table["attendance"].clean_rows,
    )
    return {
        "row_counts": row_counts,
        "cleaning_audit": audit.collect(),
        "validation_checks": check_results,
    }


def _write_quality_report(
    spark: SparkSession, sections: Mapping[str, list[Row]], folder: str
) -> None:
    parts = ["# Quality of the load"]
    with VersionedDirectory(spark, folder).draft() as staging_dir:
        for name, rows in sections.items():
            exports.write_records(spark, rows, f"{staging_dir}/{name}.json")
            title = name.replace("_", " ").capitalize()
            parts += [
                f"## {title}",
                exports.format_markdown_table(list(rows[0].asDict()), rows),
            ]
        storage.write_text(spark, f"{staging_dir}/report.md", "\n\n".join(parts) + "\n")


def run(
    feeds: FeedReader,
    output_dir: str,
    gate: Gate = Gate.STRICT,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Load a season and return each table's raw and clean row count.

    Tables are written to ``output_dir/tables`` as Parquet and CSV, and registered as temp views
    along with ``v_game_summary`` and ``v_fan_summary``. The quality report is written to
    ``output_dir/quality`` even if validation fails. If a check fails in strict mode, the job raises
    :class:`~gatebook.operators.quality.ValidationError` and the previous tables stay current.

    Feed files are listed once, at the start. Files that arrive later are left for the next load.
    """
    spark = feeds.spark
    feeds = feeds.snapshot()
    gate = Gate(gate)
    raw_tables = feeds.read(schemas.SEASON_FEEDS)

    with VersionedDirectory(spark, f"{output_dir}/{TABLES_DIR}").draft() as staging_dir:
        write_result = write_tables(feeds, staging_dir, rules)
        sections, _ = together(
            spark,
            lambda: _build_quality_report(raw_tables, write_result),
            lambda: _export_csv(write_result.season),
        )
        _write_quality_report(spark, sections, f"{output_dir}/{QUALITY_DIR}")
        try:
            quality.raise_on_failed_checks(sections["validation_checks"])
        except quality.ValidationError as error:
            if gate is Gate.STRICT:
                raise
            log.warning("%s", error)

    TempViewRegistry(write_result.season).register(
        [*schemas.PUBLISHED_SCHEMAS, "v_game_summary", "v_fan_summary"]
    )
    return manifest(spark, output_dir)


def manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the row counts from the latest quality report."""
    report_dir = VersionedDirectory(spark, f"{output_dir}/{QUALITY_DIR}").current()
    return exports.read_json(spark, f"{report_dir}/row_counts.json", _ROW_COUNTS_SCHEMA)
