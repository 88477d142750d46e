"""Run a directory of SQL reports against a season and export every result."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.concurrency import map_concurrently
from gatebook.operators.joins import union_by_name
from gatebook.plans.season import Season
from gatebook.reports import standard
from gatebook.reports.views import TempViewRegistry
from gatebook.sources import exports, storage
from gatebook.sources.editions import VersionedDirectory

# Files with this prefix hold definitions, not reports.
_SKIPPED_PREFIX = "00_"


class ReportError(Exception):
    """Raised when a report fails to run or export. The message includes its SQL file name."""


def load_report_queries(
    spark: SparkSession, sql_dir: str | None = None
) -> dict[str, str]:
    """Load the ``.sql`` reports in ``sql_dir``, sorted by name. Defaults to the standard reports."""
    if sql_dir is None:
        statements = standard.load_statements()
    else:
        statements = {
            basename(path).removesuffix(".sql"): storage.read_text(spark, path)
            for path in storage.find(spark, sql_dir, "*.sql")
        }
    reports = {
        name: statements[name]
        for name in sorted(statements)
        if not name.startswith(_SKIPPED_PREFIX)
    }
    if not reports:
        raise FileNotFoundError(f"There are no SQL reports in {sql_dir}")
    return reports


@contextmanager
def _wrap_report_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ReportError(f"{name}.sql failed: {error}") from error


def export_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> None:
    """Export reports to CSV sequentially, in name order, preserving each report's row order.

    If a report fails, the remaining ones are skipped and the previous results stay current.
    """
    with VersionedDirectory(spark, output_dir).draft() as staging_dir:
        for name in sorted(reports):
            with _wrap_report_errors(name):
                exports.write_csv(reports[name](), f"{staging_dir}/{name}.csv")


def run_statements(
    season: Season, statements: Mapping[str, str], output_dir: str
) -> None:
    """Register the views the statements use concurrently, then export the results sequentially."""
    spark = season.spark
    view_registry = TempViewRegistry(season)

    def register_views(name: str) -> None:
        with _wrap_report_errors(name):
            view_registry.register_for(statements[name])

    standard.register_sql_functions(spark)
    map_concurrently(spark, register_views, sorted(statements))
    export_reports(
        spark,
        {name: partial(spark.sql, query) for name, query in statements.items()},
        output_dir,
    )


def run(season: Season, output_dir: str, sql_dir: str | None = None) -> None:
    """Run and export every report in ``sql_dir``. Defaults to the twelve standard reports."""
    run_statements(season, load_report_queries(season.spark, sql_dir), output_dir)


def manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back each current export and return its row and column counts."""

    def describe_export(path: str) -> DataFrame:
        df = exports.read_csv(spark, path)
        return df.agg(
            F.lit(basename(path).removesuffix(".csv")).alias("result_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    paths = storage.find(
        spark, VersionedDirectory(spark, output_dir).current(), "*.csv"
    )
    return union_by_name(map_concurrently(spark, describe_export, paths))
