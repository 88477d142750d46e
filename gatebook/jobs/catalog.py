"""Register a load's tables and the two summary views in the Spark catalog.

The tables are external tables over the load's files, and the views are plain SQL over those
tables, so no data is copied and readers don't need gatebook. On a cluster, the metastore persists
the definitions. Without a metastore, a later process can restore them with the saved DDL script::

    spark-sql -i <output>/catalog/<database>/current/restore.sql
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gatebook.functions.arithmetic import MONEY_TYPE
from gatebook.plans.season import PublishedSeason
from gatebook.sources import schemas, storage
from gatebook.sources.buckets import to_sql_literal
from gatebook.sources.editions import PINNED_VERSION, VersionedDirectory
from gatebook.sources.published import FILE_SORT_COLUMNS, AccountType

CATALOG_DIR = "catalog"
RESTORE_SCRIPT_FILE = "restore.sql"
VIEWS = ("v_game_summary", "v_fan_summary")

# Control total for each table and view, so readers can verify that they see the complete load.
CONTROL_TOTAL_EXPRS = {
    "fans": "count(DISTINCT city)",
    "games": "sum(capacity)",
    "campaigns": "sum(cost)",
    "ticket_sales": "sum(ticket_revenue)",
    "attendance": "sum(tickets_scanned)",
    "campaign_responses": "sum(converted)",
    "sponsorship": "sum(estimated_value)",
    "fan_segments": "sum(rfm_score)",
    "v_game_summary": "sum(ticket_revenue)",
    "v_fan_summary": "sum(total_spend)",
}

# Every table any load may have published, so that stale tables from earlier loads are dropped.
_TABLES = (
    *schemas.PUBLISHED_SCHEMAS,
    *(
        f"{name}_{account_type.name.lower()}"
        for name in FILE_SORT_COLUMNS
        for account_type in AccountType
    ),
)
_STATEMENT_TERMINATOR = ";\n\n"


def build_ddl_statements(
    season: PublishedSeason, database: str, location: str
) -> list[str]:
    """Build the DDL that registers a load. ``location`` only applies if the database is new."""
    quoted_db = _quote_identifier(database)
    summaries_dir = resources.files("gatebook.reports") / "summaries"
    view_queries = {
        name: (summaries_dir / f"{name}.sql").read_text("utf-8").strip()
        for name in VIEWS
    }
    return [
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {to_sql_literal(location)}",
        *(f"DROP TABLE IF EXISTS {quoted_db}.{name}" for name in _TABLES),
        *(
            f"CREATE TABLE {quoted_db}.{name} {definition}"
            for name, definition in season.layout.definitions().items()
        ),
        *(
            f"CREATE OR REPLACE VIEW {quoted_db}.{name} AS\n{query.format(database=quoted_db)}"
            for name, query in view_queries.items()
        ),
    ]


def run(season: PublishedSeason, output_dir: str, database: str) -> str:
    """Register a load in a database, replacing any earlier one, and return the restore script path.

    Spark's catalog is not transactional, so tables are briefly unavailable while being replaced.
    The database never mixes two loads, and rerunning an interrupted job completes the registration.
    """
    spark = season.spark
    catalog_dir = _folder(output_dir, database)
    statements = build_ddl_statements(
        season, database, storage.qualify_path(spark, f"{catalog_dir}/database")
    )
    versions = VersionedDirectory(spark, catalog_dir)
    with versions.draft() as version_dir:
        _execute_script(spark, database, statements)
        storage.write_text(
            spark,
            f"{version_dir}/{RESTORE_SCRIPT_FILE}",
            _STATEMENT_TERMINATOR.join([*statements, ""]),
        )
    return f"{versions.pin()}/{RESTORE_SCRIPT_FILE}"


def restore_catalog(spark: SparkSession, output_dir: str, database: str) -> None:
    """Recreate the tables and views last registered by :func:`run` in this session's catalog."""
    script = storage.read_text(
        spark, f"{_folder(output_dir, database)}/{PINNED_VERSION}/{RESTORE_SCRIPT_FILE}"
    )
    _execute_script(spark, database, script.split(_STATEMENT_TERMINATOR)[:-1])


def compute_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Query the type, row count and control total of each table and view, by name in plain SQL."""

    def build_totals_query(name: str) -> str:
        object_type = (
            "view" if _get_table_type(spark, database, name) == "VIEW" else "table"
        )
        return (
            f"SELECT '{name}' AS object_name, '{object_type}' AS object_type, count(*) AS row_count, "
            f"CAST(zeroifnull({CONTROL_TOTAL_EXPRS[name]}) AS {MONEY_TYPE}) AS control_total "
            f"FROM {_quote_identifier(database)}.{name}"
        )

    return spark.sql(" UNION ALL ".join(map(build_totals_query, CONTROL_TOTAL_EXPRS)))


def _quote_identifier(database: str) -> str:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name has only letters, digits and underscores: {database!r}"
        )
    return f"`{database}`"


def _folder(output_dir: str, database: str) -> str:
    return f"{output_dir}/{CATALOG_DIR}/{database}"


def _get_table_type(spark: SparkSession, database: str, name: str) -> str | None:
    qualified_name = f"{_quote_identifier(database)}.{name}"
    if not spark.catalog.tableExists(qualified_name):
        return None
    return spark.catalog.getTable(qualified_name).tableType


def _execute_script(spark: SparkSession, database: str, statements: list[str]) -> None:
    """Execute DDL statements, refusing to drop a managed table since Spark would delete its files."""
    conflicts = [
        name
        for name in _TABLES
        if _get_table_type(spark, database, name) not in (None, "EXTERNAL")
    ]
    if conflicts:
        raise ValueError(f"{database} already has its own {', '.join(conflicts)}")
    for statement in statements:
        spark.sql(statement)
