"""Data quality checks that gate a load, and diagnostic reports for tracing failures to rows.

Each ``check_*`` function runs a single check and returns one row with the ``violations`` count.
To share scans across several checks, pass them to :func:`.checks.evaluate`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.concurrency import map_concurrently
from gatebook.operators import checks
from gatebook.operators.checks import Check, Tables
from gatebook.operators.joins import lookup, row_counts, union_by_name
from gatebook.sources import schemas

REVENUE_TOLERANCE = Decimal("0.01")

# Expected unique key of each raw feed. Each sale should have one attendance record.
DELIVERY_KEYS = {
    "fans": "fan_id",
    "ticket_sales": "transaction_id",
    "attendance": "transaction_id",
}

# Columns ignored when comparing duplicates, since they may change when a record is redelivered.
_DELIVERY_COLUMNS = (schemas.LOADED_AT, schemas.FILE_ORDER, "attendance_id")

_POSITIVE_COLUMNS = {"ticket_sales": ("quantity", "ticket_revenue")}


class ValidationError(Exception):
    """Raised when strict validation fails; ``failed`` lists the names of all failed checks."""

    def __init__(self, failed: list[str]):
        super().__init__(f"Failed checks: {'; '.join(failed)}")
        self.failed = failed


def _run_single_check(check: Check, **tables: DataFrame) -> DataFrame:
    return checks.evaluate(tables, {"": check}).select("violations")


def check_unique(rows: DataFrame, key: str) -> DataFrame:
    """Count the key values that occur more than once."""
    return _run_single_check(checks.unique_key("rows", key), rows=rows)


def check_references(child: DataFrame, parents: Tables) -> DataFrame:
    """Count rows with any null or orphaned foreign key; ``parents`` maps keys to parent tables."""
    check = checks.foreign_keys("_child", {key: key for key in parents})
    return _run_single_check(check, _child=child, **parents)


def check_same_row_count(left: DataFrame, right: DataFrame) -> DataFrame:
    """Report the absolute difference between two tables' row counts."""
    return _run_single_check(
        checks.same_row_count("left", "right"), left=left, right=right
    )


def check_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows in ``left`` that do not have exactly one match in ``right``."""
    return _run_single_check(
        checks.one_to_one("rows", "partners", key), rows=left, partners=right
    )


def check_rows(rows: DataFrame, rule: Column) -> DataFrame:
    """Count the rows for which ``rule`` is false or null."""
    return _run_single_check(
        checks.every_row("rows", "holds"), rows=rows.select(rule.alias("holds"))
    )


def check_group_bound(
    rows: DataFrame,
    limits: DataFrame,
    key: str,
    value_col: str,
    limit_col: str,
    measure: str = "share",
) -> DataFrame:
    """Count groups whose limit is exceeded or missing; ``detail`` reports the highest ratio."""
    check = checks.within_limit("rows", value_col, key, "limits", limit_col, measure)
    result = checks.evaluate({"rows": rows, "limits": limits}, {"": check})
    return result.select("violations", "detail")


def check_group_totals(
    details: DataFrame, summary: DataFrame, key: str, value_col: str, total_col: str
) -> DataFrame:
    """Count summary rows whose stored total is null or differs from their detail rows' sum."""
    check = checks.totals_match("details", value_col, key, "summary", total_col)
    return _run_single_check(check, details=details, summary=summary)


def check_total_within_tolerance(
    details: DataFrame,
    summary: DataFrame,
    value_col: str,
    total_col: str,
    tolerance: Decimal = REVENUE_TOLERANCE,
) -> DataFrame:
    """Reconcile the detail and summary grand totals within a relative tolerance.

    Report one violation unless they differ by strictly less than ``tolerance`` times the stored
    summary total.
    """
    check = checks.total_within_tolerance(
        "details", value_col, "summary", total_col, tolerance
    )
    return _run_single_check(check, details=details, summary=summary)


def _is_out_of_bounds() -> Column:
    return F.isnull("bound") | (F.col("amount") > F.col("bound"))


def _game_bounds(games: DataFrame, sales: DataFrame, attendance: DataFrame) -> Tables:
    """Return each game's ``amount`` and upper ``bound``, keyed by rule name."""

    def sum_by_game(rows: DataFrame, value_col: str) -> DataFrame:
        total = F.zeroifnull(F.sum(value_col)).alias("amount")
        return rows.filter(F.isnotnull("game_id")).groupBy("game_id").agg(total)

    def join_bounds(amounts: DataFrame, bounds: DataFrame, bound_col: str) -> DataFrame:
        limits = bounds.select("game_id", F.col(bound_col).alias("bound"))
        return amounts.join(limits, "game_id", "left")

    sold = sum_by_game(sales, "quantity")
    scanned = sum_by_game(attendance, "tickets_scanned")
    return {
        "sold_over_capacity": join_bounds(sold, games, "capacity"),
        "scanned_over_sold": join_bounds(scanned, sold, "amount"),
    }


def build_load_checks() -> dict[str, Check]:
    """Build the sixteen checks that gate a load, keyed by name."""
    sales, attendance = "ticket_sales", "attendance"
    attributed_revenue = "if(campaign_id IS NULL, NULL, ticket_revenue)"
    return {
        **{
            f"{key} identifies a row of {table}": checks.unique_key(table, key)
            for table, key in schemas.PRIMARY_KEYS.items()
        },
        "Sales point to known fans and games": checks.foreign_keys(
            sales, {"game_id": "games", "fan_id": "fans"}
        ),
        "Gate records point to known sales": checks.foreign_keys(
            attendance, {"transaction_id": sales}
        ),
        "Gate records and sales are equal in number": checks.same_row_count(
            attendance, sales
        ),
        "Games sell within capacity": checks.within_limit(
            sales, "quantity", "game_id", "games", "capacity", "sell-through"
        ),
        "Games scan no more than they sell": checks.within_total(
            attendance,
            "tickets_scanned",
            "game_id",
            sales,
            "quantity",
            "attendance rate",
        ),
        "Sales carry positive revenue": checks.every_row(sales, "ticket_revenue > 0"),
        "Stored conversions agree with responses": checks.totals_match(
            "campaign_responses", "converted", "campaign_id", "campaigns", "conversions"
        ),
        "Stored campaign revenue is within 1% of tagged sales": checks.total_within_tolerance(
            sales,
            attributed_revenue,
            "campaigns",
            "revenue_generated",
            REVENUE_TOLERANCE,
        ),
        "Fans have exactly one segment": checks.one_to_one(
            "fans", "fan_segments", "fan_id"
        ),
    }


def validation_checks(
    tables: Tables, extra_checks: Mapping[str, Check] | None = None
) -> DataFrame:
    """Run the sixteen load checks on the eight clean tables and report every failure.

    Sales and attendance are each scanned three times, once per key. ``extra_checks`` are numbered
    from 17 and only add a scan if they use a different key.
    """
    return checks.evaluate(tables, {**build_load_checks(), **(extra_checks or {})})


def raise_on_failed_checks(check_results: Iterable[Row]) -> None:
    """Raise an error listing any failed checks in the output of :func:`validation_checks`."""
    if failed := [row.check_name for row in check_results if row.result == "FAIL"]:
        raise ValidationError(failed)


def row_count_report(raw: Tables, clean: Tables) -> DataFrame:
    """Report row counts before and after cleaning; derived tables have a null raw count."""
    counts = union_by_name(
        [
            row_counts(raw, "table_name", "raw_rows"),
            row_counts(clean, "table_name", "clean_rows"),
        ]
    )
    agg_exprs = [F.max(name).alias(name) for name in ("raw_rows", "clean_rows")]
    return counts.groupBy("table_name").agg(*agg_exprs)


def duplicate_keys(raw: Tables) -> DataFrame:
    """List duplicate keys with their row count (``copies``); ``versions`` > 1 means a conflict."""

    def find_duplicates(table: str) -> DataFrame:
        records = raw[table].drop(*_DELIVERY_COLUMNS)
        key = DELIVERY_KEYS[table]
        # Shuffling only keys is cheap, so compare full records only for duplicate keys.
        duplicate_keys = scratch.stage(
            records.groupBy(key).count().filter(F.col("count") > 1)
        )
        return (
            lookup(records, duplicate_keys, [key], "left_semi")
            .groupBy(*records.columns)
            .count()
            .groupBy(F.lit(table).alias("table_name"), F.col(key).alias("key_value"))
            .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        )

    return union_by_name(
        map_concurrently(raw["fans"].sparkSession, find_duplicates, DELIVERY_KEYS)
    )


def broken_references(raw: Tables) -> DataFrame:
    """Count null and orphaned values for every declared foreign key."""

    def count_violations(child: str, parent: str) -> DataFrame:
        key = schemas.PRIMARY_KEYS[parent]
        # Aggregating the union of child and parent keys takes one shuffle and avoids a join.
        all_keys = union_by_name(
            [
                raw[child].select(
                    key, F.lit(1).alias("uses"), F.lit(False).alias("known")
                ),
                raw[parent].select(
                    key, F.lit(0).alias("uses"), F.lit(True).alias("known")
                ),
            ]
        )
        key_stats = all_keys.groupBy(key).agg(
            F.sum("uses").alias("uses"), F.bool_or("known").alias("known")
        )
        ref_count = F.col("uses")
        is_orphan = F.isnotnull(key) & ~F.col("known")
        return key_stats.agg(
            F.lit(child).alias("child_table"),
            F.lit(key).alias("child_column"),
            F.zeroifnull(F.sum(ref_count)).alias("child_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull(key), ref_count))).alias("null_rows"),
            F.zeroifnull(F.sum(F.when(is_orphan, ref_count))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )

    return union_by_name(
        count_violations(child, parent)
        for child, parents in schemas.PARENT_TABLES.items()
        for parent in parents
    )


def constraint_violations(clean: Tables) -> DataFrame:
    """Count violations of each not-null and positive-value constraint, in one scan per table."""

    def count_violations(table: str) -> DataFrame:
        rules = [
            (name, "not_null", F.isnull(name))
            for name in schemas.required_columns(table)
        ]
        rules += [
            (name, "positive", F.col(name) <= 0)
            for name in _POSITIVE_COLUMNS.get(table, ())
        ]
        rule_results = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.count("*").alias("rows_checked"),
                F.count_if(is_violation).alias("violations"),
            )
            for column, rule, is_violation in rules
        ]
        return (
            clean[table]
            .agg(F.array(*rule_results).alias("lines"))
            .select(F.inline("lines"))
        )

    return union_by_name(count_violations(table) for table in schemas.SEASON_FEEDS)


def game_bound_violations(
    games: DataFrame, sales: DataFrame, attendance: DataFrame
) -> DataFrame:
    """List games where sales exceed capacity, scans exceed sales, or the bound is missing."""
    excess = (F.col("amount") - F.col("bound")).alias("excess")
    return union_by_name(
        amounts.filter(_is_out_of_bounds()).select(
            "game_id", F.lit(rule).alias("rule"), "amount", "bound", excess
        )
        for rule, amounts in _game_bounds(games, sales, attendance).items()
    )
