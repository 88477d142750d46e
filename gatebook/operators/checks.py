"""Data quality checks declared as per-key aggregates, so that many checks share one pass.

All checks on the same key are evaluated together: their tables are unioned, reduced to one row per
key with map-side aggregation, and then aggregated globally. This avoids a join, so a hot key
shuffles only one row per task. A check without a key reuses any existing pass over its table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import flag, round_ratio
from gatebook.operators.joins import lookup, combine_single_rows, union_by_name

Tables = Mapping[str, DataFrame]


class Source(NamedTuple):
    """A table, optionally semi-joined to the parents listed in ``known_to`` as (key, table) pairs."""

    table: str
    known_to: tuple[tuple[str, str], ...] = ()

    def rows(self, tables: Tables) -> DataFrame:
        """Return the table's rows that have a match in every ``known_to`` parent."""
        df = tables[self.table]
        for key, parent in self.known_to:
            df = lookup(df, tables[parent].select(key), [key], "left_semi")
        return df


class KeyAggregate(NamedTuple):
    """A per-key aggregate of a SQL expression over one source; null for keys with no rows in it."""

    source: Source
    expression: str = "1"
    combine: Callable[[str], Column] = F.sum


@dataclass(frozen=True, eq=False)
class Metric:
    """A global aggregate over all values of a key, computed from their per-key aggregates."""

    key: str | None
    tallies: tuple[KeyAggregate, ...]
    aggregate: Callable[..., Column]


@dataclass(frozen=True)
class Check:
    """Metrics and the functions that derive a violation count and optional detail message from them."""

    figures: tuple[Metric, ...]
    violations: Callable[..., Column] = lambda count, *_: count
    detail: Callable[..., Column] = lambda *_: F.lit(None)


def _key_aggregate(
    table: str, expression: str = "1", agg_func: Callable[[str], Column] = F.sum
) -> KeyAggregate:
    return KeyAggregate(Source(table), expression, agg_func)


def _sum_metric(table: str, expression: str = "1") -> Metric:
    return Metric(
        None,
        (_key_aggregate(table, expression),),
        lambda amount: F.zeroifnull(F.sum(amount)),
    )


def unique_key(table: str, key: str) -> Check:
    """Count the key values that occur more than once."""
    return Check(
        (
            Metric(
                key,
                (_key_aggregate(table),),
                lambda row_count: F.count_if(row_count > 1),
            ),
        )
    )


def foreign_keys(child: str, parents: Mapping[str, str]) -> Check:
    """Count the rows with a null or orphaned foreign key; ``parents`` maps key to parent table.

    All parents except the last are joined, so list the largest one last.
    """
    *joined_parents, (key, parent) = parents.items()

    def count_matched(child_count: Column, parent_count: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.isnotnull(key) & (parent_count > 0), child_count))
        )

    aggregates = KeyAggregate(Source(child, tuple(joined_parents))), _key_aggregate(
        parent
    )
    return Check(
        (_sum_metric(child), Metric(key, aggregates, count_matched)),
        lambda total, matched: total - matched,
    )


def same_row_count(table: str, other_table: str) -> Check:
    """Count the absolute difference between two tables' row counts."""
    return Check(
        (_sum_metric(table), _sum_metric(other_table)),
        lambda count, other_count: F.abs(count - other_count),
    )


def one_to_one(table: str, other_table: str, key: str) -> Check:
    """Count the rows that don't have exactly one match in ``other_table``."""

    def count_violations(row_count: Column, match_count: Column) -> Column:
        return F.sum(F.when(F.isnull(key) | ~match_count.eqNullSafe(1), row_count))

    return Check(
        (
            Metric(
                key,
                (_key_aggregate(table), _key_aggregate(other_table)),
                count_violations,
            ),
        )
    )


def every_row(table: str, condition: str) -> Check:
    """Count the rows for which a SQL condition is false or null."""
    return Check((_sum_metric(table, f"if({condition}, 0, 1)"),))


def _upper_bound_check(
    key: str,
    aggregates: Sequence[KeyAggregate],
    violations_per_key: Callable[..., Column],
    ratio_label: str,
) -> Check:
    """Build a check that sums ``violations_per_key`` over the non-null keys that have rows.

    ``aggregates`` must start with the row count, amount and bound, in that order. All but the row
    count are passed to ``violations_per_key``.
    """

    def count_violations(
        row_count: Column, amount: Column, *bound_cols: Column
    ) -> Column:
        return F.sum(
            F.when(
                F.isnotnull(key) & (row_count > 0),
                violations_per_key(F.zeroifnull(amount), *bound_cols),
            )
        )

    def max_percentage(
        row_count: Column, amount: Column, bound: Column, *_: Column
    ) -> Column:
        percentage = round_ratio(F.zeroifnull(amount) * 100, bound, 1)
        return F.max(F.when(F.isnotnull(key) & (row_count > 0), percentage)).cast(
            "decimal(20,1)"
        )

    metrics = tuple(
        Metric(key, tuple(aggregates), agg_func)
        for agg_func in (count_violations, max_percentage)
    )
    detail_prefix = F.lit(f"highest {ratio_label} ")
    return Check(
        metrics,
        detail=lambda _, percentage: F.concat(detail_prefix, percentage, F.lit("%")),
    )


def within_limit(
    table: str, value: str, key: str, limit_table: str, limit: str, ratio_label: str
) -> Check:
    """Count the groups whose total exceeds their limit in ``limit_table``, or that have no limit.

    The detail message reports the highest ratio of total to limit. A violating key with several
    limit rows counts once per row.
    """

    def violations_per_key(
        amount: Column, min_limit: Column, limit_count: Column, null_count: Column
    ) -> Column:
        is_violation = min_limit.isNull() | (null_count > 0) | (amount > min_limit)
        return F.when(is_violation, F.ifnull(limit_count, F.lit(1)))

    value_aggs = _key_aggregate(table), _key_aggregate(table, value)
    limit_aggs = (
        _key_aggregate(limit_table, limit, F.min),
        _key_aggregate(limit_table),
        _key_aggregate(limit_table, f"int({limit} IS NULL)"),
    )
    return _upper_bound_check(
        key, [*value_aggs, *limit_aggs], violations_per_key, ratio_label
    )


def within_total(
    table: str, value: str, key: str, other_table: str, bound: str, ratio_label: str
) -> Check:
    """Count the groups whose total exceeds their total in ``other_table``, or that are missing from it."""
    aggregates = (
        _key_aggregate(table),
        _key_aggregate(table, value),
        _key_aggregate(other_table, f"zeroifnull({bound})"),
    )
    return _upper_bound_check(
        key, aggregates, lambda amount, limit: 1 - flag(amount <= limit), ratio_label
    )


def totals_match(
    detail_table: str, value: str, key: str, summary_table: str, stored_total: str
) -> Check:
    """Count the summary rows whose stored total is null or differs from the sum of their detail rows.

    For a duplicate key, all of its summary rows count as violations if any of them is wrong.
    """

    def count_mismatches(
        actual: Column,
        row_count: Column,
        non_null_count: Column,
        min_stored: Column,
        max_stored: Column,
    ) -> Column:
        actual = F.zeroifnull(F.when(F.isnotnull(key), actual))
        return F.sum(
            row_count
            * (
                1
                - flag(
                    (non_null_count == row_count)
                    & (min_stored == actual)
                    & (max_stored == actual)
                )
            )
        )

    min_max_aggs = _key_aggregate(summary_table, stored_total, F.min), _key_aggregate(
        summary_table, stored_total, F.max
    )
    count_aggs = _key_aggregate(summary_table), _key_aggregate(
        summary_table, f"int({stored_total} IS NOT NULL)"
    )
    return Check(
        (
            Metric(
                key,
                (_key_aggregate(detail_table, value), *count_aggs, *min_max_aggs),
                count_mismatches,
            ),
        )
    )


def total_within_tolerance(
    detail_table: str,
    value: str,
    summary_table: str,
    stored_total: str,
    tolerance: Decimal,
) -> Check:
    """Count one violation unless the totals differ by strictly less than ``tolerance`` times the stored total."""

    def exceeds_tolerance(actual: Column, expected: Column) -> Column:
        return 1 - flag(F.abs(actual - expected) < expected * F.lit(tolerance))

    return Check(
        (_sum_metric(detail_table, value), _sum_metric(summary_table, stored_total)),
        exceeds_tolerance,
    )


def evaluate(tables: Tables, checks: Mapping[str, Check]) -> DataFrame:
    """Return one numbered row per check, with its ``result``, ``violations`` and optional ``detail``."""
    metrics = [metric for check in checks.values() for metric in check.figures]
    metric_names = {metric: f"figure_{index}" for index, metric in enumerate(metrics)}
    metrics_df = combine_single_rows(
        *[
            _compute_metrics_for_key(tables, *group, metric_names)
            for group in _group_metrics_by_key(metrics).items()
        ]
    )

    def build_result(check_no: int, name: str) -> Column:
        values = [F.col(metric_names[metric]) for metric in checks[name].figures]
        violations = F.zeroifnull(checks[name].violations(*values)).cast("bigint")
        return F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(name).alias("check_name"),
            F.when(violations == 0, "PASS").otherwise("FAIL").alias("result"),
            violations.alias("violations"),
            checks[name].detail(*values).cast("string").alias("detail"),
        )

    return metrics_df.select(
        F.inline(
            F.array(*[build_result(*entry) for entry in enumerate(checks, start=1)])
        )
    )


def _group_metrics_by_key(metrics: Sequence[Metric]) -> dict[str | None, list[Metric]]:
    """Group metrics by the key of the aggregation pass that computes them."""
    key_by_source = {
        agg.source: metric.key
        for metric in metrics
        if metric.key
        for agg in metric.tallies
    }
    metrics_by_key: dict[str | None, list[Metric]] = {}
    for metric in metrics:
        metrics_by_key.setdefault(
            metric.key or key_by_source.get(metric.tallies[0].source), []
        ).append(metric)
    return metrics_by_key


def _compute_metrics_for_key(
    tables: Tables,
    key: str | None,
    metrics: Sequence[Metric],
    metric_names: Mapping[Metric, str],
) -> DataFrame:
    """Compute the metrics that share a grouping key and return them as a single row."""
    keys = [key] if key else []
    distinct_aggs = dict.fromkeys(agg for metric in metrics for agg in metric.tallies)
    agg_names = {agg: f"tally_{index}" for index, agg in enumerate(distinct_aggs)}

    def project_source(source: Source) -> DataFrame:
        expressions = [
            f"{agg.expression} AS {name}"
            for agg, name in agg_names.items()
            if agg.source == source
        ]
        return source.rows(tables).selectExpr(*keys, *expressions)

    def aggregate_metric(metric: Metric) -> Column:
        return metric.aggregate(
            *[F.col(agg_names[agg]) for agg in metric.tallies]
        ).alias(metric_names[metric])

    return (
        union_by_name(
            map(project_source, dict.fromkeys(agg.source for agg in agg_names))
        )
        .groupBy(*keys)
        .agg(*[agg.combine(name).alias(name) for agg, name in agg_names.items()])
        .agg(*map(aggregate_metric, metrics))
    )
