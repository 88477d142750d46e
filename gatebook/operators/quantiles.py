"""Exact medians and quantiles with a bounded number of values per task.

Spark's ``percentile`` holds every distinct value of a group in memory. These functions first build
a histogram of narrow buckets, use its counts to locate the buckets containing the target ranks,
and then search only those buckets.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import ratio

# Buckets are about 0.4% wide, so about 20,000 cover the full range of the money type.
_BUCKETS_PER_LOG_UNIT = 256

# Number of equal-width sub-buckets a bucket is split into on each refinement pass.
_SUB_BUCKETS_PER_BUCKET = 10_000


def log_bucket(value: Column | str) -> Column:
    """Return the order-preserving logarithmic bucket index of a value."""
    return F.zeroifnull(
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )


def _with_cumulative_counts(
    counts: DataFrame, group_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the exclusive running count ``_before`` and the group's ``_total`` and ``_wanted``."""
    window = Window.partitionBy(*group_by).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("_copies")
    return counts.withColumns(
        {
            "_before": F.zeroifnull(row_count.over(preceding_window)),
            "_total": row_count.over(full_window),
            "_wanted": F.bool_or("_wanted").over(full_window),
        }
    )


def _covers_median_position() -> Column:
    """Return whether a row's cumulative count range includes a median position of its group."""
    offset = F.col("_before")
    row_count = F.col("_copies")
    return (row_count > 0) & F.col("_total").between(
        offset * 2, (offset + row_count) * 2
    )


def _cumulate_median_buckets(
    counts: DataFrame, group_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`_with_cumulative_counts`, but only for median buckets of ``_wanted`` groups."""
    bucketed = counts.withColumn("_band", log_bucket("_value"))
    bucket_counts = bucketed.groupBy(*group_by, "_band").agg(
        F.sum("_copies").alias("_copies"), F.bool_or("_wanted").alias("_wanted")
    )
    cumulative = _with_cumulative_counts(bucket_counts, group_by, ["_band"])
    median_buckets = cumulative.filter(
        F.col("_wanted") & _covers_median_position()
    ).drop("_copies", "_wanted")
    bucket_window = Window.partitionBy(*group_by, "_band").orderBy(*order)
    offset = F.sum("_copies").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed.join(median_buckets, [*group_by, "_band"]).withColumn(
        "_before", F.col("_before") + F.zeroifnull(offset)
    )


def find_median_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    value: Column,
    value_cols: Sequence[str],
    weight_col: str | None = None,
    *,
    only_with_gaps: bool = False,
) -> DataFrame:
    """Find each group's lower and upper median rows by ``value``; identical for odd counts.

    ``value`` must be derived from ``value_cols``, which are returned as ``lower_<name>`` and
    ``upper_<name>``. Rows with a null in ``value_cols`` or ``group_by`` are ignored. ``weight_col``
    holds each row's frequency weight. ``only_with_gaps`` skips groups with no nulls in
    ``value_cols``. Identical rows are pre-aggregated before the shuffle.
    """
    has_null = F.expr(" OR ".join(f"`{name}` IS NULL" for name in value_cols))
    counts = (
        rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in group_by))
        .groupBy(*group_by, *value_cols)
        .agg(
            F.when(has_null, 0)
            .otherwise(F.sum(weight_col) if weight_col else F.count("*"))
            .alias("_copies"),
            (has_null if only_with_gaps else F.lit(True)).alias("_wanted"),
            value.alias("_value"),
        )
    )
    return (
        _cumulate_median_buckets(counts, group_by, ["_value", *value_cols])
        .filter(_covers_median_position())
        .groupBy(*group_by)
        .agg(
            *[F.min_by(name, "_before").alias(f"lower_{name}") for name in value_cols],
            *[F.max_by(name, "_before").alias(f"upper_{name}") for name in value_cols],
        )
    )


def _histogram(
    rows: DataFrame, column: str, bucket: Column
) -> list[tuple[Decimal, Decimal, int]]:
    """Collect the ``(min, max, count)`` of each bucket in ascending order."""
    bucket_stats = rows.groupBy(bucket).agg(F.min(column), F.max(column), F.count("*"))
    return sorted(row[1:] for row in bucket_stats.collect())


def quantile(rows: DataFrame, column: str, probability: Fraction) -> Fraction | None:
    """Return the linearly interpolated quantile of a count or amount column.

    Returns None if there are no non-null values. Each refinement pass splits one histogram bucket
    into sub-buckets. Two passes are usually enough, and input rows are never shuffled.
    """
    value = F.col(column)
    buckets = _histogram(rows.filter(value.isNotNull()), column, log_bucket(value))
    if not buckets:
        return None
    rank = probability * (sum(count for *_, count in buckets) - 1)
    while True:
        mins, maxes, counts = zip(*buckets, strict=True)
        cumulative = list(accumulate(counts))
        lower_idx = bisect_right(cumulative, rank)
        upper_idx = bisect_right(cumulative, math.ceil(rank))
        if lower_idx != upper_idx or mins[lower_idx] == maxes[lower_idx]:
            lower = Fraction(maxes[lower_idx])
            upper = Fraction(mins[upper_idx])
            return lower + (upper - lower) * (rank % 1)
        rank -= cumulative[lower_idx] - counts[lower_idx]
        low = F.lit(mins[lower_idx])
        high = F.lit(maxes[lower_idx])
        sub_bucket = F.floor(ratio(value - low, high - low) * _SUB_BUCKETS_PER_BUCKET)
        buckets = _histogram(rows.filter(value.between(low, high)), column, sub_bucket)
