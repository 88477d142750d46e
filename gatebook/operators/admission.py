"""Match attendance records to their sales with one shuffle per feed.

Spark cannot split a skewed key when the shuffle is also used to deduplicate, or when one side is
bucketed. The few hot transaction keys are therefore detected first and kept out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.operators import cleaning
from gatebook.operators.joins import (
    null_safe_isin,
    find_hot_keys,
    prefilter_by_bitmap,
    union_by_name,
)
from gatebook.sources import schemas

TRANSACTION_KEY = "transaction_id"
IS_SALE = "is_sale"

_SCAN_COLUMNS = ("game_id", "tickets_scanned")


class FeedAggregates(NamedTuple):
    """Aggregates of the sales and attendance feeds.

    ``takings`` has the total ``quantity`` and ``ticket_revenue`` per game and group of identically
    priced sales. ``scans`` has each game's ``tickets_scanned``, and ``buyers`` each ``fan_id``.
    """

    takings: DataFrame
    scans: DataFrame
    buyers: DataFrame


def match_attendance_to_staged_sales(
    attendance: DataFrame, staged_sales: DataFrame, holders: DataFrame | None = None
) -> DataFrame:
    """Semi-join attendance to valid sales bucketed by transaction, without shuffling the sales.

    If ``holders`` is given, most records of other fans are filtered out before the shuffle.
    """
    scans = attendance.drop(schemas.LOADED_AT, schemas.FILE_ORDER).filter(
        F.isnotnull(TRANSACTION_KEY)
    )
    is_hot = null_safe_isin(TRANSACTION_KEY, find_hot_keys(scans, TRANSACTION_KEY))
    sale_keys = staged_sales.select(TRANSACTION_KEY)
    if holders is not None:
        scans = prefilter_by_bitmap(scans, holders, "fan_id")
    non_hot_matches = scans.filter(~is_hot).join(
        sale_keys, TRANSACTION_KEY, "left_semi"
    )
    return non_hot_matches.union(
        _match_hot_key_records(scans, sale_keys, is_hot)
    ).select(*scans.columns)


def _match_hot_key_records(
    scans: DataFrame, valid_sales: DataFrame, is_hot: Column
) -> DataFrame:
    """Match hot-key attendance records to valid sales with a broadcast semi-join.

    Broadcasting is safe because the list of hot keys is bounded and each has at most one valid sale.
    """
    hot_sales = F.broadcast(valid_sales.filter(is_hot).select(TRANSACTION_KEY))
    return scans.filter(is_hot).join(hot_sales, TRANSACTION_KEY, "left_semi")


def validate_sales_and_attendance(
    sales: DataFrame,
    attendance: DataFrame,
    sale_columns: Sequence[str],
    attendance_columns: Sequence[str],
) -> DataFrame:
    """Return the raw feeds' valid sales and their attendance records, flagged by ``is_sale``.

    Both feeds share the shuffle that deduplicates each sale to its first version: a transaction's
    attendance records sort after its sale versions. Each row is null in the other feed's columns.
    """

    def project(
        df: DataFrame, columns: Sequence[str], **extra_columns: Column
    ) -> DataFrame:
        return df.withColumns(extra_columns).select(
            *dict.fromkeys([TRANSACTION_KEY, *columns, *extra_columns])
        )

    sale_versions = project(
        sales,
        sale_columns,
        is_sale=F.lit(True),
        _arrival=cleaning.arrival_key(sales),
        _valid=cleaning.is_valid_sale(),
    )
    scans = project(
        attendance.filter(F.isnotnull(TRANSACTION_KEY)),
        attendance_columns,
        is_sale=F.lit(False),
    )
    combined = union_by_name([sale_versions, scans])
    hot_keys = find_hot_keys(combined, TRANSACTION_KEY)
    is_hot = null_safe_isin(TRANSACTION_KEY, hot_keys)

    transaction_window = Window.partitionBy(
        F.xxhash64(TRANSACTION_KEY), TRANSACTION_KEY
    ).orderBy(F.desc(IS_SALE), F.asc_nulls_last("_arrival"))
    running_window = transaction_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    should_keep = F.first("_valid").over(running_window) & (
        ~F.col(IS_SALE) | (F.row_number().over(running_window) == 1)
    )
    parts = [
        combined.filter(~is_hot).withColumn("_counts", should_keep).filter("_counts")
    ]
    if hot_keys:
        valid_hot_sales = cleaning.deduplicate_and_validate_sales(
            sales.filter(is_hot)
        ).kept
        parts.append(project(valid_hot_sales, sale_columns, is_sale=F.lit(True)))
        parts.append(_match_hot_key_records(scans, valid_hot_sales, is_hot))
    return union_by_name(parts).select(
        IS_SALE, *dict.fromkeys([*attendance_columns, *sale_columns])
    )


def get_valid_attendance(sales: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return the attendance records that match a valid sale, directly from the two raw feeds."""
    columns = attendance.drop(schemas.LOADED_AT, schemas.FILE_ORDER).columns
    return (
        validate_sales_and_attendance(sales, attendance, [], columns)
        .filter(~F.col(IS_SALE))
        .drop(IS_SALE)
    )


def compute_game_totals(
    sales: DataFrame, attendance: DataFrame, *, fill_revenue: bool = True
) -> DataFrame:
    """Compute per-game totals in one pass over the raw feeds, without materializing individual sales.

    Returns the ``quantity`` and ``ticket_revenue`` of each game's valid sales (null if it has none),
    the ``tickets_scanned`` of its attendance records, and whether it ``has_records`` of attendance.
    """
    pricing_columns = cleaning.pricing_columns(sales)
    valid_rows = validate_sales_and_attendance(
        sales, attendance, pricing_columns, _SCAN_COLUMNS
    )
    total_scanned = F.sum("tickets_scanned").alias("tickets_scanned")
    if fill_revenue:
        grouped = valid_rows.groupBy(IS_SALE, *pricing_columns).agg(
            F.count("*").alias("count"), total_scanned
        )
        sale_groups, scan_groups = cleaning.split_by_rule(
            scratch.stage(grouped), F.col(IS_SALE)
        )
        with_counts = cleaning.impute_grouped_revenue(sale_groups).unionByName(
            scan_groups
        )
    else:
        with_counts = valid_rows.withColumn("count", F.lit(1))
    has_records = F.bool_or(~F.col(IS_SALE)).alias("has_records")
    return with_counts.groupBy("game_id").agg(
        *cleaning.grouped_sales_aggregates(), total_scanned, has_records
    )


def aggregate_feeds(sales: DataFrame, attendance: DataFrame) -> FeedAggregates:
    """Aggregate prices, scans and buyers in one pass over the raw feeds, without materializing sales.

    All three come from grouping sets of one aggregation, so a skewed account or game is partially
    aggregated in each task before the shuffle. Missing revenue is imputed from the grouped counts.
    """
    price_keys = [IS_SALE, *cleaning.pricing_columns(sales)]
    valid_rows = validate_sales_and_attendance(
        sales, attendance, cleaning.pricing_columns(sales, ["fan_id"]), _SCAN_COLUMNS
    )
    counts = valid_rows.groupingSets(
        [price_keys, ["fan_id"]], *price_keys, "fan_id"
    ).agg(
        F.count("*").alias("count"), F.sum("tickets_scanned").alias("tickets_scanned")
    )
    by_fan, by_price, _ = scratch.stage_split(counts, F.isnull(IS_SALE))
    sale_groups, scan_groups = cleaning.split_by_rule(by_price, F.col(IS_SALE))
    totals = [
        (F.col(name) * F.col("count")).alias(name)
        for name in ("quantity", "ticket_revenue")
    ]
    return FeedAggregates(
        takings=cleaning.impute_grouped_revenue(sale_groups).select("game_id", *totals),
        scans=scan_groups.select(*_SCAN_COLUMNS),
        buyers=by_fan.select("fan_id").dropna(),
    )
