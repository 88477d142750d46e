"""Cleaning rules for the raw feeds, and an audit of the rows affected by each rule."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.functions import calendar
from gatebook.functions.arithmetic import flag, sum_money
from gatebook.functions.text import canonicalize_labels, standardize_case
from gatebook.operators.imputation import (
    impute_missing_amounts,
    impute_staged,
    impute_by_group_median,
)
from gatebook.operators.joins import (
    lookup,
    combine_single_rows,
    prefilter_by_bitmap,
    union_by_name,
)
from gatebook.operators.ranking import keep_first_per_key
from gatebook.sources import schemas

# Maps purchase channel aliases to their canonical labels.
CHANNEL_ALIASES = {"mobile app": "Mobile App", "web": "Website", "website": "Website"}

# Grouping columns for imputing a missing price, from most to least specific.
PRICE_IMPUTATION_LEVELS = (
    ("game_id", "seat_section", "ticket_type"),
    ("seat_section",),
)

# Rules in the order they are applied: (table, issue, SQL expression for affected rows, action).
_AUDIT_RULES = (
    ("fans", "Delivered more than once", "fans - first_fans", "Kept the earliest"),
    ("fans", "City not in standard form", "cities", "Trimmed and capitalized"),
    (
        "ticket_sales",
        "Delivered more than once",
        "sales - first_sales",
        "Kept the earliest",
    ),
    (
        "ticket_sales",
        "Quantity missing or not positive",
        "first_sales - valid",
        "Rejected",
    ),
    (
        "ticket_sales",
        "Channel not in standard form",
        "channels",
        "Tidied and resolved aliases",
    ),
    (
        "ticket_sales",
        "Revenue missing",
        "unpriced",
        "Priced like similar sales, if any",
    ),
    ("attendance", "Gate record without a valid sale", "orphans", "Dropped"),
)


class SplitResult(NamedTuple):
    """Rows that passed and failed a rule. Every input row is in exactly one of the two."""

    kept: DataFrame
    rejected: DataFrame


def arrival_key(df: DataFrame) -> Column:
    """Return the arrival column: file order for feeds without a load time, else the load time."""
    return F.col(
        schemas.FILE_ORDER if schemas.FILE_ORDER in df.columns else schemas.LOADED_AT
    )


def arrival_order(df: DataFrame) -> Column:
    """Return a sort expression that orders rows by earliest arrival, nulls last."""
    return arrival_key(df).asc_nulls_last()


def deduplicate_by_arrival(
    df: DataFrame, key: str, *, for_join: bool = False
) -> DataFrame:
    """Keep the earliest-arriving record for each key."""
    deduped_df = keep_first_per_key(df, [key], [arrival_order(df)], for_join=for_join)
    return deduped_df.drop(schemas.LOADED_AT, schemas.FILE_ORDER)


def split_by_rule(df: DataFrame, rule: Column) -> SplitResult:
    """Split rows by a boolean rule, rejecting those where it is false or null."""
    return SplitResult(df.filter(rule), df.filter(~rule | rule.isNull()))


def split_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> SplitResult:
    """Split child rows by whether their key exists in the parent table."""
    matched_df, orphans_df = (
        lookup(child_df, parent_df.select(key), [key], how).select(*child_df.columns)
        for how in ("left_semi", "left_anti")
    )
    return SplitResult(matched_df, orphans_df)


def _with_standard_city(fans: DataFrame) -> DataFrame:
    return fans.withColumn("standard", standardize_case("city"))


def _with_standard_channel(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        "standard", canonicalize_labels("purchase_channel", CHANNEL_ALIASES)
    )


def is_valid_sale() -> Column:
    """Check that a sale has a positive quantity, which excludes refunds and empty orders."""
    return F.col("quantity") > 0


def _fan_audit_flags() -> dict[str, Column]:
    """Return the conditions that the audit counts on deduplicated fans."""
    return {"first_fans": F.lit(True), "cities": F.col("standard") != F.col("city")}


def _sale_audit_flags() -> dict[str, Column]:
    """Return the conditions that the audit counts on deduplicated sales."""
    is_valid = is_valid_sale()
    return {
        "first_sales": F.lit(True),
        "valid": is_valid,
        "channels": is_valid & (F.col("standard") != F.col("purchase_channel")),
        "unpriced": is_valid & F.isnull("ticket_revenue"),
    }


def _observe_flag_counts(
    df: DataFrame, observation: Observation | None, flags: dict[str, Column]
) -> DataFrame:
    if observation is None:
        return df
    return df.observe(
        observation,
        *[F.count_if(condition).alias(name) for name, condition in flags.items()],
    )


def standardize_fans(
    deduped_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Standardize the city of deduplicated fans; see :func:`build_audit_from_observations`."""
    observed_df = _observe_flag_counts(
        _with_standard_city(deduped_df), observation, _fan_audit_flags()
    )
    return observed_df.withColumn("city", F.col("standard")).drop("standard")


def clean_fans(fans: DataFrame) -> DataFrame:
    """Keep each fan's earliest record and standardize the city."""
    return standardize_fans(deduplicate_by_arrival(fans, "fan_id", for_join=True))


def clean_games(games: DataFrame) -> DataFrame:
    """Add each game's day type."""
    return games.withColumn("day_type", calendar.day_type("weekday"))


def with_calendar_labels(games: DataFrame) -> DataFrame:
    """Add display labels and their sort keys to games."""
    return games.withColumns(
        {
            "day_name": calendar.day_name("game_date"),
            "day_sort": F.weekday("game_date") + 1,
            "game_label": F.concat_ws(
                " ", calendar.format_month_day("game_date"), "opponent"
            ),
            "month_label": F.date_format("game_date", "MMM yyyy"),
            "month_sort": calendar.year_month_key("game_date"),
        }
    )


def deduplicate_and_validate_sales(
    sales: DataFrame, *, for_join: bool = False
) -> SplitResult:
    """Keep each transaction's earliest record, then split into valid and rejected sales."""
    deduped_df = deduplicate_by_arrival(sales, "transaction_id", for_join=for_join)
    return split_by_rule(deduped_df, is_valid_sale())


def pricing_columns(sales: DataFrame, extra_cols: Sequence[str] = ()) -> list[str]:
    """Return the columns needed to impute revenue, plus ``extra_cols``, in schema order."""
    required_cols = {"quantity", "ticket_revenue", *extra_cols}.union(
        *PRICE_IMPUTATION_LEVELS
    )
    return [name for name in sales.columns if name in required_cols]


def impute_revenue(valid_sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage sales with missing revenue imputed, retaining the pricing columns and ``keep``."""
    projected_df = valid_sales.select(*pricing_columns(valid_sales, keep))
    return impute_by_group_median(
        projected_df, "ticket_revenue", "quantity", PRICE_IMPUTATION_LEVELS
    )


def stage_by_transaction(valid_sales: DataFrame) -> scratch.StagedSplit:
    """Stage sales deduplicated with ``for_join``, split into unpriced and priced rows.

    The existing partitioning by transaction is preserved.
    """
    return scratch.stage_split(
        valid_sales, F.isnull("ticket_revenue"), "transaction_id"
    )


def impute_staged_revenue(staged: scratch.StagedSplit) -> DataFrame:
    """Return all sales staged by :func:`stage_by_transaction`, with missing revenue imputed."""
    return impute_staged(staged, "ticket_revenue", "quantity", PRICE_IMPUTATION_LEVELS)


def impute_revenue_from_priced(
    unpriced_df: DataFrame, priced_df: DataFrame
) -> DataFrame:
    """Impute revenue for unpriced valid sales, using the priced sales as reference."""
    all_sales = priced_df.unionByName(unpriced_df)
    return impute_missing_amounts(
        unpriced_df, all_sales, "ticket_revenue", "quantity", PRICE_IMPUTATION_LEVELS
    )


def impute_grouped_revenue(counts_df: DataFrame) -> DataFrame:
    """Impute revenue for materialized rows that each represent ``count`` identically priced sales."""
    priced_df, unpriced_df = split_by_rule(counts_df, F.isnotnull("ticket_revenue"))
    imputed_df = impute_missing_amounts(
        unpriced_df,
        counts_df,
        "ticket_revenue",
        "quantity",
        PRICE_IMPUTATION_LEVELS,
        "count",
    )
    return priced_df.unionByName(imputed_df)


def grouped_sales_aggregates() -> list[Column]:
    """Return sums of ``quantity`` and ``ticket_revenue``, weighted by each row's ``count``."""
    return [
        F.sum(F.col("quantity") * F.col("count")).alias("quantity"),
        sum_money(F.col("ticket_revenue") * F.col("count")).alias("ticket_revenue"),
    ]


def compute_revenue_totals(
    valid_sales: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum ``quantity`` and imputed ``ticket_revenue`` per group, without staging individual sales.

    Identically priced sales are pre-aggregated to counts, which give both the medians and totals.
    """
    counts_df = scratch.stage(
        valid_sales.groupBy(*pricing_columns(valid_sales, group_cols)).count()
    )
    return (
        impute_grouped_revenue(counts_df)
        .groupBy(*group_cols)
        .agg(*grouped_sales_aggregates())
    )


def standardize_sales(
    deduped_df: DataFrame, observation: Observation | None = None
) -> SplitResult:
    """Split deduplicated sales into valid rows, with standardized channels, and rejected rows."""
    observed_df = _observe_flag_counts(
        _with_standard_channel(deduped_df), observation, _sale_audit_flags()
    )
    valid_df, rejected_df = split_by_rule(observed_df, is_valid_sale())
    standardized_df = valid_df.withColumn("purchase_channel", F.col("standard"))
    return SplitResult(standardized_df.drop("standard"), rejected_df.drop("standard"))


def find_unpriced_sales(sales: DataFrame) -> DataFrame:
    """Return the valid sales with missing revenue, without deduplicating the whole feed.

    A priced record matters only if it could be an earlier duplicate of an unpriced one, so only
    its key and arrival columns are needed.
    """
    key = "transaction_id"
    is_unpriced = F.isnull("ticket_revenue")
    unpriced_df = sales.filter(is_unpriced)
    arrival_cols = [
        name
        for name in (schemas.LOADED_AT, schemas.FILE_ORDER)
        if name in sales.columns
    ]
    candidate_duplicates = prefilter_by_bitmap(
        sales.filter(~is_unpriced).select(key, *arrival_cols), unpriced_df, key
    )
    return standardize_sales(
        deduplicate_by_arrival(union_by_name([unpriced_df, candidate_duplicates]), key)
    ).kept


def clean_ticket_sales(sales: DataFrame) -> SplitResult:
    """Return valid sales with standardized channels and imputed revenue, and rejected sales."""
    valid_df, rejected_df = standardize_sales(
        deduplicate_by_arrival(sales, "transaction_id")
    )
    return SplitResult(impute_revenue(valid_df, keep=valid_df.columns), rejected_df)


def clean_attendance(attendance: DataFrame, valid_sales: DataFrame) -> SplitResult:
    """Split attendance into records that match a valid sale and orphan records."""
    records_df = attendance.drop(schemas.LOADED_AT, schemas.FILE_ORDER)
    return split_orphans(records_df, valid_sales, "transaction_id")


def _build_audit_rows(counts_df: DataFrame) -> DataFrame:
    rule_structs = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(table).alias("table_name"),
            F.lit(issue).alias("issue"),
            F.expr(affected_expr).cast("bigint").alias("rows_affected"),
            F.lit(action).alias("action"),
        )
        for rule_no, (table, issue, affected_expr, action) in enumerate(
            _AUDIT_RULES, start=1
        )
    ]
    return counts_df.select(F.inline(F.array(*rule_structs)))


def _encode_deliveries(df: DataFrame, key: str, flags: dict[str, Column]) -> DataFrame:
    """Select each record's key and arrival, with its audit flags packed into a bitmask."""
    bitmask = sum(
        flag(condition) * (1 << bit) for bit, condition in enumerate(flags.values())
    )
    return df.select(key, arrival_key(df).alias("arrival"), bitmask.alias("traits"))


def _aggregate_deliveries_by_key(
    encoded_df: DataFrame, key: str, flag_names: Iterable[str]
) -> DataFrame:
    """Count ``rows`` and ``deliveries`` per key, and unpack the flags of its earliest record."""
    first_bitmask = F.coalesce(F.min_by("traits", "arrival"), F.min("traits"), F.lit(0))
    flag_cols = [
        F.bit_get(first_bitmask, F.lit(bit)).alias(name)
        for bit, name in enumerate(flag_names)
    ]
    count_cols = F.count("*").alias("rows"), F.count("traits").alias("deliveries")
    return encoded_df.groupBy(key).agg(*count_cols, *flag_cols)


def cleaning_audit(
    fans: DataFrame, sales: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Count the raw rows affected by each rule, excluding rows removed by earlier rules.

    Each feed is read once. Sales and attendance are aggregated together in a single shuffle.
    """

    def sum_counts(
        per_key_df: DataFrame, flag_names: Iterable[str], **extra_counts: Column
    ) -> DataFrame:
        values = {name: F.col(name) for name in flag_names} | extra_counts
        return per_key_df.agg(
            *[F.zeroifnull(F.sum(value)).alias(name) for name, value in values.items()]
        )

    fan_flags = _fan_audit_flags()
    sale_flags = _sale_audit_flags()
    encoded_fans = _encode_deliveries(_with_standard_city(fans), "fan_id", fan_flags)
    encoded_sales = _encode_deliveries(
        _with_standard_channel(sales), "transaction_id", sale_flags
    )
    sales_and_attendance = union_by_name(
        [encoded_sales, attendance.select("transaction_id")]
    )
    delivery_count = F.col("deliveries")
    has_no_valid_sale = (F.col("valid") == 0) | F.isnull("transaction_id")
    return _build_audit_rows(
        combine_single_rows(
            sum_counts(
                _aggregate_deliveries_by_key(encoded_fans, "fan_id", fan_flags),
                fan_flags,
                fans=delivery_count,
            ),
            sum_counts(
                _aggregate_deliveries_by_key(
                    sales_and_attendance, "transaction_id", sale_flags
                ),
                sale_flags,
                sales=delivery_count,
                orphans=F.when(has_no_valid_sale, F.col("rows") - delivery_count),
            ),
        )
    )


def build_audit_from_observations(
    spark: SparkSession,
    observations: Iterable[Observation],
    *,
    fans: int,
    sales: int,
    orphans: int,
) -> DataFrame:
    """Build the result of :func:`cleaning_audit` from observed metrics, without another scan.

    Call this after fans and sales have been cleaned, with the ``observations`` passed to those
    steps. ``fans``, ``sales`` and ``orphans`` are raw row counts.
    """
    counts = {"fans": fans, "sales": sales, "orphans": orphans}
    for observation in observations:
        counts |= observation.get
    single_row_df = spark.range(1, numPartitions=1)
    return _build_audit_rows(
        single_row_df.withColumns(
            {name: F.lit(count) for name, count in counts.items()}
        )
    )
