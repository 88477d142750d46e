"""Imputation of missing amounts from the median unit price of each row's group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.functions.arithmetic import (
    MONEY_TYPE,
    WHOLE_DECIMAL_TYPE,
    to_cents,
    divide_half_even,
)
from gatebook.operators.joins import build_bitmap, lookup, probe_bitmap
from gatebook.operators.quantiles import find_median_rows

_GROUP_HASH_COLUMNS = ("_high", "_low")


def _group_hash(group_cols: Sequence[str]) -> Column:
    """Return a 128-bit hash of a row's group key, or null if any grouping column is null."""
    all_non_null = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in group_cols))
    hash_parts = [
        F.xxhash64(F.lit(f"{hash_col} {group_cols}"), *group_cols).alias(hash_col)
        for hash_col in _GROUP_HASH_COLUMNS
    ]
    return F.when(all_non_null, F.struct(*hash_parts))


def _impute_from_median_rows(
    missing_df: DataFrame, amount_col: str, units_col: str
) -> DataFrame:
    """Multiply a row's units by the mean unit price of the two median rows, as an exact fraction."""
    lower_cents = to_cents(f"lower_{amount_col}")
    upper_cents = to_cents(f"upper_{amount_col}")
    lower_units, upper_units = (
        F.col(f"{side}_{units_col}").cast(WHOLE_DECIMAL_TYPE)
        for side in ("lower", "upper")
    )
    fraction_cols = {
        "_numerator": (lower_cents * upper_units + upper_cents * lower_units)
        * F.col(units_col),
        "_denominator": lower_units * upper_units * 2,
    }
    imputed_amount = divide_half_even(F.col("_numerator"), F.col("_denominator")) / 100
    return missing_df.withColumns(fraction_cols).withColumn(
        amount_col, imputed_amount.try_cast(MONEY_TYPE)
    )


def impute_missing_amounts(
    missing_df: DataFrame,
    all_rows_df: DataFrame,
    amount_col: str,
    units_col: str,
    levels: Sequence[Sequence[str]],
    weight_col: str | None = None,
) -> DataFrame:
    """Impute each amount in ``missing_df`` as its units times its group's median unit price.

    Each level is a list of grouping columns, and the first level whose group has a priced row is
    used. Values in ``units_col`` must be positive. The median is exact, as is the half-even
    rounding to cents. An amount that overflows the money type stays null.

    ``all_rows_df`` contains both the missing and the priced rows, and is read once for all levels.
    Medians are computed only for groups with a missing amount; a bitmap of those groups filters
    out most other rows before the shuffles. ``weight_col`` optionally names a column of
    ``all_rows_df`` with the number of records that each row represents.
    """
    group_hashes = [_group_hash(level) for level in levels]
    exploded_hashes = F.inline(F.array(*group_hashes))
    bitmap_key = F.col(_GROUP_HASH_COLUMNS[0])
    missing_groups_bitmap = build_bitmap(
        missing_df.select(exploded_hashes).dropna(), bitmap_key
    )
    candidates_df = probe_bitmap(
        all_rows_df.select("*", exploded_hashes),
        missing_groups_bitmap,
        bitmap_key,
        "left_semi",
    )
    unit_price = to_cents(amount_col) / F.col(units_col)
    medians_df = find_median_rows(
        candidates_df,
        _GROUP_HASH_COLUMNS,
        unit_price,
        [amount_col, units_col],
        weight_col,
        only_with_gaps=True,
    )
    median_struct = F.struct(*medians_df.columns[len(_GROUP_HASH_COLUMNS) :])
    medians_df = scratch.stage(
        medians_df.select(*_GROUP_HASH_COLUMNS, median_struct.alias("_middle"))
    )

    joined_df = missing_df
    median_cols = [f"_middle{index}" for index in range(len(levels))]
    for group_hash, median_col in zip(group_hashes, median_cols, strict=True):
        keyed_df = joined_df.withColumns(
            {hash_col: group_hash[hash_col] for hash_col in _GROUP_HASH_COLUMNS}
        )
        joined_df = lookup(
            keyed_df,
            medians_df.withColumnRenamed("_middle", median_col),
            _GROUP_HASH_COLUMNS,
        )
    best_match_df = joined_df.withColumn("_middle", F.coalesce(*median_cols)).select(
        *missing_df.columns, "_middle.*"
    )
    return _impute_from_median_rows(best_match_df, amount_col, units_col).select(
        *missing_df.columns
    )


def impute_by_group_median(
    df: DataFrame,
    amount_col: str,
    units_col: str,
    levels: Sequence[Sequence[str]],
    weight_col: str | None = None,
) -> DataFrame:
    """Stage the rows, with missing amounts imputed as in :func:`impute_missing_amounts`.

    Rows that already have an amount are written once and returned without a join.
    """
    return impute_staged(
        scratch.stage_split(df, F.isnull(amount_col)),
        amount_col,
        units_col,
        levels,
        weight_col,
    )


def impute_staged(
    staged: scratch.StagedSplit,
    amount_col: str,
    units_col: str,
    levels: Sequence[Sequence[str]],
    weight_col: str | None = None,
) -> DataFrame:
    """Apply :func:`impute_by_group_median` to data already staged as missing and priced rows."""
    missing_df, priced_df, _ = staged
    imputed_df = impute_missing_amounts(
        missing_df,
        priced_df.union(missing_df),
        amount_col,
        units_col,
        levels,
        weight_col,
    )
    return priced_df.unionByName(scratch.stage(imputed_df))
