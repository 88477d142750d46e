"""Ratio and rounding helpers that are robust to floating-point error and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
WHOLE_DECIMAL_TYPE = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly and cast the result to ``MONEY_TYPE``."""
    return F.sum(amount).cast(MONEY_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _truncating_divide(numerator: Column, denominator: Column) -> Column:
    """Divide decimals, truncating toward zero. ``div`` would silently overflow beyond 64 bits."""
    return (numerator - numerator % denominator) / denominator


def round_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Round the exact quotient of two counts or amounts, with ties away from zero (HALF_UP).

    Floating-point division would put some exact ties just below the midpoint. Truncating the
    exact quotient to ``places + 1`` decimal places does not affect the rounded result.
    """
    scale = 10 ** (places + 1)
    scaled = as_column(numerator).cast("decimal(28,4)") * scale
    truncated = _truncating_divide(scaled, F.nullifzero(denominator))
    return (F.round(truncated, -1) / scale).cast("double")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide an integral decimal by a positive one and round to an integer, with ties to even."""
    tenths = _truncating_divide(numerator * 10, denominator)
    # Append a sticky digit, nonzero only if there is a remainder, to tell exact ties from near ties.
    sticky_digit = F.signum(numerator * 10 % denominator).cast("int")
    return F.bround(tenths * 10 + sticky_digit, -2) / 100


def quantile_start_position(score: int, row_count: int, num_quantiles: int) -> int:
    """Return the first of ``row_count`` positions that scores at least ``score`` (2 or higher).

    Positions are binned by interpolated quantiles, so position ``p`` scores the ceiling of
    ``num_quantiles * (p - 1) / (row_count - 1)``. Unlike :func:`tile`, this distributes the
    remainder rows evenly.
    """
    return (score - 1) * (row_count - 1) // num_quantiles + 2


def tile(position: Column, row_count: int, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a row number.

    The first ``row_count % num_tiles`` tiles each get one extra row.
    """
    base_size, num_large_tiles = divmod(row_count, num_tiles)
    large_tile_index = F.call_function("div", position - 1, F.lit(base_size + 1))
    small_tile_index = F.call_function(
        "div", position - 1 - num_large_tiles, F.lit(max(base_size, 1))
    )
    index = F.when(
        position <= num_large_tiles * (base_size + 1), large_tile_index
    ).otherwise(small_tile_index)
    return (index + 1).cast("int")
