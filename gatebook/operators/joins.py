"""Skew-tolerant helpers for joining and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate row count at which a key is hot, and the cap on hot keys handled separately.
HOT_ROWS = 2_000_000
MAX_HOT_KEYS = 1000
# Maximum number of rows in a broadcast key bitmap. Each row holds one int and one long.
BITMAP_WORDS = 1 << 21

_HOT_KEY_SAMPLE_HITS = 50
_HASH_COLUMN = "_key_hash"
_KEY_COLUMN = "_key"


def hash_keys(keys: Sequence[str]) -> Column:
    """Return a non-null hash of the key columns, cast to strings so type width has no effect."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split skewed partitions.

    AQE only splits a skewed join if no other operator relies on either shuffle, which rules out
    joins directly before or after an aggregation on the same key. Prepending a hash to the join
    keys gives the join dedicated shuffles and a cheap sort prefix. There is no broadcast hint:
    Spark broadcasts a side if it is small enough.
    """
    temp_cols = {_HASH_COLUMN: hash_keys(keys)}
    if match_nulls:
        temp_cols[_KEY_COLUMN] = F.struct(*keys)
    left = rows.withColumns(temp_cols)
    right = lookup_df.withColumns(temp_cols)
    if match_nulls:
        return left.join(right.drop(*keys), [_HASH_COLUMN, _KEY_COLUMN], how).drop(
            *temp_cols
        )
    return left.join(right, [_HASH_COLUMN, *keys], how).drop(*temp_cols)


def range_join(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    first: str,
    last: str,
    day: str,
) -> DataFrame:
    """Join spans to points on ``keys`` where ``day`` is between ``first`` and ``last``.

    Bounds are inclusive, and null means unbounded. Each distinct day among a key's points is a
    bin. Spans are exploded only into the bins they contain, so the join needs no post-filter.
    The number of bins per key is bounded by the date range, regardless of the number of points.
    """

    def is_in_span(bin_: Column) -> Column:
        return bin_.between(F.coalesce(first, bin_), F.coalesce(last, bin_))

    bins = points.groupBy(*keys).agg(F.collect_set(day).alias("_bins"))
    valid_spans = spans.filter(F.coalesce(F.col(first) <= F.col(last), F.lit(True)))
    binned = lookup(valid_spans, bins, keys, "inner").withColumn(
        day, F.explode(F.filter("_bins", is_in_span))
    )
    return lookup(binned.drop("_bins"), points, [*keys, day], "inner")


def prefilter_by_bitmap(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter out most rows whose ``key`` is not in ``lookup_df``, without shuffling ``rows``.

    The lookup keys are hashed into a bounded-size bitmap. As with a Bloom filter, there are no
    false negatives, but false positives increase as it fills, so an exact join must follow.
    """
    key_hash = hash_keys([key])
    return probe_bitmap(rows, build_bitmap(lookup_df, key_hash), key_hash, "left_semi")


def _word_and_bit(key_hash: Column) -> tuple[Column, Column]:
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).cast("int")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return word, bit


def build_bitmap(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a bounded-size bitmap with a bit set for each row's ``key_hash``."""
    word, bit = _word_and_bit(key_hash)
    return rows.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def probe_bitmap(
    rows: DataFrame, bitmap: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    """Return rows whose bit is set (``left_semi``) or unset (``left_anti``), without a shuffle."""
    word, bit = _word_and_bit(key_hash)
    is_bit_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(bitmap), is_bit_set, how)


def find_hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return the ``key`` values with too many rows for one task, most frequent first.

    Null can be a hot key. Detection uses a small sample, so callers use the list only to choose
    an execution strategy, never in a way that affects results.
    """
    sampled = rows.select(key).sample(min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_ROWS), seed=0)
    hits = (
        sampled.groupBy(key)
        .count()
        .filter(F.col("count") >= min(_HOT_KEY_SAMPLE_HITS, HOT_ROWS))
    )
    return [value for value, _ in hits.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)]


def null_safe_isin(key: str, values: Sequence[Any]) -> Column:
    """Return an ``isin`` predicate that is never null and in which ``None`` matches null."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return (
        (F.isnull(key) | in_values)
        if None in values
        else (F.isnotnull(key) & in_values)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row; empty inputs yield nulls."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def scalar_aggregate(rows: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``rows`` as a scalar subquery."""
    return rows.agg(agg_expr).scalar()


def row_counts(tables: Mapping[str, DataFrame], label: str, count: str) -> DataFrame:
    """Return one row per table, with its name in ``label`` and its row count in ``count``."""
    return union_by_name(
        df.agg(F.lit(name).alias(label), F.count("*").alias(count))
        for name, df in tables.items()
    )
