"""Join documents to a narrow table, using a bitmap filter to avoid shuffling non-matching texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.llm.columns import unique_column_name

# Maximum number of rows in the broadcast bitmap, each holding one int and one long.
BITMAP_WORDS = 1 << 19


def identity() -> list[Column]:
    """Return the join key (``doc_id``, ``text_hash``), which handles null or duplicate ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_matching_docs(
    docs: DataFrame, lookup_df: DataFrame, value_col: str, name: str
) -> DataFrame:
    """Inner join the documents to ``lookup_df``, adding its ``value_col`` column as ``name``.

    ``lookup_df`` is read twice and must have at most one row per :func:`identity` key.
    """
    return _join_on_identity(
        split_by_bitmap_filter(docs, lookup_df, "doc_id")[0],
        lookup_df,
        value_col,
        name,
        "inner",
    )


def attach(
    docs: DataFrame, lookup_df: DataFrame, value_col: str, name: str
) -> DataFrame:
    """Left join variant of :func:`join_matching_docs`: unmatched documents get a null value."""
    candidates_df, unmatched_df = split_by_bitmap_filter(docs, lookup_df, "doc_id")
    return _join_on_identity(candidates_df, lookup_df, value_col, name, "left").union(
        unmatched_df.withColumn(name, F.lit(None))
    )


def split_by_bitmap_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on the integer column ``key``.

    The keys of ``lookup_df`` are hashed into a fixed-size bitmap. The false positive rate rises as
    the bitmap fills, so its size affects performance but never correctness.
    """
    key_hash = F.xxhash64(F.col(key).cast("long"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )

    index_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bitmap_df = lookup_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_index == F.col(index_col), "left"
    )
    is_bit_set = F.col(bits_col).bitwiseAND(bit_mask) != 0
    candidates_df = joined_df.filter(is_bit_set)
    unmatched_df = joined_df.filter(F.isnull(bits_col) | ~is_bit_set)
    return candidates_df.drop(index_col, bits_col), unmatched_df.drop(
        index_col, bits_col
    )


def _join_on_identity(
    docs: DataFrame, lookup_df: DataFrame, value_col: str, name: str, how: str
) -> DataFrame:
    join_key = unique_column_name(docs, "identity")
    keyed_df = lookup_df.select(
        F.struct("doc_id", "text_hash").alias(join_key), F.col(value_col).alias(name)
    )
    return docs.join(keyed_df, F.struct(*identity()) == F.col(join_key), how).drop(
        join_key
    )
