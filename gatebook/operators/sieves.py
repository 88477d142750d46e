"""Bitmap prefilters that isolate rows needing a join or deduplication, so the rest avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.operators.joins import (
    build_bitmap,
    hash_keys,
    probe_bitmap,
    union_by_name,
)


@dataclass(frozen=True)
class BitmapFilter:
    """A staged bitmap of selected ``keys`` values, built by shuffling only the keys.

    There are no false negatives, but false positives increase as the bitmap fills. Rows with equal
    keys always get the same result, so exact processing of the matches gives an exact result.
    """

    keys: Sequence[str]
    bitmap: DataFrame

    @classmethod
    def of_repeats(cls, keys: Sequence[str], *tables: DataFrame) -> BitmapFilter:
        """Build a filter that matches keys duplicated within or across the tables."""
        key_hashes = union_by_name(
            df.select(hash_keys(keys).alias("digest")) for df in tables
        )
        duplicate_hashes = (
            key_hashes.groupBy("digest").count().filter(F.col("count") > 1)
        )
        return cls(keys, scratch.stage(build_bitmap(duplicate_hashes, F.col("digest"))))

    @classmethod
    def of_doubts(
        cls, key: str, child: DataFrame, parent: DataFrame, is_valid: Column
    ) -> BitmapFilter:
        """Build a filter for both tables' keys, except those both unique and valid in ``parent``.

        This covers duplicate, orphaned and null keys in a single shuffle.
        """
        weight = F.when(F.isnotnull(key) & is_valid, 1).otherwise(2).alias("_weight")
        all_keys = union_by_name([child.select(key), parent.select(key, weight)])
        key_weights = all_keys.groupBy(key).agg(F.sum("_weight").alias("_weight"))
        suspect_keys = key_weights.filter("_weight IS DISTINCT FROM 1")
        return cls([key], scratch.stage(build_bitmap(suspect_keys, hash_keys([key]))))

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the bitmap, including any false positives."""
        return probe_bitmap(df, self.bitmap, hash_keys(self.keys), "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match the bitmap."""
        return probe_bitmap(df, self.bitmap, hash_keys(self.keys), "left_anti")
