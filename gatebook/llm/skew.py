"""Salt duplicate rows with an index so that hash partitioning can spread them without skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import sieve

# Duplicates of a row are distributed to tasks in batches of this size.
RUN_LENGTH = 1024


def add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among identical rows that is independent of partitioning.

    Only rows whose ``doc_id`` may be duplicated are shuffled: they are counted with map-side
    aggregation, then exploded back into rows in batches.
    """
    duplicate_ids_df = scratch.stage(
        df.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    candidates_df, unique_df = sieve.split_by_bitmap_filter(
        df, duplicate_ids_df, "doc_id"
    )
    run_start, count = F.col("run"), F.col("count")
    indexed_df = (
        candidates_df.groupBy(*df.columns)
        .count()
        .withColumn(
            "run", F.explode(F.sequence(F.lit(0), count - 1, F.lit(RUN_LENGTH)))
        )
        .repartition(F.xxhash64(*df.columns, "run"))
        .withColumn(
            "copy",
            F.explode(
                F.sequence(run_start, F.least(run_start + RUN_LENGTH, count) - 1)
            ),
        )
    )
    return indexed_df.drop("run", "count").union(unique_df.withColumn("copy", F.lit(0)))
