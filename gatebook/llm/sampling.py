"""Bounded, deterministic sampling of labeled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.columns import text_or_empty
from gatebook.operators.joins import lookup


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    *,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Collect up to ``max_rows`` full texts, totaling at most ``max_bytes``, and their labels.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are dropped, and duplicates
    count once. Documents are sampled in order of their id hash, skipping any that exceed the
    remaining byte budget, so the sample is independent of partitioning. ``balanced`` gives each
    label an equal share, up to its available rows, so that rare labels are represented.
    """
    sort_cols = ["draw", "doc_id", "label"]
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)
    valid_df = (
        labels.select("doc_id", "label", sample_key.cast("double").alias("draw"))
        .dropna()
        .distinct()
    )
    if balanced:
        with_counts_df = lookup(valid_df, valid_df.groupBy("label").count(), ["label"])
        valid_df = with_counts_df.withColumn("draw", F.col("draw") * F.col("count"))
    sampled_df = (
        valid_df.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_cols)
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    examples_df = texts_df.join(F.broadcast(sampled_df), "doc_id").withColumn(
        "key", F.xxhash64("doc_id", "text", "label")
    )

    sizes_df = examples_df.select(
        *sort_cols, "key", F.octet_length("text").alias("size")
    )
    label_by_key, remaining_bytes = {}, max_bytes
    for example in sizes_df.distinct().orderBy(*sort_cols, "key").take(max_rows):
        if example.size <= remaining_bytes:
            label_by_key[example.key] = example.label
            remaining_bytes -= example.size

    keys = F.explode(F.from_json(F.lit(str(list(label_by_key))), "array<long>")).alias(
        "key"
    )
    keys_df = F.broadcast(docs.sparkSession.range(1, numPartitions=1).select(keys))
    sample_table = (
        examples_df.join(keys_df, "key").select("key", "text").distinct().toArrow()
    )
    index_by_key = {
        key: index for index, key in enumerate(sample_table["key"].to_pylist())
    }
    ordered_texts = sample_table["text"].take(
        pa.array([index_by_key[key] for key in label_by_key], pa.int64())
    )
    return ordered_texts.combine_chunks(), list(label_by_key.values())
