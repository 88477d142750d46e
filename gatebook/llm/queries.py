"""Queries that run each corpus operator on a table in a data directory and flatten the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    language_model,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    vector_codes,
)
from gatebook.llm.columns import in_fold
from gatebook.llm.tokenizing import read_tokenizer
from gatebook.operators.joins import lookup

NUM_SHARDS = 40

# Independent DuckDB reference implementation of contamination_report.
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id, true, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), phrased AS (
    SELECT doc_id, item_id, is_item, width,
           [array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]
               AS phrases
    FROM worded JOIN widths ON width = least(len(words), 13) OR NOT is_item
), windows AS (
    SELECT * EXCLUDE (phrases), unnest(phrases) AS phrase, unnest(range(len(phrases))) AS start
    FROM phrased
), covered AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item_id,
           unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: documents, benchmark, labels, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 40 shards of roughly equal byte size and return their manifest.

    ``slot`` is a record's position in its shard. If ``output_dir`` is not set, the slot map and
    shards are written to a scratch directory.
    """
    output_dir = output_dir or scratch.new_temp_path(spark, "shards")
    docs = read_table(spark, data_dir)
    slot_map = sharding.rebalance_shards(docs, f"{output_dir}/slot_map", NUM_SHARDS)
    sharded_df = sharding.write_shards(
        docs, slot_map, f"{output_dir}/version-{slot_map.version}"
    )
    return sharding.manifest(sharded_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped_df = line_dedup.dedup_lines(read_table(spark, data_dir))
    return deduped_df.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and positions of the three always-reported phrases."""
    base_detections = F.filter("detections", lambda detection: detection.kind == "base")
    return licenses.scan(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.start).alias("first_word"),
        F.array_max(base_detections.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_detections.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in the packed 2,048-token sequences."""
    return packing.pack_documents(read_table(spark, data_dir), read_tokenizer()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    groups_df = near_dedup.find_groups(read_table(spark, data_dir))
    return groups_df.select("doc_id", fingerprint, "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on 90% of the corpus."""
    return language_model.score_corpus(read_table(spark, data_dir), in_fold(0, 10))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return quality_rules.apply_rules(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(1, 3)
    model = quality_classifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = quality_classifier.score(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(1, 3)
    return language_id.identify_languages(
        docs, language_id.fit(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("lang_spans").cast("long").alias("n_spans"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 16-byte code, quantization error and per-label total error."""
    quantized = vector_codes.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    codes_df = scratch.stage(quantized.codes)
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup(codes_df, label_errors_df, ["label"], match_nulls=True).select(
        "vec_id",
        F.translate(F.hex("code"), "ABCDEF", "abcdef").alias("code"),
        "error",
        "label_error",
        F.lit(quantized.digest()).alias("codebooks_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate links and the first vector in its group."""
    return embedding_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )
