"""Contract tests for all operators: empty input, conflicting columns and query plans."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    sieve,
)
from gatebook.llm.columns import in_fold
from gatebook.llm.tokenizing import read_tokenizer
from gatebook.llm.words import blocks
from tests.llm.corpus import make_documents_df, sort_rows, random_sentence


def shard(docs):
    output_dir = scratch.new_temp_path(docs.sparkSession, "shards")
    slot_map = sharding.rebalance_shards(docs, f"{output_dir}/map", 2)
    return sharding.manifest(
        sharding.write_shards(docs, slot_map, f"{output_dir}/files")
    )


def classify(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return quality_classifier.score(docs, quality_classifier.fit(docs, labels_df))


def decontaminate(docs):
    return decontamination.find_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    )


OPERATORS = {
    "sharding": shard,
    "line_dedup": line_dedup.dedup_lines,
    "licenses": licenses.scan,
    "decontamination": decontaminate,
    "packing": lambda docs: packing.pack_documents(docs, read_tokenizer()),
    "near_dedup": near_dedup.drop_near_duplicates,
    "language_model": lambda docs: language_model.score_corpus(docs, in_fold(0, 10)),
    "quality_rules": quality_rules.apply_rules,
    "quality_classifier": classify,
    "language_id": lambda docs: language_id.identify_languages(
        docs, language_id.fit(docs)
    ),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    _record _word _bits _identity _removals _copies _key_hash bucket clean_text copies count
    detections doc_tokens fingerprint form held_out hit_spans ids item_ids KEPT key label labels
    lang_pred line lines n_hit n_words piece pieces pool position removed_lines row Score shard size
    text_hash units virtual_slot wanted word
""".split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, f"{random_sentence(60, n % 3)}\nUnder the MIT license.", "ab"[n % 2])
        for n in range(5)
    ]
    return scratch.stage(make_documents_df(spark, rows))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_and_empty_input(spark, docs, name):
    baseline_df = OPERATORS[name](docs)
    result_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )
    assert sort_rows(result_df.select(*baseline_df.columns).collect()) == sort_rows(
        baseline_df.collect()
    )

    empty_df = OPERATORS[name](scratch.stage(docs.limit(0)))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


def test_quality_filter_runs_in_one_pass_without_shuffle_or_udf(docs):
    physical_plan = plan(quality_rules.apply_rules(docs).filter("kept"))
    assert not re.search("Exchange|Python|Arrow", physical_plan)
    assert physical_plan.count("Generate") == 2


def test_filter_on_udf_result_evaluates_udf_once_without_shuffle(docs):
    physical_plan = plan(licenses.scan(docs).filter("score > 0"))
    assert (
        physical_plan.count("ArrowEvalPython"),
        physical_plan.count("Exchange"),
    ) == (1, 0)


def test_attach_is_exact_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    input_df = make_documents_df(
        spark, [(n, str(n)) for n in range(300)] + [(None, "3"), (3, "other")]
    )
    lookup_df = input_df.filter(F.length("text") == 1).select(*sieve.identity(), "text")
    joined_rows = sieve.attach(input_df, lookup_df, "text", "found").collect()
    assert len(joined_rows) == 302
    assert all(
        row.found == (row.text if len(row.text) == 1 else None) for row in joined_rows
    )


def test_blocks_preserve_order_without_splitting_texts():
    texts = ["aaa", "", "bb", "c" * 20, "d", "e"]
    actual = [block.to_pylist() for block in blocks(pa.array(texts), 5)]
    assert actual == [["aaa", "", "bb"], ["c" * 20], ["d", "e"]]
