import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gatebook import scratch
from gatebook.llm.tokenizing import read_tokenizer
from tests.llm.corpus import make_documents_df, edge_case_rows, random_sentence, words

QUESTION = random_sentence(30, "question")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with one test case per stage and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    story_words = words(300, "story")
    rows = [
        (
            1,
            f"Home | News | Sport\n{random_sentence(60, 1)}\n{random_sentence(20, 'shared')}",
        ),
        (2, "!! ".join(words(80, 2))),
        (3, f"{random_sentence(20, 'shared').upper()}\n{random_sentence(60, 3)}"),
        (4, " ".join(story_words)),
        (5, "\n".join(" ".join(story_words[i : i + 100]) for i in (0, 100, 200))),
        (6, f"{random_sentence(60, 6)} {QUESTION}"),
        (7, None),
        (8, random_sentence(60, 8)),
        (8, random_sentence(60, 8)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    decoded_pieces = [
        (piece.doc_id, tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist()))
        for piece in corpus_pipeline.run(spark, data_dir).collect()
    ]
    assert sorted(decoded_pieces) == [
        (1, f"{random_sentence(60, 1)}\n{random_sentence(20, 'shared')}"),
        (3, random_sentence(60, 3)),
        (4, " ".join(words(300, "story"))),
        (8, random_sentence(60, 8)),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_column_name_collisions(spark, data_dir, name):
    colliding_columns = [
        "kept",
        "clean_text",
        "removed_lines",
        "contaminated",
        "other_columns",
        "a.b",
    ]
    docs_df = make_documents_df(spark, edge_case_rows()).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = scratch.stage(stage(spark, docs_df, data_dir))
    dropped_ids = {
        "quality_rules": {900, 901, 902, 903, 904, 906, -5},
        "near_dedup": {901, 902},
    }
    assert {row.doc_id for row in result_df.collect()} == dict(
        edge_case_rows()
    ).keys() - dropped_ids.get(name, ())
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert {
            row[column] for row in result_df.collect() for column in colliding_columns
        } == {"mine"}
    assert stage(spark, scratch.stage(docs_df.limit(0)), data_dir).collect() == []
