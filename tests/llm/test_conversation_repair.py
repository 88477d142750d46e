"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import turn_grammar as grammar
from gatebook.llm.conversation_repair import repair_conversations
from tests.llm.conversations import (
    SCHEMA,
    find_min_cost_repair,
    get_ordered_turns,
    report,
)
from tests.llm.corpus import sort_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def make_conversations_df(spark, rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return spark.createDataFrame(spark.sparkContext.parallelize(shuffled, 3), SCHEMA)


def make_malformed_rows(seed):
    rng, rows = random.Random(seed), []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13, 70])):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 8 + [*ROLES.values(), None, ""]
            )
            text = rng.choice(
                [f"Turn {turn}."] * 6 + [f"cut {turn}", "Again!\n", " \t", "", None]
            )
            turn_number = rng.choice([turn] * 10 + [None, turn - 1, turn + 100])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    return rows


def test_short_conversations_match_reference_cost_and_audit():
    for length in range(5):
        for symbols in map("".join, product("suaoSUAx", repeat=length)):
            turns = [
                (
                    ("user", "")
                    if symbol == "x"
                    else (ROLES[symbol.lower()], f"{i}{'.' * symbol.islower()}")
                )
                for i, symbol in enumerate(symbols)
            ]
            edits, _ = grammar.trace_min_cost_edits(
                symbols, grammar.CLOSING_COSTS, grammar.START, closes=True
            )
            actual = sum(edit.cost for edit in edits), "".join(
                edit.letter for edit in edits
            )
            assert actual == find_min_cost_repair(turns)[:2], symbols


def test_fix_up_stops_early_once_costs_converge():
    invalid_symbol = "?"
    assert (
        grammar.fix_up(
            invalid_symbol + "uaua",
            grammar.CLOSING_COSTS,
            grammar.INITIAL_COST_ESTIMATE,
            "kept",
        )
        == "kept"
    )
    expected_costs = grammar.normalize_costs(
        grammar.backward("xxxx", grammar.CLOSING_COSTS)[0]
    )
    assert (
        grammar.fix_up(
            "xxxx", grammar.CLOSING_COSTS, grammar.INITIAL_COST_ESTIMATE, "kept"
        )
        == expected_costs
    )


@pytest.mark.parametrize("chunk_turns", [1, 4, 64])
def test_report_and_turns_match_reference_for_any_chunk_size(
    spark, like_a_cluster, chunk_turns
):
    rows = make_malformed_rows(chunk_turns)
    conv_ids = [None, *range(60)]
    repaired = repair_conversations(make_conversations_df(spark, rows), chunk_turns)
    assert sort_rows(repaired.report().collect()) == sort_rows(report(rows, conv_ids))

    turns = repaired.turns().orderBy("place").collect()
    for conv_id in conv_ids:
        actual = [(row.role, row.text) for row in turns if row.conv_id == conv_id]
        assert actual == find_min_cost_repair(get_ordered_turns(rows, conv_id)[1])[2]
    assert {(row.turn, row.text) for row in turns if row.edit == "I"} == {(None, "")}


def test_non_converging_chunks_finish_in_bounded_passes(spark, monkeypatch):
    duplicate_turns = [
        (1, 0, "system", "Hi."),
        *[(1, 1, "user", "Same?")] * 1500,
        (1, 2, "user", "End."),
    ]
    tool_turns = [(2, turn, "tool", f"Turn {turn}.") for turn in range(301)]
    stage_calls = []
    original_stage = scratch.CheckpointChain.stage
    monkeypatch.setattr(
        scratch.CheckpointChain,
        "stage",
        lambda *args: stage_calls.append(1) or original_stage(*args),
    )
    actual = (
        repair_conversations(
            make_conversations_df(spark, duplicate_turns + tool_turns), chunk_turns=5
        )
        .report()
        .collect()
    )
    assert sort_rows(actual) == sort_rows(report(duplicate_turns + tool_turns, [1, 2]))
    assert len(stage_calls) < 30


def test_handles_long_texts_missing_conversations_conflicting_columns_and_empty_input(
    spark,
):
    rows = [
        (1, 0, "user", "é" * 300_000 + "?" + " " * 100_000),
        (1, 2**62, "agent", "Kept under its own role."),
        (2, None, "system", " "),
    ]
    conflicting_columns = dict.fromkeys(
        ["serial", "source", "flaw", "turns", "cost", "audit"], F.lit("x")
    )
    expected_ids_df = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    report_df = repair_conversations(
        make_conversations_df(spark, rows).withColumns(conflicting_columns)
    ).report(expected_ids_df)
    assert sort_rows(report_df.collect()) == sort_rows(report(rows, [1, 2, 3, None]))

    empty_result = repair_conversations(make_conversations_df(spark, []))
    assert (empty_result.report().dtypes, empty_result.report().collect()) == (
        report_df.dtypes,
        [],
    )
    assert empty_result.turns().collect() == []
