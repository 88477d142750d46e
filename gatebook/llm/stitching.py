"""Parallel Viterbi decoding over the chunks of long conversations, using rank convergence.

This follows Maleki, Musuvathi and Mytkowicz (2014). Each chunk first runs a backward pass from an
estimated cost vector. After a few turns the costs are usually independent of the estimate, up to a
constant, so the vector passed to the preceding chunk is already correct. Fix-up passes rerun each
chunk from its successor's vector until no vector changes by more than a constant.

Some sequences never become independent of the estimate, such as a run of turns that are all
deleted, and would need one pass per chunk. Their estimates are refined by multiplying the chunks'
min-plus matrices with recursive doubling, so the number of passes is logarithmic in their length.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import turn_grammar as grammar
from gatebook.llm.columns import let
from gatebook.llm.turn_grammar import STATES, Costs
from gatebook.operators.joins import lookup

# Fix-up passes to run before refining the estimates. Affects performance only, never results.
MAX_FIX_UP_PASSES = 2


def resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Add the exact costs ``after`` each chunk and its entry ``state`` on the optimal edit path.

    ``chunks`` must have ``conv_id``, ``symbols``, a ``chunk`` number that is consecutive within the
    conversation, and a ``closes`` flag marking the conversation's last chunk.
    """
    checkpoints = scratch.CheckpointChain()
    return _with_entry_states(_with_boundary_costs(chunks, checkpoints), checkpoints)


def with_neighbor_values(
    chunks: DataFrame, offset: int, **columns: Column
) -> DataFrame:
    """Add ``columns`` from the chunk at ``offset`` in the same conversation, or nulls if absent."""
    neighbors_df = chunks.withColumns(columns).withColumn(
        "chunk", F.col("chunk") - offset
    )
    join_keys = ["conv_id", "chunk"]
    return lookup(
        chunks, neighbors_df.select(*join_keys, *columns), join_keys, match_nulls=True
    )


def _make_chunk_udf(func: Callable, depth: int = 1) -> Callable[..., Column]:
    return F.udf(func, "array<" * depth + "long" + ">" * depth, useArrow=True)


def _with_boundary_costs(
    chunks: DataFrame, checkpoints: scratch.CheckpointChain
) -> DataFrame:
    def compute_entry_costs(symbols: str, after: Costs) -> Costs:
        return grammar.normalize_costs(grammar.backward(symbols, after)[0])

    def build_transfer_matrix(symbols: str) -> list[Costs]:
        return [
            grammar.backward(symbols, grammar.single_state_costs(state))[0]
            for state in STATES
        ]

    initial_costs = F.when(F.col("closes"), F.lit([*grammar.CLOSING_COSTS])).otherwise(
        F.lit([*grammar.INITIAL_COST_ESTIMATE])
    )
    initial_df = chunks.withColumn("after", initial_costs.cast("array<long>"))
    chunks = checkpoints.stage(
        initial_df.withColumn(
            "vector", _make_chunk_udf(compute_entry_costs)("symbols", "after")
        )
    )
    for num_passes in count(1):
        successor_costs = F.coalesce("handed", "after")
        updated_costs = _make_chunk_udf(grammar.fix_up)(
            "symbols", successor_costs, "after", "vector"
        )
        chunks = checkpoints.stage(
            with_neighbor_values(chunks, 1, handed=F.col("vector"))
            .withColumns(
                {
                    "after": successor_costs,
                    "vector": updated_costs,
                    "was": F.col("vector"),
                }
            )
            .drop("handed")
        )
        if _has_converged(chunks):
            return chunks
        if num_passes == MAX_FIX_UP_PASSES:
            chunks = _propagate_vectors(
                chunks,
                _make_chunk_udf(build_transfer_matrix, depth=2)("symbols"),
                1,
                checkpoints,
            )


def _with_entry_states(
    chunks: DataFrame, checkpoints: scratch.CheckpointChain
) -> DataFrame:
    def build_exit_matrix(symbols: str, after: Costs) -> list[Costs]:
        return [
            grammar.single_state_costs(
                grammar.trace_min_cost_edits(symbols, after, state, False)[1]
            )
            for state in STATES
        ]

    traced_df = chunks.withColumn(
        "exits", _make_chunk_udf(build_exit_matrix, depth=2)("symbols", "after")
    )
    initial_df = traced_df.withColumn("vector", F.col("exits")[grammar.START])
    exit_state = (F.array_position("vector", 0) - 1).cast("int")
    entry_states_df = with_neighbor_values(
        _propagate_vectors(initial_df, F.col("exits"), -1, checkpoints),
        -1,
        state=exit_state,
    )
    return entry_states_df.fillna(grammar.START, "state").drop("exits", "vector", "was")


def _propagate_vectors(
    chunks: DataFrame,
    matrix: Column,
    direction: int,
    checkpoints: scratch.CheckpointChain,
) -> DataFrame:
    """Propagate ``vector`` across chunks by recursive doubling.

    Each chunk's vector becomes the normalized min-plus product of its ``matrix`` and the vector of
    its neighbor in ``direction``.
    """
    chunks = checkpoints.stage(chunks.withColumn("matrix", matrix))
    for num_doublings in count():
        joined_df = with_neighbor_values(
            chunks, direction << num_doublings, far=F.struct("vector", "matrix")
        )
        vector = let(
            _min_plus_product(F.col("far.vector")),
            lambda costs: F.transform(costs, lambda cost: cost - F.array_min(costs)),
        )
        products = {
            "vector": vector,
            "matrix": F.transform("far.matrix", _min_plus_product),
        }
        updates = {
            name: F.when(F.isnotnull("far"), value).otherwise(F.col(name))
            for name, value in products.items()
        }
        chunks = checkpoints.stage(
            joined_df.withColumns(updates | {"was": F.col("vector")}).drop("far")
        )
        if _has_converged(chunks):
            return chunks.drop("matrix")


def _min_plus_product(vector: Column) -> Column:
    """Return the min-plus product of the ``matrix`` column (stored column-major) and a vector."""
    matrix = F.col("matrix")
    infinite_cost = F.lit(grammar.INFINITE_COST)
    path_costs = [
        [matrix[via][state] + vector[via] for via in STATES] for state in STATES
    ]
    return F.array(*[F.least(infinite_cost, *costs) for costs in path_costs])


def _has_converged(chunks: DataFrame) -> bool:
    return chunks.filter(F.col("vector") != F.col("was")).isEmpty()
