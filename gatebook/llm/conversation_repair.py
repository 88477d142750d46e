"""Repair chat transcripts into an optional system turn followed by user/assistant turn pairs.

Turns are range-partitioned, sorted and split into bounded chunks, so no task has to hold an entire
conversation in memory. Single-chunk conversations are repaired without a further shuffle. Chunks of
other conversations exchange only digests and cost vectors (see :mod:`.stitching`), after which
each chunk's edits are traced independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gatebook import scratch
from gatebook.llm import turn_grammar as grammar
from gatebook.llm.columns import let, with_struct_fields
from gatebook.llm.ragged import expand_ranges
from gatebook.llm.stitching import with_neighbor_values, resolve_chunk_boundaries
from gatebook.operators.joins import lookup, union_by_name
from gatebook.operators.ranking import add_row_numbers

CHUNK_TURNS = 64
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = (*FAULT_TYPES, "illegal", "cost")

# Maps each turn-level column to its chunk-level array column, which has one element per turn.
_ARRAY_COLUMNS = {"turn": "turns", "role": "roles", "text": "texts", "flaw": "flaws"}
_REPORT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`: repaired turns and a per-conversation report."""

    _chunks: DataFrame

    def turns(self) -> DataFrame:
        """Return repaired turns as ``conv_id``, ``place``, ``turn``, ``role``, ``text``, ``edit``.

        ``place`` is the sort key within a conversation. Inserted turns have a null ``turn`` and
        empty text.
        """
        turns_df = self._chunks.select(
            "conv_id", "serial", F.posexplode(_repaired_turns())
        )
        return turns_df.select(
            "conv_id", F.struct("serial", "pos").alias("place"), "col.*"
        )

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return one row per ``conv_id`` with its fault counts, edits and a digest of the result.

        ``gaps`` counts missing turn numbers between the minimum and maximum, and ``illegal`` counts
        invalid role transitions between adjacent turns. ``audit`` lists the edits as one-letter
        codes. ``repaired_sha256`` hashes the ``role:text`` lines. A conversation in ``expected_df``
        that has no turns gets zero counts, an empty audit and the hash of the empty string.

        SHA-256 is sequential, so hashing is the only step that streams a long conversation through
        a single task.
        """
        summaries_df = self._chunks.select(
            "conv_id", "serial", "whole", *_chunk_summary_columns()
        )
        single_chunk_df = summaries_df.where("whole").withColumn(
            "repaired_sha256", F.sha2("transcript", 256)
        )
        multi_chunk_df = summaries_df.where(~F.col("whole"))
        sum_aggs = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "numbers")]
        range_aggs = F.min("least").alias("least"), F.max("greatest").alias("greatest")
        totals_df = multi_chunk_df.groupBy("conv_id").agg(*sum_aggs, *range_aggs)
        reports = [
            single_chunk_df,
            lookup(
                totals_df,
                _compute_digests(multi_chunk_df),
                ["conv_id"],
                match_nulls=True,
            ),
        ]
        if expected_df is not None:
            expected_ids = expected_df.select("conv_id").distinct()
            actual_ids = self._chunks.select("conv_id")
            reports.append(
                lookup(
                    expected_ids, actual_ids, ["conv_id"], "left_anti", match_nulls=True
                )
            )

        turn_span = F.col("greatest").cast("decimal(20)") - F.col("least") + 1
        return union_by_name(reports).select(
            "conv_id",
            F.zeroifnull(turn_span - F.col("numbers")).try_cast("long").alias("gaps"),
            *[F.zeroifnull(name).cast("long").alias(name) for name in COUNT_COLUMNS],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )


def repair_conversations(
    turns_df: DataFrame, chunk_turns: int = CHUNK_TURNS
) -> RepairResult:
    """Find each conversation's minimum-cost edits from ``conv_id``, ``turn``, ``role``, ``text``.

    Rows are ordered by turn, nulls first, with ties broken by role and text. Each row gets the
    first fault that applies: *blank* if it contains only whitespace, *duplicate* if its role and
    text appeared earlier, or *truncated* if it doesn't end in one of ``.!?``. Keeping a row is
    free, relabeling it as user or assistant costs 2, deleting it costs 3, and inserting an empty
    turn costs 2. Blank and duplicate rows are always deleted, and retaining a truncated row costs
    1 extra. Roles are identified by their first letter. Ties between repairs are broken by the
    lexicographic order of their edit codes.

    Null roles and texts are treated as empty strings, and null IDs form a single conversation.
    Repeated rows count as duplicates. Texts and conversations of any length are processed in full,
    and ``chunk_turns`` does not affect the result. Other columns are ignored regardless of name,
    and empty input produces empty output.
    """
    chunks_df = scratch.stage(_split_into_chunks(turns_df, chunk_turns))
    single_chunk_df = chunks_df.where("whole").withColumns(
        {
            "firsts": _first_occurrences_within_chunk(),
            "previous": F.lit(None),
            "closes": F.lit(True),
            "after": F.lit([*grammar.CLOSING_COSTS]),
            "state": F.lit(grammar.START),
        }
    )
    multi_chunk_df = chunks_df.where(~F.col("whole"))
    annotated_df = _with_faults(
        single_chunk_df.unionByName(
            multi_chunk_df.join(_compute_chunk_context(multi_chunk_df), "serial")
        )
    )

    def trace_edits(
        symbols: str, suffix_costs: grammar.Costs, state: int, is_last_chunk: bool
    ) -> list[grammar.Edit]:
        return grammar.trace_min_cost_edits(
            symbols, suffix_costs, state, is_last_chunk
        )[0]

    return_type = "array<struct<letter: string, cost: long, offset: int, role: string>>"
    edits_col = F.udf(trace_edits, return_type, useArrow=True)(
        "symbols", "after", "state", "closes"
    )
    return RepairResult(
        with_struct_fields(annotated_df, F.struct(edits_col.alias("edits")))
    )


def _split_into_chunks(turns_df: DataFrame, chunk_turns: int) -> DataFrame:
    """Group sorted turns into chunks of array columns.

    ``whole`` marks chunks known to contain an entire conversation. ``serial`` is the ID of the
    chunk's first turn and increases in sort order. Identical rows are interchangeable, so the input
    partition ID serves as a tiebreaker, which spreads heavily duplicated rows across range
    partitions to avoid skew.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    partition_id = F.spark_partition_id().alias("source")
    df = turns_df.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role, text, partition_id
    )
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    text_fault = F.when(last_char == "", "blank").when(
        ~last_char.isin(*SENTENCE_ENDS), "truncated"
    )
    sorted_df = (
        df.repartitionByRange(*df.columns)
        .sortWithinPartitions(*df.columns)
        .withColumns({"flaw": text_fault, "serial": F.monotonically_increasing_id()})
    )
    array_cols = [
        F.array(name).alias(array_name) for name, array_name in _ARRAY_COLUMNS.items()
    ]
    schema = sorted_df.select(
        "conv_id", "serial", F.lit(True).alias("whole"), *array_cols
    ).schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch["conv_id"]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            conv_starts = np.flatnonzero(np.diff(encoded_ids, prepend=-1))
            chunk_counts = -(-np.diff(conv_starts, append=len(batch)) // chunk_turns)
            conv_idx, chunk_idx = expand_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            chunk_starts = conv_starts[conv_idx] + chunk_idx * chunk_turns
            # The first and last conversations in a batch may continue in an adjacent batch.
            is_complete = (
                (chunk_counts[conv_idx] == 1)
                & (conv_idx > 0)
                & (conv_idx < len(conv_starts) - 1)
            )
            offsets = np.append(chunk_starts, len(batch)).astype(np.int32)
            key_arrays = [
                batch[name].take(chunk_starts) for name in ("conv_id", "serial")
            ]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, batch[name])
                for name in _ARRAY_COLUMNS
            ]
            yield pa.record_batch(
                [*key_arrays, pa.array(is_complete), *list_arrays], arrow_schema
            )

    return sorted_df.mapInArrow(chunk_batches, schema.toNullable())


def _first_occurrences_within_chunk() -> Column:
    """Return the offset of the first occurrence of each turn's role and text within its chunk."""
    return let(
        F.arrays_zip("roles", "texts"),
        lambda messages: F.transform(
            messages,
            lambda message: (F.array_position(messages, message) - 1).cast("int"),
        ),
    )


def _first_occurrences_across_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return, per ``serial``, the offsets (``firsts``) of turns not seen earlier in the conversation."""
    turns_df = chunks_df.select(
        "conv_id", "serial", F.posexplode(F.arrays_zip("roles", "texts"))
    )
    return (
        turns_df.groupBy("conv_id", "col.roles", F.unhex(F.sha2("col.texts", 256)))
        .agg(
            F.min("serial").alias("serial"),
            F.min(F.col("serial") + F.col("pos")).alias("first"),
        )
        .groupBy("serial")
        .agg(
            F.collect_list((F.col("first") - F.col("serial")).cast("int")).alias(
                "firsts"
            )
        )
    )


def _with_faults(chunks_df: DataFrame) -> DataFrame:
    """Add ``faults``, each turn's first applicable fault, and ``symbols``, the grammar's input."""

    def classify_fault(text_fault: Column, offset: Column) -> Column:
        is_first = F.array_contains("firsts", offset).eqNullSafe(True)
        return F.when(text_fault.eqNullSafe("blank") | is_first, text_fault).otherwise(
            "duplicate"
        )

    def encode_symbol(role: Column, fault: Column) -> Column:
        role_symbol = F.when(
            _role_initial(role).isin("s", "u", "a"), _role_initial(role)
        ).otherwise("o")
        fault_symbol = F.when(
            fault == "truncated", F.translate(role_symbol, "suao", "SUAO")
        ).otherwise("x")
        return F.when(fault.isNull(), role_symbol).otherwise(fault_symbol)

    faults_df = chunks_df.withColumn("faults", F.transform("flaws", classify_fault))
    return faults_df.withColumn(
        "symbols", F.array_join(F.zip_with("roles", "faults", encode_symbol), "")
    )


def _role_initial(role: Column) -> Column:
    return F.left(role, F.lit(1))


def _compute_chunk_context(multi_chunk_df: DataFrame) -> DataFrame:
    """Compute the context each chunk needs from the rest of its conversation, keyed by ``serial``."""
    faults_df = _with_faults(
        multi_chunk_df.join(
            _first_occurrences_across_chunks(multi_chunk_df), "serial", "left"
        )
    )
    last_turn = F.struct(
        *[
            F.element_at(_ARRAY_COLUMNS[name], -1).alias(name)
            for name in ("turn", "role")
        ]
    )
    projected_df = faults_df.select(
        "conv_id", "serial", "firsts", "symbols", last_turn.alias("last")
    )
    numbered_df = add_row_numbers(projected_df, ["serial"], "chunk").rows
    neighbors_df = with_neighbor_values(
        with_neighbor_values(numbered_df, -1, previous=F.col("last")),
        1,
        closes=F.lit(False),
    )
    resolved_df = resolve_chunk_boundaries(neighbors_df.fillna(True, "closes"))
    return scratch.stage(
        resolved_df.select("serial", "firsts", "previous", "closes", "after", "state")
    )


def _repaired_turns() -> Column:
    """Return a chunk's turns with its edits applied."""

    def apply_edit(edit: Column) -> Column:
        return F.struct(
            F.get("turns", edit.offset).alias("turn"),
            F.coalesce(edit.role, F.get("roles", edit.offset)).alias("role"),
            F.coalesce(F.get("texts", edit.offset), F.lit("")).alias("text"),
            edit.letter.alias("edit"),
        )

    return F.transform(F.filter("edits", lambda edit: edit.letter != "D"), apply_edit)


def _chunk_summary_columns() -> list[Column]:
    """Return the per-chunk columns that are aggregated into the conversation report."""

    def count_faults(fault_type: str) -> Column:
        return F.size(F.filter("faults", lambda fault: fault == fault_type)).alias(
            fault_type
        )

    def is_invalid_transition(role: Column, offset: Column) -> Column:
        prev_role = F.when(offset > 0, F.get("roles", offset - 1)).otherwise(
            F.col("previous.role")
        )
        return ~F.concat(_role_initial(prev_role), _role_initial(role)).isin(
            *VALID_ROLE_TRANSITIONS
        )

    new_turn_numbers = F.array_except(
        F.array_compact("turns"), F.array("previous.turn")
    )
    lines = F.transform(
        _repaired_turns(), lambda turn: F.concat_ws(":", turn.role, turn.text)
    )
    return [
        *map(count_faults, FAULT_TYPES),
        F.size(F.filter("roles", is_invalid_transition)).alias("illegal"),
        F.aggregate("edits.cost", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "cost"
        ),
        F.size(new_turn_numbers).alias("numbers"),
        F.array_min("turns").alias("least"),
        F.array_max("turns").alias("greatest"),
        F.array_join("edits.letter", "").alias("audit"),
        F.array_join(lines, "\n").alias("transcript"),
    ]


def _compute_digests(summaries_df: DataFrame) -> DataFrame:
    """Compute each conversation's ``audit`` and ``repaired_sha256``, streaming text in batches."""
    schema = summaries_df.select(
        "conv_id", "audit", F.lit("").alias("repaired_sha256")
    ).schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def iter_digest_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
            audit_parts = []
            digest = hashlib.sha256()
            separator = b""
            for chunk in chunks:
                audit_parts.append(chunk["audit"])
                if chunk["transcript"]:
                    digest.update(separator + chunk["transcript"])
                    separator = b"\n"
            yield dict(
                zip(
                    arrow_schema.names,
                    [conv_id, "".join(audit_parts), digest.hexdigest()],
                )
            )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_digest_records(batches)
        while batch_records := list(islice(records, _REPORT_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_records, arrow_schema)

    return (
        summaries_df.select(
            "conv_id", "serial", "audit", F.col("transcript").cast("binary")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "serial")
        .mapInArrow(digest_partition, schema.toNullable())
    )
