"""Pairwise comparison within buckets, with bounded task size regardless of skew.

A large bucket is hash-partitioned into parts, and each pair of parts is compared in its own *tile*.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ("row", "column")


def replicate_to_tiles(
    df: DataFrame, bucket_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Replicate each record to every tile that includes its part.

    The ``parts`` column gives the number of parts in the record's bucket. The result is sorted by
    tile within each partition. A tile's ``row`` and ``column`` are its two part numbers; where they
    differ, records from the ``column`` part come last and are flagged ``across``.
    """
    num_parts = F.col("parts").cast("int")
    own_part = F.pmod(F.hash(member_col), num_parts)
    other_part = F.col("other")
    tile_exprs = {
        "row": F.least(own_part, other_part),
        "column": F.greatest(own_part, other_part),
        "across": own_part > other_part,
    }
    return (
        df.withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(tile_exprs)
        .drop("parts", "other")
        .repartition(*bucket_cols, *TILE_COLUMNS)
        .sortWithinPartitions(*bucket_cols, *TILE_COLUMNS, "across")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], bucket_cols: Sequence[str], batch_size: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup :func:`replicate_to_tiles` batches into tables of whole tiles, with tile offsets.

    ``bucket_cols`` must be integer columns.
    """

    def find_tile_starts(table: pa.Table) -> np.ndarray:
        key_changed = np.any(
            [
                np.diff(table[key].to_numpy()) != 0
                for key in (*bucket_cols, *TILE_COLUMNS)
            ],
            axis=0,
        )
        return np.flatnonzero(np.concatenate([[True], key_changed]))

    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        if len(buffered) >= batch_size:
            offsets = find_tile_starts(buffered)
            yield buffered[: offsets[-1]], offsets
            buffered = buffered[offsets[-1] :]
    if buffered is not None:
        yield buffered, np.append(find_tile_starts(buffered), len(buffered))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by ``src``-``dst`` edges, with full path compression."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
