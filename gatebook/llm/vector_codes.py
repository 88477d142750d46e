"""Product quantization of embeddings to one byte per subvector, in exact integer arithmetic.

Each iteration makes one pass over the vectors without shuffling them. Tasks update assignments (see
:mod:`.stamped_bounds`), checkpoint them with their bounds for the next iteration, and emit one row
of partial sums. Integer sums are order-independent, so the codes do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatebook import scratch
from gatebook.llm.stamped_bounds import (
    MAX_DISTANCE,
    DistanceBounds,
    update_assignments,
    squared_norms,
)
from gatebook.llm.vectors import is_finite, to_lists, to_matrix
from gatebook.sources import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantization settings.

    ``parts`` is the number of subvectors per vector, ``entries`` the number of centroids per
    codebook, and ``rounds`` the number of training iterations. Each component x is first converted
    to the fixed-point integer floor(``scale`` * x).
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256:
            raise ValueError(f"A byte can name 1 to 256 entries, not {self.entries}")

    def steps(self, vectors: np.ndarray) -> np.ndarray:
        """Convert rows of doubles to fixed point, indexed by vector, subspace and component."""
        scaled = np.floor(vectors * self.scale)
        if 2 * np.abs(scaled).max() >= np.sqrt(MAX_DISTANCE / vectors.shape[1]):
            raise ValueError(
                "Squared distances would exceed 64 bits; use a smaller scale"
            )
        return scaled.astype(np.int64).reshape(len(vectors), self.parts, -1)


class QuantizedVectors(NamedTuple):
    """A table's ``codes`` and its fixed-point ``codebooks`` by subspace, centroid and component."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """Return the SHA-256 of all codebook values, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()


def quantize_vectors(
    vectors: DataFrame,
    config: QuantizerConfig = QuantizerConfig(),
    keep: Sequence[str] = (),
) -> QuantizedVectors:
    """Train codebooks on every valid ``embedding`` and encode those embeddings.

    Codebooks are initialized from the vectors with the lowest ``vec_id``, with null ids last and
    ties broken by embedding. Each iteration assigns every subvector to its nearest centroid (lowest
    index on ties) and moves each non-empty centroid to the floor of its subvectors' mean.

    The output has ``vec_id``, the ``keep`` columns, a binary ``code`` with one centroid index per
    subvector, and the total squared ``error`` in fixed-point units. Other columns are ignored
    regardless of name. Duplicate rows each count in training and each get a code.

    A vector is dropped if it is null, has a null or non-finite component, or does not have the most
    common dimension divisible by ``config.parts``. With fewer vectors than ``config.entries``, the
    codebooks have one centroid per vector, and empty input gives no codes. Components large enough
    to overflow 64-bit distances (about a million with the defaults) raise an error.
    """
    valid_df = _filter_valid_vectors(vectors, keep)
    df = valid_df.where(F.size("embedding") == _infer_dimension(valid_df, config.parts))
    sort_keys = F.asc_nulls_last("carried.vec_id"), "embedding"
    seeds = [
        seed.embedding
        for seed in df.orderBy(*sort_keys).limit(config.entries).collect()
    ]
    if not seeds:
        history = np.zeros((1, config.parts, 0, 0), np.int64)
        return QuantizedVectors(_compute_codes(df, history, config), history[-1])

    history = config.steps(np.array(seeds, np.float64)).swapaxes(0, 1)[None]
    checkpoints = scratch.CheckpointChain()
    for _ in range(config.rounds):
        assigned_df = checkpoints.stage(_assign_centroids(df, history, config))
        history = np.concatenate(
            [history, [_update_codebooks(assigned_df, history[-1])]]
        )
        df = assigned_df.where(F.isnotnull("steps")).drop("totals")
    return QuantizedVectors(_compute_codes(df, history, config), history[-1])


def encode(
    vectors: DataFrame,
    codebooks: np.ndarray,
    config: QuantizerConfig = QuantizerConfig(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode new vectors like :func:`quantize_vectors`, using the codebooks it trained."""
    num_subspaces, num_centroids, subvector_dim = codebooks.shape
    has_expected_dim = F.size("embedding") == (
        num_subspaces * subvector_dim if num_centroids else None
    )
    return _compute_codes(
        _filter_valid_vectors(vectors, keep).where(has_expected_dim),
        codebooks[None],
        config,
    )


def decode(
    codes: DataFrame, codebooks: np.ndarray, config: QuantizerConfig = QuantizerConfig()
) -> DataFrame:
    """Add the ``embedding`` reconstructed from each ``code``, using fixed-point bin midpoints.

    It is null if the code is null, has the wrong length or has an out-of-range centroid index.
    """
    num_subspaces, num_centroids, subvector_dim = codebooks.shape
    midpoints = (codebooks + 0.5) / config.scale

    def reconstruct(code_array: pa.Array) -> pa.Array:
        raw_codes = [code or b"" for code in code_array.to_pylist()]
        is_valid = np.array(
            [
                len(code) == num_subspaces and max(code) < num_centroids
                for code in raw_codes
            ],
            bool,
        )
        centroid_ids = np.frombuffer(
            b"".join(code_array.filter(is_valid).to_pylist()), np.uint8
        )
        vectors = midpoints[
            np.arange(num_subspaces), centroid_ids.reshape(-1, num_subspaces)
        ]
        embeddings = to_lists(
            vectors.reshape(len(vectors), num_subspaces * subvector_dim)
        )
        return embeddings.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return codes.withColumn(
        "embedding", F.arrow_udf(reconstruct, "array<double>")("code")
    )


def save_codebooks(
    spark: SparkSession,
    path: str,
    codebooks: np.ndarray,
    config: QuantizerConfig = QuantizerConfig(),
) -> None:
    """Write the codebooks and config for :func:`encode` and :func:`decode` to a new JSON file."""
    record = {
        "quantizer": asdict(config),
        "shape": codebooks.shape,
        "steps": codebooks.tolist(),
    }
    storage.write_text(spark, path, json.dumps(record))


def load_codebooks(
    spark: SparkSession, path: str
) -> tuple[np.ndarray, QuantizerConfig]:
    """Load the codebooks and config written by :func:`save_codebooks`."""
    record = json.loads(storage.read_text(spark, path))
    codebooks = np.array(record["steps"], np.int64).reshape(record["shape"])
    return codebooks, QuantizerConfig(**record["quantizer"])


def _filter_valid_vectors(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    passthrough = F.struct("vec_id", *keep).alias("carried")
    return vectors.select(passthrough, "embedding").where(is_finite("embedding"))


def _infer_dimension(valid_df: DataFrame, num_subspaces: int) -> int | None:
    """Return the most common dimension divisible by ``num_subspaces``, the smallest on ties."""
    length = F.size("embedding")
    by_length = valid_df.where((length > 0) & (length % num_subspaces == 0)).groupBy(
        length.alias("length")
    )
    most_common = by_length.count().orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else None


def _load_batch_state(
    batch: pa.RecordBatch, config: QuantizerConfig
) -> tuple[np.ndarray, DistanceBounds]:
    """Return subvectors and bounds from raw embeddings or a previous iteration's checkpoint."""
    if "embedding" in batch.schema.names:
        subvectors = config.steps(to_matrix(batch["embedding"], np.float64))
        return subvectors, DistanceBounds.unknown(len(batch), config.parts)
    subvectors = to_matrix(batch["steps"], np.int64).reshape(
        len(batch), config.parts, -1
    )
    return subvectors, DistanceBounds(
        *(to_matrix(batch[name], np.int64) for name in DistanceBounds._fields)
    )


def _schema_with_passthrough(df: DataFrame, columns_ddl: str) -> StructType:
    passthrough_schema = StructType([df.schema["carried"]]).toNullable()
    return StructType([*passthrough_schema, *StructType.fromDDL(columns_ddl)])


def _assign_centroids(
    df: DataFrame, history: np.ndarray, config: QuantizerConfig
) -> DataFrame:
    """Emit each vector's fixed-point ``steps`` and bounds, then one ``totals``-only row per task.

    ``totals`` holds each centroid's count and component sums, followed by the number of rescans.
    """
    array_cols = ["steps", *DistanceBounds._fields, "totals"]
    schema = _schema_with_passthrough(
        df, ", ".join(f"{name} array<long>" for name in array_cols)
    )
    arrow_schema = to_arrow_schema(schema)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_subspaces, num_centroids, subvector_dim = history[-1].shape
        totals = np.zeros((num_subspaces, num_centroids, 1 + subvector_dim), np.int64)
        num_rescans = 0
        for batch in batches:
            subvectors, bounds = _load_batch_state(batch, config)
            num_rescans += update_assignments(subvectors, bounds, history)
            np.add.at(
                totals,
                (np.arange(num_subspaces), bounds.entry),
                np.insert(subvectors, 0, 1, axis=2),
            )
            state_arrays = map(to_lists, [subvectors.reshape(len(batch), -1), *bounds])
            null_totals = pa.nulls(len(batch), arrow_schema.field("totals").type)
            yield pa.record_batch(
                [batch["carried"], *state_arrays, null_totals], arrow_schema
            )
        yield pa.RecordBatch.from_pylist(
            [{"totals": np.append(totals, num_rescans)}], arrow_schema
        )

    return df.mapInArrow(assign_partition, schema)


def _update_codebooks(assigned_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return codebooks with each non-empty centroid moved to the floor of its subvectors' mean."""
    totals_by_pos = (
        assigned_df.select(F.posexplode("totals")).groupBy("pos").sum("col").collect()
    )
    *totals, num_rescans = (total for _, total in sorted(totals_by_pos))
    counts, sums = np.split(np.reshape(totals, (*codebooks.shape[:2], -1)), [1], axis=2)
    log.info("Rescanned %d of %d parts", num_rescans, counts.sum())
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _compute_codes(
    df: DataFrame, history: np.ndarray, config: QuantizerConfig
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subvectors, bounds = _load_batch_state(batch, config)
            update_assignments(subvectors, bounds, history)
            nearest_centroids = history[-1][np.arange(config.parts), bounds.entry]
            yield pa.record_batch(
                {
                    "carried": batch["carried"],
                    "code": list(map(bytes, bounds.entry.astype(np.uint8))),
                    "error": squared_norms(subvectors - nearest_centroids).sum(axis=1),
                }
            )

    encoded_df = df.mapInArrow(
        encode_partition, _schema_with_passthrough(df, "code binary, error long")
    )
    return encoded_df.select("carried.*", "code", "error")
