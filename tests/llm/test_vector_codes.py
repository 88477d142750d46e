import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatebook.llm import queries, stamped_bounds, vector_codes
from gatebook.llm.stamped_bounds import DistanceBounds, update_assignments
from gatebook.llm.vector_codes import QuantizerConfig, quantize_vectors, decode, encode
from tests.llm.corpus import sort_rows
from tests.llm.embeddings import (
    make_embeddings_df,
    round_to_float32,
    invalid_vector_rows,
)


def reference_quantize(rows, quantizer):
    """Return each row's (id, code, error) and the codebooks, using brute-force centroid search."""

    def to_subvectors(vector):
        scaled = [math.floor(quantizer.scale * x) for x in vector]
        width = len(vector) // num_parts
        return [scaled[i : i + width] for i in range(0, len(vector), width)]

    def find_nearest(subvector, codebook):
        distances = [
            sum((x - y) ** 2 for x, y in zip(subvector, entry)) for entry in codebook
        ]
        return distances.index(min(distances)), min(distances)

    num_parts = quantizer.parts
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    split_vectors = [to_subvectors(vector) for _, vector, _ in rows]
    codebooks = [
        [vector[i] for vector in split_vectors[: quantizer.entries]]
        for i in range(num_parts)
    ]
    for _ in range(quantizer.rounds):
        for i, codebook in enumerate(codebooks):
            clusters = {}
            for vector in split_vectors:
                clusters.setdefault(find_nearest(vector[i], codebook)[0], []).append(
                    vector[i]
                )
            for entry, members in clusters.items():
                codebook[entry] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    assignments = [
        list(zip(*map(find_nearest, vector, codebooks))) for vector in split_vectors
    ]
    codes = [
        (row[0], bytes(code), sum(errors))
        for row, (code, errors) in zip(rows, assignments)
    ]
    return codes, codebooks


def random_rows(count, dim, seed, spread=0.2):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count).tolist()
    return [
        (vec_id, round_to_float32(rng.normal(0, spread, dim)), [None, 1, 2][vec_id % 3])
        for vec_id in ids
    ]


@pytest.mark.parametrize(
    ("quantizer", "spread"),
    [
        (QuantizerConfig(4, 8, 9), 0.2),
        (QuantizerConfig(2, 16, 3), 0.004),
        (QuantizerConfig(8, 1, 0), 900.0),
    ],
    ids=["many rounds", "many ties", "one entry"],
)
def test_codes_match_brute_force_reference(spark, configure, quantizer, spread):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rows = random_rows(300, 8, 1, spread)
    rows += [
        rows[0],
        rows[0],
        (None, rows[1][1], 1),
        (0, round_to_float32([-0.001] * 8), None),
    ]
    wrong_dim_rows = [(-7, [], 0), (-8, [0.5] * 16, 0), (-9, [0.5] * 7, 0)]
    result = quantize_vectors(
        make_embeddings_df(spark, [*invalid_vector_rows(8), *wrong_dim_rows, *rows]),
        quantizer,
    )
    codes, codebooks = reference_quantize(rows, quantizer)
    assert sort_rows(result.codes.collect()) == sort_rows(codes)
    assert result.codebooks.tolist() == codebooks


@pytest.mark.parametrize("count", [5, 150])
def test_compressed_vectors_returns_codes_errors_and_digest(spark, tmp_path, count):
    rows = random_rows(count, 32, 2)
    df = make_embeddings_df(spark, [*rows, *invalid_vector_rows(32)])
    conflicting_cols = dict.fromkeys(
        ["carried", "steps", "code", "error", "totals", "length"], F.lit("x")
    )
    df.withColumns(conflicting_cols).write.parquet(str(tmp_path / "embeddings.parquet"))

    codes, codebooks = reference_quantize(rows, QuantizerConfig())
    label_by_id = {vec_id: label for vec_id, _, label in rows}
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[label_by_id[vec_id]] += error
    serialized = ",".join(
        str(x) for codebook in codebooks for entry in codebook for x in entry
    )
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    assert sort_rows(
        queries.compressed_vectors(spark, str(tmp_path)).collect()
    ) == sort_rows(
        (vec_id, code.hex(), error, error_by_label[label_by_id[vec_id]], digest)
        for vec_id, code, error in codes
    )


@pytest.mark.parametrize("rows", [[], invalid_vector_rows(16)])
def test_empty_or_invalid_input_returns_no_codes(spark, rows):
    result = quantize_vectors(make_embeddings_df(spark, rows))
    assert (result.codes.columns, result.codes.collect()) == (
        ["vec_id", "code", "error"],
        [],
    )
    assert result.digest() == hashlib.sha256().hexdigest()
    assert (
        encode(
            make_embeddings_df(spark, [(1, [], 0), (2, [0.5] * 16, 0)]),
            result.codebooks,
        ).collect()
        == []
    )


def test_codebooks_reproduce_codes_and_decode_within_half_a_quantization_step(spark):
    df = make_embeddings_df(spark, random_rows(40, 16, 3))
    result = quantize_vectors(df)
    assert sort_rows(encode(df, result.codebooks).collect()) == sort_rows(
        result.codes.collect()
    )
    decoded = dict(
        decode(result.codes, result.codebooks).select("vec_id", "embedding").collect()
    )
    for row in df.collect():
        assert decoded[row.vec_id] == pytest.approx(row.embedding, abs=0.5 / 256)


def test_distance_overflow_raises(spark):
    with pytest.raises(ValueError, match="64 bits"):
        quantize_vectors(make_embeddings_df(spark, [(1, [1e30] * 16, 0)]))


def test_oscillating_centroid_does_not_trigger_rescan():
    """The other centroid moves 30 per iteration (120 total), but its net drift never exceeds 30."""
    history = np.array(
        [[[[0], [100 - 30 * (iteration % 2)]]] for iteration in range(5)]
    )
    points = np.array([[[10]]])
    bounds = DistanceBounds.unknown(1, 1)
    rescans = [update_assignments(points, bounds, history[: i + 1]) for i in range(5)]
    assert rescans == [1, 0, 0, 0, 0]
    assert (bounds.lower.item(), bounds.lower_stamp.item()) == (90**2, 0)


def test_bounds_skip_most_rescans_at_convergence():
    rng = np.random.default_rng(4)
    points = rng.integers(-500, 500, (2000, 1, 2))
    history = points[None, :10].swapaxes(1, 2)
    bounds = DistanceBounds.unknown(2000, 1)
    while len(history) < 2 or (history[-1] != history[-2]).any():
        rescans = update_assignments(points, bounds, history)
        distances = stamped_bounds.squared_norms(points - history[-1])
        assert bounds.entry[:, 0].tolist() == distances.argmin(axis=1).tolist()
        means = [points[bounds.entry == entry].mean(axis=0) for entry in range(10)]
        history = np.concatenate([history, np.floor([[means]]).astype(np.int64)])
    assert rescans < 200


@pytest.mark.parametrize("shape", [(2, 3, 4), (2, 0, 0)])
def test_codebooks_and_config_round_trip_through_file(spark, tmp_path, shape):
    codebooks = np.arange(math.prod(shape)).reshape(shape) - 5
    quantizer = QuantizerConfig(2, 3, 1, 10)
    vector_codes.save_codebooks(
        spark, f"{tmp_path}/codebooks.json", codebooks, quantizer
    )
    loaded, loaded_quantizer = vector_codes.load_codebooks(
        spark, f"{tmp_path}/codebooks.json"
    )
    assert np.array_equal(loaded, codebooks) and loaded_quantizer == quantizer


@pytest.mark.parametrize("partitions", [1, 8])
def test_null_and_malformed_codes_decode_to_null(spark, partitions):
    codebooks = np.array([[[0], [2]], [[4], [6]]])
    quantizer = QuantizerConfig(2, 2, scale=1)
    # Synthetic malformed codes: empty, too short, too long, and codebook index out of range.
    codes = [None, b"\0\1", b"", b"\1", b"\0\0\0", b"\0\2", b"\1\0"]
    df = spark.createDataFrame(list(enumerate(codes)), "vec_id long, code binary")
    decoded = decode(df.repartition(partitions), codebooks, quantizer).collect()
    expected = [None, [0.5, 6.5], None, None, None, None, [2.5, 4.5]]
    assert [row.embedding for row in sorted(decoded)] == expected
