"""Small synthetic embedding tables for tests."""

from __future__ import annotations

import math

import numpy as np

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_embeddings_df(spark, rows, num_partitions=3):
    """Create an embeddings DataFrame from (vec_id, embedding, label) tuples."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), SCHEMA
    )


def round_to_float32(vector):
    """Round a vector to float32 precision, matching a round trip through a float column."""
    return np.asarray(vector, np.float32).tolist()


def invalid_vector_rows(dimension):
    """Return rows whose vector is null or has one null, NaN or infinite component."""
    padding = [0.5] * (dimension - 1)
    invalid_vectors = [
        [component, *padding] for component in (None, math.nan, math.inf, -math.inf)
    ]
    return [(-1 - i, vector, 0) for i, vector in enumerate([None, *invalid_vectors])]
