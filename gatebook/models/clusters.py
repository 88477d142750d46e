"""K-means clustering of buyers by recency, frequency and spend, to compare with rule-based segments."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.concurrency import map_concurrently
from gatebook.sources import exports, storage
from gatebook.sources.editions import VersionedDirectory

FEATURE_COLUMNS = ("z_recency", "z_games", "z_spend")
MEANS_FILE = "cluster_means.json"
MAX_PASSES = 200

Point = Sequence[float]
# A feature's mean, its standard deviation, and whether it is non-constant.
FeatureStats = tuple[float, float, bool]

_MODEL_FILE = "model.json"

# K-means has converged when at most this fraction of fans changes cluster in an iteration.
_CONVERGENCE_TOLERANCE = 0.005

# Round away floating-point noise from summation order, so that reruns find the same clusters.
_DECIMAL_PLACES = 9


class _KMeansResult(NamedTuple):
    centres: list[Point]
    means: list[Point]
    sizes: list[int]

    def explained(self) -> float:
        """Return the between-cluster sum of squares about the origin; higher means tighter clusters."""
        return sum(
            size * coord * coord
            for size, mean in zip(self.sizes, self.means)
            for coord in mean
        )


def _raw_features() -> list[Column]:
    return [
        F.col("recency_days").cast("double"),
        F.log("games_purchased"),
        F.log1p(F.greatest(F.col("total_spend").cast("double"), F.lit(0.0))),
    ]


def _compute_feature_stats(buyers: DataFrame) -> list[FeatureStats]:
    aggregates = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in _raw_features()
    ]
    return list(buyers.agg(*aggregates).first())


def _standardize(buyers: DataFrame, spreads: Sequence[FeatureStats]) -> DataFrame:
    """Convert each buyer's recency, log games and log spend to z-scores."""
    z_scores = [
        ((value - mean) / stddev if varies else F.lit(0.0)).alias(name)
        for name, value, (mean, stddev, varies) in zip(
            FEATURE_COLUMNS, _raw_features(), spreads, strict=True
        )
    ]
    return buyers.select("fan_id", "segment", *z_scores)


def _squared_distances(centres: Sequence[Point]) -> Column:
    """Return an array column of each row's squared distance to every centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(FEATURE_COLUMNS, centre, strict=True)
        )
        for centre in centres
    )
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid(centres: Sequence[Point]) -> Column:
    """Return the index of each row's nearest centroid."""
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _sample_next_centroid(
    points: DataFrame, centres_by_seed: dict[int, list[Point]]
) -> dict[int, list[Point]]:
    """Add one centroid per seed, sampled in proportion to squared distance (k-means++).

    Sampling picks the smallest hash-derived exponential key, so it is independent of partitioning.
    A seed's centroids are left unchanged if every point already coincides with one of them.
    """

    def sample_point(seed: int, centres: list[Point]) -> Column:
        weight = F.coalesce(F.array_min(_squared_distances(centres)), F.lit(1.0))
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(len(centres)), "fan_id"), 12
        )
        sample_key = -F.log((hash_bits + 0.5) / 2.0**52) / F.when(
            weight > 10.0 ** (-2 * _DECIMAL_PLACES), weight
        )
        return F.min_by(F.array(*FEATURE_COLUMNS), sample_key)

    sampled = points.agg(
        *[sample_point(seed, centres) for seed, centres in centres_by_seed.items()]
    ).first()
    return {
        seed: [*centres, point] if point else centres
        for (seed, centres), point in zip(centres_by_seed.items(), sampled, strict=True)
    }


def _run_lloyd(points: DataFrame, seed: int, centres: list[Point]) -> _KMeansResult:
    """Run Lloyd's algorithm on all points until it converges with no empty clusters."""
    count, previous = len(centres), None
    for _ in range(MAX_PASSES):
        cluster = _nearest_centroid(centres)
        reassigned = (
            F.count_if(cluster != _nearest_centroid(previous.centres))
            if previous
            else F.count("*")
        )
        mean = F.array(
            *[F.round(F.avg(name), _DECIMAL_PLACES) for name in FEATURE_COLUMNS]
        )
        cluster_stats = sorted(
            points.groupBy(cluster).agg(F.count("*"), reassigned, mean).collect()
        )
        cluster_ids, sizes, reassignments, means = (
            [row[field] for row in cluster_stats] for field in range(4)
        )
        if len(cluster_ids) < count:
            previous, centres = (
                None,
                _sample_next_centroid(
                    points, {seed: [centres[i] for i in cluster_ids]}
                )[seed],
            )
        elif previous and sum(reassignments) <= _CONVERGENCE_TOLERANCE * sum(sizes):
            return previous
        else:
            previous, centres = _KMeansResult(centres, means, sizes), means
    raise ArithmeticError(f"The clusters did not settle in {MAX_PASSES} passes")


def fit_fan_clusters(
    segments: DataFrame, output_dir: str, count: int = 5, starts: int = 3, seed: int = 0
) -> DataFrame:
    """Assign every buyer a ``cluster``, numbered by mean spend, and save the model and its means.

    Runs k-means ``starts`` times on the full set of buyers and keeps the run with the lowest inertia.
    """
    spark = segments.sparkSession
    buyers = segments.filter(F.isnotnull("recency_days"))
    spreads = _compute_feature_stats(buyers)
    with scratch.staged(_standardize(buyers, spreads).drop("segment")) as points:
        centres_by_seed: dict[int, list[Point]] = {
            seed + start: [] for start in range(starts)
        }
        for _ in range(count):
            centres_by_seed = _sample_next_centroid(points, centres_by_seed)
        runs = map_concurrently(
            spark, lambda init: _run_lloyd(points, *init), centres_by_seed.items()
        )

    centres, means, sizes = max(runs, key=_KMeansResult.explained)
    spend_order = sorted(range(len(means)), key=lambda index: means[index][::-1])
    cluster_numbers = [spend_order.index(index) + 1 for index in range(len(means))]
    make_row = Row("cluster", "fans", *FEATURE_COLUMNS)
    summary_rows = [
        make_row(cluster_numbers[index], sizes[index], *means[index])
        for index in spend_order
    ]
    model = {"spreads": spreads, "centres": centres, "numbers": cluster_numbers}
    with VersionedDirectory(spark, output_dir).draft() as version_dir:
        exports.write_records(spark, summary_rows, f"{version_dir}/{MEANS_FILE}")
        storage.write_text(spark, f"{version_dir}/{_MODEL_FILE}", json.dumps(model))
    return assign_clusters(segments, output_dir)


def assign_clusters(segments: DataFrame, model_dir: str) -> DataFrame:
    """Assign every buyer the nearest ``cluster`` of a saved model, using its feature scaling."""
    spark = segments.sparkSession
    version_dir = VersionedDirectory(spark, model_dir).current()
    model = json.loads(storage.read_text(spark, f"{version_dir}/{_MODEL_FILE}"))
    points = _standardize(
        segments.filter(F.isnotnull("recency_days")), model["spreads"]
    )
    cluster_numbers = F.lit(model["numbers"]).cast("array<int>")
    return points.withColumn(
        "cluster", cluster_numbers[_nearest_centroid(model["centres"])]
    )
