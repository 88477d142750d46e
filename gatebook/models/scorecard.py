"""Logistic regression scorecards, with human-readable weights that can be applied in plain SQL."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import ratio
from gatebook.operators.joins import union_by_name
from gatebook.operators.ranking import running_total
from gatebook.sources import storage
from gatebook.sources.editions import VersionedDirectory

# Categorical levels are hashed into this many buckets, which bounds the model size.
LEVEL_BUCKETS = 1 << 20

# Round away floating-point noise from summation order, so that refitting gives identical scores.
_WEIGHT_DECIMALS = 5

_MAX_DISPLAY_CHARS = 80


@dataclass(frozen=True)
class FeatureSpec:
    """Numeric and categorical feature columns. A null is 0 if numeric, or its own level if categorical."""

    numbers: Sequence[str]
    labels: Sequence[str]


class LevelWeight(NamedTuple):
    """A hash bucket's weight and, for display, the first feature and level that hash to it."""

    bucket: int
    shown_as: str
    weight: float


def _numeric_feature(column: str) -> Column:
    return F.zeroifnull(column).cast("double")


def _hash_bucket(column: str) -> Column:
    digest = F.xxhash64(F.lit(column), F.isnull(column), F.col(column).cast("string"))
    return F.pmod(digest, F.lit(LEVEL_BUCKETS)).cast("int")


@dataclass(frozen=True)
class Scorecard:
    """A fitted model whose log-odds sum the intercept, numeric terms and categorical level weights."""

    intercept: float
    numbers: Mapping[str, float]
    labels: Sequence[str]
    levels: Sequence[LevelWeight]

    def probability(self) -> Column:
        """Return each row's predicted probability, which is never null. Unseen levels have zero weight."""
        # Spark map lookups are linear scans, so shard the weights across many small maps.
        shards: list[dict[int, float]] = [{} for _ in range(len(self.levels) + 1)]
        for bucket, _, weight in self.levels:
            shards[bucket % len(shards)][bucket] = weight
        weight_table = F.from_json(
            F.lit(json.dumps(shards)), "array<map<string, double>>"
        )

        def add_level_weight(acc: Column, bucket: Column) -> Column:
            return acc + F.coalesce(
                weight_table[bucket % len(shards)][bucket.cast("string")], F.lit(0.0)
            )

        numeric_terms = (
            _numeric_feature(column) * weight for column, weight in self.numbers.items()
        )
        buckets = F.array(*map(_hash_bucket, self.labels)).cast("array<int>")
        log_odds = F.aggregate(
            buckets, sum(numeric_terms, F.lit(self.intercept)), add_level_weight
        )
        return 1 / (1 + F.exp(-log_odds))


def fit(
    df: DataFrame, outcome_col: str, features: FeatureSpec, penalty: float = 4.0
) -> Scorecard:
    """Fit a logistic regression of the 0/1 ``outcome_col`` using all rows and categorical levels.

    The ridge ``penalty`` is the inverse of a weight's prior variance. It doesn't scale with the row
    count, so a rare level gets weight as soon as its own rows provide enough evidence.
    """
    level_structs = [
        F.struct(
            _hash_bucket(name).alias("bucket"),
            F.format_string(f"{name} = %s", name).alias("text"),
        )
        for name in features.labels
    ]
    bucket_stats = sorted(
        df.select(F.inline(F.array(*level_structs)))
        .groupBy("bucket")
        .agg(F.min(F.left("text", F.lit(_MAX_DISPLAY_CHARS))), F.count("*"))
        .collect()
    )
    if not bucket_stats:
        return Scorecard(0.0, {}, features.labels, [])

    buckets = F.array(*map(_hash_bucket, features.labels)).cast("array<string>")
    observed = df.withColumns({"label": F.col(outcome_col), "buckets": buckets})
    # One pseudo-observation per class keeps the fit finite when the data contains only one class.
    pseudo_observations = df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.array().alias("buckets")
    )
    examples = union_by_name([observed, pseudo_observations]).select(
        "label",
        "buckets",
        *[_numeric_feature(name).alias(name) for name in features.numbers],
    )
    vocabulary = [str(bucket) for bucket, *_ in bucket_stats]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "buckets", "hot")
    assembler = VectorAssembler(
        inputCols=[*features.numbers, "hot"], outputCol="features"
    )

    row_count = sum(count for *_, count in bucket_stats) / len(features.labels)
    model = LogisticRegression(
        regParam=penalty / row_count, standardization=False, tol=1e-6, family="binomial"
    ).fit(assembler.transform(encoder.transform(examples)))
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in model.coefficients.toArray()
    )
    return Scorecard(
        round(model.intercept, _WEIGHT_DECIMALS),
        {name: next(weights) for name in features.numbers},
        features.labels,
        [
            LevelWeight(bucket, display_name, next(weights))
            for bucket, display_name, _ in bucket_stats
        ],
    )


def quality(
    scored: DataFrame, outcome_col: str, score_col: str
) -> dict[str, float | None]:
    """Compute the row count, the exact ROC AUC, and the mean predicted and observed outcomes."""
    positives = F.col("hits")
    negatives = F.col("misses")
    counts_by_score = scored.groupBy(score_col).agg(
        F.lit("all").alias("scope"),
        F.sum(outcome_col).alias("hits"),
        F.sum(1 - F.col(outcome_col)).alias("misses"),
    )
    negatives_below = F.col("misses_so_far") - negatives / 2
    row_count = F.zeroifnull(F.sum(positives + negatives))
    metrics = running_total(
        counts_by_score, ["scope"], [score_col], negatives, "misses_so_far"
    ).agg(
        row_count.alias("rows"),
        ratio(
            ratio(F.sum(positives * negatives_below), F.sum(positives)),
            F.sum(negatives),
        ).alias("auc"),
        ratio(F.sum(F.col(score_col) * (positives + negatives)), row_count).alias(
            "mean_predicted"
        ),
        ratio(F.sum(positives), row_count).alias("mean_observed"),
    )
    return metrics.first().asDict()


def save(
    spark: SparkSession,
    output_dir: str,
    models: Sequence[Scorecard],
    metrics: Mapping[str, Any],
) -> None:
    """Save fitted models together with their out-of-sample metrics."""
    documents = {"model": [asdict(model) for model in models], "quality": metrics}
    with VersionedDirectory(spark, output_dir).draft() as version_dir:
        for name, document in documents.items():
            storage.write_text(
                spark, f"{version_dir}/{name}.json", json.dumps(document, indent=2)
            )


def _read_json(spark: SparkSession, output_dir: str, name: str) -> Any:
    version_dir = VersionedDirectory(spark, output_dir).current()
    return json.loads(storage.read_text(spark, f"{version_dir}/{name}.json"))


def load(spark: SparkSession, output_dir: str) -> list[Scorecard]:
    """Load the saved models: a single model, or one per fold if cross-fitted."""
    return [
        Scorecard(
            **{**data, "levels": [LevelWeight(*level) for level in data["levels"]]}
        )
        for data in _read_json(spark, output_dir, "model")
    ]


def load_metrics(spark: SparkSession, output_dir: str) -> dict[str, float | None]:
    """Load the evaluation metrics of the saved models."""
    return _read_json(spark, output_dir, "quality")
