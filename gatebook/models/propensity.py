"""Propensity models for fan retention, no-shows and campaign conversion.

To avoid leakage, every row is scored out of sample, using only features known before its outcome.
``sales`` must contain only valid sales, ``fans`` has one row per fan, and ``schedule`` flags which
half of the season each game is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.concurrency import map_concurrently
from gatebook.functions import calendar
from gatebook.functions.arithmetic import flag, ratio
from gatebook.models import scorecard
from gatebook.models.scorecard import FeatureSpec
from gatebook.operators import audiences, summaries
from gatebook.operators.joins import lookup, scalar_aggregate
from gatebook.operators.segmentation import in_first_half, is_member

_FAN_LABELS = ("age_group", "acquisition_channel", "membership_status")

RETENTION_FEATURES = FeatureSpec(
    numbers=("log_games", "log_seats", "months_quiet", "share_unused"),
    labels=_FAN_LABELS,
)
NO_SHOW_FEATURES = FeatureSpec(
    numbers=("log_quantity", "log_lead_days", "log_missed", "log_attended"),
    labels=(
        "ticket_type",
        "seat_section",
        "opponent_tier",
        "day",
        "theme_night",
        *_FAN_LABELS,
    ),
)
CONVERSION_FEATURES = FeatureSpec(
    numbers=(
        "has_bought",
        "log_recent_purchases",
        "months_quiet",
        "log_received",
        "log_opened",
        "log_clicked",
        "log_converted",
    ),
    labels=("campaign_type", "channel", "target_segment", *_FAN_LABELS),
)

_DAYS_PER_MONTH = 30
_RECENT_DAYS = 60


def _log_count(count: Column) -> Column:
    """Log-transform a count, so that outliers such as resellers don't dominate the fit."""
    return F.log1p(F.greatest(count, F.lit(0)))


def _fan_labels(fans: DataFrame) -> DataFrame:
    return fans.select("fan_id", *_FAN_LABELS)


def build_retention_examples(
    fans: DataFrame, schedule: DataFrame, sales: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Build mid-season features and the ``returned`` outcome for each non-member first-half buyer."""
    is_first_half = F.col("first_half")
    outside_plan = F.col("outside_plan")
    purchases = lookup(
        summaries.aggregate_sales_by_fan_game(sales), schedule, ["game_id"], "inner"
    )
    history = purchases.groupBy("fan_id").agg(
        F.bool_or(is_first_half & outside_plan).alias("bought_first_half"),
        F.max(flag(~is_first_half & outside_plan)).alias("returned"),
        F.count_if(is_first_half).alias("games"),
        F.sum(F.when(is_first_half, F.col("quantity"))).alias("tickets"),
        F.max(F.when(is_first_half, F.col("game_date"))).alias("last_game"),
    )
    scans = (
        lookup(attendance, schedule.filter(is_first_half), ["game_id"], "left_semi")
        .groupBy("fan_id")
        .agg(F.sum("tickets_scanned").alias("scanned"))
    )
    mid_season = scalar_aggregate(schedule.filter(is_first_half), F.max("game_date"))
    share_used = F.greatest(
        F.least(ratio("scanned", "tickets"), F.lit(1.0)), F.lit(0.0)
    )
    return (
        _fan_labels(fans.filter(~is_member()))
        .join(history.filter("bought_first_half"), "fan_id")
        .join(scans, "fan_id", "left")
        .select(
            "fan_id",
            "returned",
            *_FAN_LABELS,
            _log_count(F.col("games")).alias("log_games"),
            _log_count(ratio("tickets", "games")).alias("log_seats"),
            (F.datediff(mid_season, "last_game") / _DAYS_PER_MONTH).alias(
                "months_quiet"
            ),
            (1 - share_used).alias("share_unused"),
        )
    )


def retention_model(
    examples: DataFrame, output_dir: str, folds: int = 3, seed: int = 0
) -> DataFrame:
    """Fit one model per fold and return out-of-fold scores for :func:`build_retention_examples`."""
    if folds < 2:
        raise ValueError("Scoring fans on unseen outcomes takes at least two folds")
    spark, fold = examples.sparkSession, F.col("fold")
    examples = scratch.stage(
        examples.withColumn(
            "fold", F.pmod(F.xxhash64(F.lit(seed), "fan_id"), F.lit(folds))
        )
    )
    models = map_concurrently(
        spark,
        lambda held_out: scorecard.fit(
            examples.filter(fold != held_out), "returned", RETENTION_FEATURES
        ),
        range(folds),
    )
    probability = F.coalesce(
        *[F.when(fold == n, model.probability()) for n, model in enumerate(models)]
    )
    scored = examples.select("fan_id", "returned", probability.alias("p_return"))
    scorecard.save(
        spark, output_dir, models, scorecard.quality(scored, "returned", "p_return")
    )
    return scored


def _with_fan_history_features(
    rows: DataFrame, fans: DataFrame, **counts: Column
) -> DataFrame:
    """Add fan attributes and, as ``log_<name>``, leave-one-out counts over the fan's training rows.

    Each training row is excluded from its own counts to prevent target leakage: the model would
    otherwise learn to infer the outcome from them.
    """
    row_counts = {
        name: F.zeroifnull(F.when(F.col("training"), count))
        for name, count in counts.items()
    }
    totals = [F.sum(count).alias(f"all_{name}") for name, count in row_counts.items()]
    fan_history = _fan_labels(fans).join(rows.groupBy("fan_id").agg(*totals), "fan_id")
    leave_one_out = {
        f"log_{name}": _log_count(F.col(f"all_{name}") - row_counts[name])
        for name in counts
    }
    return lookup(rows, fan_history, ["fan_id"]).withColumns(leave_one_out)


def _fit_and_score(
    examples: DataFrame,
    features: FeatureSpec,
    outcome_col: str,
    score_col: str,
    output_dir: str,
) -> DataFrame:
    """Fit on the ``training`` rows, score the remaining rows, and save the model and its metrics."""
    examples = scratch.stage(examples)
    model = scorecard.fit(examples.filter("training"), outcome_col, features)
    scored = examples.filter(~F.col("training")).withColumn(
        score_col, model.probability()
    )
    metrics = scorecard.quality(scored, outcome_col, score_col)
    scorecard.save(examples.sparkSession, output_dir, [model], metrics)
    return scored.drop("training", *features.numbers, *features.labels)


def score_with_saved_model(
    examples: DataFrame, features: FeatureSpec, score_col: str, model_dir: str
) -> DataFrame:
    """Score examples with a saved model, averaging over the folds if it is cross-fitted."""
    models = scorecard.load(examples.sparkSession, model_dir)
    probability = sum(model.probability() for model in models) / len(models)
    return examples.withColumn(score_col, probability).drop(
        "training", *features.numbers, *features.labels
    )


def build_no_show_examples(
    fans: DataFrame,
    schedule: DataFrame,
    sales: DataFrame,
    attendance: DataFrame,
    *,
    with_undecided: bool = False,
) -> DataFrame:
    """Build one example per sale with a known game and scan count; train on first-half games.

    ``with_undecided`` includes sales that have no scan count yet, for scoring with a saved model.
    """
    scans = attendance.groupBy("transaction_id").agg(
        F.sum("tickets_scanned").alias("scanned")
    )
    labelled = scratch.stage(
        lookup(sales, schedule, ["game_id"], "inner")
        .join(scans.dropna(), "transaction_id", "left" if with_undecided else "inner")
        .select(
            "transaction_id",
            "game_id",
            "fan_id",
            "ticket_type",
            "seat_section",
            "opponent_tier",
            (F.col("scanned") == 0).cast("int").alias("no_show"),
            (F.col("first_half") & F.isnotnull("scanned")).alias("training"),
            calendar.day_name("game_date").alias("day"),
            calendar.is_theme_night("game_type").alias("theme_night"),
            _log_count(F.col("quantity")).alias("log_quantity"),
            _log_count(F.datediff("game_date", "purchase_date")).alias("log_lead_days"),
        )
    )
    no_show = F.col("no_show")
    return _with_fan_history_features(
        labelled, fans, missed=no_show, attended=1 - no_show
    ).select(
        "transaction_id",
        "game_id",
        "no_show",
        "training",
        *NO_SHOW_FEATURES.numbers,
        *NO_SHOW_FEATURES.labels,
    )


def no_show_model(examples: DataFrame, output_dir: str) -> DataFrame:
    """Fit the no-show model on :func:`build_no_show_examples` and score the second-half sales."""
    return _fit_and_score(
        examples, NO_SHOW_FEATURES, "no_show", "p_no_show", output_dir
    )


def build_conversion_examples(
    fans: DataFrame,
    sales: DataFrame,
    campaigns: DataFrame,
    responses: DataFrame,
    *,
    with_undecided: bool = False,
) -> DataFrame:
    """Build one example per message with a known outcome; train on the earlier half of campaigns.

    ``with_undecided`` includes messages that have no outcome yet, for scoring with a saved model.
    """
    campaign_columns = [
        "campaign_id",
        "send_date",
        "campaign_type",
        "channel",
        "target_segment",
    ]
    sent_campaigns = campaigns.filter(F.isnotnull("send_date")).select(
        *campaign_columns
    )
    sent_campaigns = sent_campaigns.withColumn(
        "training", in_first_half(sent_campaigns, ["send_date", "campaign_id"])
    )
    has_outcome = F.col("converted").isin(0, 1).eqNullSafe(True)
    eligible = lookup(
        responses.filter(has_outcome | with_undecided),
        sent_campaigns,
        ["campaign_id"],
        "inner",
    )
    messages = _with_fan_history_features(
        eligible.withColumn("training", F.col("training") & has_outcome),
        fans,
        received=F.lit(1),
        **{name: F.col(name) for name in ("opened", "clicked", "converted")},
    )
    send_date = F.col("send_date")
    days_since_purchase = F.datediff(
        send_date, audiences.last_purchase_before(send_date)
    )
    # Use a lookback window: cumulative counts grow through the season and would favour later campaigns.
    lookback_start = F.date_sub(send_date, _RECENT_DAYS)
    recent_purchases = audiences.count_purchases_before(
        send_date
    ) - audiences.count_purchases_before(lookback_start)
    return (
        lookup(messages, audiences.collect_purchase_days(sales), ["fan_id"])
        .withColumns(
            {
                "has_bought": flag(days_since_purchase.isNotNull()),
                "log_recent_purchases": _log_count(recent_purchases),
                "months_quiet": days_since_purchase / _DAYS_PER_MONTH,
            }
        )
        .select(
            "response_id",
            "campaign_id",
            "converted",
            "training",
            *CONVERSION_FEATURES.numbers,
            *CONVERSION_FEATURES.labels,
        )
    )


def conversion_model(examples: DataFrame, output_dir: str) -> DataFrame:
    """Fit the conversion model on :func:`build_conversion_examples` and score later campaigns' messages."""
    return _fit_and_score(
        examples, CONVERSION_FEATURES, "converted", "p_convert", output_dir
    )
