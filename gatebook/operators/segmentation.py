"""Fan scoring and segmentation."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.concurrency import together
from gatebook.functions.arithmetic import to_cents, flag, quantile_start_position, ratio
from gatebook.operators import summaries
from gatebook.operators.joins import lookup, scalar_aggregate
from gatebook.operators.quantiles import log_bucket, quantile
from gatebook.operators.ranking import add_row_numbers
from gatebook.sources import schemas

_MIN_DAY_SENTINEL = -(2**31) - 1


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds for segment assignment and the plan-candidate flag."""

    lapse_days: int = 60
    repeat_games: int = 2
    high_value_games: int = 4
    high_value_spend: Fraction = Fraction(4, 5)
    plan_games: int = 5


DEFAULT_RULES = SegmentRules()


def is_buyer() -> Column:
    """Return whether a fan bought tickets for at least one game."""
    return F.col("games_purchased") > 0


def is_member() -> Column:
    """Return whether a fan holds a season ticket; false if the status is null."""
    return F.col("membership_status").eqNullSafe(labels.MEMBER)


def plan_candidate(rules: SegmentRules = DEFAULT_RULES) -> Column:
    """Return 1 for a non-member who buys enough games to be offered a plan, else 0."""
    return flag(~is_member() & (F.col("games_purchased") >= rules.plan_games))


def in_first_half(rows: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a predicate that matches the first half of ``rows``, rounded down.

    The ``order_by`` columns must be non-null and form a unique key.
    """
    numbered_df, row_count = add_row_numbers(rows.select(*order_by), order_by)
    midpoint = numbered_df.filter(F.col("position") == row_count // 2).collect()
    if not midpoint:
        return F.lit(False)
    return F.struct(*order_by) <= F.struct(
        *[F.lit(midpoint[0][name]).alias(name) for name in order_by]
    )


def split_season(games: DataFrame) -> DataFrame:
    """Add ``first_half``, true for the earlier half of all games."""
    return games.withColumn(
        "first_half", in_first_half(games, ["game_date", "game_id"])
    )


def _half_flags() -> list[Column]:
    outside_plan = F.col("outside_plan")
    first_half = F.col("first_half")
    return [
        F.max(flag(outside_plan & first_half)).alias("bought_first_half"),
        F.max(flag(outside_plan & ~first_half)).alias("bought_second_half"),
    ]


def with_half_season_flags(
    fans: DataFrame, sales: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Flag each half of a :func:`split_season` schedule for which a fan bought non-plan tickets."""
    outside_plan = (F.col("ticket_type") != labels.SEASON_TICKET).alias("outside_plan")
    non_plan_sales = sales.select("fan_id", "game_id", outside_plan).filter(
        "outside_plan"
    )
    return summaries.with_totals(
        fans, lookup(non_plan_sales, schedule, ["game_id"]), *_half_flags()
    )


def with_recency(fans: DataFrame, games: DataFrame) -> DataFrame:
    """Add the days from a fan's last purchased game to the season's final game."""
    final_game_date = scalar_aggregate(games, F.max("game_date"))
    return fans.withColumn(
        "recency_days", F.datediff(final_game_date, "last_game_date")
    )


def with_engagement(
    fans: DataFrame, attendance_weight: float = 0.6, open_weight: float = 0.4
) -> DataFrame:
    """Add a buyer's attendance rate, open rate and weighted engagement score out of 100."""
    attendance_rate = F.when(is_buyer(), ratio("tickets_scanned", "tickets_purchased"))
    open_rate = F.zeroifnull(ratio("messages_opened", "messages_received"))
    weighted_rate = attendance_rate * attendance_weight + open_rate * open_weight
    return fans.withColumns(
        {
            "attendance_rate": attendance_rate,
            "open_rate": open_rate,
            "engagement_score": F.zeroifnull(F.rint(weighted_rate * 100)).cast("int"),
        }
    )


def build_purchase_profiles(
    fans: DataFrame,
    sales: DataFrame,
    games: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each fan's purchase profile in a single pass over sales.

    The half-season flags are included if ``games`` is the result of :func:`split_season`. Stage
    the profiles before computing thresholds from them, which takes several passes.
    """
    fans = fans.select("fan_id", "membership_status")
    flags = _half_flags() if "first_half" in games.columns else []
    return (
        summaries.with_purchases(fans, sales, games, *flags)
        .transform(with_recency, games)
        .withColumn("plan_candidate", plan_candidate(rules))
    )


def rfm_columns(profiles: DataFrame, num_quantiles: int = 5) -> dict[str, Column]:
    """Build exact recency, frequency and monetary (RFM) score expressions; non-buyers score 0.

    Buyers are ranked on each metric, with ties broken by ``fan_id``. Only the quantile boundary
    rows are collected; every buyer is then scored by comparison with them, which avoids a join.
    """
    metrics = {
        "r_score": F.coalesce(F.unix_date("last_game_date"), F.lit(_MIN_DAY_SENTINEL)),
        "f_score": F.col("games_purchased"),
        "m_score": to_cents("total_spend"),
    }
    exploded = F.posexplode(F.array(*metrics.values())).alias("metric", "value")
    # Dates have low cardinality, so each date gets its own bucket.
    bucket = F.when(F.col("metric") == 0, F.col("value")).otherwise(log_bucket("value"))
    metrics_df = (
        profiles.filter(is_buyer())
        .select(exploded, "fan_id")
        .withColumn("band", bucket)
    )
    boundaries = _find_score_boundaries(metrics_df, len(metrics), num_quantiles)

    columns = {}
    for index, (name, value) in enumerate(metrics.items()):
        score = F.lit(1)
        for boundary in (row for row in boundaries if row.metric == index):
            passes_tiebreak = (value == boundary.value) & (
                F.col("fan_id") >= boundary.fan_id
            )
            score += flag((value > boundary.value) | passes_tiebreak)
        columns[name] = F.when(is_buyer(), score).otherwise(0)
    return {**columns, "rfm_score": sum(columns.values())}


def _find_score_boundaries(
    metrics_df: DataFrame, num_metrics: int, num_quantiles: int
) -> list[Row]:
    """Return each metric's first row for every score from 2 up; rows may repeat with few buyers.

    Per-bucket counts identify the buckets that contain a boundary, and only those are sorted.
    """
    histogram = sorted(metrics_df.groupBy("metric", "band").count().collect())
    cumulative_counts = list(accumulate(size for *_, size in histogram))
    num_buyers = cumulative_counts[-1] // num_metrics if histogram else 0
    starts = [
        quantile_start_position(score, num_buyers, num_quantiles)
        for score in range(2, num_quantiles + 1)
    ]
    global_ranks = [
        n * num_buyers + start
        for n in range(num_metrics)
        for start in starts
        if start <= num_buyers
    ]
    if not global_ranks:
        return []

    bucket_sizes, positions = {}, []
    for rank in global_ranks:
        index = bisect_left(cumulative_counts, rank)
        metric, bucket, size = histogram[index]
        bucket_sizes[bucket * num_metrics + metric] = size
        positions.append(sum(bucket_sizes.values()) - (cumulative_counts[index] - rank))
    candidates = metrics_df.filter(
        (F.col("band") * num_metrics + F.col("metric")).isin(*bucket_sizes)
    )
    numbered_df = add_row_numbers(candidates, ["metric", "value", "fan_id"]).rows
    boundaries = numbered_df.filter(F.col("position").isin(positions)).collect()
    return [row for row in boundaries for _ in range(positions.count(row.position))]


def is_non_member_buyer() -> Column:
    """Return whether a fan is a non-member buyer, the population for the high-value threshold."""
    return is_buyer() & ~is_member()


def get_spend_threshold(
    profiles: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> Column:
    """Return the exact minimum spend for a high-value non-member, as a literal."""
    spend = quantile(
        profiles.filter(is_non_member_buyer()), "total_spend", rules.high_value_spend
    )
    return F.lit(
        None if spend is None else Decimal(spend.numerator) / spend.denominator
    )


def build_segment_column(
    profiles: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> Column:
    """Build the expression for each fan's segment; the first matching rule applies."""
    games = F.col("games_purchased")
    threshold = get_spend_threshold(profiles, rules)
    is_repeat = games >= rules.repeat_games
    is_lapsed = F.col("recency_days") > rules.lapse_days
    is_high_value = (games >= rules.high_value_games) & (
        F.col("total_spend") >= threshold
    )
    return (
        F.when(is_member(), labels.MEMBER)
        .when(~is_buyer(), labels.PROSPECT)
        .when(is_lapsed & is_repeat, labels.AT_RISK)
        .when(is_lapsed, labels.LAPSED)
        .when(is_high_value, labels.HIGH_VALUE)
        .when(is_repeat, labels.REPEAT)
        .otherwise(labels.FIRST_TIME)
    )


def assign_segments(
    profiles: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add each fan's segment to the output of :func:`build_purchase_profiles`."""
    return profiles.withColumn("segment", build_segment_column(profiles, rules))


def rounded_attendance_rate() -> Column:
    """Return a buyer's share of tickets scanned, rounded to four decimals as in the fan table."""
    rate = ratio("tickets_scanned", "tickets_purchased")
    return F.when(is_buyer(), F.rint(rate * 10_000) / 10_000)


def compute_member_usage(
    fans: DataFrame, sales: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Aggregate purchases and attendance per member. This segment needs no global thresholds."""
    members = fans.filter(is_member()).select("fan_id")
    purchases = summaries.aggregate_sales_by_fan_game(sales)
    return (
        summaries.with_totals(members, purchases, *summaries.purchase_aggregates())
        .transform(summaries.with_attendance, attendance)
        .withColumn("attendance_rate", rounded_attendance_rate())
    )


def fan_segments(
    profiles: DataFrame,
    attendance: DataFrame,
    responses: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
    *,
    with_rfm: bool = True,
) -> DataFrame:
    """Build the fan table: totals, scores, segment and any flags present in the profiles.

    All totals are already partitioned by fan and are joined in one stage. No further joins are
    needed: the thresholds are computed from the result and applied to it as literals.
    """
    fans = scratch.stage(with_activity(profiles, attendance, responses))
    return score_fans(fans, build_scoring_columns(fans, rules, with_rfm=with_rfm))


def with_activity(
    profiles: DataFrame, attendance: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add each fan's attendance and campaign response totals."""
    return summaries.with_responses(
        summaries.with_attendance(profiles, attendance), responses
    )


def build_scoring_columns(
    profiles: DataFrame, rules: SegmentRules = DEFAULT_RULES, *, with_rfm: bool = True
) -> dict[str, Column]:
    """Build the segment and RFM score expressions, which depend on all the staged profiles."""
    segment, rfm = together(
        profiles.sparkSession,
        lambda: build_segment_column(profiles, rules),
        lambda: rfm_columns(profiles) if with_rfm else {},
    )
    return {"segment": segment, **rfm}


def score_fans(fans: DataFrame, scoring_columns: Mapping[str, Column]) -> DataFrame:
    """Build fan table rows from :func:`with_activity` output and :func:`build_scoring_columns`."""
    scores = {"attendance_rate": rounded_attendance_rate(), **scoring_columns}
    scored_df = with_engagement(fans).withColumns(scores)
    return scored_df.select(
        *[name for name in schemas.FAN_SEGMENTS.names if name in scored_df.columns]
    )
