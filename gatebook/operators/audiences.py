"""Campaign eligibility, audience sampling and lift measurement.

``sales`` must contain only valid sales and ``fans`` has one row per fan. ``windows`` holds each
campaign's club, target segment and dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.functions.arithmetic import ratio
from gatebook.functions.calendar import in_date_range
from gatebook.operators.joins import lookup, range_join
from gatebook.operators.ranking import running_total


@dataclass(frozen=True)
class TargetingRules:
    """Thresholds for classifying past buyers as lapsed or frequent."""

    lapse_days: int = 45
    frequent_purchases: int = 3


DEFAULT_TARGETING = TargetingRules()

# Join keys that identify a campaign's target audience.
AUDIENCE_KEYS = ("club_id", "target_segment")

# Sampling key buckets are about 3% wide, so a group has at most a few thousand of them.
_BUCKETS_PER_LOG_UNIT = 32


def filter_single_game_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that campaigns target: single-game sales with a fan ID and purchase date."""
    has_fan_and_date = F.isnotnull("fan_id") & F.isnotnull("purchase_date")
    return sales.filter(has_fan_and_date & (F.col("ticket_type") == labels.SINGLE_GAME))


def collect_purchase_days(sales: DataFrame) -> DataFrame:
    """Collect each fan's purchase dates and daily sale counts into a sorted ``days`` array.

    The array size is bounded by the number of dates rather than sales, so a fan's full history
    fits in one small row and can be queried as of any date without another shuffle.
    """
    return (
        sales.filter(F.isnotnull("purchase_date"))
        .groupBy("fan_id", F.col("purchase_date").alias("date"))
        .agg(F.count("*").alias("sales"))
        .groupBy("fan_id")
        .agg(F.sort_array(F.collect_list(F.struct("date", "sales"))).alias("days"))
    )


def _days_before(date: Column) -> Column:
    return F.filter("days", lambda day: day["date"] < date)


def _count_purchases(days: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.zeroifnull(F.aggregate(days["sales"], zero, lambda acc, x: acc + x))


def count_purchases_before(date: Column) -> Column:
    """Count the sales in a fan's ``days`` array strictly before ``date``."""
    return _count_purchases(_days_before(date))


def last_purchase_before(date: Column) -> Column:
    """Return the latest purchase date in a fan's ``days`` array strictly before ``date``."""
    return F.array_max(_days_before(date)["date"])


def build_fan_histories(
    fans: DataFrame, sales: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each fan's club, status and single-game ``days``; ``how="inner"`` keeps only buyers."""
    fan_attributes = fans.select("fan_id", "club_id", "membership_status")
    return fan_attributes.join(
        collect_purchase_days(filter_single_game_sales(sales)), "fan_id", how
    )


def build_eligibility_intervals(
    histories: DataFrame, targeting: TargetingRules = DEFAULT_TARGETING
) -> DataFrame:
    """Return the ranges of campaign start dates for which each fan is in each target segment.

    A fan's purchase days split time into intervals. All campaigns that start after one purchase day,
    and no later than the next, share the same ``prior_purchases`` and ``last_purchase_date``. Within
    an interval, the fan is eligible from ``eligible_from`` to ``next_purchase_date``; a null bound
    is open-ended.
    """

    def build_interval(prior_day_count: Column) -> Column:
        return F.struct(
            _count_purchases(F.slice("days", 1, prior_day_count)).alias(
                "prior_purchases"
            ),
            F.get("days.date", prior_day_count - 1).alias("last_purchase_date"),
            F.get("days.date", prior_day_count).alias("next_purchase_date"),
        )

    purchases = F.col("prior_purchases")
    is_non_member = F.col("membership_status") == labels.NON_MEMBER
    # Target segment -> (eligibility condition, required number of days without a purchase).
    segment_rules = {
        "Prospects": (is_non_member & (purchases == 0), 0),
        "Past Buyers": (purchases > 0, 0),
        "Lapsed Buyers": (purchases > 0, targeting.lapse_days),
        "Frequent Buyers": (purchases >= targeting.frequent_purchases, 0),
    }
    segment_structs = [
        F.struct(
            condition.alias("met"),
            F.lit(name).alias("target_segment"),
            F.date_add("last_purchase_date", inactive_days + 1).alias("eligible_from"),
        )
        for name, (condition, inactive_days) in segment_rules.items()
    ]
    intervals = F.transform(
        F.sequence(F.lit(0), F.zeroifnull(F.array_size("days"))), build_interval
    )
    return (
        histories.select("fan_id", "club_id", "membership_status", F.inline(intervals))
        .select("*", F.inline(F.array(*segment_structs)))
        .filter("met")
        .drop("membership_status", "met")
    )


def bought_in_window() -> Column:
    """Return whether a fan from :func:`get_eligible_fans` bought during the campaign."""
    bought = in_date_range(
        F.col("next_purchase_date"), F.col("start_date"), F.col("end_date")
    )
    return bought.eqNullSafe(True)


def get_eligible_fans(
    fans: DataFrame,
    sales: DataFrame,
    windows: DataFrame,
    targeting: TargetingRules = DEFAULT_TARGETING,
) -> DataFrame:
    """Return one row per campaign and fan of its club in its target segment on its start date.

    The range join avoids pairing fans with campaigns for which they aren't eligible.
    """
    return range_join(
        build_eligibility_intervals(build_fan_histories(fans, sales), targeting),
        windows,
        AUDIENCE_KEYS,
        first="eligible_from",
        last="next_purchase_date",
        day="start_date",
    )


def get_eligible_buyers(
    histories: DataFrame,
    windows: DataFrame,
    targeting: TargetingRules = DEFAULT_TARGETING,
) -> DataFrame:
    """Return the eligible fans who bought during each campaign, from staged ``histories``.

    Each purchase day is joined to the campaigns active on that day, so a campaign is never paired
    with a fan who bought nothing while it ran. The interval that ends on a fan's first purchase day
    in the campaign contains its start date, so eligibility matches :func:`get_eligible_fans`.
    """
    purchase_intervals = build_eligibility_intervals(histories, targeting).filter(
        F.isnotnull("next_purchase_date")
    )
    dated_windows = windows.filter(F.isnotnull("start_date"))
    joined = range_join(
        dated_windows,
        purchase_intervals,
        AUDIENCE_KEYS,
        first="start_date",
        last="end_date",
        day="next_purchase_date",
    )
    return joined.filter(
        F.isnull("eligible_from") | (F.col("start_date") >= F.col("eligible_from"))
    )


def campaign_audiences(
    fans: DataFrame,
    sales: DataFrame,
    windows: DataFrame,
    targeting: TargetingRules = DEFAULT_TARGETING,
) -> DataFrame:
    """Return each campaign's eligible fans, with their purchase history as of its start date."""
    return get_eligible_fans(fans, sales, windows, targeting).select(
        "campaign_id", "fan_id", "prior_purchases", "last_purchase_date"
    )


def weighted_sample(
    df: DataFrame, group: str, key: str, weight_col: str, size: str, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, weighted by ``weight_col``.

    Each row gets an exponentially distributed sampling key with its weight as the rate, and the
    smallest keys are selected, following Efraimidis and Spirakis (2006). Keys are derived from a
    hash, so the sample is deterministic across partitionings and task retries. Adds ``draw_no``
    and ``pool_size``.

    A histogram of the keys gives each group's cutoff bucket, so only the rows up to that bucket
    are sorted.
    """
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), group, key), 12)
    sampling_key = -F.log((hash_bits + 0.5) / 2.0**52) / F.col(weight_col)
    bucketed = scratch.stage(df.filter(F.col(size) > 0)).withColumns(
        {
            "_wait": sampling_key,
            "_band": F.floor(F.log(sampling_key) * _BUCKETS_PER_LOG_UNIT),
        }
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(group).orderBy("_band")
    ) - F.col("_rows")
    cutoffs = (
        bucketed.groupBy(group, "_band")
        .agg(F.count("*").alias("_rows"), F.max(size).alias(size))
        .withColumn("_reached", F.when(preceding_count < F.col(size), F.col("_band")))
        .groupBy(group)
        .agg(F.max("_reached").alias("_last_band"), F.sum("_rows").alias("pool_size"))
    )
    candidates = lookup(bucketed, cutoffs, [group], "inner").filter(
        F.col("_band") <= F.col("_last_band")
    )
    ranked = running_total(candidates, [group], ["_wait", key], F.lit(1), "draw_no")
    return ranked.filter(F.col("draw_no") <= F.col(size)).drop(
        "_wait", "_band", "_last_band"
    )


def sample_audience(
    eligible_fans: DataFrame, responses: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample each campaign's mailing list from the eligible fans it hasn't messaged yet.

    ``eligible_fans`` is the output of :func:`get_eligible_fans`. A fan's sampling weight is their
    number of prior purchases plus one.
    """
    weight = (F.col("prior_purchases") + 1).alias("weight")
    candidates = eligible_fans.select(
        "campaign_id", "fan_id", weight, "audience_size"
    ).join(_recipients(responses), ["campaign_id", "fan_id"], "left_anti")
    sampled = weighted_sample(
        candidates, "campaign_id", "fan_id", "weight", "audience_size", seed
    )
    return sampled.select("campaign_id", "draw_no", "fan_id", "weight", "pool_size")


def _recipients(responses: DataFrame) -> DataFrame:
    return responses.select("campaign_id", "fan_id").distinct()


def campaign_lift(
    eligible_fans: DataFrame, responses: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute each campaign's lift: the purchase rate of messaged fans minus that of the holdout.

    ``eligible_fans`` is the output of :func:`get_eligible_fans`.
    """
    recipients = _recipients(responses).withColumn("reached", F.lit(True))
    messaged = F.isnotnull("reached")
    bought = F.col("bought")
    count_conditions = {
        "messaged_fans": messaged,
        "messaged_buyers": messaged & bought,
        "holdout_fans": ~messaged,
        "holdout_buyers": ~messaged & bought,
    }
    outcomes = (
        eligible_fans.select(
            "campaign_id", "fan_id", bought_in_window().alias("bought")
        )
        .join(recipients, ["campaign_id", "fan_id"], "left")
        .groupBy("campaign_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    lift = ratio("messaged_buyers", "messaged_fans") - ratio(
        "holdout_buyers", "holdout_fans"
    )
    all_campaigns = windows.select("campaign_id").join(outcomes, "campaign_id", "left")
    return all_campaigns.fillna(0, list(count_conditions)).withColumn("lift", lift)
