"""Key findings from the reports, and the estimated value of acting on them.

Opportunity sizes are scenario estimates: observed totals scaled by :class:`Assumptions`.
Game findings use the rounded percentages shown in the game report, so that readers can reconcile
them with it by hand.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.functions.arithmetic import (
    MONEY_TYPE,
    to_cents,
    ratio,
    round_ratio,
    sum_money,
)
from gatebook.functions.calendar import format_month_day
from gatebook.operators.joins import scalar_aggregate, union_by_name
from gatebook.operators.ranking import add_row_numbers

_SPONSOR_SORT_COLUMNS = ("engagements", "sponsor_id", "sponsor_name")


@dataclass(frozen=True)
class Assumptions:
    """Thresholds for flagging findings, and assumed rates for sizing opportunities."""

    soft_margin: float = 5
    soft_fill: float = 0.25
    soft_discount: float = 0.2
    recovery: float = 0.15
    plan_take_up: float = 0.1
    plan_extra_games: int = 3
    low_usage_rate: float = 0.75


DEFAULT_ASSUMPTIONS = Assumptions()


def with_percentages(game_summary: DataFrame) -> DataFrame:
    """Add each game's sell-through and no-show rate as percentages with one decimal."""
    return game_summary.withColumns(
        {
            "sell_through_pct": F.round(F.col("sell_through") * 100, 1),
            "no_show_pct": F.round(F.col("no_show_rate") * 100, 1),
        }
    )


def _to_tenths(pct_col: str) -> Column:
    """Convert a one-decimal percentage to integer tenths, for exact sums and comparisons."""
    return F.rint(F.col(pct_col) * 10).cast("bigint")


def mean_percentage(pct_col: str, day_type: str | None = None) -> Column:
    """Return the unweighted mean of a per-game percentage, optionally for one day type."""
    tenths = _to_tenths(pct_col)
    if day_type:
        tenths = F.when(F.col("day_type") == day_type, tenths)
    return ratio(F.sum(tenths), F.count(tenths) * 10)


def tier_day_pivot(games: DataFrame, tiers: Sequence[str] = labels.TIERS) -> DataFrame:
    """Pivot mean sell-through and no-show by tier and day type, including tiers with no games."""
    all_tiers_df = games.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tiers))).alias("opponent_tier")
    )
    agg_exprs = [
        mean_percentage(pct_col, day_type).alias(f"{day_type.lower()}_{pct_col}")
        for pct_col in ("sell_through_pct", "no_show_pct")
        for day_type in (labels.WEEKDAY, labels.WEEKEND)
    ]
    filtered_df = games.filter(F.col("opponent_tier").isin(*tiers))
    return (
        union_by_name([filtered_df, all_tiers_df])
        .groupBy("opponent_tier")
        .agg(*agg_exprs)
    )


def no_show_by_day_type(games: DataFrame) -> DataFrame:
    """Return the mean per-game no-show percentage for weekdays and weekends."""
    return games.groupBy("day_type").agg(
        F.count("*").alias("games"),
        mean_percentage("no_show_pct").alias("mean_no_show_pct"),
    )


def flag_soft_games(
    games: DataFrame, margin: float = DEFAULT_ASSUMPTIONS.soft_margin
) -> DataFrame:
    """Add ``points_below_mean`` for sell-through, and a ``soft`` flag if it exceeds ``margin``."""
    tenths = _to_tenths("sell_through_pct")
    season_totals = scalar_aggregate(
        games, F.struct(F.sum(tenths).alias("tenths"), F.count(tenths).alias("games"))
    )
    # Keep the shortfall as an exact fraction, so that a game exactly on the margin is not flagged.
    shortfall_numerator = F.col("season.tenths") - tenths * F.col("season.games")
    shortfall_denominator = F.col("season.games") * 10
    return games.withColumn("season", season_totals).withColumns(
        {
            "soft": shortfall_numerator
            > shortfall_denominator * F.lit(Decimal(str(margin))),
            "points_below_mean": ratio(shortfall_numerator, shortfall_denominator),
        }
    )


def filter_soft_games(
    games: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return games whose sell-through is more than ``soft_margin`` points below the mean."""
    return flag_soft_games(games, assumptions.soft_margin).filter("soft")


def soft_games(
    games: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Rank the soft games by ascending sell-through."""
    return add_row_numbers(
        filter_soft_games(games, assumptions), ["sell_through_pct", "game_id"]
    ).rows.select(
        "game_id",
        F.col("position").cast("int"),
        "game_date",
        "opponent",
        "weekday",
        "sell_through_pct",
        "points_below_mean",
        "unsold_seats",
    )


def soft_game_opportunity(
    games: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Estimate the revenue from selling a share of the soft games' unsold seats at a discount."""
    is_soft = F.col("soft")
    unsold_seats, revenue, tickets_sold = (
        F.sum(F.when(is_soft, F.col(name)))
        for name in ("unsold_seats", "ticket_revenue", "tickets_sold")
    )
    avg_price = ratio(revenue, tickets_sold)
    soft_weekday_count = F.count_if(is_soft & (F.col("day_type") == labels.WEEKDAY))
    return flag_soft_games(games, assumptions.soft_margin).agg(
        F.count_if(is_soft).alias("soft_games"),
        unsold_seats.alias("soft_unsold_seats"),
        ratio(unsold_seats * 100, F.sum("unsold_seats")).alias("soft_unsold_share_pct"),
        ratio(soft_weekday_count, F.count_if(is_soft)).alias("soft_weekday_share"),
        avg_price.alias("soft_price"),
        (
            unsold_seats
            * assumptions.soft_fill
            * avg_price
            * (1 - assumptions.soft_discount)
        ).alias("soft_gain"),
        F.min("sell_through_pct").alias("min_sell_through_pct"),
        F.max("sell_through_pct").alias("max_sell_through_pct"),
    )


def lowest_sell_through(games: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` games with the lowest sell-through, ranked from 1."""
    sort_cols = ["sell_through_pct", "game_id"]
    detail_cols = ["game_date", "opponent", "weekday", "unsold_seats", "no_show_pct"]
    lowest_df = games.dropna(subset="sell_through_pct").orderBy(*sort_cols).limit(count)
    return (
        lowest_df.agg(
            F.sort_array(F.collect_list(F.struct(*sort_cols, *detail_cols))).alias(
                "weakest"
            )
        )
        .select(F.posexplode("weakest").alias("index", "game"))
        .select(
            (F.col("index") + 1).alias("position"),
            "game.game_id",
            format_month_day("game.game_date").alias("date_label"),
            "game.opponent",
            "game.weekday",
            "game.sell_through_pct",
            "game.unsold_seats",
            "game.no_show_pct",
        )
    )


def pick(
    rows: DataFrame,
    metric: str,
    label: Column,
    *,
    lowest: bool = False,
    place: int = 1,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return the row at rank ``place``, with ``label`` and ``metric`` columns added.

    Rows are ranked by descending metric, or ascending if ``lowest`` is set. Rows with a null label
    or metric are skipped. Ties are broken by label, then by ``ids``, both ascending.
    """
    metric_order = F.asc(metric) if lowest else F.desc(metric)
    return (
        rows.withColumns({"label": label, "metric": F.col(metric).cast("double")})
        .dropna(subset=["label", "metric"])
        .orderBy(metric_order, "label", *ids)
        .offset(place - 1)
        .limit(1)
    )


def win_back_opportunity(
    segments: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Estimate the revenue from recovering a share of the at-risk fans' spend."""
    is_at_risk = F.col("segment") == labels.AT_RISK
    revenue = F.zeroifnull(F.sum(F.when(is_at_risk, F.col("total_spend")))).cast(
        "double"
    )
    return segments.agg(
        F.count_if(is_at_risk).alias("at_risk_fans"),
        revenue.alias("at_risk_revenue"),
        ratio(revenue, F.count_if(is_at_risk)).alias("at_risk_avg_spend"),
        (revenue * assumptions.recovery).alias("at_risk_recover"),
        F.count_if(F.col("segment") == labels.FIRST_TIME).alias("first_time_buyers"),
    )


def upsell_opportunity(
    fans: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Estimate the revenue if a share of plan candidates add games at their average seats and price."""
    seats_per_game = ratio(F.sum("tickets_purchased"), F.sum("games_purchased"))
    price_per_seat = ratio(F.sum("total_spend"), F.sum("tickets_purchased"))
    added_games = F.count("*") * assumptions.plan_take_up * assumptions.plan_extra_games
    return fans.filter(F.col("plan_candidate") == 1).agg(
        F.count("*").alias("plan_candidates"),
        seats_per_game.alias("seats_per_game"),
        price_per_seat.alias("price_per_seat"),
        (added_games * seats_per_game * price_per_seat).alias("plan_gain"),
    )


def member_revenue_share(segments: DataFrame) -> DataFrame:
    """Return one row with the members' percentage of total spend, null if there are no members."""
    member_spend = F.sum(
        F.when(F.col("segment") == labels.MEMBER, F.col("total_spend"))
    )
    share = round_ratio(member_spend * 100, F.sum("total_spend"), 1)
    return segments.agg(share.alias("member_revenue_share_pct"))


def find_low_usage_members(
    members: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return members with an attendance rate below ``low_usage_rate``, who may not renew."""
    return members.filter(F.col("attendance_rate") < assumptions.low_usage_rate).select(
        "fan_id",
        "tickets_purchased",
        "tickets_scanned",
        "attendance_rate",
        "total_spend",
    )


def low_usage_totals(low_usage_df: DataFrame) -> DataFrame:
    """Return one row with the member count and total spend of :func:`find_low_usage_members`."""
    return low_usage_df.agg(
        F.count("*").alias("low_usage_members"),
        sum_money("total_spend").alias("revenue_held"),
    )


def with_low_usage_totals(low_usage_df: DataFrame) -> DataFrame:
    """Add the :func:`low_usage_totals` columns to every member row."""
    totals = low_usage_totals(low_usage_df).select(F.struct("*")).scalar()
    return low_usage_df.withColumn("totals", totals).select(
        *low_usage_df.columns, "totals.*"
    )


def owned_vs_paid_roi(
    campaigns: DataFrame, owned_channels: Sequence[str] = labels.OWNED_CHANNELS
) -> DataFrame:
    """Return the pooled ROI of owned channels and of all other (paid) channels.

    Revenue is rounded to whole currency units before summing, to match the campaign report.
    """
    channel_group = F.when(F.col("channel").isin(*owned_channels), "owned").otherwise(
        "paid"
    )
    cost = sum_money("cost")
    revenue = F.sum(F.round("revenue_generated")).cast(MONEY_TYPE)
    return campaigns.groupBy(channel_group.alias("channel_group")).agg(
        F.count("*").alias("campaigns"),
        cost.alias("cost"),
        revenue.alias("revenue"),
        ratio(to_cents(revenue - cost), to_cents(cost)).alias("roi"),
    )


def weak_sponsors(
    sponsors: DataFrame, lowest: int = 2, median_divisor: int = 5
) -> DataFrame:
    """Rank sponsors by ascending engagements; flag the lowest, and any far below the median."""
    non_null_df = sponsors.select(*_SPONSOR_SORT_COLUMNS).dropna()
    ranked_df, row_count = add_row_numbers(non_null_df, _SPONSOR_SORT_COLUMNS)
    position = F.col("position")
    engagements = F.col("engagements")
    median_rows_df = ranked_df.filter(
        position.isin((row_count + 1) // 2, row_count // 2 + 1)
    )
    twice_median = scalar_aggregate(
        median_rows_df, F.min(engagements) + F.max(engagements)
    )
    return ranked_df.select(
        "sponsor_id",
        "sponsor_name",
        engagements,
        position.cast("int"),
        (position <= lowest).alias("lowest_two"),
        (engagements * 2 * median_divisor < twice_median).alias("far_below_median"),
    )


def weakest_sponsor_names(sponsors: DataFrame, lowest: int = 2) -> DataFrame:
    """Return one row listing the least engaging sponsors, in :func:`weak_sponsors` order."""
    non_null_df = sponsors.select(*_SPONSOR_SORT_COLUMNS).dropna()
    weakest_df = non_null_df.orderBy(*_SPONSOR_SORT_COLUMNS).limit(lowest)
    sorted_sponsors = F.sort_array(F.collect_list(F.struct(*_SPONSOR_SORT_COLUMNS)))
    return weakest_df.agg(sorted_sponsors["sponsor_name"].alias("weak_sponsors"))


def recommended_actions(findings_df: DataFrame) -> DataFrame:
    """Expand one row of findings into six actions with a target, audience size and sizing metric."""
    weak_sponsors = F.col("weak_sponsors")
    weak_sponsor_label = F.when(
        F.size(weak_sponsors) > 0, F.array_join(weak_sponsors, " and ")
    )
    actions = [
        ("win_back", F.lit(labels.AT_RISK), F.col("at_risk_fans"), "at_risk_recover"),
        ("weekday_bundles", F.lit("Soft games"), F.col("soft_games"), "soft_gain"),
        (
            "plan_upsell",
            F.lit("Plan candidates"),
            F.col("plan_candidates"),
            "plan_gain",
        ),
        (
            "channel_shift",
            F.col("top_segment_conv"),
            F.col("paid_campaigns"),
            "paid_cost",
        ),
        (
            "sponsor_activations",
            weak_sponsor_label,
            F.size(weak_sponsors),
            "top_activation_rate",
        ),
        (
            "no_show_outreach",
            F.lit(labels.MEMBER),
            F.col("low_usage_members"),
            "revenue_held",
        ),
    ]
    action_structs = [
        F.struct(
            F.lit(action_no).alias("action_no"),
            F.lit(action).alias("action"),
            target.alias("target"),
            F.zeroifnull(audience_size).cast("bigint").alias("audience_size"),
            F.col(sizing_col).cast("double").alias("sizing"),
        )
        for action_no, (action, target, audience_size, sizing_col) in enumerate(
            actions, start=1
        )
    ]
    return findings_df.select(F.inline(F.array(*action_structs)))
