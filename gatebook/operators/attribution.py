"""Attribute sales to campaigns. ``sales`` arguments must contain only valid sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.functions.arithmetic import MONEY_TYPE, sum_money
from gatebook.functions.calendar import in_date_range, to_utc_date
from gatebook.operators import audiences
from gatebook.operators.audiences import DEFAULT_TARGETING, TargetingRules
from gatebook.operators.joins import lookup, union_by_name
from gatebook.operators.ranking import running_total

_FAN_DAY_KEYS = ["fan_id", "purchase_date"]


def _match_campaigns_to_sales(campaigns: Column, days: Column, id_type: str) -> Column:
    """Match campaigns to a fan's sales, identified by purchase date and sale number within the day.

    Iterating over the days in order and assigning unmatched campaigns by priority gives the same
    pairs as assigning each campaign its earliest unattributed sale, but needs only daily counts.
    """

    def match_day(state: Column, day: Column) -> Column:
        date = day["date"]
        active_campaigns = F.filter(
            state["waiting"],
            lambda campaign: in_date_range(date, campaign["start"], campaign["end"]),
        )
        matched_campaigns = F.filter(
            active_campaigns, lambda _, index: index < day["sales"]
        )
        matches = F.transform(
            matched_campaigns,
            lambda campaign, index: F.struct(
                campaign["campaign_id"].alias("campaign_id"),
                date.alias("purchase_date"),
                (index + 1).cast("bigint").alias("sale_no"),
            ),
        )
        return F.struct(
            F.array_except(state["waiting"], matched_campaigns).alias("waiting"),
            F.concat(state["claims"], matches).alias("claims"),
        )

    match_type = f"struct<campaign_id:{id_type},purchase_date:date,sale_no:bigint>"
    empty_matches = F.array().cast(f"array<{match_type}>")
    initial_state = F.struct(campaigns.alias("waiting"), empty_matches.alias("claims"))
    return F.aggregate(days, initial_state, match_day, lambda state: state["claims"])


def attribute_sales(
    fans: DataFrame,
    sales: DataFrame,
    windows: DataFrame,
    targeting: TargetingRules = DEFAULT_TARGETING,
) -> DataFrame:
    """Assign each campaign, in priority order, each eligible fan's earliest unattributed sale.

    Each fan is processed independently, using their purchase days and the campaigns that they
    qualify for and bought during. Individual sales are never collected into a per-fan array.
    """
    sales = scratch.stage(
        audiences.filter_single_game_sales(sales).select(
            "transaction_id", *_FAN_DAY_KEYS, "quantity", "ticket_type"
        )
    )
    window_bounds = [F.col("start_date").alias("start"), F.col("end_date").alias("end")]
    campaigns_by_priority = F.sort_array(
        F.collect_list(F.struct("priority", "campaign_id", *window_bounds))
    )
    id_type = windows.schema["campaign_id"].dataType.simpleString()
    histories = scratch.stage(audiences.build_fan_histories(fans, sales, "inner"))
    matches = scratch.stage(
        audiences.get_eligible_buyers(histories, windows, targeting)
        .groupBy("fan_id")
        .agg(campaigns_by_priority.alias("campaigns"))
        .join(histories, "fan_id")
        .select(
            "fan_id",
            F.inline(
                _match_campaigns_to_sales(F.col("campaigns"), F.col("days"), id_type)
            ),
        )
    )

    # A min aggregate finds each day's first sale, so only days with multiple matches need row numbers.
    sale_no = F.col("sale_no")
    first_sales = (
        sales.groupBy(*_FAN_DAY_KEYS)
        .agg(F.min(F.struct("transaction_id", "quantity")).alias("first"))
        .select(*_FAN_DAY_KEYS, "first.*")
        .join(matches.filter(sale_no == 1), _FAN_DAY_KEYS)
    )
    multi_match_sales = lookup(
        sales, matches.filter(sale_no == 2), _FAN_DAY_KEYS, "left_semi"
    )
    numbered_sales = running_total(
        multi_match_sales, _FAN_DAY_KEYS, ["transaction_id"], F.lit(1), "sale_no"
    )
    later_sales = numbered_sales.join(
        matches.filter(sale_no > 1), [*_FAN_DAY_KEYS, "sale_no"]
    )
    return union_by_name([first_sales, later_sales]).select(
        "transaction_id", "campaign_id", *_FAN_DAY_KEYS, "quantity"
    )


def last_touch_attribution(
    sales: DataFrame, responses: DataFrame, windows: DataFrame
) -> DataFrame:
    """Attribute each sale to the last message its buyer clicked in an active campaign.

    Sales are pre-aggregated to purchase days and clicks to date ranges before the join, so the
    work per fan is bounded by the number of dates rather than the number of sales or clicks.
    """
    purchases = audiences.filter_single_game_sales(sales).select(
        "transaction_id", *_FAN_DAY_KEYS
    )
    purchases = scratch.stage(purchases)
    clicks = responses.filter(F.col("clicked") == 1)
    first_day = F.greatest(to_utc_date("sent_at"), "start_date")
    click_intervals = (
        lookup(clicks, windows, ["campaign_id"], "inner")
        .groupBy("fan_id", first_day.alias("first_day"), "end_date")
        .agg(
            F.count("*").alias("touches"),
            F.max(F.struct("sent_at", "response_id", "campaign_id")).alias("latest"),
        )
    )
    dates_in_interval = F.filter(
        "days.date",
        lambda date: in_date_range(date, F.col("first_day"), F.col("end_date")),
    )
    last_touches = (
        lookup(
            click_intervals,
            audiences.collect_purchase_days(purchases),
            ["fan_id"],
            "inner",
        )
        .withColumn("purchase_date", F.explode(dates_in_interval))
        .groupBy(*_FAN_DAY_KEYS)
        .agg(F.sum("touches").alias("touches"), F.max("latest").alias("latest"))
    )
    return lookup(purchases, last_touches, _FAN_DAY_KEYS, "inner").select(
        "transaction_id",
        "fan_id",
        "latest.campaign_id",
        "latest.response_id",
        "touches",
        F.datediff("purchase_date", to_utc_date("latest.sent_at")).alias(
            "days_since_touch"
        ),
    )


def campaign_rollup(
    campaigns: DataFrame, responses: DataFrame, sales: DataFrame
) -> DataFrame:
    """Recompute each campaign's totals from its responses and tagged sales, with imputed revenue.

    Each ``_gap`` column is the recomputed total minus the total stored by the marketing tool.
    """
    funnel = responses.groupBy("campaign_id").agg(
        F.count("*").alias("sent"),
        F.sum("clicked").alias("clicked"),
        F.sum("converted").alias("converted"),
    )
    tagged_revenue = sales.groupBy("campaign_id").agg(
        sum_money("ticket_revenue").alias("tagged")
    )
    total_specs = {
        "impressions": ("sent", "impressions", "bigint"),
        "clicks": ("clicked", "clicks", "bigint"),
        "conversions": ("converted", "conversions", "bigint"),
        "revenue": ("tagged", "revenue_generated", MONEY_TYPE),
    }
    total_cols, gap_cols = [], []
    for name, (computed_col, stored_col, data_type) in total_specs.items():
        total_cols.append(F.zeroifnull(computed_col).cast(data_type).alias(name))
        gap_cols.append(
            (F.zeroifnull(computed_col) - F.col(stored_col))
            .cast(data_type)
            .alias(f"{name}_gap")
        )
    joined = campaigns.join(funnel, "campaign_id", "left").join(
        tagged_revenue, "campaign_id", "left"
    )
    return joined.select("campaign_id", *total_cols, *gap_cols)
