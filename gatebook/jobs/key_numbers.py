"""Write the season's headline metrics as a single JSON record, for slides, apps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gatebook.sources import exports
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.schemas import BIGINT, DOUBLE, TEXT, columns

KEY_NUMBERS_SCHEMA = columns(
    home_games=BIGINT,
    ticket_revenue=DOUBLE,
    revenue_per_game=DOUBLE,
    tickets_sold=BIGINT,
    tickets_scanned=BIGINT,
    avg_ticket_price=DOUBLE,
    sell_through_pct=DOUBLE,
    attendance_rate_pct=DOUBLE,
    no_show_pct=DOUBLE,
    unique_buyers=BIGINT,
    avg_spend_per_fan=DOUBLE,
    repeat_purchase_rate_pct=DOUBLE,
    retention_rate_pct=DOUBLE,
    campaign_conversion_pct=DOUBLE,
    campaign_revenue=DOUBLE,
    sponsor_engagements=BIGINT,
    partner_value=DOUBLE,
    best_tier_day=TEXT,
    best_tier_day_pct=DOUBLE,
    worst_tier_day=TEXT,
    worst_tier_day_pct=DOUBLE,
    weekday_no_show_pct=DOUBLE,
    weekend_no_show_pct=DOUBLE,
    soft_games=BIGINT,
    soft_unsold_share_pct=DOUBLE,
    at_risk_fans=BIGINT,
    at_risk_revenue=DOUBLE,
    at_risk_recover=DOUBLE,
    plan_candidates=BIGINT,
    member_revenue_share_pct=DOUBLE,
    owned_roi=DOUBLE,
    paid_roi=DOUBLE,
    best_campaign=TEXT,
    best_campaign_roi=DOUBLE,
    best_campaign_conv=DOUBLE,
    worst_campaign=TEXT,
    worst_campaign_roi=DOUBLE,
    worst_campaign_conv=DOUBLE,
    worst_campaign_cpa=DOUBLE,
    best_campaign_type=TEXT,
    best_campaign_type_roi=DOUBLE,
    top_segment_conv=TEXT,
    top_segment_conv_pct=DOUBLE,
    top_activation=TEXT,
    top_activation_rate=DOUBLE,
    low_activation=TEXT,
    low_activation_rate=DOUBLE,
    top_sponsor=TEXT,
    top_sponsor_engagements=BIGINT,
    weak_sponsors=ArrayType(TEXT),
)

# Decimal places for the metrics that are not rounded upstream. Rounding is half-even.
_DECIMAL_PLACES = {
    "weekday_no_show_pct": 1,
    "weekend_no_show_pct": 1,
    "owned_roi": 1,
    "paid_roi": 1,
    "soft_unsold_share_pct": 0,
}

_OUTPUT_FILE = "key_numbers.json"


def run(metrics: DataFrame, output_dir: str) -> None:
    """Select the key numbers from the single-row ``metrics`` and replace the stored record."""
    rounded_columns = {
        name: F.bround(name, places) for name, places in _DECIMAL_PLACES.items()
    }
    with VersionedDirectory(metrics.sparkSession, output_dir).draft() as staging_dir:
        exports.write_json(
            metrics.withColumns(rounded_columns).select(*KEY_NUMBERS_SCHEMA.names),
            f"{staging_dir}/{_OUTPUT_FILE}",
        )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current key numbers record."""
    return exports.read_json(
        spark,
        f"{VersionedDirectory(spark, output_dir).current()}/{_OUTPUT_FILE}",
        KEY_NUMBERS_SCHEMA,
    )
