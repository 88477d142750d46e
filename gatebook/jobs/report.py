"""Build the business report's tables from the exported query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.concurrency import map_concurrently
from gatebook.operators import findings
from gatebook.sources import exports
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.schemas import BIGINT, DATE, DOUBLE, INT, MONEY, TEXT, columns

GAMES_EXPORT = "02_game_performance"
SEGMENTS_EXPORT = "04_segment_value"
CAMPAIGN_TYPES_EXPORT = "07_campaign_type_performance"
ACTIVATIONS_EXPORT = "10_activation_performance"

# Schemas of the exports that the report reads.
EXPORT_SCHEMAS = {
    GAMES_EXPORT: columns(
        game_id=TEXT,
        game_date=DATE,
        opponent=TEXT,
        opponent_tier=TEXT,
        weekday=TEXT,
        game_type=TEXT,
        tickets_sold=BIGINT,
        tickets_scanned=BIGINT,
        unsold_seats=BIGINT,
        sell_through_pct=DOUBLE,
        no_show_pct=DOUBLE,
        avg_ticket_price=DOUBLE,
        ticket_revenue=MONEY,
        revenue_rank=INT,
        sell_through_vs_avg_pts=DOUBLE,
    ),
    SEGMENTS_EXPORT: columns(
        segment=TEXT,
        fans=BIGINT,
        total_revenue=DOUBLE,
        pct_of_revenue=DOUBLE,
        avg_spend_per_fan=DOUBLE,
        avg_games=DOUBLE,
        attendance_rate_pct=DOUBLE,
        avg_engagement_score=DOUBLE,
        avg_rfm_score=DOUBLE,
    ),
    CAMPAIGN_TYPES_EXPORT: columns(
        campaign_type=TEXT,
        campaigns=BIGINT,
        impressions=BIGINT,
        conversions=BIGINT,
        conversion_rate_pct=DOUBLE,
        cost=DOUBLE,
        revenue_generated=DOUBLE,
        roi=DOUBLE,
    ),
    ACTIVATIONS_EXPORT: columns(
        activation_name=TEXT,
        sponsors_using=BIGINT,
        impressions=BIGINT,
        engagements=BIGINT,
        engagement_rate_pct=DOUBLE,
        estimated_value=DOUBLE,
        engagements_per_sponsor=DOUBLE,
    ),
}

WEAKEST_GAMES_SCHEMA = columns(
    position=INT,
    game_id=TEXT,
    date_label=TEXT,
    opponent=TEXT,
    weekday=TEXT,
    sell_through_pct=DOUBLE,
    unsold_seats=BIGINT,
    no_show_pct=DOUBLE,
)


def run(spark: SparkSession, results_dir: str, output_dir: str) -> None:
    """Write the report's four tables as CSV, each sorted in display order."""
    current_results_dir = VersionedDirectory(spark, results_dir).current()

    def read_export(name: str) -> DataFrame:
        return exports.read_csv(
            spark, f"{current_results_dir}/{name}.csv", EXPORT_SCHEMAS[name]
        )

    segments_with_revenue = read_export(SEGMENTS_EXPORT).filter(
        F.col("total_revenue") > 0
    )
    tables = {
        "weakest_games": findings.lowest_sell_through(read_export(GAMES_EXPORT)),
        "segments": segments_with_revenue.orderBy(F.desc("total_revenue"), "segment"),
        "campaign_types": read_export(CAMPAIGN_TYPES_EXPORT).orderBy(
            F.desc("roi"), "campaign_type"
        ),
        "activations": read_export(ACTIVATIONS_EXPORT).orderBy(
            F.desc("engagement_rate_pct"), "activation_name"
        ),
    }
    with VersionedDirectory(spark, output_dir).draft() as staging_dir:
        map_concurrently(
            spark,
            lambda name: exports.write_csv(tables[name], f"{staging_dir}/{name}.csv"),
            tables,
        )


def read_weakest_games(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the games with the lowest sell-through from the current report."""
    report_dir = VersionedDirectory(spark, output_dir).current()
    return exports.read_csv(
        spark, f"{report_dir}/weakest_games.csv", WEAKEST_GAMES_SCHEMA
    )
