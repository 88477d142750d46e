"""Queries that run each job in a temporary directory and return its output.

Use them to preview what a job would publish from a set of feeds without affecting production.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.jobs import (
    box_office,
    catalog,
    dashboard,
    load,
    query_pack,
    records,
    report,
    summary,
)
from gatebook.jobs import key_numbers as key_numbers_job
from gatebook.jobs.load import Gate
from gatebook.jobs.refresh import RefreshPipeline
from gatebook.operators import findings
from gatebook.operators.joins import union_by_name
from gatebook.plans.figures import compute_season_metrics
from gatebook.plans.season import FullSeason, PublishedSeason, RawSeason, SkipOptions
from gatebook.reports import standard
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader

_EXAMPLE_SLICERS = dashboard.Slicers(
    tiers=("Standard", "Value"),
    day_types=(labels.WEEKEND,),
    age_groups=("18-24", "25-34"),
    channels=labels.OWNED_CHANNELS,
    sponsor_tiers=("Marquee",),
)


def _publish_season(spark: SparkSession, data_dir: str) -> PublishedSeason:
    return load.write_tables(
        FeedReader(spark, data_dir), scratch.new_temp_path(spark, "tables")
    ).season


def clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and return raw and clean row counts per table. Failed checks only warn."""
    return load.run(
        FeedReader(spark, data_dir), scratch.new_temp_path(spark, "load"), Gate.WARN
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish tables and views to a database and return control totals from a new session."""
    database = database or f"trial_{uuid.uuid4().hex}"
    catalog.run(
        _publish_season(spark, data_dir),
        scratch.new_temp_path(spark, "names"),
        database,
    )
    return catalog.compute_control_totals(spark.newSession(), database)


def fan_game_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables, then look up each segment's top spender and the lowest sell-through games."""
    season = _publish_season(spark, data_dir)
    top_spender = F.min(F.struct(-F.col("total_spend"), "fan_id"))["fan_id"].alias(
        "fan_id"
    )
    fans = season.fan_segments.groupBy("segment").agg(top_spender).collect()
    games = findings.lowest_sell_through(
        findings.with_percentages(season.game_summary)
    ).collect()
    return records.fetch_records(
        season, [fan.fan_id for fan in fans], [game.game_id for game in games]
    )


def run_query_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables, export the standard reports and return a manifest of export sizes."""
    output_dir = scratch.new_temp_path(spark, "results")
    query_pack.run(_publish_season(spark, data_dir), output_dir)
    return query_pack.manifest(spark, output_dir)


def key_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the key metrics as JSON and read the record back with one column per value."""
    output_dir = scratch.new_temp_path(spark, "key-numbers")
    key_numbers_job.run(
        compute_season_metrics(RawSeason.open(spark, data_dir)), output_dir
    )
    weak_sponsor_columns = {
        f"weak_sponsor_{index + 1}": F.get("weak_sponsors", index) for index in range(2)
    }
    return (
        key_numbers_job.read(spark, output_dir)
        .withColumns(weak_sponsor_columns)
        .drop("weak_sponsors")
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive summary and return its headline, insight, action and segment lines."""
    season = FullSeason.open(spark, data_dir)
    output_dir = scratch.new_temp_path(spark, "summary")
    summary.run(
        compute_season_metrics(season), standard.segment_value(season), output_dir
    )
    return summary.read(spark, output_dir)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables, write the dashboard datasets and return each dataset's page and size."""
    output_dir = scratch.new_temp_path(spark, "dashboard")
    dashboard.run(_publish_season(spark, data_dir), output_dir)
    return dashboard.manifest(spark, output_dir)


def slice_dashboard(
    spark: SparkSession, data_dir: str, slicers: dashboard.Slicers = _EXAMPLE_SLICERS
) -> DataFrame:
    """Write the filtered datasets for pages 2-5 to fixed paths and return their control totals."""
    base_dir = scratch.new_temp_path(spark, "sliced-dashboard")
    tables = VersionedDirectory(spark, f"{base_dir}/{load.TABLES_DIR}")
    with tables.draft() as version_dir:
        load.write_tables(FeedReader(spark, data_dir), version_dir)
    dashboard.run_sliced(
        PublishedSeason(spark, tables.pin()), f"{base_dir}/dashboard", slicers
    )
    return dashboard.control_totals(spark, f"{base_dir}/dashboard")


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business report tables from four report exports and return the weakest games."""
    season = RawSeason.open(spark, data_dir, SkipOptions.HALVES)
    base_dir = scratch.new_temp_path(spark, "report")
    report_builders = {
        report.GAMES_EXPORT: partial(standard.game_performance, season),
        report.SEGMENTS_EXPORT: partial(standard.segment_value, season),
        report.CAMPAIGN_TYPES_EXPORT: partial(
            standard.campaign_type_performance, season
        ),
        report.ACTIVATIONS_EXPORT: partial(standard.activation_performance, season),
    }
    query_pack.export_reports(spark, report_builders, f"{base_dir}/results")
    report.run(spark, f"{base_dir}/results", f"{base_dir}/tables")
    return report.read_weakest_games(spark, f"{base_dir}/tables")


def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after its load stage, restart it and return row counts per stage."""
    feeds = FeedReader(spark, data_dir)
    output_dir = scratch.new_temp_path(spark, "season")
    RefreshPipeline(feeds, output_dir, Gate.WARN).run(stop_after="load")
    restarted_pipeline = RefreshPipeline(feeds, output_dir, Gate.WARN)
    restarted_pipeline.run()
    return restarted_pipeline.manifest()


def ingest_box_office_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest or quarantine each box office CSV line and return its status and, if valid, its sale."""
    output_dir = scratch.new_temp_path(spark, "box-office")
    box_office.run(FeedReader(spark, data_dir)["box_office_csv"], output_dir)
    sales, quarantined = box_office.read(spark, output_dir)
    return union_by_name([sales, quarantined.select("line_id", "status")])
