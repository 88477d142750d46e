"""Python API for running the standard reports on a season.

Each function runs its SQL file from the query pack, so Python callers and exports get the same
results. Tables are bound as statement-scoped CTEs, so the session's views are not modified.
"""

from __future__ import annotations

import threading
from importlib import resources
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.concurrency import map_concurrently
from gatebook.plans.season import Season, SeasonTables
from gatebook.reports import views

_SQL_PACK_DIR = resources.files(__package__) / "pack"

_registration_lock = threading.Lock()
_sessions_with_functions: WeakSet[SparkSession] = WeakSet()


def load_statements() -> dict[str, str]:
    """Load the SQL files in the standard query pack, keyed by file name without the extension."""
    files = (file for file in _SQL_PACK_DIR.iterdir() if file.name.endswith(".sql"))
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL functions available to reports, once per session."""
    with _registration_lock:
        if spark not in _sessions_with_functions:
            spark.sql(_read_statement("00_functions"))
            _sessions_with_functions.add(spark)


def _read_statement(name: str) -> str:
    return (_SQL_PACK_DIR / f"{name}.sql").read_text("utf-8")


def _run_report(season: Season, name: str, **tables: DataFrame) -> DataFrame:
    register_sql_functions(season.spark)
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in tables)
    return season.spark.sql(f"WITH {ctes} (\n{_read_statement(name)})", **tables)


def season_kpis(season: Season) -> DataFrame:
    """Return one row of ticketing, campaign and sponsorship KPIs."""
    sources = SeasonTables(season, ticket_sales="sales")
    table_names = ("ticket_sales", "attendance", "games", "campaigns", "sponsorship")
    tables = map_concurrently(
        season.spark, lambda name: (name, sources[name]), table_names
    )
    return _run_report(season, "01_season_kpis", **dict(tables))


def game_performance(season: Season) -> DataFrame:
    """Compare each game with the season average and include its revenue rank, ordered by date."""
    games = views.rank_games(season.game_summary)
    return _run_report(season, "02_game_performance", v_ranked_games=games)


def tier_day_performance(season: Season) -> DataFrame:
    """Return per-game averages by opponent tier and day type."""
    return _run_report(
        season, "03_tier_day_performance", v_game_summary=season.game_summary
    )


def segment_value(season: Season) -> DataFrame:
    """Return the size, revenue and engagement of each fan segment."""
    return _run_report(season, "04_segment_value", fan_segments=season.fan_segments)


def repeat_and_retention(season: Season) -> DataFrame:
    """Return one row of repeat purchase and retention metrics for non-member buyers."""
    return _run_report(season, "05_repeat_and_retention", fan_segments=season.segments)


def campaign_performance(season: Season) -> DataFrame:
    """Return response, conversion and ROI per campaign, highest ROI first."""
    campaigns = views.rank_campaigns(season.campaigns)
    return _run_report(season, "06_campaign_performance", v_ranked_campaigns=campaigns)


def campaign_type_performance(season: Season) -> DataFrame:
    """Return conversion, cost and ROI by campaign type."""
    return _run_report(
        season, "07_campaign_type_performance", campaigns=season.campaigns
    )


def conversion_by_segment(season: Season) -> DataFrame:
    """Return campaign response and conversion by the recipient's end-of-season segment."""
    return _run_report(
        season,
        "08_conversion_by_segment",
        campaign_responses=season.campaign_responses,
        fan_segments=season.segments,
    )


def sponsor_performance(season: Season) -> DataFrame:
    """Return reach, engagement and value per sponsor, highest engagement first."""
    sponsors = views.rank_sponsors(season.sponsorship)
    return _run_report(season, "09_sponsor_performance", v_ranked_sponsors=sponsors)


def activation_performance(season: Season) -> DataFrame:
    """Return reach, engagement and value by sponsor activation type."""
    return _run_report(
        season, "10_activation_performance", sponsorship=season.sponsorship
    )


def at_risk_fans(season: Season) -> DataFrame:
    """Return lapsed repeat buyers, highest spend first."""
    at_risk = season.chosen_fans(F.col("segment") == labels.AT_RISK)
    return _run_report(
        season, "11_at_risk_fans", fans=season.fans, fan_segments=at_risk
    )


def upsell_candidates(season: Season) -> DataFrame:
    """Return plan candidates with their spend decile, highest spend first."""
    candidates = views.rank_plan_candidates(
        season.chosen_fans(F.col("plan_candidate") == 1)
    )
    return _run_report(
        season, "12_upsell_candidates", fans=season.fans, v_ranked_candidates=candidates
    )
