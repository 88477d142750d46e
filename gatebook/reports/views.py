"""Tables and views available to SQL reports.

These are the published tables, two summary views and four ranked views. In SQL, a global rank
requires an unpartitioned window, which Spark computes in a single task. The ranked views
compute the same ranks with a distributed sort.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.functions.arithmetic import sum_money, tile
from gatebook.operators.findings import with_percentages
from gatebook.operators.ranking import add_row_numbers, rank_descending
from gatebook.plans.season import Season
from gatebook.sources import schemas


def rank_games(game_summary: DataFrame) -> DataFrame:
    """Add percentage rates and ``revenue_rank`` to the game summary."""
    games = with_percentages(game_summary)
    return rank_descending(games, F.col("ticket_revenue"), ["game_id"], "revenue_rank")


def rank_campaigns(campaigns: DataFrame) -> DataFrame:
    """Add ``roi_rank`` to campaigns. Decimal division ensures that equal ROIs tie exactly."""
    revenue_to_cost = F.try_divide("revenue_generated", "cost")
    return rank_descending(campaigns, revenue_to_cost, ["campaign_id"], "roi_rank")


def aggregate_sponsors(sponsorship: DataFrame) -> DataFrame:
    """Aggregate sponsorship totals by sponsor ID and name."""
    return sponsorship.groupBy("sponsor_id", "sponsor_name").agg(
        F.count_distinct("activation_name").alias("activations"),
        F.sum("impressions").alias("impressions"),
        F.sum("engagements").alias("engagements"),
        sum_money("estimated_value").alias("estimated_value"),
    )


def rank_sponsors(sponsorship: DataFrame) -> DataFrame:
    """Return sponsor totals with their ``engagement_rank``."""
    totals = aggregate_sponsors(sponsorship)
    keys = ["sponsor_id", "sponsor_name"]
    return rank_descending(totals, F.col("engagements"), keys, "engagement_rank")


def rank_plan_candidates(fan_segments: DataFrame) -> DataFrame:
    """Return plan candidates with ``spend_position`` and ``spend_decile`` (1 = highest spend)."""
    candidates = fan_segments.filter(F.col("plan_candidate") == 1)
    ranked, row_count = add_row_numbers(
        candidates, [F.desc("total_spend"), "fan_id"], "spend_position"
    )
    return ranked.withColumn(
        "spend_decile", tile(F.col("spend_position"), row_count, 10)
    )


VIEWS: dict[str, Callable[[Season], DataFrame]] = {
    **{name: attrgetter(name) for name in schemas.PUBLISHED_SCHEMAS},
    "v_game_summary": attrgetter("game_summary"),
    "v_fan_summary": attrgetter("fan_summary"),
    "v_ranked_games": lambda season: rank_games(season.game_summary),
    "v_ranked_campaigns": lambda season: rank_campaigns(season.campaigns),
    "v_ranked_sponsors": lambda season: rank_sponsors(season.sponsorship),
    "v_ranked_candidates": lambda season: rank_plan_candidates(season.fan_segments),
}


class TempViewRegistry:
    """Exposes a season to ``spark.sql`` as temporary views, replacing any with the same name."""

    def __init__(self, season: Season):
        self._season = season
        self._locks = {name: threading.Lock() for name in VIEWS}
        self._registered: set[str] = set()

    def register(self, names: Iterable[str]) -> None:
        """Register the named views. Thread-safe: each view is built only once."""
        for name in names:
            with self._locks[name]:
                if name not in self._registered:
                    VIEWS[name](self._season).createOrReplaceTempView(name)
                    self._registered.add(name)

    def register_for(self, statement: str) -> None:
        """Register the views whose names appear in a SQL statement."""
        tokens = set(re.findall(r"\w+", statement.lower()))
        self.register(name for name in VIEWS if name in tokens)
