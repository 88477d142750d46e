"""Rebuild and write the datasets for the dashboard's six pages."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.concurrency import map_concurrently
from gatebook.functions.arithmetic import sum_money
from gatebook.functions.text import map_label
from gatebook.operators import dashboards
from gatebook.operators.joins import row_counts, union_by_name
from gatebook.operators.measures import ROLLED_UP, Filters
from gatebook.plans import figures
from gatebook.plans.season import PublishedSeason, SeasonTables
from gatebook.sources.editions import VersionedDirectory

# The page on which each dataset appears.
DATASET_PAGES = {
    "executive_cards": 1,
    "ticketing_cards": 2,
    "game_board": 2,
    "sell_through_matrix": 2,
    "revenue_by_ticket_type": 2,
    "fan_cards": 3,
    "segment_profile": 3,
    "rfm_grid": 3,
    "retention_targets": 3,
    "marketing_cards": 4,
    "campaign_board": 4,
    "segment_conversion": 4,
    "sponsorship_cards": 5,
    "sponsor_activation_board": 5,
    "sponsor_activation_matrix": 5,
    "recommended_actions": 6,
}

# Additional datasets that are written with the others but omitted from the manifest.
EXTRA_DATASET_PAGES = {
    "no_show_by_tier_day": 2,
    "roi_by_campaign_type": 4,
    "engagement_vs_attendance": 5,
}

# The column summed to reconcile each sliced page's boards with its cards, plus per-dataset overrides.
_CONTROL_COLUMN_BY_PAGE = {
    2: "ticket_revenue",
    3: "buyers",
    4: "messages_sent",
    5: "engagements",
}
_CONTROL_COLUMN_BY_DATASET = {
    "sell_through_matrix": "all_days",
    "retention_targets": "total_spend",
    "sponsor_activation_matrix": "all_activations",
}

SLICED_DATASET_PAGES = {
    name: page
    for name, page in DATASET_PAGES.items()
    if page in _CONTROL_COLUMN_BY_PAGE
}

# Default age groups for the retention list.
RETENTION_AGE_GROUPS = ("25-34", "35-44")


@dataclass(frozen=True)
class Slicers:
    """Slicer selections for pages 2 to 5. A slicer set to ``None`` applies no filter."""

    tiers: Sequence[str] | None = None
    day_types: Sequence[str] | None = None
    months: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    age_groups: Sequence[str] | None = None
    campaign_types: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    sponsors: Sequence[str] | None = None
    sponsor_tiers: Sequence[str] | None = None

    def filters(self, page: int) -> Filters:
        """Return the filters that apply to every dataset on a page."""
        filters_by_page = {
            2: zip(dashboards.GAME_SLICERS, (self.tiers, self.day_types, self.months)),
            3: zip(dashboards.FAN_SLICERS, (self.cities, self.age_groups)),
            4: zip(dashboards.CAMPAIGN_SLICERS, (self.campaign_types, self.channels)),
            5: zip(dashboards.SPONSOR_SLICERS, (self.sponsors, self.sponsor_tiers)),
        }
        return dict(filters_by_page.get(page, ()))


class _GameLevelSeason(PublishedSeason):
    """A season with sales and scans pre-aggregated per game, the finest grain any dataset needs.

    This way, the two largest tables are read once per refresh instead of once per dataset.
    """

    def __init__(self, season: PublishedSeason):
        super().__init__(season.spark, season.edition)
        self.assumptions = season.assumptions
        sales_df = season.ticket_sales.groupBy("game_id", "ticket_type").agg(
            F.sum("quantity").alias("quantity"),
            sum_money("ticket_revenue").alias("ticket_revenue"),
        )
        scans_df = season.attendance.groupBy("game_id").agg(
            F.sum("tickets_scanned").alias("tickets_scanned")
        )
        self.ticket_sales, self.attendance = map_concurrently(
            self.spark, scratch.stage, [sales_df, scans_df]
        )


def _write_datasets(
    season: PublishedSeason, output_dir: str, slicers_by_dataset: Mapping[str, Slicers]
) -> None:
    season = _GameLevelSeason(season)
    tables = SeasonTables(season)

    def build_dataset(name: str) -> DataFrame:
        slicers = slicers_by_dataset[name]
        if name == "recommended_actions":
            return figures.recommended_actions(season)
        if name == "retention_targets":
            return dashboards.retention_targets(
                tables, slicers.cities, slicers.age_groups
            )
        return getattr(dashboards, name)(
            tables, slicers.filters((DATASET_PAGES | EXTRA_DATASET_PAGES)[name])
        )

    with VersionedDirectory(season.spark, output_dir).draft() as version_dir:
        map_concurrently(
            season.spark,
            lambda name: build_dataset(name).write.parquet(
                f"{version_dir}/{name}.parquet"
            ),
            slicers_by_dataset,
        )


def run(
    season: PublishedSeason,
    output_dir: str,
    cities: Sequence[str] | None = None,
    age_groups: Sequence[str] | None = RETENTION_AGE_GROUPS,
) -> None:
    """Atomically replace all datasets from a single load so that their totals are consistent.

    ``cities`` and ``age_groups`` filter the retention list.
    """
    overrides = {"retention_targets": Slicers(cities=cities, age_groups=age_groups)}
    _write_datasets(
        season,
        output_dir,
        dict.fromkeys(DATASET_PAGES | EXTRA_DATASET_PAGES, Slicers()) | overrides,
    )


def run_sliced(season: PublishedSeason, output_dir: str, slicers: Slicers) -> None:
    """Replace the datasets for pages 2 to 5, filtering each by its page's slicers.

    Each dataset is available at the fixed path ``<output_dir>/current/<name>.parquet``.
    """
    _write_datasets(
        season,
        output_dir,
        dict.fromkeys(SLICED_DATASET_PAGES | EXTRA_DATASET_PAGES, slicers),
    )
    VersionedDirectory(season.spark, output_dir).pin()


def read(
    spark: SparkSession, output_dir: str, names: Collection[str] = DATASET_PAGES
) -> dict[str, DataFrame]:
    """Read the current version of the datasets, keyed by name."""
    version_dir = VersionedDirectory(spark, output_dir).current()
    dfs = map_concurrently(
        spark, lambda name: spark.read.parquet(f"{version_dir}/{name}.parquet"), names
    )
    return dict(zip(names, dfs, strict=True))


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and control total of each stored dataset on pages 2 to 5."""

    def summarize_dataset(name: str, df: DataFrame) -> DataFrame:
        amount = F.col(
            _CONTROL_COLUMN_BY_DATASET.get(
                name, _CONTROL_COLUMN_BY_PAGE[SLICED_DATASET_PAGES[name]]
            )
        )
        # For datasets with subtotals, sum only one aggregation level to avoid double counting.
        if "grain" in df.columns:
            amount = F.when(F.col("grain") == "both", amount)
        level = F.col(ROLLED_UP) if ROLLED_UP in df.columns else F.lit("only")
        grouped = df.groupBy(level.alias("level"))
        total = F.zeroifnull(F.max_by("amount", "level")).cast("double")
        return grouped.agg(
            F.count("*").alias("rows"), F.sum(amount).alias("amount")
        ).agg(
            F.lit(name).alias("dataset"),
            F.lit(SLICED_DATASET_PAGES[name]).alias("page"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            total.alias("control_total"),
        )

    return union_by_name(
        summarize_dataset(name, df)
        for name, df in read(spark, output_dir, SLICED_DATASET_PAGES).items()
    )


def manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the page and row count of each current dataset, as read back from storage."""
    counts_df = row_counts(read(spark, output_dir), "dataset", "row_count")
    return counts_df.select(
        "dataset", map_label("dataset", DATASET_PAGES).alias("page"), "row_count"
    )
