"""A season's cleaned and derived tables, each built lazily on first access."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from enum import Flag, auto
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.concurrency import map_concurrently, shared_property, together
from gatebook.operators import admission, cleaning, segmentation, summaries
from gatebook.operators.findings import DEFAULT_ASSUMPTIONS, Assumptions
from gatebook.operators.joins import prefilter_by_bitmap, union_by_name
from gatebook.operators.segmentation import DEFAULT_RULES, SegmentRules
from gatebook.sources import schemas
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader
from gatebook.sources.published import AccountType, TableLayout


class SkipOptions(Flag):
    """Columns and steps that a :class:`RawSeason` can skip when a query doesn't need them."""

    NOTHING = 0
    # The transaction ids in ``sales``, which only ``attendance`` needs.
    GATES = auto()
    # The fan ids in ``sales``, which only the per-fan tables need.
    BUYERS = auto()
    # The half-season flags, which require sorting all games.
    HALVES = auto()
    # The recency, frequency and monetary scores in ``fan_segments``.
    RFM = auto()
    # Imputation of missing revenue in a :class:`GameTotalsSeason`.
    PRICES = auto()


class Season:
    """Base class for the inputs to every analysis. Subclasses provide the cleaned tables.

    Expensive tables are computed once per instance and shared by all callers. Override
    ``assumptions`` to change the opportunity estimates. As a context manager, a season removes
    all data staged inside the ``with`` block on exit.
    """

    spark: SparkSession
    fans: DataFrame
    games: DataFrame
    campaigns: DataFrame
    ticket_sales: DataFrame
    attendance: DataFrame
    campaign_responses: DataFrame
    sponsorship: DataFrame
    fan_segments: DataFrame

    assumptions: Assumptions = DEFAULT_ASSUMPTIONS

    def __enter__(self) -> Self:
        self._scope = scratch.scope(self.spark)
        self._scope.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scope.__exit__(None, None, None)

    @property
    def sales(self) -> DataFrame:
        """``ticket_sales`` with at least the id, ticket type, section, quantity and revenue columns."""
        return self.ticket_sales

    @property
    def segments(self) -> DataFrame:
        """``fan_segments`` with at least the segment, flag, purchase total and recency columns."""
        return self.fan_segments

    @property
    def members(self) -> DataFrame:
        """Member rows of ``fan_segments``, with at least tickets, spend and attendance rate."""
        return self.fan_segments.filter(F.col("segment") == labels.MEMBER)

    @shared_property
    def schedule(self) -> DataFrame:
        """The games table with a ``first_half`` flag."""
        return segmentation.split_season(self.games)

    @shared_property
    def game_summary(self) -> DataFrame:
        """Sales, scans and their rates per game."""
        return scratch.checkpoint(
            summaries.game_summary(self.games, self.sales, self.attendance)
        )

    @shared_property
    def fan_summary(self) -> DataFrame:
        """Purchases, attendance and responses per fan."""
        return self.per_fan(
            lambda subset: summaries.fan_summary(
                subset.fans,
                self.games,
                subset.sales,
                subset.attendance,
                subset.campaign_responses,
            )
        )

    def per_fan(self, query: Callable[[Season], DataFrame]) -> DataFrame:
        """Run a query that treats each fan independently, regardless of the storage layout."""
        return query(self)

    def chosen_fans(self, condition: Column) -> DataFrame:
        """Filter ``fan_segments`` by a condition on the columns of ``segments``."""
        return self.fan_segments.filter(condition)


class SeasonTables(Mapping[str, DataFrame]):
    """A lazy mapping of a season's eight tables by name, with calendar labels added to games.

    ``overrides`` replaces a table with a cheaper season attribute, for queries that don't need
    the full table: ``SeasonTables(season, fan_segments="segments")``.
    """

    def __init__(self, season: Season, **overrides: str):
        self._season = season
        self._attributes = {
            name: overrides.get(name, name) for name in schemas.PUBLISHED_SCHEMAS
        }

    def __getitem__(self, name: str) -> DataFrame:
        table = getattr(self._season, self._attributes[name])
        return cleaning.with_calendar_labels(table) if name == "games" else table

    def __iter__(self) -> Iterator[str]:
        return iter(self._attributes)

    def __len__(self) -> int:
        return len(self._attributes)


class RawSeason(Season):
    """A season cleaned on demand, reading only the required feeds and columns."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: FeedReader | Mapping[str, DataFrame],
        rules: SegmentRules = DEFAULT_RULES,
        skip: SkipOptions = SkipOptions.NOTHING,
    ):
        self.spark = spark
        self.feeds = feeds
        self.rules = rules
        self.skip = skip

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        feeds_dir: str,
        skip: SkipOptions = SkipOptions.NOTHING,
    ) -> Self:
        """Open a season from the raw feeds in ``feeds_dir``."""
        return cls(spark, FeedReader(spark, feeds_dir).snapshot(), skip=skip)

    @shared_property
    def fans(self) -> DataFrame:
        return cleaning.clean_fans(self.feeds["fans"])

    @shared_property
    def games(self) -> DataFrame:
        return cleaning.clean_games(self.feeds["games"])

    @shared_property
    def campaigns(self) -> DataFrame:
        return self.feeds["campaigns"]

    @shared_property
    def campaign_responses(self) -> DataFrame:
        return self.feeds["campaign_responses"]

    @shared_property
    def sponsorship(self) -> DataFrame:
        return self.feeds["sponsorship"]

    @shared_property
    def valid_sales(self) -> DataFrame:
        """Deduplicated, valid sales, for queries that don't need imputed revenue."""
        return cleaning.deduplicate_and_validate_sales(self.feeds["ticket_sales"]).kept

    @shared_property
    def ticket_sales(self) -> DataFrame:
        return cleaning.clean_ticket_sales(self.feeds["ticket_sales"]).kept

    def _ticket_feeds(self) -> list[DataFrame]:
        return map_concurrently(
            self.spark, self.feeds.__getitem__, ["ticket_sales", "attendance"]
        )

    def _sale_ids(self) -> list[str]:
        optional_ids = {
            SkipOptions.GATES: "transaction_id",
            SkipOptions.BUYERS: "fan_id",
        }
        return [
            "campaign_id",
            *(name for option, name in optional_ids.items() if option not in self.skip),
        ]

    @shared_property
    def _staged_sales(self) -> scratch.StagedSplit:
        """Valid sales, kept partitioned by transaction for the join with attendance records."""
        valid_df = cleaning.deduplicate_and_validate_sales(
            self.feeds["ticket_sales"], for_join=True
        ).kept
        required_columns = cleaning.pricing_columns(
            valid_df, ["transaction_id", *self._sale_ids()]
        )
        return cleaning.stage_by_transaction(valid_df.select(*required_columns))

    @shared_property
    def sales(self) -> DataFrame:
        if SkipOptions.GATES in self.skip:
            return cleaning.impute_revenue(self.valid_sales, keep=self._sale_ids())
        return cleaning.impute_staged_revenue(self._staged_sales)

    @shared_property
    def attendance(self) -> DataFrame:
        return admission.match_attendance_to_staged_sales(
            self.feeds["attendance"], self._staged_sales.together
        )

    def _purchase_profiles(self) -> DataFrame:
        fans, sales, games = together(
            self.spark,
            lambda: self.fans,
            lambda: self.sales,
            lambda: self.games if SkipOptions.HALVES in self.skip else self.schedule,
        )
        return segmentation.build_purchase_profiles(fans, sales, games, self.rules)

    @shared_property
    def profiles(self) -> DataFrame:
        """Staged purchase profiles, one per fan."""
        return scratch.stage(self._purchase_profiles())

    @shared_property
    def segments(self) -> DataFrame:
        return segmentation.assign_segments(self.profiles, self.rules)

    @shared_property
    def members(self) -> DataFrame:
        return segmentation.compute_member_usage(self.fans, self.sales, self.attendance)

    @shared_property
    def fan_segments(self) -> DataFrame:
        inputs = together(
            self.spark,
            self._purchase_profiles,
            lambda: self.attendance,
            lambda: self.campaign_responses,
        )
        return segmentation.fan_segments(
            *inputs, self.rules, with_rfm=SkipOptions.RFM not in self.skip
        )

    def chosen_fans(self, condition: Column) -> DataFrame:
        """Score the matching fans, shuffling only their activity. Thresholds use all buyers."""
        with_rfm = SkipOptions.RFM not in self.skip
        scoring_columns, raw_attendance, responses = together(
            self.spark,
            lambda: segmentation.build_scoring_columns(
                self.profiles, self.rules, with_rfm=with_rfm
            ),
            lambda: self.feeds["attendance"],
            lambda: self.campaign_responses,
        )
        selected_fans = self.profiles.withColumns(scoring_columns).filter(condition)
        attendance = admission.match_attendance_to_staged_sales(
            raw_attendance, self._staged_sales.together, holders=selected_fans
        )
        fan_activity = segmentation.with_activity(
            selected_fans,
            attendance,
            prefilter_by_bitmap(responses, selected_fans, "fan_id"),
        )
        return segmentation.score_fans(fan_activity, scoring_columns)


class UnpricedSeason(RawSeason):
    """A raw season without revenue imputation: much cheaper when only ticket counts are needed."""

    @shared_property
    def sales(self) -> DataFrame:
        return (
            self.valid_sales
            if SkipOptions.GATES in self.skip
            else self._staged_sales.together
        )


class GameTotalsSeason(RawSeason):
    """A raw season for game-level queries, with ``sales`` and ``attendance`` aggregated by game.

    Both are computed in a single pass over the two feeds, without staging individual sales.
    """

    def _game_totals(self) -> DataFrame:
        should_impute = SkipOptions.PRICES not in self.skip
        return admission.compute_game_totals(
            *self._ticket_feeds(), fill_revenue=should_impute
        )

    @shared_property
    def _totals(self) -> DataFrame:
        return scratch.stage(self._game_totals())

    @property
    def sales(self) -> DataFrame:
        sales_totals = self._totals.filter(F.isnotnull("quantity"))
        return sales_totals.select("game_id", "quantity", "ticket_revenue")

    @property
    def attendance(self) -> DataFrame:
        return self._totals.filter("has_records").select("game_id", "tickets_scanned")

    @shared_property
    def game_summary(self) -> DataFrame:
        totals, games = together(self.spark, self._game_totals, lambda: self.games)
        complete_totals = totals.filter(F.isnotnull("quantity") & F.col("has_records"))
        game_metrics = summaries.compute_game_metrics(
            games, complete_totals.withColumnRenamed("quantity", "tickets_sold")
        )
        return scratch.checkpoint(game_metrics)


class HeadlineSeason(RawSeason):
    """A raw season for season-level metrics, computed in one pass without staging individual sales.

    Its ``sales`` holds exact totals and the exact set of buyers, but in separate rows, so
    purchases cannot be attributed to fans.
    """

    @shared_property
    def _tallies(self) -> admission.FeedAggregates:
        return admission.aggregate_feeds(*self._ticket_feeds())

    @property
    def sales(self) -> DataFrame:
        return union_by_name([self._tallies.takings, self._tallies.buyers])

    @property
    def attendance(self) -> DataFrame:
        return self._tallies.scans


class FullSeason(RawSeason):
    """A raw season for jobs that need the full tables anyway, so no pruned versions are built."""

    sales = Season.sales
    segments = Season.segments
    members = Season.members
    chosen_fans = Season.chosen_fans

    @shared_property
    def _staged_sales(self) -> scratch.StagedSplit:
        deduplicated_df = cleaning.deduplicate_by_arrival(
            self.feeds["ticket_sales"], admission.TRANSACTION_KEY, for_join=True
        )
        return cleaning.stage_by_transaction(
            cleaning.standardize_sales(deduplicated_df).kept
        )

    @shared_property
    def ticket_sales(self) -> DataFrame:
        return cleaning.impute_staged_revenue(self._staged_sales)


class PublishedSeason(Season):
    """The tables of one load, read with their declared schemas and unaffected by later loads."""

    def __init__(
        self, spark: SparkSession, edition: str, account_type: AccountType | None = None
    ):
        self.spark = spark
        self.edition = edition
        self.layout = TableLayout.open(spark, edition)
        self._accounts = account_type
        tables = map_concurrently(
            spark,
            lambda name: self.layout.read(name, account_type),
            schemas.PUBLISHED_SCHEMAS,
        )
        vars(self).update(zip(schemas.PUBLISHED_SCHEMAS, tables, strict=True))

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> PublishedSeason:
        """Open the latest complete load in ``tables_dir``."""
        return cls(spark, VersionedDirectory(spark, tables_dir).current())

    def per_fan(self, query: Callable[[Season], DataFrame]) -> DataFrame:
        """Run the query separately on bucketed accounts and any skewed ones, then union the results."""
        if self._accounts or not self.layout.heavy_accounts:
            return query(self)
        return union_by_name(
            query(PublishedSeason(self.spark, self.edition, account_type))
            for account_type in AccountType
        )
