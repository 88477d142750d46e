"""Run the full pipeline from raw feeds to report tables, resuming after an interruption."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.concurrency import together
from gatebook.jobs import dashboard, key_numbers, load, query_pack, report, summary
from gatebook.jobs.load import QUALITY_DIR, TABLES_DIR, Gate
from gatebook.operators.joins import row_counts, union_by_name
from gatebook.plans.figures import compute_season_metrics
from gatebook.plans.season import PublishedSeason, SeasonTables
from gatebook.reports import standard
from gatebook.sources import schemas, storage
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader

log = logging.getLogger(__name__)

STAGES = ("load", "analysis", "dashboard", "report")

# Output subdirectories for the stages downstream of the load.
RESULTS_DIR = "results"
KEY_NUMBERS_DIR = "key_numbers"
SUMMARY_DIR = "summary"
DASHBOARD_DIR = "dashboard"
REPORT_DIR = "report"


class StageError(Exception):
    """Raised when a stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"The {stage} stage failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class _Stage:
    run: Callable[[], object]
    inputs: Callable[[], object]
    outputs: tuple[str, ...]


@dataclass(frozen=True)
class RefreshPipeline:
    """A four-stage pipeline over one output directory. Only the load reads the raw feeds.

    Each completed stage writes a success marker (under ``receipts/``) named with a hash of its
    inputs and output versions. A later run skips the stage only if that hash still matches, so a
    restart never repeats completed work or builds on stale or partially written outputs.

    Reports in ``sql_dir`` run alongside the standard ones and override those of the same name.
    """

    feeds: FeedReader
    output_dir: str
    gate: Gate = Gate.STRICT
    sql_dir: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the feeds."""
        return self.feeds.spark

    def _folder(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def _edition(self, name: str) -> str | None:
        versioned_dir = VersionedDirectory(self.spark, self._folder(name))
        path = versioned_dir.latest()
        return path and versioned_dir.name(path)

    def _season(self) -> PublishedSeason:
        return PublishedSeason.open(self.spark, self._folder(TABLES_DIR))

    def _reports(self) -> dict[str, str]:
        custom_reports = (
            query_pack.load_report_queries(self.spark, self.sql_dir)
            if self.sql_dir
            else {}
        )
        return query_pack.load_report_queries(self.spark) | custom_reports

    def _analyse(self) -> None:
        season = self._season()
        _, metrics = together(
            self.spark,
            lambda: query_pack.run_statements(
                season, self._reports(), self._folder(RESULTS_DIR)
            ),
            lambda: compute_season_metrics(season),
        )
        together(
            self.spark,
            lambda: key_numbers.run(metrics, self._folder(KEY_NUMBERS_DIR)),
            lambda: summary.run(
                metrics, standard.segment_value(season), self._folder(SUMMARY_DIR)
            ),
        )

    def _stages(self) -> dict[str, _Stage]:
        spark, feeds = self.spark, self.feeds
        return {
            "load": _Stage(
                lambda: load.run(feeds, self.output_dir, self.gate),
                lambda: [
                    feeds.fingerprint(schemas.SEASON_FEEDS),
                    feeds.multiline,
                    self.gate,
                ],
                (TABLES_DIR, QUALITY_DIR),
            ),
            "analysis": _Stage(
                self._analyse,
                lambda: [self._edition(TABLES_DIR), self._reports()],
                (RESULTS_DIR, KEY_NUMBERS_DIR, SUMMARY_DIR),
            ),
            "dashboard": _Stage(
                lambda: dashboard.run(self._season(), self._folder(DASHBOARD_DIR)),
                lambda: self._edition(TABLES_DIR),
                (DASHBOARD_DIR,),
            ),
            "report": _Stage(
                lambda: report.run(
                    spark, self._folder(RESULTS_DIR), self._folder(REPORT_DIR)
                ),
                lambda: self._edition(RESULTS_DIR),
                (REPORT_DIR,),
            ),
        }

    def _receipt(self, name: str, inputs: object, outputs: tuple[str, ...]) -> str:
        state = json.dumps([inputs, [self._edition(folder) for folder in outputs]])
        return self._folder(
            f"receipts/{name}-{hashlib.sha256(state.encode()).hexdigest()}"
        )

    def _run_stage(self, name: str, force: bool) -> bool:
        stage = self._stages()[name]
        inputs = stage.inputs()
        if not force and storage.exists(
            self.spark, self._receipt(name, inputs, stage.outputs)
        ):
            log.info("The %s stage is up to date", name)
            return False
        log.info("Running the %s stage", name)
        stage.run()
        storage.write_text(self.spark, self._receipt(name, inputs, stage.outputs), "")
        return True

    def run(self, stop_after: str = STAGES[-1], force: bool = False) -> list[str]:
        """Run stale stages in order and return their names. ``force`` also reruns up-to-date ones."""
        executed_stages = []
        for name in STAGES[: STAGES.index(stop_after) + 1]:
            try:
                if self._run_stage(name, force):
                    executed_stages.append(name)
            except Exception as error:
                raise StageError(name, error) from error
        return executed_stages

    def manifest(self) -> DataFrame:
        """Return the total row count of each stage's stored outputs."""
        spark = self.spark
        weakest_games = report.read_weakest_games(spark, self._folder(REPORT_DIR))
        stage_row_counts = together(
            spark,
            lambda: row_counts(SeasonTables(self._season()), "table_name", "row_count"),
            lambda: query_pack.manifest(spark, self._folder(RESULTS_DIR)),
            lambda: dashboard.manifest(spark, self._folder(DASHBOARD_DIR)),
            lambda: weakest_games.agg(F.count("*").alias("row_count")),
        )
        return union_by_name(
            counts.agg(
                F.lit(stage_no).alias("stage_no"),
                F.lit(name).alias("stage"),
                F.sum("row_count").alias("output_rows"),
            )
            for stage_no, (name, counts) in enumerate(
                zip(STAGES, stage_row_counts, strict=True), start=1
            )
        )
