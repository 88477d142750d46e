"""Run corpus stages sequentially with checkpoints, so an interrupted run loses only one stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.sources.editions import VersionedDirectory

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run stages in order, writing each result as Parquet under ``<output_dir>/<name>``.

    Each stage reads the previous stage's output. The run resumes at the first stage without a
    complete result, so an output directory must be used for only one input; see
    :func:`fingerprint_files`. A stage's temporary tables are removed as soon as it ends, whether
    it succeeded or not.
    """
    spark, should_run = docs.sparkSession, False
    for name, stage in stages:
        stage_output = VersionedDirectory(spark, f"{output_dir}/{name}")
        should_run = should_run or stage_output.latest() is None
        if should_run:
            log.info("Running the %s stage", name)
            with scratch.scope(spark), stage_output.draft() as path:
                stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(stage_output.current())
    return docs


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten.

    Only file paths, sizes and modification times are read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    digest = F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return files_df.agg(F.format_string("%016x", digest)).first()[0]
