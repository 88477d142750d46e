"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables.
All but the last preserve the input columns, regardless of their names or null values; the first
two remove lines from ``text`` and update ``n_chars`` to match. Every stage processes the full text
of each document and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from gatebook.llm.queries import read_table
from gatebook.llm.stages import fingerprint_files, run_stages
from gatebook.llm.tokenizing import read_tokenizer

INPUTS = ("documents", "benchmark")
OTHER_COLUMNS = "other_columns"


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and remove failing lines from the rest.

    Null and empty texts are rejected. Duplicate rows are kept or dropped together.
    """
    evaluated_df = quality_rules.apply_rules(_pack_other_columns(docs))
    return _unpack_other_columns(
        evaluated_df.filter("kept"), docs, text=F.col("clean_text")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the occurrence with the lowest document ID.

    No rows are dropped, but a text may become empty. Null texts stay null, and duplicate rows
    remain identical.
    """
    return _unpack_other_columns(
        line_dedup.dedup_lines(_pack_other_columns(docs)), docs, text=F.col("text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and empty texts form a single group. Exact duplicate rows are also deduplicated.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(
        _pack_other_columns(docs), benchmark
    )
    return _unpack_other_columns(flagged_df.filter(~F.col("contaminated")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 token IDs.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return packing.pack_documents(docs, read_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    Output goes to ``output_dir`` if given, otherwise to a scratch directory. With ``output_dir``,
    a rerun on unchanged input files skips completed stages, so use a new directory after changing
    a stage or the tokenizer.

    Null and empty texts are dropped in the first stage, and duplicate rows in the third. Nulls in
    other columns are passed through, and empty input produces an empty result.
    """
    if output_dir:
        fingerprint = fingerprint_files(
            spark, [f"{sf_dir}/{name}.parquet" for name in INPUTS]
        )
        run_dir = f"{output_dir}/input-{fingerprint}"
    else:
        run_dir = scratch.new_temp_path(spark, "pipeline")
    return run_stages(STAGES, read_table(spark, sf_dir), sf_dir, run_dir)


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator output cannot overwrite them."""
    other_cols = [_quoted_col(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*other_cols).alias(OTHER_COLUMNS))


def _unpack_other_columns(
    rows: DataFrame, original_df: DataFrame, text: Column | None = None
) -> DataFrame:
    """Reverse :func:`_pack_other_columns`, recomputing ``n_chars`` if a new ``text`` is given."""
    columns = {name: F.col(OTHER_COLUMNS)[name] for name in original_df.columns} | {
        "text": F.col("text")
    }
    if text is not None:
        columns |= {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[columns[name].alias(name) for name in original_df.columns])


def _quoted_col(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))
