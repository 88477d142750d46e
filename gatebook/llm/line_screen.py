"""Near-duplicate prefilter that counts the word n-grams each line shares with other lines.

N-grams are circular: they wrap from the end of a line to its start. Each n-gram is shuffled once,
as a hash (the ``run`` column), and only shared ones are processed further. Hash collisions can only
increase a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.llm.line_signatures import ANCHOR_BITS
from gatebook.operators.joins import union_by_name

# N-grams take more disk space than the texts, so they are shuffled in multiple passes.
NUM_PASSES = 2
# A line is sampled with probability word count / SAMPLE_WORDS. An n-gram is hot if it occurs at
# least HOT_NGRAM_THRESHOLD times in the sample and is among its MAX_HOT_NGRAMS most frequent.
SAMPLE_WORDS = 1 << 14
HOT_NGRAM_THRESHOLD = 16
MAX_HOT_NGRAMS = 1 << 16


def count_shared_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return an upper-bound ``count`` of the n-grams each ``node`` shares with other lines.

    ``lines`` must have a non-negative ``node``, the normalised text in ``wording``, and a word
    count ``length`` of at least the n-gram size ``width``. Nodes with a count of 0 are omitted.
    """
    hot_ngrams = _find_hot_ngrams(lines, width)
    ngram_window = Window.partitionBy("run")
    is_shared = (F.col("run") < 0) | (
        F.min("node").over(ngram_window) < F.max("node").over(ngram_window)
    )

    def count_for_pass(pass_index: int) -> DataFrame:
        # Assign n-grams to passes by byte length, so only the current pass's n-grams are hashed.
        byte_length = sum(F.octet_length(word) for word in _ngram_words(width))
        ngrams = (
            _explode_ngram_starts(lines, width)
            .filter(byte_length % NUM_PASSES == pass_index)
            .select("node", _ngram_hash(width))
        )
        flagged = _spread(ngrams, hot_ngrams).withColumn("shared", is_shared)
        return scratch.stage(flagged.filter("shared").groupBy("node").count())

    return (
        union_by_name(map(count_for_pass, range(NUM_PASSES)))
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )


def _explode_ngram_starts(lines: DataFrame, width: int) -> DataFrame:
    """Return one row per n-gram ``start``, with the line's ``words`` padded for wraparound."""
    wrapped = F.concat_ws(" ", "wording", F.substring_index("wording", " ", width - 1))
    start = F.explode_outer(F.sequence(F.lit(0), F.col("length") - 1))
    return lines.withColumn("words", F.split(wrapped, " ")).withColumn("start", start)


def _ngram_words(width: int) -> list[Column]:
    return [F.get("words", F.col("start") + offset) for offset in range(width)]


def _ngram_hash(width: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*_ngram_words(width)), 64 - ANCHOR_BITS
    ).alias("run")


def _find_hot_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return the n-grams frequent enough to cause partition skew. They are assumed to be shared."""
    sampled_lines = lines.filter(
        F.pmod(F.xxhash64("node"), F.lit(SAMPLE_WORDS)) < F.col("length")
    )
    ngram_counts = (
        _explode_ngram_starts(sampled_lines, width)
        .groupBy(_ngram_hash(width))
        .count()
        .filter(F.col("count") >= HOT_NGRAM_THRESHOLD)
    )
    return scratch.stage(
        ngram_counts.orderBy(F.desc("count"), "run").limit(MAX_HOT_NGRAMS)
    )


def _spread(runs: DataFrame, hot: DataFrame) -> DataFrame:
    """Replace each hot n-gram hash with a negative key unique to its ``node``, to avoid skew."""
    salted_key = F.when(F.isnull("count"), F.col("run")).otherwise(
        F.bitwise_not("node")
    )
    return runs.join(F.broadcast(hot), "run", "left").select(
        "node", salted_key.alias("run")
    )
