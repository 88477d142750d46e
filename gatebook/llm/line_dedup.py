"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Each line is normalised to lower-cased alphanumeric tokens (*words*) and fingerprinted with a 64-bit
SimHash. Identical lines collapse into one *node*, and :mod:`line_screen` filters out nodes that
cannot have a match. The remaining *candidates* are joined on the pigeonhole blocks of their
fingerprints, and linked if their word-level edit similarity meets the threshold. The first
occurrence in each connected component (*group*) is kept.

Lines with a similarity of 0.8 differ in about 13 bits, so blocks must be short, and joining on a
block alone would put a fixed fraction of all lines in each bucket. The join key therefore also
includes an *anchor*: one of the line's word trigrams, chosen from those with the lowest hashes.

An exact pass follows the fingerprint pass. It applies prefix filtering to the anchors that occur in
multiple groups, selecting each line's rarest anchors, one more than its allowed edits can change.
Similar lines in different groups always share one of these, and are compared regardless of their
fingerprints. High-frequency anchors, such as those of templated lines, are split further by the
rarest words among their lines. Pairs within a group are never fully enumerated, and only texts that
may lose a line are shuffled.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook import scratch, session
from gatebook.llm import line_screen, pigeonhole, sieve
from gatebook.llm import line_signatures as signatures
from gatebook.llm.columns import let, unique_column_name, with_struct_fields
from gatebook.llm.components import connected_components, replace_with_roots
from gatebook.operators.joins import lookup, union_by_name
from gatebook.sources import storage

LINE_KEY_COLUMNS = ("doc_id", "text_hash", "line")
ENTRY_COLUMNS = ("node", "copies", "length", "fingerprint")
# Columns describing an anchor's rank within its line; see _select_rarest_anchors.
RANK_COLUMNS = ("needed", "remaining", "rarer")
# Lines must match under two independent encodings, which gives 40 hash bits per word.
ENCODING_COLUMNS = ("spelling", "second_spelling")
# Approximate number of lines per salted window partition of an anchor.
STRETCH = 256
# Unrelated lines rarely share an n-gram this long, so few candidates pass the prefilter.
SCREENING_NGRAM_SIZE = 4
# Counting and ranking the candidates' anchors is split into passes to limit peak disk usage.
NUM_PASSES = 2
# Lets AQE use a shuffled hash join instead of a sort-merge join when all partitions are small.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Match threshold: lines are linked if 1 - word edits / max word count >= min_similarity."""

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"Expected 0 < min_similarity <= 1, got {self.min_similarity}"
            )

    @property
    def _millionths(self) -> int:
        return round((1 - self.min_similarity) * 10**6)

    @property
    def width(self) -> int:
        """The anchor n-gram size in words, at most three."""
        return self.widest(3)

    def widest(self, max_width: int) -> int:
        """Return the largest n, up to ``max_width``, for which edits cannot change all n-grams."""
        return next(
            (
                width
                for width in range(max_width, 1, -1)
                if width * self._millionths < 10**6
            ),
            1,
        )

    def edits(self, words: Column) -> Column:
        """Return the maximum number of edits allowed for the given word count."""
        edit_rate_ppm = F.lit(self._millionths).cast("long")
        return F.call_function("div", words * edit_rate_ppm, F.lit(10**6)).cast("int")

    def can_link(self, words: Column) -> Column:
        """Return whether a line with this word count can match a non-identical line."""
        return self.edits(words + 1) > 0

    def spoiled(self, words: Column) -> Column:
        """Return the maximum number of a line's anchors that a match can lack, by word count."""
        return self.edits(words * self.width)


@dataclass(frozen=True)
class SearchConfig:
    """Controls which lines are compared first. Affects performance only, never the result.

    Candidate pairs share one of their ``anchors`` lowest-hash anchors and one of the ``blocks``
    fingerprint blocks, and are within Hamming distance ``radius``. Anchors shared by more than
    ``crowd`` lines are considered hot and are split.
    """

    blocks: int | None = 10
    radius: int = 22
    anchors: int | None = 4
    crowd: int = 16

    @property
    def masks(self) -> list[int]:
        """The bitmask of each fingerprint block."""
        return (
            [0]
            if self.blocks is None
            else pigeonhole.masks(self.blocks - 1, self.blocks)
        )


# Ignores fingerprints and directly compares all lines that share an anchor.
EXHAUSTIVE_SEARCH = SearchConfig(blocks=None, radius=64, anchors=None)


def dedup_lines(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first occurrence in each group.

    Adds ``removed_lines``, the sorted, zero-based numbers of the removed lines. Occurrences are
    ordered by ``doc_id`` (nulls first), then by line number; different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    The groups are identical to those from an all-pairs comparison.

    Lines without a letter or digit are always kept. A null text stays null, a text with all lines
    removed becomes empty, and no rows are dropped. Long lines are not truncated. Empty input
    produces empty output. Other columns pass through, except an existing ``removed_lines``.
    """
    spark = docs.sparkSession
    with scratch.short_lived_shuffles(spark), session.overriding(spark, HASH_JOIN_CONF):
        removals = _find_lines_to_remove(docs, likeness, search)
    temp_column = unique_column_name(docs, "removals")
    removed_lines = F.coalesce(temp_column, F.array().cast("array<int>"))
    result = F.struct(
        _remove_lines(removed_lines).alias("text"), removed_lines.alias("removed_lines")
    )
    return with_struct_fields(
        sieve.attach(docs, removals, "lines", temp_column), result
    ).drop(temp_column)


def compute_line_signatures(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the key, ``length``, ``fingerprint`` and ``anchors`` of each line containing a word.

    ``form`` is a 128-bit digest of the line's words in order, and identifies the normalised line.
    """
    return (
        _with_fingerprints(_normalize_lines(docs))
        .select("*", _anchors(likeness))
        .drop("words")
    )


def _find_lines_to_remove(
    docs: DataFrame, likeness: SimilarityConfig, search: SearchConfig
) -> DataFrame:
    """Return the sorted line numbers to remove, as ``lines``, for each affected text."""
    lines_with_ids = _normalize_lines(docs).withColumn(
        "node", F.monotonically_increasing_id()
    )
    with ExitStack() as stack:
        lines = stack.enter_context(scratch.staged(lines_with_ids, storage.CODEC))
        distinct_lines = lines.groupBy("form", "length").agg(
            F.count("*").alias("copies"), F.min("node").alias("node")
        )
        nodes = stack.enter_context(scratch.staged(distinct_lines))
        unstaged_candidates = _find_candidates(lines, nodes, likeness)
        candidates = stack.enter_context(
            scratch.staged(unstaged_candidates, storage.CODEC)
        )
        form_groups = _assign_duplicate_groups(
            nodes, candidates, _LineMatcher(candidates, likeness, search).groups()
        )
        members = scratch.stage(
            lookup(lines, form_groups, ["form"], "inner").select(
                *LINE_KEY_COLUMNS, "group"
            )
        )
    first_occurrences = members.groupBy("group").agg(
        F.min(F.struct(*LINE_KEY_COLUMNS)).alias("keeper")
    )
    return scratch.stage(
        lookup(members, first_occurrences, ["group"], "inner")
        .filter(F.struct(*LINE_KEY_COLUMNS) != F.col("keeper"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def _normalize_lines(docs: DataFrame) -> DataFrame:
    """Return the key, ``form``, ``length`` and ``wording`` of each line containing a word."""
    normalized = F.col("wording")
    digest = F.unhex(F.md5(normalized))
    length = signatures.word_count(normalized)
    return (
        _explode_lines(docs)
        # Using a generator stops Spark from re-evaluating the normalisation in the filter.
        .withColumn(
            "wording", F.explode_outer(F.array(signatures.normalize_line(F.col("raw"))))
        )
        .filter(normalized != "")
        .select(
            *LINE_KEY_COLUMNS, digest.alias("form"), length.alias("length"), normalized
        )
    )


def _with_fingerprints(lines: DataFrame) -> DataFrame:
    """Replace ``wording`` with its hashed ``words`` and their SimHash ``fingerprint``."""
    hashed = lines.withColumn("words", signatures.hash_words(F.col("wording"))).drop(
        "wording"
    )
    return hashed.withColumn("fingerprint", signatures.simhash(F.col("words")))


def _anchors(likeness: SimilarityConfig) -> Column:
    all_anchors = F.transform(
        signatures.circular_ngrams(F.col("words"), likeness.width), signatures.anchor
    )
    distinct_anchors = F.when(
        likeness.can_link(F.col("length")), F.array_distinct(all_anchors)
    )
    return distinct_anchors.otherwise(F.array()).alias("anchors")


def _explode_anchors(
    lines: DataFrame, likeness: SimilarityConfig, *columns: str
) -> DataFrame:
    """Return one row per word position, with the ``anchor`` starting there and ``columns``."""
    exploded = lines.select(
        *columns, "words", F.posexplode("words").alias("start", "word")
    )
    ngram = signatures.ngram_at(F.col("words"), F.col("start"), likeness.width)
    return exploded.select(*columns, signatures.anchor(ngram).alias("anchor"))


def _find_candidates(
    lines: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the nodes that may have a match, with their ``words`` and ``fingerprint``.

    A node is excluded if more of its n-grams are unique to it than the allowed edits can explain.
    """
    length = F.col("length")
    lines, nodes = (
        df.filter(likeness.can_link(length)).withColumn("digest", F.xxhash64("form"))
        for df in (lines, nodes)
    )
    duplicated_nodes = nodes.filter(F.col("copies") > 1)
    maybe_duplicate_lines, unique_lines = sieve.split_by_bitmap_filter(
        lines, duplicated_nodes, "digest"
    )
    maybe_duplicate_nodes, _ = sieve.split_by_bitmap_filter(
        nodes, duplicated_nodes, "digest"
    )
    # Spark would push a semi join below the bitmap filter and shuffle the words of every line.
    text_columns = ("node", "length", "wording")
    deduplicated = maybe_duplicate_lines.select(*text_columns).join(
        maybe_duplicate_nodes.select("node"), "node"
    )
    width = likeness.widest(SCREENING_NGRAM_SIZE)
    with scratch.staged(deduplicated, storage.CODEC) as representatives:
        shared_counts = line_screen.count_shared_ngrams(
            unique_lines.select(*text_columns).union(representatives), width
        )
    candidate_nodes = scratch.stage(
        nodes.join(shared_counts, "node")
        .filter(length - F.col("count") <= likeness.edits(length * width))
        .select("node", "form", "copies")
    )
    prefiltered, _ = sieve.split_by_bitmap_filter(lines, candidate_nodes, "node")
    return _with_fingerprints(
        prefiltered.select(*text_columns).join(candidate_nodes, "node")
    )


def _select_rarest_anchors(
    node_anchors: DataFrame, anchor_counts: DataFrame, *partition_columns: str
) -> DataFrame:
    """Select each line's rarest anchors, so that it shares at least one with every target match.

    ``node_anchors`` has one row per occurrence of an ``anchor`` in a ``node``. A target match
    shares at least ``needed`` of them, all listed with a ``count`` in ``anchor_counts``. Anchors
    are ranked in the same order for all lines, so at least ``needed`` are ``remaining`` from the
    rarest one that a pair shares. ``rarer`` is the preceding anchor in rarest-first order.
    """
    frequency_window = Window.partitionBy("node", *partition_columns).orderBy(
        F.desc("count"), F.desc("anchor")
    )
    rank_exprs = {
        "remaining": F.row_number().over(frequency_window),
        "rarer": F.lead("anchor").over(frequency_window),
    }

    def rank_anchors(pass_index: int) -> DataFrame:
        prefiltered, _ = sieve.split_by_bitmap_filter(
            node_anchors.filter(F.col("node") % NUM_PASSES == pass_index),
            anchor_counts,
            "anchor",
        )
        return scratch.stage(
            lookup(prefiltered, anchor_counts, ["anchor"], "inner")
            .withColumns(rank_exprs)
            .filter("remaining >= needed AND rarer IS DISTINCT FROM anchor")
            .select("node", "anchor", "count", *RANK_COLUMNS)
        )

    return union_by_name(map(rank_anchors, range(NUM_PASSES)))


@dataclass(frozen=True)
class _LineMatcher:
    """Similarity search over a corpus's candidate lines. An *entry* is a (node, anchor) pair."""

    suspects: DataFrame
    likeness: SimilarityConfig
    search: SearchConfig

    def groups(self) -> DataFrame:
        """Return the ``group`` of every candidate ``node``."""
        leading_entries = self._leading_entries()
        components = self._chains(
            self._meetings(leading_entries, leading_entries).filter("node < other_node")
        )
        singleton_groups = self.suspects.select("node", F.col("node").alias("group"))
        groups = scratch.stage(
            replace_with_roots(singleton_groups, "group", components)
        )

        node_anchors = self._rarest_runs(groups)
        is_hot = F.col("count") > self.search.crowd
        if not node_anchors.filter(is_hot).isEmpty():
            split_anchors = self._split_by_rare_words(node_anchors.filter(is_hot))
            components = self._chains(
                self._likely_pairs(self._entries(split_anchors)), groups
            )
            groups = scratch.stage(replace_with_roots(groups, "group", components))
            node_anchors = node_anchors.filter(~is_hot).unionByName(split_anchors)

        exact_matcher = replace(self, search=EXHAUSTIVE_SEARCH)
        cross_group_pairs = exact_matcher._bridging_pairs(
            lookup(node_anchors, groups, ["node"])
        )
        return replace_with_roots(
            groups, "group", self._chains(cross_group_pairs, groups)
        )

    def _chains(
        self, candidate_pairs: DataFrame, groups: DataFrame | None = None
    ) -> DataFrame:
        """Verify pairs and return the connected components of their nodes, or of their groups."""
        pairs = scratch.stage(_deduplicate_pairs(candidate_pairs))
        with scratch.staged(self._spellings(pairs)) as encodings:
            edges = self._verified(pairs, encodings)
            if groups is not None:
                roots = groups.withColumnRenamed("group", "root")
                edges = replace_with_roots(
                    replace_with_roots(edges, "a", roots), "b", roots
                )
            return connected_components(edges)

    def _entries(self, node_anchors: DataFrame) -> DataFrame:
        return lookup(node_anchors, self.suspects.select(*ENTRY_COLUMNS), ["node"])

    def _leading_entries(self) -> DataFrame:
        """Return entries for each candidate's lowest-hash anchors, except unshared and hot ones."""
        max_missing = self.likeness.spoiled(F.col("length"))
        prefix_length = F.least(max_missing + 1, F.lit(self.search.anchors))

        def build_prefix_entries(anchors: Column) -> Column:
            def build_entry(anchor: Column, index: Column) -> Column:
                rank_values = (
                    F.size(anchors) - max_missing,
                    F.size(anchors) - index,
                    F.get(anchors, index - 1),
                )
                rank_fields = [
                    value.alias(name)
                    for value, name in zip(rank_values, RANK_COLUMNS, strict=True)
                ]
                return F.struct(anchor.alias("anchor"), *rank_fields)

            return F.transform(F.slice(anchors, 1, prefix_length), build_entry)

        prefix_entries = F.inline_outer(
            let(F.sort_array(_anchors(self.likeness)), build_prefix_entries)
        )
        entries = scratch.stage(self.suspects.select(*ENTRY_COLUMNS, prefix_entries))
        eligible_anchors = (
            entries.groupBy("anchor")
            .count()
            .filter(F.col("count").between(2, self.search.crowd))
        )
        return scratch.stage(lookup(entries, eligible_anchors, ["anchor"], "left_semi"))

    def _rarest_runs(self, groups: DataFrame) -> DataFrame:
        """Select as anchors each candidate's rarest n-grams that also occur in another group.

        ``count`` is the number of lines that selected the anchor, and is at least two. An anchor
        is dropped if all its lines have the same preceding anchor, since they join on that one.
        """
        group_anchors = _explode_anchors(
            self.suspects.join(groups, "node"), self.likeness, "group"
        )

        def count_cross_group_anchors(pass_index: int) -> DataFrame:
            return scratch.stage(
                group_anchors.filter(F.col("anchor") % NUM_PASSES == pass_index)
                .groupBy("anchor")
                .agg(
                    F.count("*").alias("count"),
                    (F.min("group") < F.max("group")).alias("mixed"),
                )
                .filter("mixed")
                .drop("mixed")
            )

        min_overlap = F.col("length") - self.likeness.spoiled(F.col("length"))
        lines = self.suspects.withColumn("needed", min_overlap)
        node_anchors = _explode_anchors(lines, self.likeness, "node", "needed")
        rarest_anchors = _select_rarest_anchors(
            node_anchors,
            union_by_name(map(count_cross_group_anchors, range(NUM_PASSES))),
        ).drop("count")
        previous_anchor = F.coalesce("rarer", "anchor")
        is_redundant = (F.min(previous_anchor) == F.max(previous_anchor)) & (
            F.count("rarer") > 0
        )
        anchor_stats = rarest_anchors.groupBy("anchor").agg(
            F.count("*").alias("count"), is_redundant.alias("covered")
        )
        eligible_anchors = anchor_stats.filter("count > 1 AND NOT covered").drop(
            "covered"
        )
        return scratch.stage(
            lookup(rarest_anchors, eligible_anchors, ["anchor"], "inner")
        )

    def _may_link(self) -> Column:
        """Check an entry and its ``other_`` entry against the rank, Hamming and length filters."""
        max_edits = self.likeness.edits(F.greatest("length", "other_length"))
        length_diff = F.abs(F.col("length") - F.col("other_length"))
        return (
            F.expr(
                "least(remaining, other_remaining) >= greatest(needed, other_needed)"
            )
            & (F.bit_count(_differing_bits()) <= self.search.radius)
            & (length_diff <= max_edits)
        )

    def _first_shared_block(self) -> Column:
        """Return the index of the first block where two fingerprints match, or null if none do."""
        block_matches = [
            _differing_bits().bitwiseAND(mask) == 0 for mask in self.search.masks
        ]
        return F.coalesce(
            *[F.when(is_match, index) for index, is_match in enumerate(block_matches)]
        )

    def _meetings(self, entries: DataFrame, other_entries: DataFrame) -> DataFrame:
        """Join entries on anchor and fingerprint block, emitting each pair once per anchor.

        Pairs that also share the preceding anchor are skipped, since that anchor covers them.
        """

        def explode_blocks(df: DataFrame) -> DataFrame:
            blocks = F.array(
                *[F.col("fingerprint").bitwiseAND(mask) for mask in self.search.masks]
            )
            exploded = df.select("*", F.posexplode(blocks).alias("block", "bits"))
            return exploded.withColumn("bucket", F.xxhash64("anchor", "block", "bits"))

        other_columns = [
            F.col(name).alias(f"other_{name}") for name in other_entries.columns
        ]
        # Force a sort-merge join: Spark would estimate both sides from their pre-explode size.
        right = (
            explode_blocks(other_entries).select("bucket", *other_columns).hint("merge")
        )
        joined = (
            explode_blocks(entries)
            .join(right, "bucket")
            .filter("(rarer = other_rarer) IS NOT TRUE")
        )
        return joined.filter(
            (F.col("block") == self._first_shared_block()) & self._may_link()
        )

    def _spellings(self, pairs: DataFrame) -> DataFrame:
        """Return the encodings of each ``node`` in ``pairs``, plus a few filter false positives."""
        pair_nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        prefiltered, _ = sieve.split_by_bitmap_filter(self.suspects, pair_nodes, "node")
        encodings = [
            signatures.encode_words_as_chars(F.col("words"), seed).alias(name)
            for seed, name in enumerate(ENCODING_COLUMNS)
        ]
        return prefiltered.select("node", *encodings)

    def _split_by_rare_words(self, hot_anchors: DataFrame) -> DataFrame:
        """Re-key the lines of each hot anchor by the words that are rarest within their cluster.

        Each repeat of a word in a line counts as a distinct token, so a word added to a template
        is rare even if the template also contains it. Anchors with the same hub form one cluster
        (the ``crowd`` column).
        """
        hub = F.min(_hub_sort_key())["node"].alias("crowd")
        hubs = self._entries(hot_anchors).groupBy("anchor").agg(hub)
        members = lookup(hot_anchors, hubs, ["anchor"]).select("node", "crowd")
        members = scratch.stage(members.distinct())
        prefiltered, _ = sieve.split_by_bitmap_filter(self.suspects, members, "node")
        min_overlap = F.col("length") - self.likeness.edits(F.col("length"))
        word_occurrences = scratch.stage(
            # Partitioning by node first lets the word count run without another shuffle.
            members.join(prefiltered, "node")
            .repartition("node")
            .select(
                "node",
                "crowd",
                min_overlap.alias("needed"),
                F.explode("words").alias("word"),
            )
            .groupBy("node", "crowd", "needed", "word")
            .count()
        ).withColumn("use", F.explode(F.sequence(F.lit(1), "count")))
        anchor = F.xxhash64("crowd", "word", "use").alias("anchor")
        node_anchors = word_occurrences.select("node", "crowd", "needed", anchor)
        anchor_counts = scratch.stage(
            node_anchors.groupBy("anchor").count().filter(F.col("count") > 1)
        )
        return _select_rarest_anchors(node_anchors, anchor_counts, "crowd")

    def _likely_pairs(self, hot_entries: DataFrame) -> DataFrame:
        """Pair each node with a hub and a near neighbour, connecting most of a dense cluster."""
        other_entry = F.struct(
            *[
                F.col(name).alias(f"other_{name}")
                for name in (*ENTRY_COLUMNS, *RANK_COLUMNS)
            ]
        )
        salt = F.pmod(F.hash("anchor", "node"), F.ceil(F.col("count") / STRETCH))
        window = Window.partitionBy("anchor", salt).orderBy(
            F.desc("copies"), "length", "node"
        )
        previous_and_first = F.array(
            F.lag(other_entry).over(window), F.first(other_entry).over(window)
        )
        hub = F.min(_hub_sort_key("other_"))["node"]
        nearest = F.min_by("other_node", F.bit_count(_differing_bits()))
        return (
            hot_entries.withColumn("both", previous_and_first)
            .select(*ENTRY_COLUMNS, *RANK_COLUMNS, F.inline("both"))
            .filter(F.col("node") != F.col("other_node"))
            .filter(self._first_shared_block().isNotNull() & self._may_link())
            .groupBy("node")
            .agg(F.array_distinct(F.array(hub, nearest)).alias("partners"))
            .select("node", F.explode("partners").alias("other_node"))
        )

    def _bridging_pairs(self, grouped_anchors: DataFrame) -> DataFrame:
        """Return the candidate pairs that could still merge two of the groups found so far.

        Every such pair has a node outside its anchor's largest group, so only those nodes are
        joined against the rest.
        """
        entries = scratch.stage(grouped_anchors.drop("count"))
        cross_group_anchors = (
            entries.groupBy("anchor", "group")
            .count()
            .groupBy("anchor")
            .agg(
                F.max_by("group", "count").alias("largest"),
                F.count("*").alias("groups"),
            )
            .filter(F.col("groups") > 1)
        )
        members = scratch.stage(
            self._entries(lookup(entries, cross_group_anchors, ["anchor"], "inner"))
        )
        group, other_group, largest_group = map(
            F.col, ["group", "other_group", "largest"]
        )
        pairs = self._meetings(members.filter(group != largest_group), members)
        return pairs.filter((other_group == largest_group) | (group < other_group))

    def _verified(self, pairs: DataFrame, encodings: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) that meet the similarity threshold."""
        for side in "ab":
            side_encodings = encodings.select(
                F.col("node").alias(side),
                F.array(*ENCODING_COLUMNS).alias(f"as_{side}"),
            )
            pairs = lookup(pairs, side_encodings, [side])

        def is_similar(pair: Column) -> Column:
            max_length = F.greatest(F.length(pair.as_a), F.length(pair.as_b))
            return signatures.within_edit_distance(
                pair.as_a, pair.as_b, self.likeness.edits(max_length)
            )

        return pairs.filter(F.forall(F.arrays_zip("as_a", "as_b"), is_similar)).select(
            "a", "b"
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    line = F.posexplode(F.split("text", "\n")).alias("line", "raw")
    return docs.select(*sieve.identity(), "text").select("doc_id", "text_hash", line)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    node_columns = "node", "other_node"
    return pairs.select(
        F.least(*node_columns).alias("a"), F.greatest(*node_columns).alias("b")
    ).distinct()


def _hub_sort_key(prefix: str = "") -> Column:
    """Build a sort key that ranks the *hub* (likely source line) first: most copies, then shortest."""
    copies, length, node = (
        F.col(prefix + name) for name in ("copies", "length", "node")
    )
    return F.struct(-copies, length, node.alias("node"))


def _differing_bits() -> Column:
    return F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))


def _assign_duplicate_groups(
    nodes: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the ``group`` of every ``form`` that may have exact or near duplicates."""
    output_columns = "form", F.col("node").alias("group")
    form_groups = nodes.filter(F.col("copies") > 1).select(*output_columns)
    form_groups = form_groups.union(
        candidates.filter(F.col("copies") == 1).select(*output_columns)
    )
    return replace_with_roots(
        form_groups, "group", groups.withColumnRenamed("group", "root")
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given sorted line numbers from ``text``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0, let(F.split("text", "\n"), join_remaining_lines)
    ).otherwise(F.col("text"))
