"""Pack tokenized documents into training sequences using best-fit decreasing bin packing."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.skew import add_duplicate_index
from gatebook.llm.tokenizing import ID_BYTES, Encoder
from gatebook.llm.words import add_text_features

PLACEMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    window: int = 2048,
    end_id: int = 1,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    ``tokenizer`` is a JSON definition, as returned by :func:`.tokenizing.read_tokenizer`.
    ``end_id`` is appended to each document. A document is split only if it exceeds the window,
    into full-window chunks and one remainder. Returns one row per chunk:

    - ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens``;
    - ``ids``: the token ids, as little-endian unsigned 32-bit integers;
    - ``sequence_id`` (unique but not consecutive) and the chunk's ``offset`` in that sequence.

    Chunks are hash-partitioned into pools of at most roughly ``pool_pieces``, which are packed
    independently. This bounds task memory and wastes about one window per pool. Ties on length
    are broken by ``doc_id`` and ``start``, so the output is deterministic.

    Null or empty text yields the single token ``end_id``. Duplicate rows are each packed, null
    ``doc_id`` values are kept, other columns are dropped, and empty input yields no chunks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # The byte length of a text is an upper bound on its token count.
    max_chunks = F.sum(F.floor(F.zeroifnull(F.octet_length("text")) / window) + 1)
    num_pools = (docs.agg(max_chunks).first()[0] or 0) // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [("length", "descending")]
        sort_keys += [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        base_id = pool["pool"][0].as_py() << 32
        pool = pool.drop_columns("pool").sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(pool["length"].to_pylist(), window)
        packed = pool.append_column(
            "sequence_id", pa.array(base_id + np.array(sequence_ids))
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    chunks_df = chunk_documents(add_duplicate_index(docs), tokenizer, window, end_id)
    pool_id = F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(num_pools))
    pooled_df = chunks_df.withColumn("pool", pool_id).drop("copy")
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, PLACEMENT_SCHEMA)


def chunk_documents(
    docs: DataFrame, tokenizer: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into full-window chunks and a remainder."""
    encoder = Encoder(tokenizer)
    chunk_bytes = window * ID_BYTES
    end_token = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_chunk(texts: pa.Array) -> tuple[list[int], list[list[bytes]]]:
        encoded = [ids + end_token for ids in encoder.encode(texts)]
        chunks = [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in encoded
        ]
        return [len(ids) // ID_BYTES for ids in encoded], chunks

    tokenized_df = add_text_features(
        docs, "doc_tokens long, pieces array<binary>", tokenize_and_chunk
    )
    other_cols = docs.drop("text").columns
    chunks_df = tokenized_df.select(
        *other_cols, "doc_tokens", F.posexplode("pieces").alias("piece", "ids")
    )
    return chunks_df.select(
        *other_cols,
        (F.col("piece").cast("long") * window).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
        "doc_tokens",
    )


def assemble_sequences(
    packed_df: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``ids``, ``n_tokens`` and ``doc_ids``.

    ``ids`` is padded to ``window`` tokens unless the sequence length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_ids = F.rpad(
        ids, window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the best-fitting sequence; return ids and offsets."""
    tree = CapacitySegmentTree(window)
    sequence_ids, offsets, num_sequences = [], [], 0
    for length in lengths:
        if best_fit := tree.take(length):
            capacity, sequence_id = best_fit
        else:
            capacity = window
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids.append(sequence_id)
        offsets.append(window - capacity)
        if capacity > length:
            tree.put(capacity - length, sequence_id)
    return sequence_ids, offsets


class CapacitySegmentTree:
    """Segment tree of open sequences, with leaves indexed by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so a best-fit lookup takes
    O(log window) time regardless of how many sequences are open.
    """

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, capacity: int, sequence_id: int) -> None:
        """Add an open sequence with the given remaining capacity."""
        self.sequences[capacity].append(sequence_id)
        self._set(capacity, capacity)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(capacity, sequence_id)``; ``None`` if none fits."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        capacity = node - self.leaves
        sequence_id = self.sequences[capacity].pop()
        if not self.sequences[capacity]:
            self._set(capacity, 0)
        return capacity, sequence_id

    def _set(self, capacity: int, value: int) -> None:
        node = self.leaves + capacity
        while node and self.most[node] != value:
            self.most[node] = value
            value = max(value, self.most[node ^ 1])
            node //= 2
