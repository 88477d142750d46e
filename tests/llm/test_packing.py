import random
import zlib
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gatebook.llm import queries, tokenizing
from gatebook.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from gatebook.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_sentence,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def expected_pieces(tokenizer, rows, window):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            yield doc_id, start, len(piece), as_bytes(piece), len(ids)


def validate_sequence_lengths(packed_rows):
    """Assert that each sequence's pieces are contiguous and yield its total length."""
    sorted_pieces = sorted(
        packed_rows, key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for _, pieces in groupby(sorted_pieces, key=lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 10_000)
    fragments = [
        *"     \n\t\r\x1c\x85\xa0   　.,|'1éßжλ×東😀",
        "the",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Encoder(read_tokenizer(name))
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(name))
    for size in (0, 1000, 1000):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 20)))
                for _ in range(size)
            ),
        ]
        expected = [
            as_bytes(reference_tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)) == expected


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_selects_fullest_sequence_with_capacity(window):
    rng = random.Random(window)
    remaining_capacity = {}
    lengths = sorted((rng.randint(1, window) for _ in range(400)), reverse=True)
    for length, sequence_id, offset in zip(lengths, *pack_best_fit(lengths, window)):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        assert (
            remaining_capacity.get(sequence_id, window) == best_fit == window - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


def test_packs_every_token_exactly_once(spark, tokenizer):
    rows = [*edge_case_rows(), *((n, random_sentence(n % 37, n)) for n in range(200))]
    pack = partial(
        pack_documents, tokenizer=read_tokenizer(), window=100, pool_pieces=500
    )
    packed_df = pack(make_documents_df(spark, rows))
    packed_rows = packed_df.collect()
    expected = expected_pieces(tokenizer, rows, 100)
    assert sort_rows(piece[:5] for piece in packed_rows) == sort_rows(expected)
    assert max(validate_sequence_lengths(packed_rows)) == 100

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window=100).collect()
    }
    for piece in packed_rows:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        )

    assert sort_rows(
        pack(make_documents_df(spark, rows[::-1], 5)).collect()
    ) == sort_rows(packed_rows)


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    rows = [(1, "again and again")] * 4000
    packed_rows, single_partition_rows = (
        pack_documents(
            make_documents_df(spark, rows, num_partitions),
            read_tokenizer(),
            pool_pieces=100,
        ).collect()
        for num_partitions in (8, 1)
    )
    assert sort_rows(packed_rows) == sort_rows(single_partition_rows)
    assert len(packed_rows) == 4000
    assert len({piece.sequence_id >> 32 for piece in packed_rows}) > 4
    assert max(validate_sequence_lengths(packed_rows)) <= 2048


def test_packs_sample_with_low_padding_overhead(spark, sample_dir, tokenizer):
    rows = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sort_rows(piece[:5] for piece in packed_rows) == sort_rows(
        (*span, zlib.crc32(ids), total_tokens)
        for *span, ids, total_tokens in expected_pieces(tokenizer, rows, 2048)
    )
    lengths = list(validate_sequence_lengths(packed_rows))
    assert max(lengths) == 2048
    assert sum(lengths) > 0.995 * 2048 * len(lengths)
