"""Helpers for running NumPy code over blocks of texts and for vectorized word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gatebook.llm.columns import text_or_empty, with_struct_fields
from gatebook.llm.ragged import lengths_to_offsets

# Separator sets. Non-ASCII bytes never separate words.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class WordArray:
    """The UTF-8 words of several texts; text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array over ``data``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes, *, lower: bool = True) -> WordArray:
    """Split texts on runs of ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    utf8_texts = encode_utf8(texts)
    data = b" ".join([b"", *utf8_texts, b""])
    is_separator = byte_mask(data, separators)
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    packed = data.translate(bytes(range(256)).lower() if lower else None, separators)
    text_starts = lengths_to_offsets([len(text) + 1 for text in utf8_texts])
    return WordArray(
        to_binary_array(packed, lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, text_starts),
    )


def join_with_spaces(words: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Join words with single spaces, adding a leading and a trailing space.

    Also returns the offsets of the spaces: word ``i`` lies between offsets ``i`` and ``i + 1``.
    """
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    space_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    return b" %b " % joined if len(words) else b" ", space_offsets


def lookup_vocab_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield blocks of whole texts, each exceeding ``block_bytes`` by less than one text."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    block_starts = np.flatnonzero(
        np.diff(text_offsets // block_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(block_starts, [*block_starts[1:], len(texts)]):
        yield texts[start:end]


def add_text_features(
    docs: DataFrame,
    schema: str,
    extract_features: Callable[[pa.Array], Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns, computed by ``extract_features`` on blocks of non-null texts.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def extract_batch_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in blocks(texts, block_bytes):
                columns = zip(extract_features(block), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        docs, F.arrow_udf(extract_batch_features, struct_type)(text_or_empty())
    )
