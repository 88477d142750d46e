"""Tokenize batches of texts, caching token ids so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gatebook.llm.ragged import lengths_to_offsets
from gatebook.llm.words import byte_mask, to_binary_array, encode_utf8

ID_BYTES = 4
MEMO_BYTES = 96 << 20
MEMO_ENTRY_OVERHEAD = 120

# A superset of the UTF-8 lead bytes of all Unicode whitespace characters.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# A run of Latin, Greek or Cyrillic letters, which a byte-level pre-tokenizer does not split.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+")

# A byte-level model maps printable bytes to themselves and the rest to code points from 256 up.
_UNPRINTABLE = [
    code for code in range(256) if code == 32 or not chr(code).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code)
    for code in range(256)
)


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local folder, by default ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that matches the ``tokenizers`` library's output but is several times faster.

    A byte-level tokenizer always starts a token at a space before a visible character, and at
    punctuation after a letter. Texts are split into segments at these positions, and each segment's
    ids are cached up to a fixed memory limit. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self.definition = definition
        self.is_byte_level = _is_byte_level(config)
        # Never split inside an added token or just before a space that precedes one.
        self.punctuation = string.punctuation.encode().translate(
            None, b"".join(added_tokens)
        )
        self.invisible = WHITESPACE_LEAD_BYTES + bytes(
            token[0] for token in added_tokens
        )
        self.tokenizer: Tokenizer | None = None
        self.memo: dict[bytes, bytes] = {}
        self.memo_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32, adding no special tokens."""
        utf8_texts = encode_utf8(texts)
        data = b"".join(utf8_texts)
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level:
            is_letter = byte_mask(data, string.ascii_letters.encode())
            is_boundary[:-2] = (
                byte_mask(data, b" ")[:-1] & ~byte_mask(data, self.invisible)[1:]
            )
            is_boundary[1:-1] |= is_letter[:-1] & byte_mask(data, self.punctuation)[1:]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        dictionary_ids = self._ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(dictionary_ids, pa.large_binary()).take(segments.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            segment_offsets.searchsorted(text_offsets), ids
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _ids(self, segments: list[bytes]) -> list[bytes]:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        if self.memo_bytes > MEMO_BYTES:
            self.memo, self.memo_bytes = {}, 0
        memo = self.memo
        tokenize_word = self.tokenizer.model.tokenize

        def encode_and_cache(segment: bytes) -> bytes:
            text = segment.decode(errors="replace")
            if self.is_byte_level and PLAIN_WORD_PATTERN.fullmatch(text):
                ids = [
                    token.id
                    for token in tokenize_word(
                        segment.decode("latin-1").translate(BYTE_ALPHABET)
                    )
                ]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            memo[segment] = packed = struct.pack(f"<{len(ids)}I", *ids)
            self.memo_bytes += len(segment) + len(packed) + MEMO_ENTRY_OVERHEAD
            return packed

        return [
            ids or encode_and_cache(segment)
            for segment, ids in zip(segments, list(map(memo.get, segments)))
        ]


def _is_byte_level(config: dict) -> bool:
    """Return whether pre-tokenization depends only on the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"^\w| ", token["content"])
            for token in config["added_tokens"]
        )
    )
