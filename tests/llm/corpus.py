"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows, num_partitions=2):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    padded_rows = [
        (row[0], row[1], row[2] if len(row) > 2 else None, None, None) for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, num_partitions), SCHEMA
    )


def words(count, seed, alphabet=string.ascii_lowercase):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_sentence(word_count, seed, alphabet=string.ascii_lowercase):
    """Generate a sentence of random words."""
    return " ".join(words(word_count, seed, alphabet)) + "."


def edge_case_rows():
    """Return rows with nulls, empty and long texts, unusual whitespace, duplicate IDs and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c \n"),
        (903, "One"),
        (904, "ÉCOLE École école   İ ß 東京 😀😀 \x00 a\x1cb\r\nLast line\n"),
        (905, "\n".join(random_sentence(60, seed) for seed in range(1000, 1500))),
        (906, "x" * 50_000),
        (907, random_sentence(70, "twice")),
        (907, random_sentence(70, "twice")),
        (908, random_sentence(55, "one text")),
        (908, random_sentence(56, "and another")),
        (None, random_sentence(57, "no id")),
        (-5, "so so so so so"),
    ]


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text):
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_words(text):
    """Tokenize ASCII-lowercased text into runs of digits, letters and non-ASCII characters."""
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def find_connected_components(nodes, has_edge):
    """Map each node to its connected component by brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left in components:
        for right in components:
            if components[left] is not components[right] and has_edge(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
