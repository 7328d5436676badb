"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from functools import cache

from tokenizers import Tokenizer

from loadquay.llm.vocabularies import get_tokenizer_path
from tests.support import make_dataframe

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zü", "pri", "ent", "or"]
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "ΟΔΟΣ İstanbul J̌ é   \u0085 \x00 \x1c 日本語のテキスト 😀😀 ﬁ ß ǅ",
    "it's <|endoftext|> a<|startoftext|>b  <|ENDOFTEXT|> we'll 12345 ''s ²½ ­×",
    "x" * 5_000,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with edge cases, a very long text, duplicates and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 60_000)], 1000))
    return [*rows, rows[4], rows[0], (None, generate_text("no id", 30)), (None, None)]


def make_documents(spark, rows, clashing=()):
    """Build a multi-partition documents DataFrame with an extra column per name in ``clashing``."""
    docs = make_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in clashing))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def connected_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component. ``edges`` are index pairs."""
    labels = [(value is None, value or 0) for value in ids]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [None if is_null else value for is_null, value in labels]


@cache
def library_tokenizer(file_name):
    return Tokenizer.from_file(get_tokenizer_path(file_name))


def reference_token_ids(file_name, text):
    return library_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


def make_labelled_texts(ids):
    """Return ``(doc_id, text, toxic)`` rows. Texts whose ID is divisible by 4 end in two insults."""
    insults = ["blockhead", "numbskull", "dimwit"]
    rows = []
    for doc_id in ids:
        toxic_words = (
            random.Random(doc_id).sample(insults, 2) if doc_id % 4 == 0 else []
        )
        rows.append(
            (
                doc_id,
                " ".join([generate_text(doc_id, 60), *toxic_words]),
                int(bool(toxic_words)),
            )
        )
    return rows
