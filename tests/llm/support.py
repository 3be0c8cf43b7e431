"""Synthetic documents for the corpus tests, and pure-Python reference versions of the shared definitions."""

import os
import random
import re

import pytest

from filmstrata.llm.corpus import SCHEMAS
from filmstrata.session import create_metadata_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é".split()

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row key kept size rank payload group level rest digit pattern draw bucket positions features trusted row_no "
    "unit count score n_words rejected_by segments template ids signature node document leader links host_share"
).split()


def split_words(text):
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def split_lowercase_words(text):
    return (text or "").encode().lower().split()


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and very long texts, duplicates, and a non-unique ID."""
    long_text = generate_text("long", 30_000)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\v\f\r", "a"),
        (4, "One", "b"),
        (5, "ÀB\u00a0c 🏮\u2028\x00 ▁x  AB", "b"),
        (6, generate_text(6), "b"),
        (6, generate_text(6), "b"),
        (6, generate_text(7), "c"),
        (None, generate_text(6), None),
        (None, generate_text(8), "c"),
        (None, None, None),
        (-(2**63), long_text, "a"),
        (2**63 - 1, long_text + " end", "c"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    padded_rows = [
        (doc_id, text, None, source[0] if source else None, None)
        for doc_id, text, *source in rows
    ]
    return create_metadata_df(spark, padded_rows, SCHEMAS["documents"])


def with_clashing_columns(df):
    extra_columns = [f"'extra' AS {name}" for name in CLASHING_COLUMNS]
    return df.selectExpr("*", *extra_columns, "map('a', 1) AS `odd.name`")
