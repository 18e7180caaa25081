"""Small synthetic corpora and helpers for the tests."""

import os
import random
from pathlib import Path

from docferry.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Input column names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "size key node root kept score row pattern draw copies shard position document words label part".split()

_STOP_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def sample_tables_at_scale(scale):
    """Return the sample data directory for a scale factor, for tests that need more training data."""
    return str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))


def generate_words(count, seed):
    """Generate prose-like words: about a third are stop words, and the rest have one to three syllables."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(count)
    ]


def prose(count, seed):
    return " ".join(generate_words(count, seed))


def replace_random_words(text, num_edits, seed):
    """Return the text with randomly chosen words replaced by unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É",
    "é",
    "a\x00 a\x00\x00 b\x1c c d 📦",
    "<|endoftext|> #*$%&|<> don't  stop.\r\ndon't  stop.\r\n\n \n \ndon't  stop.",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "go " * 200,
    prose(150_000, "long"),
]

# One row per edge-case text, followed by null IDs, a duplicate ID and fully duplicated rows.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, prose(60, 1)),
    (None, None),
    (3, prose(60, 2)),
    *[(99, prose(60, 3))] * 3,
]
