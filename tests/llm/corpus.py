"""Small synthetic corpora for tests."""

import random

from signalflow.llm.tables import SCHEMAS
from tests.support import make_df

SYLLABLES = "ba be co da fi go hu ja ke lo mi no pu ra se ti vo wa xe zu".split()
WORDS = [a + b + c for c in ("", *SYLLABLES) for b in SYLLABLES for a in SYLLABLES]
FREQUENCIES = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "key row id size score words tokens label weight copies rank place spans bytes point"


def generate_text(seed, num_words):
    """Generate random sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, FREQUENCIES, k=num_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\n ", "en", None, 4),
    (4, generate_text("twice", 60), "en", "web", 1),
    (4, generate_text("twice", 60), "en", "web", 1),
    (5, generate_text("twice", 60), "de", "books", 1),
    (None, generate_text("no id", 60), "en", "web", 1),
    (-7, "Ünï 漢字 🙂 a\x00b", None, None, -3),
    (
        2**63 - 1,
        generate_text("long", 30_000) + " " + "x" * 50_000,
        "en",
        "books",
        2**40,
    ),
]


def make_documents(spark, rows):
    """Build a documents DataFrame from texts (assigned IDs from 0) or tuples of leading columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, SCHEMAS["documents"], rows)


def odd_documents(spark):
    """Build a DataFrame of `EDGE_CASE_ROWS` with extra columns to test for name collisions."""
    return make_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'mine' {name}" for name in CONFLICTING_COLUMNS.split())
    )
