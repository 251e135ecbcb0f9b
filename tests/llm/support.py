"""Small test corpora and helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame

from tests.support import to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = ["ka", "ren", "mi", "to", "sul", "an", "ve", "dor", "pi", "ul", "es", "na"]


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


_PASSAGE = generate_text("passage", 70)

# Covers nulls in every column, empty and very long texts, duplicate rows, one id with two texts, and special characters.
EDGE_CASE_ROWS = [
    (5, _PASSAGE, "en", "web"),
    (5, _PASSAGE, "en", "web"),
    (5, f"{generate_text(1, 30)}\n{_PASSAGE}", "en", "web"),
    (9, f"{_PASSAGE}\n\n{_PASSAGE.upper()}\r\n \n{_PASSAGE} more\n", None, "web"),
    (9, f"{_PASSAGE}\n\n{_PASSAGE.upper()}\r\n \n{_PASSAGE} more\n", None, "web"),
    (None, _PASSAGE, "en", None),
    (None, generate_text(2, 60), None, None),
    (None, None, None, None),
    (-3, None, "de", "web"),
    (0, "", "de", "web"),
    (1, " \t\n\x0b\x0c\r", "fr", "web"),
    (2, "one", "fr", "web"),
    (3, "Ünï code ÉÈ 漢字 🙂 \x00 nul\x1f it's <|endoftext|> #*$ ß İ", "fr", "web"),
    (
        2**62,
        "\n".join(generate_text(line, 200) for line in range(150)) + f" {_PASSAGE}",
        "en",
        "books",
    ),
    (7, "ab" * 40_000, "en", "books"),
    (8, "x" + "ab" * 500, "en", "books"),
]


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    return to_tuples(df.select(*columns))


def rank(doc_id: int | None) -> float:
    """Return the sort key for a document id, with nulls last."""
    return float("inf") if doc_id is None else doc_id
