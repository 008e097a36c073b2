"""Small made-up documents that the corpus tests share."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Invented text; the same seed gives the same words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, first: int = 0):
    """A documents table with an additional column and null languages and sources."""
    rows = [(first + k, t, None, None, None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
