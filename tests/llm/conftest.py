"""Rows for the text operators. All texts, credentials and personal data here are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b + c for a in ("ba", "de", "ki", "lo", "mu", "na") for b in ("r", "st", "n", "l") for c in ("a", "en", "i", "o")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated, and text beyond ASCII."""
    return [None, "", " ", "\n\n", "x", "İstanbul École x \U0001f600 naïve", prose(1, 30_000), "a" * 50_000,
            *[prose(2, 60)] * 3, "same words " * 200, prose(3, 40) + "\n" + prose(3, 40)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with a null id and a repeated row."""
    rows = [(i, text, None if i % 3 else "en", "s", None) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(4, 50), None, None, 1)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
