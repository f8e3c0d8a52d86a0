"""Small made-up documents with the odd rows that a crawl brings."""

from __future__ import annotations

import random

import pytest

from wonlens.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"
WORDS = [a + b for a in "ba ce di fo gu ha je".split() for b in ("lan", "mer", "nis", "tok", "rup", "É", "서")]


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + draw.choice(("", "", "", ",", ".")) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Nulls, empty and very long texts, copies, near copies, repeated rows, and a column named like one that operators add."""
    draw = random.Random(5)
    texts = [prose(draw, draw.choice((3, 40, 200))) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "One  two", prose(draw, 30_000), texts[3], texts[3].replace(" ", "\n"), texts[3] + "  ", texts[4].upper()]
    texts += [texts[k] + " end" for k in range(10, 20)]
    rows = [(i, t, "en", (None, "a", "B", "é")[i % 4], len(t or ""), 7) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5]]


@pytest.fixture(scope="session")
def odd_rows():
    return odd_documents()


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return tokenizer_file()
