"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdeinorstu", k=rnd.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and blank texts, a very long one, copies, repeated rows and rows without an id."""
    base = sentence(1, 120)
    rows = [(1, base, "en", "a", 5), (2, base.replace(" ", "\n"), "en", "a", 5), (3, f" {base} ", "en", "b", None),
            (4, None, "en", "a", None), (5, "", None, None, 0), (6, " \n\t", "xx", None, 3), (7, "one word", "en", "a", 8),
            (8, "ONE word", "en", "a", 8), (9, sentence(2, 30_000), "en", "a", 1), (10, "x" * 200_000, "en", "c", 1),
            (11, base.upper(), "en", "é", 5), (12, base + " end", "en", "a", 5),
            (13, sentence(3, 60), "de", "b", 5), (13, sentence(3, 60), "de", "b", 5), (None, sentence(4, 60), "fr", "b", 5)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
