"""Small tables for the training-text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars long, label string"


def prose(rng: random.Random, words: int) -> str:
    """Invented words, so that texts only share what a test makes them share."""
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Invented texts: null, empty, blank, short, long, repeated, edited and sharing a passage."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 70)
    edited = base.split()
    edited[60] = "changed"
    texts = [None, "", " \n\t ", "one", "ONE", "one two three", base, base, base.replace(" ", "  ", 3), " ".join(edited), base.upper()]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 30)}" for _ in range(4)]
    texts += ["a" * 3000, "a" * 700, "é ß 𝒳  x's don't 12,5 <|endoftext|>  \n\n z", "la " * 900, prose(rng, 5000)]
    return dict(enumerate(texts, start=3))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in odd_texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
