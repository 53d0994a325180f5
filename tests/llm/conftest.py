"""Small invented tables with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, component_id long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioustrln") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: plain ones, exact and near copies, shared passages, null, empty, blank, non-Latin and very long ones."""
    rng = random.Random(5)
    plain = ["\n".join(sentence(rng, 12) for _ in range(6)) for _ in range(40)]
    passage = "\n".join(sentence(rng, 20) for _ in range(3))
    chain = sentence(rng, 100).split()
    steps = [" ".join([f"new{i}" for i in range(k)] + chain[k:]) for k in range(0, 50, 9)]
    near = [plain[0].replace("\n", " changed\n", 1), plain[0].upper(), plain[1] + " tail"]
    shared = [f"{plain[k]}\n{passage}\n{plain[k + 1]}" for k in range(10, 16)]
    odd = [None, None, "", " \n\t ", "one", "two words", "two words", "\n\n\n", "naïve Ünïcode 日本語 🙂" * 3,
           "x" * 30_000, "again " * 20_000, "a\na\na\na\na"]
    return plain + near + steps + shared + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i, 9.0, -1, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def loose_rows(spark):
    """Rows that keys cannot tell apart: a null id twice, and one row repeated."""
    return spark.createDataFrame([(None, "same words here\nin three\nlines", None, None, None, None, None, None)] * 2
                                 + [(3, "same words here\nin three\nlines", "en", "s1", 1, 1.0, 1, 1)] * 2, SCHEMA)
