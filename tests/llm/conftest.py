"""Made-up documents with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    base = [sentence(rng, n) for n in (400, 90, 60, 30, 8, 3, 1)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "É\x0bça va", 4: sentence(rng, 20_000)}
    for text in base:
        for edits in (0, 0, 1, 3, 12):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            out[len(out)] = " ".join(words)
    passage = sentence(rng, 70)
    for _ in range(30):
        out[len(out)] = f"{sentence(rng, 40)}\n{passage}  {sentence(rng, 60)}"
    return out


@pytest.fixture
def docs(spark, texts):
    """The texts with other columns, some of whose names the operators use inside."""
    rows = [(i, t, "en", None, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, n_words long")
