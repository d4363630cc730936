"""Small made-up documents with the odd cases that every corpus operator has to take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, drop string, ids string"


def sentence(seed: int, n: int = 60) -> str:
    words = "river stone light market garden winter copper window signal harbour velvet orchard thunder meadow".split()
    chosen = random.Random(seed)
    return " ".join(chosen.choice(words) + chosen.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = sentence(1)
    made = {i: sentence(i) + "\nA line that several documents have in common.\n" for i in range(10, 16)}
    made |= {1: base, 2: base, 3: base + " once more", 4: None, 5: "", 6: " \n\t\n", 7: "word", 8: "12345 !!", 9: "été 🎉 naïve x"}
    return made | {20: "  A LINE that several documents have in common.", 21: sentence(21, 30_000)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Columns named like the operators' own ones are there to clash."""
    return spark.createDataFrame([(i, t, "en" if i % 4 else None, None, None, "x", None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    def read(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read
