"""Small tables of made-up texts, odd rows included, for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "ru", "sta", "ver", "zu") for b in ("n", "rel", "to", "mar", "ki", "os")]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts by id: plain ones, exact and near copies, shared passages, empty and null."""
    pick = random.Random(5)

    def words(n: int) -> list[str]:
        return [pick.choice(WORDS) + pick.choice(["", "", ",", "X"]) for _ in range(n)]

    rows: dict[int, str | None] = {i: " ".join(words(pick.choice([3, 40, 120, 400]))) for i in range(60)}
    passage = " ".join(words(50))
    for i in range(60, 70):
        rows[i] = f"{' '.join(words(20))}\n{passage}\t{' '.join(words(30))}"
    base = words(300)
    for i in range(70, 90):
        near = list(base)
        near[pick.randrange(300)] = f"edit{i}"
        rows[i] = " ".join(near)
    rows |= {90: rows[3], 91: rows[3], 92: None, 93: "", 94: " \n\t ", 95: "one", 96: "one", 97: "ki ki " * 200, 98: "漢字 é É ▁x"}
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "a", 1, 0.5) for i, t in texts.items()],
                                 "doc_id bigint, text string, source string, n bigint, score double")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
