"""Made-up documents for the text preparation operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, source string, row_key string, set_id string, line_id string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Random texts with copies, near copies, odd white space, ties, repeated
    rows and ids, NULLs, empty texts and a long one; all made up for the test."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows: list[tuple[int | None, str | None]] = [(i, "\n".join(make(rng.randint(1, 60)) for _ in range(rng.randint(1, 4)))) for i in range(60)]
    for i in range(60, 90):
        parts = rows[i - 60][1].split(" ")
        parts[rng.randrange(len(parts))] = rng.choice(["changed", "Case", ""])
        rows.append((i, " ".join(parts)))
    rows += [(90, rows[0][1]), (90, make(40)), rows[5], rows[5], (91, None), (92, ""), (93, " \t\n"), (94, "two words"), (95, "words two"),
             (None, rows[7][1]), (96, make(9000)), (97, "A\x0bB c É x"), (98, "a\x0bb C É X")]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts among columns that clash with names used inside operators."""
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in texts], COLUMNS)
