import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, hash string, size int, word string, n int, row int, content string, taken int, run int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text, lang, source) with further columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(*row, *(None,) * (4 - len(row)), "x", 1, "x", 1, 1, "x", 1, 1) for row in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, empty and blank texts, copies, a repeated row, and a very long text."""
    words = random.Random(1).choices(["alpha", "Beta", "gämma", "δ", "12", "x\ty", "e."], k=60_000)
    return [(1, None), (2, ""), (3, " \n"), (4, "same text here"), (5, "same text here"), (5, "same text here"), (None, "same text here"), (7, " ".join(words)), (8, "one"), (9, "émile ▁ \U0001f600\n\n  two")]
