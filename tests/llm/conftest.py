import os
import random

import pytest

ODD = [(1, None), (2, ""), (3, "  \n \n"), (4, "A"), (5, "123 456"), (6, "ß é 漢字 ▁x"), (7, "x" * 50_000),
       (8, "same words here again\n" * 40), (8, "same words here again\n" * 40), (None, "no id at all")]


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences from a small vocabulary, as (doc_id, text)."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(800)]
    return [(100 + i, "\n".join(" ".join(draw.choices(vocabulary, k=20)) for _ in range(6))) for i in range(40)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with columns whose names clash with those the operators add."""
    rows = [(i, t, None if i == 4 else "en", "row", 1) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, template string, line int")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
