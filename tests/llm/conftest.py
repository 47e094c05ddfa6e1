import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component_id string, n_removed string, score string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with copies, edited copies, odd white space, junk and gaps."""
    rng = random.Random(3)
    plain = [sentence(rng, 60) + ".\n" + sentence(rng, 30) for _ in range(12)]
    words = plain[0].split(" ")
    edited = " ".join([*words[:20], "other", *words[21:]])
    return [*plain, plain[0], edited, plain[1], None, "", "  \n\t ", "one", "a b", "x" * 5000, "é　ß \x1f 漢字 🙂 a\r\nb",
            "the the " * 300, sentence(rng, 10) + "\n" + plain[2] + "\n" + sentence(rng, 5), plain[3].upper(), plain[4] * 40]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with ids out of order, a repeated row, a row without id, and columns
    named like results."""
    rows = [(i * 7 % 101, t, "en", "c", "r", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[5], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
