import random

import pytest

SCHEMA = "doc_id long, text string, id string, text_id int, node string, line string"


def sentence(rng, n):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Invented documents with copies, near copies, shared passages and odd rows; the
    other columns have names that the operators use inside."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(60)]
    passage = sentence(rng, 40)
    near = texts[3] + " " + sentence(rng, 120)
    texts += [texts[0], texts[1], f"{texts[4]} {passage}", f"{passage}\n{texts[5]}\n{passage}", near, near + " tail", "x " + near]
    texts += [None, "", "  \n ", "Ünï cödé 漢字 🙂", "one two", sentence(rng, 20_000), "ab " * 300]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (0, texts[0]), (None, texts[7]), (None, "null id only, with a few words")]
    return spark.createDataFrame([(i, t, "clash", 1, "n", "l") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
