import os
import random

import pytest

#: Extra columns whose names operators also use for their own.
EXTRA = ("node", "bucket", "score", "label", "row", "range", "fingerprint", "class_id", "component", "host", "template")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def sentence(rng, n):
    """Made-up words for the tests."""
    return " ".join(rng.choice(["ka", "Lo", "mi", "tu", "re"]) + rng.choice(["ban", "dor", "fil!", "gé", "h7"]) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts by id, with nulls, empty and very long texts, copies and near copies."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 120))) for i in range(60)]
    words = rows[5][1].split() + sentence(rng, 60).split()
    rows += [(100, " ".join(words)), (101, " ".join([*words[:-1], "other"])), (102, " ".join(words)), (103, " ".join(words))]
    rows += [(110, None), (111, ""), (112, " \n\t "), (113, "one"), (114, "a <|endoftext|> b　  c"), (115, "😀 é '' don't")]
    rows += [(120, sentence(rng, 40_000)), (121, "x" * 200_000), (7, "another text with the same id"), (None, "without an id"), (None, None)]
    return rows + rows[-6:]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None, *[c for c in EXTRA]) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, texts):
    return frame(spark, texts).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]
