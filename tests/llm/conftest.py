import os

import pytest

#: Made up for the tests: empty and blank texts, repeated rows and ids, missing values,
#: very long texts, other scripts, and columns named like those that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, shard string, _row int"
GOOD = " ".join(f"word{i} and thing{i * 7 % 101}" for i in range(60))
ODD = [
    (1, GOOD, "en", "a", 5, "x", "y", "z", 1),
    (1, GOOD, "en", "a", 5, "x", "y", "z", 1),
    (2, GOOD.replace("word3 ", "WORD3\t"), None, None, None, None, None, None, None),
    (None, "It is\n\nall   the same — 東京 ÄÖ é \U0001f600\x00\x1c　▁ end", "de", "b", 1, None, "", "", 2),
    (3, None, None, "a", None, None, None, None, None),
    (None, None, None, None, None, None, None, None, None),
    (4, "", "en", "a", 0, "", "", "", 0),
    (5, " \n\t \n", "en", "b", 4, "", "", "", 0),
    (6, "one", "en", "b", 3, "", "", "", 0),
    (7, "same words " * 30_000, "en", "b", 1, "", "", "", 0),
    (8, "x" * 300_000, "en", "b", 1, "", "", "", 0),
    (9, "line of text\n" * 3000, "fr", "c", 1, "", "", "", 0),
    (-5, GOOD + " More.\r\nLast line", "en", "a", 5, "x", "y", "z", 1),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def documents(spark, small):
    """The documents of the smallest tables as rows."""
    return spark.read.parquet(f"{small}/documents.parquet").collect()
