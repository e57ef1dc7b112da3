import pytest


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts, in several partitions, with a column whose name an operator uses inside."""

    def make(texts, ids=None, partitions=3):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "x", 7) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, freq long").repartition(partitions)

    return make


# Made up for the tests: odd texts that every operator has to take.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "one",
    "one",
    "The quick brown fox  jumps over the lazy dog.\n\nIt's 42, isn't it?",
    "x" * 5000,
    "äöü ß 你好 世界 👍🏽   \x85 \x1c end",
    "a<|endoftext|>b <|endoftext|> c",
    "  leading and trailing   \n",
    "word " * 3000,
]


@pytest.fixture(scope="session")
def odd_documents(make_documents):
    return make_documents(ODD_TEXTS)
