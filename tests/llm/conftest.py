import pytest

# Made-up rows for the tests: null, empty, blank, repeated and very long texts.
LONG = " ".join(f"word{i * 7919 % 5003}" for i in range(20_000))
ODD_TEXTS = [None, "", " \n\t ", "12 34 !?", "One.", "One.", "mixed Ünïcode ▁ text \U0001f600", LONG, LONG + " end"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a null id, and columns whose names clash with those that operators add."""
    rows = [(i, text, "en" if i % 2 else None, i, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id at all", "en", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, node string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
