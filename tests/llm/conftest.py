import pytest

DOCS = "doc_id long, text string, lang string, source string, n_words long, h1 string"


@pytest.fixture()
def documents(spark):
    """Make a documents table of (doc_id, text) pairs with two extra columns whose
    names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "a", 1, "x") for i, t in rows], DOCS)
    return make
