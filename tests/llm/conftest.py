import pytest

SCHEMA = "doc_id long, text string, id long, value string, weight double"


@pytest.fixture()
def documents(spark):
    """Makes a table of documents; its other columns have names that the
    operators use themselves."""
    def make(texts):
        rows = [(i, t, -i, "x", 1.0) for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, SCHEMA)
    return make
