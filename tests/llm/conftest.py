import pytest

TEXT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Documents from texts; ids count from 0, and a column has a name that operators use themselves."""

    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, "made up", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, TEXT).withColumnRenamed("source", "id")

    return make
