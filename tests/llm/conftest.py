import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, words string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents with further columns whose names the operators use themselves."""
    def build(texts, source=lambda k: f"s{k % 3}"):
        rows = [(k, t, "en", source(k), len(t or ""), -1, "x", "y") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)
    return build
