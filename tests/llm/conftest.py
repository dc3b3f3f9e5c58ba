import pytest


@pytest.fixture()
def documents(spark):
    """Builds a small table of made-up documents; ids default to 0, 1, 2 and so on."""
    def build(texts, sources=None, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = list(zip(ids, texts, sources or ["a"] * len(texts), ["extra"] * len(texts)))
        return spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    return build
