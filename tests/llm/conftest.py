import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        rows = [(*r, "s") if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build
