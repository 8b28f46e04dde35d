import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def as_docs(spark):
    """Return a factory that builds a ``(doc_id, text)`` DataFrame. Ids default to a sequence starting at 0."""

    def make_docs_df(texts, ids=None):
        ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
        return spark.createDataFrame(
            pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
        )

    return make_docs_df
