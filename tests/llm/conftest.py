import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(*row, *(None, None)[: 4 - len(row)], len(row[1] or "")) for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
