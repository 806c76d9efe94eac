import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table; extra columns have names that the operators use themselves."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", source, None, "x", 5) for i, text, source in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, score int")
    return build
