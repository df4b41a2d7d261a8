import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: null, blank, one-word, very long and repeated ones."""
    long = " ".join(f"word{number}" for number in range(30_000))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", None), (4, "one", "en", "a"), (5, long, "en", "b"),
            (5, long, "en", "b"), (6, "12345 !!!", None, "b"), (7, "one", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Columns whose names the operators use themselves.
    for name in ("size", "score", "words", "key", "votes", "n_tokens", "component", "seed", "quality", "target"):
        docs = docs.selectExpr("*", f"'other' AS {name}")
    return docs
