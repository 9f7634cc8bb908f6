import pytest

LONG = "long words repeat here " * 4000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd rows: nulls, empty and very long texts, repeats, and columns named like working columns."""
    rows = [
        (1, "the quick brown fox jumps over the lazy dog", "a"), (2, "the quick  brown\tfox jumps over the lazy dog", "b"),
        (3, None, "a"), (4, "", None), (5, " \n ", "b"), (6, LONG, "a"), (7, LONG, "a"), (8, "solo", "c"),
        (None, "no id but a text", "c"), (None, None, None), (9, "ünï çødé 字 and more words to fill it", "b"),
        (10, "repeated row", "a"), (10, "repeated row", "a"), (11, "The Quick Brown Fox jumps over the lazy dog", "a"),
    ]
    extra = [(*r, i, "x", i % 2, None, 1.5) for i, r in enumerate(rows)]
    return spark.createDataFrame(extra, "doc_id long, text string, source string, row int, value string, label int, copies string, size double")
