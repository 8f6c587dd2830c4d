import pytest

#: Made-up rows for the tests: nulls, empty and blank texts, repeated rows, ids that repeat, ties.
LINE = "the quick brown fox jumps over the lazy dog and runs away again"
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (None, LINE), (4, LINE), (4, LINE), (5, LINE + "\n" + LINE), (5, "other words"),
    (6, "Zoë ☃ " * 400), (7, "word"), (8, "a b"), (9, "\x00\x01 \u2028 x"), (10, "x" * 70_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with an extra column whose name clashes with those that operators add."""
    rows = [(i, t, "s" if t else None, 1, 2) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, key int")
