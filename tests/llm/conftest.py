import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up documents: nulls in every column, blank, long and repeated texts, and a repeated row."""
    prose = "The cat sat on the mat and looked at the dog.\nIt was a fine day for all of them.\n"
    rows = [
        (1, prose, "en", "b", 10),
        (2, prose, "en", "b", 10),
        (3, prose + "One more line.", None, None, None),
        (4, None, None, "a", None),
        (5, "", "en", "a", 0),
        (6, " \t\n\n ", "en", "a", 5),
        (7, "Ein Hund und die Katze.\r\nDas ist ein \U0001f600 Tag é e\u0301.", "de", "a", 3),
        (8, "und der Hund ist da " * 30_000, "de", "c", 1),
        (9, "x" * 50_000, "de", "c", 1),
        (10, "### $$$ !!!", "en", "é", 1),
        (None, "No id here, but words there are.", "en", "b", 7),
        (11, "twice", "en", "b", 5),
        (11, "twice", "en", "b", 5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(odd):
    """The same with extra columns that are named like the operators' own."""
    names = "size key slice copies row target cleaned fingerprint component_id position text_hash label score kept own next run extra n".split()
    return odd.withColumns({name: F.lit("mine") for name in names})
