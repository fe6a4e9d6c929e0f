import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, spans string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source), with extra columns named like results."""
    def build(rows):
        full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or ""), "x", "y", "z") for row in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long and repeated texts, and a null id; all made up."""
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(60000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, "one two three"), (5, "one two three"), (6, "One two three"),
            (7, "é" * 5000), (None, "one two three"), (8, "a\x0bb\x0cc\x1cd e")]
