import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, null, empty, blank and very long texts, a null id, a repeated row."""
    base = " ".join(f"word{i} of the story" for i in range(60))
    rows = [
        (1, base, "en", "x"), (2, base, "en", "x"), (3, base.replace("word7 ", "other "), "en", None),
        (4, None, "en", "x"), (5, "", None, "x"), (6, " \n\t ", "de", "x"), (7, "der und die das nicht " * 9, "de", "x"),
        (8, "x" * 50_000, None, "x"), (9, "12 34 !?", "en", "x"), (None, "no id here", "en", "x"),
        (10, "a\nb\nc\nd", "en", "x"), (11, "q\na\nb\nc\nz", "en", "x"), (11, "q\na\nb\nc\nz", "en", "x"),
        (12, "Grüße  aus Köln \U0001F600", "de", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
