"""Small builders of document tables for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def make_docs(spark):
    """A documents table of (doc_id, text) pairs, with columns whose names operators use too."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "web", None if t is None else len(t), 7, "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, id long, key string",
        )

    return build


#: Made up for the tests: nulls, empty and blank texts, repeated rows, ties and odd characters.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \t\n "), (4, "one"), (4, "one"), (None, "one two three four five six"),
    (5, "É x  y \n\n z\n"), (6, "a b c d e " * 30), (7, "a b c d e " * 30), (8, "\n".join(["same line here!"] * 5)),
    (9, "SAME LINE HERE!  \nother"), (10, "long " * 20000), (11, "<|endoftext|> tail  end "), (None, None),
]
