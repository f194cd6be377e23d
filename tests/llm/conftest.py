"""Small document tables.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, size string, cluster int"
BODY = " ".join(f"word{i}" for i in range(60))
NEAR = BODY.replace("word30", "other")
LINES = "first line here\nsecond line here\nthird line here"


def documents(spark, texts):
    """Rows with these texts, NULL languages and sources among them, and
    columns whose names clash with those that operators use."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", None)[i % 2], None, i % 4, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    long = " ".join(f"w{i % 7919}" for i in range(60_000))
    return [BODY, None, "", " \t\n", BODY, NEAR, "one", "one two", f"{LINES}\ntail", f"head\n{LINES}", long,
            BODY.replace(" ", "\n"), "Ünï 日本 \u2003😀 <|endoftext|>", "the same " * 40, "\n\n\n\n", "one", "ONE two"]
