import os

import pytest

SCHEMA = "doc_id long, text string, lang string, digest_a int, span string, block string, n_tokens string, _size int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table with columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", 1, "x", "y", "z", 2) for i, text in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: null, empty, blank, one letter, very long, repeated, mixed scripts."""
    long = " ".join(f"word{i % 977} of{i % 31}" for i in range(60_000))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, long), (6, long), (7, "A  b\u00a0c <|endoftext|> d's 12\r\n"),
        (8, "Grüße 日本 😀 \u0301x ==== "), (9, "=" * 5000), (10, None), (11, "a"), (None, "no id"),
    ]
