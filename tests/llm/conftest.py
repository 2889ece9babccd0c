import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Makes a documents table from texts, with a column whose name operators use themselves."""

    def make(*texts, **columns):
        rows = [(i, text, "src", i) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")

    return make
