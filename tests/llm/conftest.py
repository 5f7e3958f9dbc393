import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts (None for NULL), with extra columns of clashing names."""
    def make(*texts, sources=None):
        rows = [(i, t, "en", (sources or {}).get(i, "s"), len(t or ""), "x", 1.5, 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                           "ids string, block double, n_tokens int")
    return make
