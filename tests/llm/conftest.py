import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    """Folder of tokenizer files; TOKENIZER_DIR must name it."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows.  The extra columns
    carry names that operators use inside."""
    def make(rows):
        rows = [(*r, *(None, None)[:4 - len(r)], "x", 1) for r in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, id string, n int")

    return make


#: Texts that are made up for these tests: null, empty, blank, marks, other scripts, repeats.
ODD_TEXTS = [None, "", " ", "\n\t\x0b\x0c\r", "word", "Word", "a b", "a  b\n", "…", "日本語 テキスト",
             "é é ﬁ", "<|endoftext|> <s> ▁", "x y z", "the cat sat " * 30,
             "the cat sat " * 30, "\U0001F600 " * 5, "1,234.5 don't 'quoted' (a|b)", "0" * 3000]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([(i, t) for i, t in enumerate(ODD_TEXTS)])
