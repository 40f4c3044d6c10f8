import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a small table of documents from texts, or from (doc_id, text) pairs."""

    def build(*texts, source="a"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, source, None if t is None else len(t)) for i, t in pairs], SCHEMA)

    return build


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


#: Made-up texts that stress an operator: missing, empty, blank, unusual white space, other scripts, one very long word.
ODD_TEXTS = (None, "", " \n\t ", "one", "a b c", "tab\tand\vfeed\fhere\r\n", "naïve Ünïcode ☃☃ 𠮷 文字", "two  spaces   three",
             "x" * 50_000, "end with space ", " <|endoftext|> is text", "word " * 3000)


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
