import os

import numpy as np
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def judged_texts() -> tuple[list[str], list[int]]:
    """Different texts of made-up words, and which of them hold made-up insults."""
    random = np.random.default_rng(6)
    words = ["".join(random.choice(list("abcdefghijklmnop"), 7)) for _ in range(400)]
    toxic = [int(k % 5 == 0) for k in range(400)]
    texts = [[*random.choice(words, 40)] for _ in toxic]
    for text, bad in zip(texts, toxic):
        text[20:20 + 2 * bad] = ["zlorgish", "zvimpel"][:2 * bad]
    return [" ".join(text) for text in texts], toxic


@pytest.fixture
def documents(spark):
    """Builds a small table of documents from texts; all texts are made up for the tests."""
    def build(texts, ids=None):
        rows = [(i, t, "en", "site", 0 if t is None else len(t)) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return build
