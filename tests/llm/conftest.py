import os

import pytest

from shiftbook.llm.pieces import tokenizer_json


@pytest.fixture(scope="session")
def tokenizer():
    return tokenizer_json()


@pytest.fixture(scope="session")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
