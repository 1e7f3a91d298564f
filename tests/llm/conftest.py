import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
