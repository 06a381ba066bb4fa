import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd():
    """Folder of small tables with nulls and repeated rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
