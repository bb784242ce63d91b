import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.exit(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TOKENIZER_DIR"])
