"""Where tokenizer files lie: the folder named by the environment variable TOKENIZER_DIR."""

from __future__ import annotations

import os


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
