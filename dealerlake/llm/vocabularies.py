"""Tokenizer path resolution. Files are read on the driver and shipped to the executors with the tasks."""

import os
from pathlib import Path


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
