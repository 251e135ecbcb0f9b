"""Path resolution for the vocabulary files of public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default `$TOKENIZER_DIR`). Only the driver reads it; tasks get a copy."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return Path(folder, name)
