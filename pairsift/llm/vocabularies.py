"""Helpers for locating and reading tokenizer vocabulary files."""

import base64
import os
from pathlib import Path

# Pre-tokenization pattern of GPT-2-style byte-level BPE: splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping from token to rank. Ranks are also the token ids."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}
