"""Tokenizer loading helpers. Files are read once and broadcast, so executors need no local copy."""

import os
from collections.abc import Iterator
from pathlib import Path

from tokenizers import Tokenizer

# Strings per tokenizer call. Limits memory, as Encoding objects are far larger than their ids.
ENCODE_BATCH_SIZE = 4096


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_strings(tokenizer: Tokenizer, strings: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(strings), ENCODE_BATCH_SIZE):
        batch = strings[start : start + ENCODE_BATCH_SIZE]
        yield from (
            e.ids for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
