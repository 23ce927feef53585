"""Loads pretrained tokenizer files. Their contents are shipped to executors with the tasks."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_MODEL_FILE = "byte_bpe_50k.json"


def read_vocabulary(path: str) -> bytes:
    """Read the file at `path`, resolving relative paths against `TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
