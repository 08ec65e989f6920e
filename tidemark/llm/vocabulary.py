"""Byte-level tokenizer files: their content, and the byte that each letter of a token stands for."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    The driver reads it once and broadcasts it, so executors need no such file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def byte_letters() -> list[str]:
    """The letter for each byte: printable Latin-1 characters stand for themselves, the rest for 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in plain else next(others) for b in range(256)]
