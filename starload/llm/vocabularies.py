"""Vocabulary files of trained tokenizers, read once and sent to the tasks as bytes.

A vocabulary file has a fixed size of a few MB, whatever the corpus holds.
"""

from __future__ import annotations

import os
from functools import lru_cache


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the one that the
    environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, all others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return "".join(chr(b) if b in plain else chr(0x100 + others.index(b)) for b in range(256))


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(map(byte_letters().index, token))
