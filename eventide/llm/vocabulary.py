"""Encoding with public byte-pair tokenizer files."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How ids are stored.
ID = np.dtype("<u4")
#: How byte-level vocabularies split a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters on which libraries may differ in what a letter is, and the start of special tokens.
UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa0-ɏ]|<\\|")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the folder, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding; one per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def as_bytes(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, dtype=ID).tobytes()


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable bytes stand for themselves; the others have the letters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary, as the tokenizers library gives them.

    Plain Latin text takes a faster route with the same result; the library
    itself encodes the rest.
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        letter = byte_letters()
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(letter.get, t)): i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if UNUSUAL.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def token_starts(self, text: str) -> list[int]:
        """Where tokens start, but for the first one and those that start within a character."""
        places = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return [start for (_, end), (start, _) in zip(places, places[1:]) if end <= start]


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per file and Python process."""
    return ByteLevelEncoder(path)
