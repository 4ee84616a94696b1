"""Tokenizer file loading. Files are read on the driver and shipped to the executors."""

from __future__ import annotations

import base64
import os
import sys
from functools import cache
from pathlib import Path

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and
# whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A token's rank is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def find_newer_unicode_chars() -> str:
    """Return the letters and digits that ``regex`` recognizes but tiktoken's Unicode version lacks."""
    letter_or_digit = r"[\p{L}\p{N}]+"
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    regex_chars = "".join(
        regex.findall(letter_or_digit, code_points.decode("utf-32-le", "ignore"))
    )
    # An encoding drops any text its pattern does not match, so a round trip reveals the difference.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=letter_or_digit, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars).difference(
                encoding.decode(encoding.encode_ordinary(regex_chars))
            )
        )
    )
