"""Linear-time byte-level BPE encoding and decoding.

Merging pairs by rank yields the unique token sequence in which all adjacent tokens are
*compatible*: encoding their concatenated bytes gives exactly those two tokens. The encoder
therefore performs no merges. It finds the longest match at each position with an automaton over
the vocabulary, falls back to shorter prefixes if that match is incompatible, and backtracks to
the previous token if none is compatible.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per document.
No shuffle is required.
"""

from __future__ import annotations

import math
import struct
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.llm.columns import to_utf8_bytes
from starprofile.llm.tasks import BoundedCache, WorkerSingleton, map_values
from starprofile.llm.vocabulary import (
    SPLIT_PATTERN,
    find_newer_unicode_chars,
    read_ranks,
)
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_CACHED_PAIRS = 1_000_000
# Unicode guarantees that this code point will never be assigned.
_NONCHARACTER = "\uffff"


def encode(
    docs: DataFrame, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``. Null or empty text has no ids.

    Each match of ``pattern`` is encoded separately, and special tokens are treated as plain text.
    Letters and digits follow tiktoken's Unicode version, so the ids match tiktoken's output.
    """
    codec = _build_worker_codec(docs, ranks_file, pattern)
    text_df = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_values(
        text_df, "text", lambda text: (codec.get().encode(text),), "token_ids binary"
    )


def decode(encoded_df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and the ``decoded`` bytes.

    Null ids decode to empty bytes. The output is not valid UTF-8 if the ids end mid-character.
    An unknown id raises an error.
    """
    codec = _build_worker_codec(encoded_df, ranks_file, SPLIT_PATTERN)
    ids_df = encoded_df.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("ids")
    )
    return map_values(
        ids_df, "ids", lambda packed: (codec.get().decode(packed),), "decoded binary"
    )


def round_trip(
    docs: DataFrame, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""
    codec = _build_worker_codec(docs, ranks_file, pattern)

    def encode_and_decode(text: bytes) -> tuple[bytes, bytes]:
        ids = codec.get().encode(text)
        return ids, codec.get().decode(ids)

    text_df = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_values(
        text_df, "text", encode_and_decode, "token_ids binary, decoded binary"
    )


def _build_worker_codec(
    df: DataFrame, ranks_file: str | Path, pattern: str
) -> WorkerSingleton[BpeCodec]:
    return WorkerSingleton(
        df.sparkSession,
        BpeCodec,
        read_ranks(ranks_file),
        pattern,
        find_newer_unicode_chars(),
    )


class _Token:
    """A token with its longest proper prefix and a compatibility cache for successor tokens."""

    __slots__ = ("length", "packed", "shorter", "may_precede", "history")

    def __init__(
        self, text: str, rank: int, prefix_token: _Token | None, history: list
    ) -> None:
        self.length = len(text)
        self.packed = struct.pack("<I", rank)
        self.shorter, self.history = prefix_token, history
        self.may_precede: dict[_Token, bool] = {}


class BpeCodec:
    """BPE encoder and decoder for a single vocabulary.

    Tokens are stored as Latin-1 strings (one character per byte) for the automaton. The split
    pattern treats characters in ``unassigned`` as neither letters nor digits.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned: str = "",
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._pattern = regex.compile(pattern)
        self._max_length = max(map(len, ranks))
        self._unassigned = frozenset(unassigned)
        self._masks = dict.fromkeys(map(ord, unassigned), _NONCHARACTER)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._longest_tokens = BoundedCache(
            self._longest_token, longest_key=self._max_length
        )
        self._pieces = BoundedCache(self._encode_piece)
        self._n_pairs = 0

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids. Invalid bytes are replaced with U+FFFD."""
        pieces = self._split(text.decode(errors="replace"))
        return b"".join(map(self._pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token ids to bytes."""
        tokens = self._bytes.take(np.frombuffer(ids, "<u4"))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        _, _, data_buffer = tokens.buffers()
        return data_buffer[: tokens.total_values_length].to_pybytes()

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._masks), concurrent=False)
        return [text[match.start() : match.end()] for match in matches]

    def _encode_piece(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        if piece in self._ranks:
            return struct.pack("<I", self._ranks[piece])
        longest_prefix = self._automaton.longest_prefix
        token_cache = self._longest_tokens
        # Only one compatible sequence leads to any position, so no match is ever tried twice.
        tokens: list[_Token] = []
        position = 0
        end = len(piece)
        max_length = self._max_length
        while position < end:
            lookahead = piece[position : position + max_length]
            token = token_cache[lookahead[: longest_prefix(lookahead)]]
            while tokens:
                is_compatible = tokens[-1].may_precede.get(token)
                if is_compatible or (
                    is_compatible is None and self._learn_pair(tokens[-1], token)
                ):
                    break
                while not token.shorter:
                    token = tokens.pop()
                    position -= token.length
                token = token.shorter
            tokens.append(token)
            position += token.length
        return b"".join([token.packed for token in tokens])

    def _longest_token(self, path: str) -> _Token | None:
        """Return the longest token that is a prefix of the given automaton path."""
        prefix_token = self._longest_tokens[path[:-1]] if path else None
        if path not in self._ranks:
            return prefix_token
        return _Token(path, self._ranks[path], prefix_token, self._history(path))

    def _learn_pair(self, left: _Token, right: _Token) -> bool:
        self._n_pairs += 1
        if self._n_pairs % _MAX_CACHED_PAIRS == 0:
            self._longest_tokens.clear()
        left.may_precede[right] = self._stay_apart(left.history, right.history)
        return left.may_precede[right]

    def _stay_apart(self, left_history: list, right_history: list) -> bool:
        """Replay two tokens' merge histories and return whether no merge crosses their boundary."""
        if not left_history or not right_history:
            return False
        i = j = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history as (next merge rank, first part, last part) per step.

        The history is empty if the token cannot be produced by merging.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            min_rank = min(ranks)
            if min_rank == math.inf:
                return []
            steps.append((min_rank, parts[0], parts[-1]))
            merge_idx = ranks.index(min_rank)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return [*steps, (math.inf, token, token)]
