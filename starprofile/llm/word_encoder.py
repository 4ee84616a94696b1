"""Batch text encoding for ``tokenizers`` definitions that tokenize each word independently."""

from __future__ import annotations

import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starprofile.llm.tasks import BoundedCache
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_PROBE_TEXT = " One  twö,\tthree's\r\n\n4. \x0b\x0c Fünf. é".encode()
# Normalization of these letters never depends on the surrounding characters.
_LATIN_LETTERS = tuple(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = ".,;:!?"
# About 50 MB per worker, which stays allocated even when later stages need the memory.
_MAX_CACHED_WORDS = 340_000


def packed(token_ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


class CachingWordEncoder:
    """A faster tokenizer wrapper that returns only token ids.

    The library spends most of its time tracking offsets, so this class caches token ids per
    word and passes words of plain letters directly to the tokenizer's model. If a probe text
    shows that this would change the ids, it falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        char_map = {
            letter: self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._plain_letters = frozenset(filter(char_map.get, char_map))
        self._spellings = str.maketrans(char_map)
        self._words = BoundedCache(self._one_word, _MAX_CACHED_WORDS)
        self._by_word = self._word_by_word(pa.array([_PROBE_TEXT])) == [
            self._as_a_whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode a binary array of UTF-8 texts as packed ids, without adding special tokens."""
        if self._by_word:
            return self._word_by_word(texts)
        return list(map(self._as_a_whole, texts.to_pylist()))

    def _as_a_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return packed(encoding.ids)

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        token_ids = pa.array(
            list(map(self._words.__getitem__, unique_words)), pa.binary()
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, token_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _one_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._plain_letters.issuperset(text):
            normalized = text.translate(self._spellings)
            lower = text.lower()
            if lower != text and lower.translate(self._spellings) == normalized:
                return self._words[lower.encode()]
            return packed([token.id for token in self._model.tokenize(normalized)])
        stripped = text.rstrip(_PUNCTUATION)
        if stripped and self._plain_letters.issuperset(stripped):
            suffix_len = len(text) - len(stripped)
            return self._words[word[:-suffix_len]] + self._words[word[-suffix_len:]]
        return self._as_a_whole(word)

    def _as_the_model_sees(self, letter: str) -> str | None:
        """Return a letter's normalized form within a word, or None if it splits the word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(f"x{letter}x") if normalizer else f"x{letter}x"
        match pre_tokenizer and pre_tokenizer.pre_tokenize_str(word):
            case [(piece, _)] if piece[0] == piece[-1] == "x":
                return piece[1:-1]
        return None
