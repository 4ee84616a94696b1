"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    labels = np.array(ids)
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def duplicate_byte_masks(
    rows: Sequence[tuple[int | None, str | None]], window_size: int
) -> list[np.ndarray]:
    """Return a mask per row marking the bytes of every window that also occurs under a smaller doc ID."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[offset : offset + window_size], doc_id)
    masks = [np.zeros(len(text), dtype=bool) for _, text in texts]
    for mask, (doc_id, text) in zip(masks, texts):
        for offset in range(0 if doc_id is None else len(text) - window_size + 1):
            if min_id_by_window[text[offset : offset + window_size]] < doc_id:
                mask[offset : offset + window_size] = True
    return masks


def compute_text_metrics(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )
