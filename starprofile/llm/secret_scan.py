"""Detect and redact credentials in text.

Three regexes match secrets with a known format. Other secrets are detected by *token
efficiency*: BPE encodes natural language at three or more characters per token, and random
strings at fewer than two. Digests and identifiers are just as random but not secret, so they are
filtered out first. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from starprofile.llm.columns import to_utf8_bytes
from starprofile.llm.tasks import WorkerSingleton, map_values
from starprofile.llm.vocabulary import SPLIT_PATTERN, read_ranks
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Span = tuple[str, int, int]

# Known secret formats: a value assigned to a sensitive name, an access key id, a long hex string.
# Each entry is (regex, minimum secret length), and the last capture group is the secret itself.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
RANDOM_KIND = "random"

_DIGEST_OR_ID_PATTERN = r"""(?x)
    /*+(?:[A-Za-z]++[_/-]){0,8}(?:
        (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
      | (?:md5|sha\d+)[-=].+                                    # integrity attribute
      | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})        # UUID
      | 0[0-9A-HJKMNP-TV-Z]{25}                                 # ULID
      | Qm[1-9A-HJ-NP-Za-km-z]{44}                              # content address
      | [0-9TZ+/_=-]+                                           # number, date or time
    )
"""
# Matches single-case words, camelCase, and names or paths made of words and short numbers.
_NAME_PATTERN = (
    r"(?:(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]{0,4}+(?:[/_=+-]++|$))++"
)
_DIGEST_LABEL_PATTERN = (
    r"(?i)\b(?:md5|sha-?\d+|checksum|digest|etag|commit|integrity)\W{1,4}$"
)
_LABEL_LOOKBEHIND_CHARS = 16
# The tokenizer is slow on very long words, so long strings are tokenized in chunks.
_CHUNK_CHARS = 1024


def scan_secrets(
    docs: DataFrame,
    ranks_file: str | Path,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Return ``doc_id``, ``secrets`` and ``redacted`` text (null if no secrets) for every row.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Secrets are
    sorted by start, then by kind: ``assign``, ``access``, ``hex``, ``random``. Different kinds may
    overlap. A ``random`` secret has at least ``min_length`` characters from the Base64 alphabets,
    averages at most ``max_chars_per_token``, and is not contained in another secret. A null or
    empty text has no secrets.
    """
    scanner_args = read_ranks(ranks_file), min_length, max_chars_per_token
    scanner = WorkerSingleton(docs.sparkSession, SecretScanner, *scanner_args)

    def scan_text(data: bytes) -> tuple[list[Span], str | None]:
        text = data.decode(errors="replace")
        spans = scanner.get().find(text)
        return spans, redact(text, spans) if spans else None

    return map_values(
        docs.select("doc_id", to_utf8_bytes().alias("text")),
        "text",
        scan_text,
        "secrets array<struct<kind string, start int, end int>>, redacted string",
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a ``[SECRET]`` placeholder, merging overlapping spans."""
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], "[SECRET]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


class SecretScanner:
    """Detects secrets in a single text using regexes and token efficiency."""

    def __init__(
        self, ranks: dict[bytes, int], min_length: int, max_chars_per_token: float
    ):
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._candidate = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self._max_chars_per_token = max_chars_per_token

    def find(self, text: str) -> list[Span]:
        spans, max_end = [], 0
        for span in sorted(
            [*self._shaped(text), *self._random(text)], key=lambda span: span[1]
        ):
            kind, _, end = span
            if kind != RANDOM_KIND or end > max_end:
                spans.append(span)
                max_end = max(max_end, end)
        return spans

    def _shaped(self, text: str) -> Iterator[Span]:
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text):
                if len(match[match.lastindex]) >= min_length:
                    yield kind, *match.span()

    def _random(self, text: str) -> Iterator[Span]:
        for match in self._candidate.finditer(text):
            value, left_context = (
                match[0],
                text[max(0, match.start() - _LABEL_LOOKBEHIND_CHARS) : match.start()],
            )
            if not _is_false_positive(value, left_context):
                chunks = (
                    value[i : i + _CHUNK_CHARS]
                    for i in range(0, len(value), _CHUNK_CHARS)
                )
                n_tokens = sum(
                    len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
                )
                if len(value) <= self._max_chars_per_token * n_tokens:
                    yield RANDOM_KIND, *match.span()


def _is_false_positive(value: str, left_context: str) -> bool:
    return bool(
        re.fullmatch(_NAME_PATTERN, value)
        or re.fullmatch(_DIGEST_OR_ID_PATTERN, value)
        or re.search(_DIGEST_LABEL_PATTERN, left_context)
    )
