"""Fuzzy matching of lexicon terms, with each match weighted by its context."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping
from itertools import compress
from typing import NamedTuple

from starprofile.llm.tasks import BoundedCache
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_MARKER = "*"

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OPENING_QUOTES = "\"'“‘„«»`"
_CLOSING_QUOTES = "\"'”’“»«`"
_PUNCTUATION = ".,;:!?()[]*#&%|" + _OPENING_QUOTES + _CLOSING_QUOTES
# Cue words for reported speech and second-person address in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    """word term slur insult said says called wrote quoted wort begriff sagte nannte schrieb
    mot terme dit traité écrit palabra término dijo llamó escribió""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your youre yourself du dich dein ihr tu toi vous tú eres usted".split()
)
_QUOTE_WINDOW, _CUE_WINDOW = 12, 4
_REPORTED_SHARE, _ADDRESSED_FACTOR = 0.7, 2.0
_MAX_STATES = 50_000


def normalize_token(token: str) -> str:
    """Lowercase a token, decode leetspeak and remove non-letter characters."""
    word = token.strip(_PUNCTUATION).lower()
    if word.isalpha():
        return word
    word = unicodedata.normalize("NFKC", word.rstrip("$"))
    if not any(map(str.isalpha, word)):
        return ""
    return re.sub(r"[\W\d_]+", "", word.translate(_LEETSPEAK_TABLE))


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 0 for stems and short terms, to avoid false positives."""
    return 0 if term.endswith(STEM_MARKER) else min(2, (len(term) - 1) // 4)


class TermMatch(NamedTuple):
    n_edits: int
    term: str
    weight: float


class _TrieNode:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.reach = 0
        self.term: tuple[str, float] | None = None


class _AutomatonState(dict):
    """An automaton state, holding the minimum edit distance to each reachable trie node."""

    def __init__(self, lexicon: Lexicon, edits: dict[_TrieNode, int]) -> None:
        super().__init__()
        self._lexicon, self.edits = lexicon, edits
        candidates = (
            TermMatch(n_edits, *node.term)
            for node, n_edits in edits.items()
            if node.term
        )
        matches = [
            match
            for match in candidates
            if match.n_edits <= max_edit_distance(match.term)
        ]
        self.match = min(
            matches, key=lambda m: (m.n_edits, -m.weight, m.term), default=None
        )

    def __missing__(self, letter: str) -> _AutomatonState:
        if letter and letter not in self._lexicon.alphabet:
            return self[""]
        transitions = []
        for node, n_edits in self.edits.items():
            is_stem = node.term and node.term[0].endswith(STEM_MARKER)
            transitions.append((node, n_edits if is_stem else n_edits + 1))
            transitions += [
                (child, n_edits + (edge != letter))
                for edge, child in node.children.items()
            ]
        self[letter] = self._lexicon.state(transitions)
        return self[letter]


class Lexicon:
    """The intersection of a Levenshtein automaton with a trie of weighted terms.

    States are built lazily and cached, after which matching costs one transition per letter.
    """

    def __init__(self, terms: Mapping[str, float]) -> None:
        self.alphabet = frozenset("".join(terms))
        self._root = _TrieNode()
        for term, weight in terms.items():
            path = [self._root]
            for letter in term:
                path.append(path[-1].children.setdefault(letter, _TrieNode()))
            for node in path:
                node.reach = max(node.reach, max_edit_distance(term))
            path[-1].term = term, weight
        self._forget_states()

    def match(self, word: str) -> TermMatch | None:
        """Return the closest term within its edit distance limit, breaking ties by highest weight."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for letter in word:
            state = state[letter]
            if not state.edits:
                break
        return state.match

    def state(self, transitions: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for the epsilon closure of ``transitions`` (skipping term letters)."""
        edits: dict[_TrieNode, int] = {}
        while transitions:
            node, n_edits = transitions.pop()
            if n_edits <= node.reach and n_edits < edits.get(node, n_edits + 1):
                edits[node] = n_edits
                transitions += [
                    (child, n_edits + (edge != STEM_MARKER))
                    for edge, child in node.children.items()
                ]
        key = frozenset(edits.items())
        if key not in self._states:
            self._states[key] = _AutomatonState(self, edits)
        return self._states[key]

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self.state([(self._root, 0)])


class TermFeatures(NamedTuple):
    """A text's word and match counts, and total weights of exact, misspelt and quoted matches."""

    n_words: int
    n_terms: int
    plain: float
    misspelt: float
    quoted: float

    def features(self) -> list[float]:
        unquoted = self.plain + self.misspelt
        return [
            1,
            *map(
                math.log1p, (unquoted, self.misspelt, self.quoted, self.n_words / 100)
            ),
        ]


class TermFeatureExtractor:
    """Extracts lexicon match features from text.

    Words in ``allowlist`` never match. The weight of a misspelt term is scaled by its entry in
    ``typo_weights``.
    """

    def __init__(
        self,
        terms: Mapping[str, float],
        allowlist: Iterable[str],
        typo_weights: Mapping[str, float],
    ) -> None:
        self._lexicon = Lexicon(terms)
        self._ordinary = frozenset(allowlist)
        self._typo_shares = typo_weights
        self._matches = BoundedCache(self._match)

    def evidence(self, text: bytes) -> TermFeatures:
        tokens = text.decode(errors="replace").split()
        match_positions = list(
            compress(range(len(tokens)), map(self._matches.__getitem__, tokens))
        )
        unquoted, quoted = [0.0, 0.0], 0.0
        for pos in match_positions:
            n_edits, term, weight = self._matches[tokens[pos]]
            if n_edits:
                weight *= self._typo_shares.get(term, 1.0)
            quote_score, abuse_score = _score_context(tokens, pos)
            unquoted[n_edits > 0] += abuse_score * weight
            quoted += quote_score * weight
        return TermFeatures(len(tokens), len(match_positions), *unquoted, quoted)

    def _match(self, token: str) -> TermMatch | None:
        word = normalize_token(token)
        return None if word in self._ordinary else self._lexicon.match(word)


def _score_context(tokens: list[str], pos: int) -> tuple[float, float]:
    """Return ``(quote_score, abuse_score)`` for the term at ``pos``, based on nearby tokens."""
    before = tokens[max(0, pos - _QUOTE_WINDOW) : pos + 1]
    after = tokens[pos : pos + _QUOTE_WINDOW + 1]
    quote_starts = [i for i, token in enumerate(before) if token[0] in _OPENING_QUOTES]
    if (
        quote_starts
        and not any(map(_ends_with_closing_quote, before[quote_starts[-1] : -1]))
        and any(map(_ends_with_closing_quote, after))
    ):
        return 1.0, 0.0
    preceding_words = set(map(normalize_token, before[-_CUE_WINDOW - 1 : -1]))
    if preceding_words & _REPORTING_WORDS:
        return _REPORTED_SHARE, 1 - _REPORTED_SHARE
    is_addressed = _SECOND_PERSON_WORDS & preceding_words.union(
        map(normalize_token, after[1 : _CUE_WINDOW + 1])
    )
    return 0.0, _ADDRESSED_FACTOR if is_addressed else 1.0


def _ends_with_closing_quote(token: str) -> bool:
    return token[1:].rstrip(".,;:!?)").endswith(tuple(_CLOSING_QUOTES)) or token == "»"
