"""Score abusive terms in a text using fuzzy matching and context weighting."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import compress, count

import regex

from teamscore.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon

# Matches words, including leetspeak where digits or interior symbols replace letters. Also used in Spark.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:[@$!*][\p{L}\p{M}\p{N}]+){0,4}"
DISGUISES = "013457@$!"
DISGUISED_LETTERS = "oieastasi"

# Cue words for reported speech or term mentions, and for direct address, in English, French, German and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote shouted tweeted word term slur insult "
    "dit écrit traité mot terme sagte schrieb nannte wort begriff dijo escribió llamó palabra término".split()
)
ADDRESSING_WORDS = frozenset(
    "you you're your yourself u ur tu toi vous bist dich dir eres tú usted".split()
)
QUOTATION_MARKS = "\"'`“”„‘’«»"

# Search windows, in tokens, for quotation marks and cue words, and the weight multiplier for each context.
QUOTE_WINDOW, CUE_WINDOW = 20, 5
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 2.0

PASSAGE_WORDS = 100
_MAX_CACHED_TOKENS = 400_000
_WORD = regex.compile(WORD_PATTERN)
_UNDISGUISE = str.maketrans(DISGUISES, DISGUISED_LETTERS)
_STRIP_CHARS = string.punctuation + QUOTATION_MARKS


def max_edit_distance(term: str) -> int:
    """Return the edit limit: 1, or 2 for long terms. Wildcard stems get 0, as they already match unseen words."""
    return 0 if term.endswith(SUFFIX_WILDCARD) else 1 + (len(term) >= 9)


@dataclass(frozen=True, eq=False)
class AbuseScanner:
    """Lexicon scanner with term ``weights`` (0 to 1) by edit distance and an allowlist of ``ordinary`` words."""

    weights: Mapping[str, tuple[float, ...]]
    ordinary: frozenset[str] = frozenset()
    _innocent: set[str] = field(default_factory=set, init=False, repr=False)

    def features(self, text_bytes: bytes) -> list[float]:
        """Return log-scaled abuse scores: the total, the rate per 100 words and the sliding-window maximum."""
        tokens = text_bytes.decode(errors="replace").lower().split()
        hits = self._hits(tokens)
        total = window_sum = max_window_sum = 0.0
        window_start = 0
        for position, weight in hits:
            total, window_sum = total + weight, window_sum + weight
            while hits[window_start][0] <= position - PASSAGE_WORDS:
                window_sum = window_sum - hits[window_start][1]
                window_start = window_start + 1
            max_window_sum = max(max_window_sum, window_sum)
        return [
            math.log1p(score)
            for score in (total, 100 * total / (len(tokens) + 50), max_window_sum)
        ]

    def findings(self, text_bytes: bytes) -> list[tuple[int, str, float]]:
        """Return ``(token index, token, context-adjusted weight)`` for each hit, tokenizing on whitespace."""
        tokens = text_bytes.decode(errors="replace").lower().split()
        return [
            (position, tokens[position], weight)
            for position, weight in self._hits(tokens)
        ]

    def near_terms(self, word_bytes: bytes) -> list[tuple[str, int]]:
        """Return the lexicon terms that fuzzy-match a word, with their edit distances."""
        return self._automaton.matches(word_bytes.decode(errors="replace"))

    @cached_property
    def _automaton(self) -> FuzzyLexicon:
        return FuzzyLexicon(
            {term: len(weights) - 1 for term, weights in self.weights.items()}
        )

    def _hits(self, tokens: list[str]) -> list[tuple[int, float]]:
        if len(self._innocent) > _MAX_CACHED_TOKENS:
            self._innocent.clear()
        uncached_tokens = set(tokens) - self._innocent
        weights = {
            token: weight for token in uncached_tokens if (weight := self._weigh(token))
        }
        self._innocent.update(uncached_tokens.difference(weights))
        positions = (
            compress(count(), map(weights.__contains__, tokens)) if weights else ()
        )
        return [
            (position, weights[tokens[position]] * context_score(tokens, position))
            for position in positions
        ]

    def _weigh(self, token: str) -> float:
        words = [token.strip(_STRIP_CHARS)]
        if not words[0].isalpha():
            words = [
                word.translate(_UNDISGUISE)
                for word in _WORD.findall(token)
                if not word.isdigit()
            ]
        max_weight = 0.0
        for word in words:
            for term, edit_distance in self._automaton.matches(word):
                if word not in self.ordinary:
                    max_weight = max(max_weight, self.weights[term][edit_distance])
        return max_weight


def context_score(tokens: list[str], position: int) -> float:
    """Return a token's weight multiplier: below 1 if quoted or reported, above 1 if directed at someone."""
    before = {
        token.strip(_STRIP_CHARS)
        for token in tokens[max(0, position - CUE_WINDOW) : position]
    }
    after = {
        token.strip(_STRIP_CHARS)
        for token in tokens[position + 1 : position + CUE_WINDOW + 1]
    }
    score = (QUOTED if _is_quoted(tokens, position) else 1.0) * (
        REPORTED if before & REPORTING_WORDS else 1.0
    )
    return ADDRESSED if score == 1 and (before | after) & ADDRESSING_WORDS else score


def _is_quoted(tokens: list[str], position: int) -> bool:
    """Return whether the nearest quotation mark before the token is an opening quote and a closing quote follows."""

    def ends_with_quote(token: str) -> bool:
        return token.rstrip(".,;:!?)]").endswith(tuple(QUOTATION_MARKS))

    for index in range(position, max(-1, position - QUOTE_WINDOW - 1), -1):
        if (
            index < position
            and len(tokens[index]) > 1
            and ends_with_quote(tokens[index])
        ):
            return False
        if tokens[index].lstrip("([").startswith(tuple(QUOTATION_MARKS)):
            return any(
                map(ends_with_quote, tokens[position : position + QUOTE_WINDOW + 1])
            )
    return False
