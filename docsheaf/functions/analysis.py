"""Analyzers that convert text into searchable terms.

Searches with only a few terms skip tokenization. They scan the text for each term and
short-circuit on the first match.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsheaf.errors import check_choice
from docsheaf.functions.columns import any_of
from docsheaf.functions.languages import LANGUAGES, Language

# U+20000 is already covered as a letter. Listing it explicitly makes Java's lookbehind step by
# code point instead of stopping in the middle of a surrogate pair.
_WORD_CHAR_PATTERN = "[\\p{L}\\p{N}_\U00020000]"
_WILDCARD_TOKEN_RE = re.compile(r"\\(.)|(.)", re.DOTALL)
_MAX_SCANS = 8


class Analyzer(Protocol):
    """Analyzer interface used by search. Implement it to provide a custom analyzer."""

    def terms(self, text: str) -> list[str]:
        """Tokenize query text into terms."""

    def has_term(self, value: Column, terms: Sequence[str]) -> Column:
        """Check whether the analyzed value contains an exact match for any of ``terms``."""

    def has_wildcard(self, value: Column, pattern: str) -> Column:
        """Check for a full-term match: ``*`` is any text, ``?`` one character, ``\\`` escapes."""


def escape_wildcards(text: str) -> str:
    """Escape wildcard characters so that the text matches literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class KeywordAnalyzer:
    """Treats the entire value as a single term."""

    def terms(self, text: str) -> list[str]:
        return [text]

    def has_term(self, value: Column, terms: Sequence[str]) -> Column:
        return value.isin(list(terms))

    def has_wildcard(self, value: Column, pattern: str) -> Column:
        like_wildcards = {"*": "%", "?": "_"}
        like_tokens = (
            (
                like_wildcards[character]
                if is_wildcard
                else re.sub(r"[%_\\]", r"\\\g<0>", character)
            )
            for character, is_wildcard in _tokenize_wildcard(pattern)
        )
        return value.like("".join(like_tokens))


class StandardAnalyzer:
    """Lowercases text and tokenizes it into maximal runs of letters, numbers and underscores."""

    def terms(self, text: str) -> list[str]:
        return [
            "".join(run)
            for is_word, run in groupby(text.lower(), _is_word_char)
            if is_word
        ]

    def has_term(self, value: Column, terms: Sequence[str]) -> Column:
        valid_terms = [term for term in terms if term and all(map(_is_word_char, term))]
        if len(valid_terms) <= _MAX_SCANS:
            return any_of(self.has_wildcard(value, term) for term in valid_terms)
        all_words = F.regexp_extract_all(
            F.lower(value), F.lit(f"{_WORD_CHAR_PATTERN}+"), 0
        )
        return F.exists(all_words, lambda word: word.isin(valid_terms))

    def has_wildcard(self, value: Column, pattern: str) -> Column:
        tokens = _tokenize_wildcard(pattern)
        if not tokens or not all(
            is_wildcard or _is_word_char(char) for char, is_wildcard in tokens
        ):
            return F.lit(False)
        unescaped = "".join(char for char, _ in tokens)
        # A leading or trailing * only removes the word boundary check on that side.
        prefix, remainder = re.fullmatch(
            r"([^*?]*)(.*)", unescaped.strip("*") or "?"
        ).groups()
        regex = prefix if unescaped.startswith("*") else _word_start_pattern(prefix)
        regex += remainder.replace("?", _WORD_CHAR_PATTERN).replace(
            "*", f"{_WORD_CHAR_PATTERN}*"
        )
        regex += "" if unescaped.endswith("*") else f"(?!{_WORD_CHAR_PATTERN})"
        # Prefilter with a substring check so that most rows skip the much slower regex.
        lowercased = F.lower(value)
        return lowercased.contains(
            max(re.split("[*?]", unescaped), key=len)
        ) & lowercased.rlike(regex)


@dataclass(frozen=True)
class StemmingAnalyzer:
    """Adds language-specific stop word removal, accent folding and stemming to standard analysis."""

    language: Language

    def terms(self, text: str) -> list[str]:
        words = STANDARD_ANALYZER.terms(text)
        return [
            self.language.stem(word)
            for word in words
            if word not in self.language.stop_words
        ]

    def words_with_terms(self, value: Column, terms: Sequence[str]) -> Column:
        """Return the lowercased words whose stem is in ``terms``, in order of appearance."""
        terms = [term for term in terms if term and all(map(_is_word_char, term))]
        # Only words that start with a candidate prefix need to be stemmed.
        prefixes = [
            prefix for term in terms for prefix in self.language.beginnings(term)
        ]
        prefix_pattern = "|".join(map(_word_start_pattern, prefixes))
        return F.filter(
            self._words(value, prefix_pattern or "(?!)"),
            lambda word: self.language.stem_column(word).isin(terms),
        )

    def has_term(self, value: Column, terms: Sequence[str]) -> Column:
        return F.array_size(self.words_with_terms(value, terms)) > 0

    def has_wildcard(self, value: Column, pattern: str) -> Column:
        return F.exists(
            self._words(value, _WORD_CHAR_PATTERN),
            lambda word: KEYWORD_ANALYZER.has_wildcard(
                self.language.stem_column(word), pattern
            ),
        )

    def _words(self, value: Column, prefix_pattern: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(value), F.lit(f"(?:{prefix_pattern}){_WORD_CHAR_PATTERN}*"), 0
        )
        return F.filter(
            words, lambda word: ~word.isin(sorted(self.language.stop_words))
        )


KEYWORD_ANALYZER = KeywordAnalyzer()
STANDARD_ANALYZER = StandardAnalyzer()
ANALYZERS: dict[str, Analyzer] = {
    "standard": STANDARD_ANALYZER,
    "keyword": KEYWORD_ANALYZER,
    **{name: StemmingAnalyzer(language) for name, language in LANGUAGES.items()},
}


def get_analyzer(name: str) -> Analyzer:
    """Look up an analyzer by name: ``standard``, ``keyword`` or a language's English name."""
    check_choice("analyzer", name, ANALYZERS)
    return ANALYZERS[name]


def _is_word_char(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def _word_start_pattern(letters: str) -> str:
    """Build a word-prefix regex. The lookbehind comes last to allow a fast literal scan."""
    return f"{letters}(?<!{_WORD_CHAR_PATTERN}{letters})"


def _tokenize_wildcard(pattern: str) -> list[tuple[str, bool]]:
    """Split a pattern into ``(character, is_wildcard)`` pairs, resolving escapes."""
    return [
        (escaped or unescaped, unescaped in ("*", "?"))
        for escaped, unescaped in _WILDCARD_TOKEN_RE.findall(pattern)
    ]
