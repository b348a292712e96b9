"""Glob patterns for resource names and field paths."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column

from docsheaf.functions.columns import any_of


class Globs:
    """Case-sensitive globs that match a full name. ``*`` matches any text, including dots."""

    def __init__(self, patterns: str | Iterable[str]):
        self.patterns = (patterns,) if isinstance(patterns, str) else tuple(patterns)
        alternatives = (
            "|".join(map(_glob_to_regex, self.patterns)) if self.patterns else "(?!)"
        )
        self.regex = re.compile(alternatives, re.DOTALL)

    def __bool__(self) -> bool:
        return bool(self.patterns)

    @property
    def exact_names(self) -> list[str]:
        """The patterns that contain no wildcard."""
        return [pattern for pattern in self.patterns if "*" not in pattern]

    def matches(self, name: str) -> bool:
        return self.regex.fullmatch(name) is not None

    def may_match_below(self, path: str) -> bool:
        """Check whether any descendant of this dotted path could match."""
        for pattern in self.patterns:
            prefix, wildcard, _ = pattern.partition("*")
            if prefix.startswith(f"{path}.") or (
                wildcard and f"{path}.".startswith(prefix)
            ):
                return True
        return False

    def condition(self, name: Column) -> Column:
        """Build a match predicate. Exact names and prefixes are pushed down to the Parquet scan."""
        return any_of(_matches_glob(name, pattern) for pattern in self.patterns)


def _glob_to_regex(pattern: str) -> str:
    return ".*".join(re.escape(literal) for literal in pattern.split("*"))


def _matches_glob(name: Column, pattern: str) -> Column:
    prefix, wildcard, rest = pattern.partition("*")
    if not wildcard:
        return name == pattern
    if not rest:
        return name.startswith(prefix) if prefix else name.isNotNull()
    return name.rlike(rf"(?s)\A{_glob_to_regex(pattern)}\z")


class FieldFilter:
    """Include and exclude patterns for selecting document fields.

    A leaf is kept if its dotted path matches an include pattern and neither that path nor any
    ancestor matches an exclude pattern. An empty ``include`` matches everything. Including
    ``maker`` does not include ``maker.name``; use ``maker.*`` for that.
    """

    def __init__(
        self, include: str | Iterable[str] = (), exclude: str | Iterable[str] = ()
    ):
        self.include = Globs(include) or Globs("*")
        self.exclude = Globs(exclude)

    @property
    def keeps_everything(self) -> bool:
        return "*" in self.include.patterns and not self.exclude
