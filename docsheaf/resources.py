"""Names of collections: one resource, a pattern to read several, a template to write several."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError
from docsheaf.functions.dates import calendar_pattern
from docsheaf.functions.patterns import Globs

ALL_INDICES = "_all"


class Resource(NamedTuple):
    """One collection. Both names are exact text and may hold any character."""

    index: str
    type: str

    def __str__(self) -> str:
        return f"{self.index}/{self.type}"

    @classmethod
    def parse(cls, text: str | Resource) -> Resource:
        """Read ``index/type``."""
        if isinstance(text, Resource):
            return text
        resource = ResourceTemplate.parse(text).fixed
        if resource is None:
            raise SettingsError(
                f"resource {text!r} may not hold field placeholders here"
            )
        return resource

    def columns(self) -> dict[str, Column]:
        """The metadata of a document of this resource."""
        return {"_index": F.lit(self.index), "_type": F.lit(self.type)}

    def condition(self) -> Column:
        """True for the documents of this resource."""
        return (F.col("_index") == self.index) & (F.col("_type") == self.type)


def resource_name() -> Column:
    """The ``index/type`` of each document."""
    return F.concat("_index", F.lit("/"), "_type")


def in_resources(resources: Iterable[Resource]) -> Column:
    """True for the documents of any of the resources: one set lookup, however many they are."""
    # Names may hold slashes, so the length of the index says where the type begins.
    names = [f"{len(resource.index)}/{resource}" for resource in resources]
    return F.concat_ws("/", F.length("_index"), "_index", "_type").isin(names)


@dataclass(frozen=True)
class ResourcePattern:
    """What to read: ``a,b/t``, ``logs-*/t``, ``_all/t``, or just ``a`` for all of its types."""

    indices: Globs
    types: Globs

    @classmethod
    def parse(cls, text: str) -> ResourcePattern:
        if "{" in text or "}" in text:
            raise SettingsError(
                f"read resource {text!r} may not hold field placeholders"
            )
        index_list, _, type_list = text.partition("/")
        indices = [
            "*" if name == ALL_INDICES else name for name in index_list.split(",")
        ]
        types = (type_list or "*").split(",")
        if "/" in type_list or "" in indices or "" in types:
            raise SettingsError(
                f"malformed read resource {text!r}; expected indices[/types]"
            )
        return cls(Globs(indices), Globs(types))

    def condition(self) -> Column:
        """True for the documents that the pattern selects."""
        return self.indices.condition(F.col("_index")) & self.types.condition(
            F.col("_type")
        )


class Placeholder(NamedTuple):
    """``{path}`` or ``{path:date format}`` within a template."""

    path: str
    date_pattern: str | None


_PLACEHOLDER = r"\{[^{}:]+(?::[^{}]+)?\}"
_TEMPLATE_SIDE = rf"(?:{_PLACEHOLDER}|[^{{}}/*,])+"


@dataclass(frozen=True)
class ResourceTemplate:
    """Where to write: ``index/type``, in which each row fills ``{field}`` placeholders."""

    index: tuple[str | Placeholder, ...]
    type: tuple[str | Placeholder, ...]

    @classmethod
    def parse(cls, text: str) -> ResourceTemplate:
        sides = re.fullmatch(f"({_TEMPLATE_SIDE})/({_TEMPLATE_SIDE})", text)
        if sides is None or sides[1] == ALL_INDICES:
            raise SettingsError(
                f"malformed write resource {text!r}; expected a single index/type, "
                "optionally with {field} or {field:date format} placeholders"
            )
        return cls(_pieces(sides[1]), _pieces(sides[2]))

    @property
    def placeholders(self) -> list[Placeholder]:
        pieces = self.index + self.type
        return list(
            dict.fromkeys(piece for piece in pieces if isinstance(piece, Placeholder))
        )

    @property
    def fixed(self) -> Resource | None:
        """The one resource that a template without placeholders names."""
        return (
            None
            if self.placeholders
            else Resource("".join(self.index), "".join(self.type))
        )


def _pieces(side: str) -> tuple[str | Placeholder, ...]:
    pieces = []
    for piece in filter(None, re.split(f"({_PLACEHOLDER})", side)):
        if piece.startswith("{"):
            path, _, date_format = piece[1:-1].partition(":")
            pieces.append(
                Placeholder(
                    path, calendar_pattern(date_format) if date_format else None
                )
            )
        else:
            pieces.append(piece)
    return tuple(pieces)
