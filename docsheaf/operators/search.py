"""Search predicates over document fields.

    fields = SearchFields(trips, keywords=["trip_tag"])
    hits = trips.where(fields["notes"].prefix("harb") & ~fields["fares"].in_range(gt=1000))

Every predicate is an ordinary boolean Column that is never null. Predicates can be combined with
``&``, ``|`` and ``~``, and unlike SQL NOT, ``~`` keeps documents where the field is missing. A
multi-valued field matches if any of its values does. Predicates on scalar numbers, dates and
keywords are pushed down to the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
    VariantType,
)

from docsheaf.documents import RESERVED_COLUMNS
from docsheaf.errors import SettingsError
from docsheaf.functions.analysis import (
    KEYWORD_ANALYZER,
    STANDARD_ANALYZER,
    Analyzer,
    get_analyzer,
    escape_wildcards,
)
from docsheaf.functions.columns import all_matching_labels, all_of, any_of, column
from docsheaf.functions.dates import DATE_TYPES
from docsheaf.functions.nested import element_type, resolve_field_path, leaf_types
from docsheaf.functions.text import INTEGER_PATTERN, JSON_NUMBER_PATTERN
from docsheaf.operators.audit import report_unknown_path


@dataclass(frozen=True, eq=False)
class Field:
    """A searchable field.

    Arguments are coerced to the field's type, so ``"9"`` matches the number 9 and an ISO string
    matches a timestamp. An argument that cannot be coerced matches nothing. A VARIANT field has no
    fixed type, so it is compared numerically with numbers and as a string with anything else.

    Attributes:
        value: The root column, of type ``data_type``.
        steps: The nested fields on the path from the column to the values, through any arrays.
        read_as: The type that VARIANT values are converted to with ``try_cast``.
    """

    value: Column
    data_type: DataType = StringType()
    analyzer: Analyzer = STANDARD_ANALYZER
    steps: tuple[StructField, ...] = ()
    read_as: DataType | None = None

    @property
    def value_type(self) -> DataType:
        stored_type = element_type(
            self.steps[-1].dataType if self.steps else self.data_type
        )
        return self.read_as or stored_type

    @property
    def is_text(self) -> bool:
        return isinstance(self.value_type, StringType)

    def any_value(self, predicate: Callable[[Column], Column]) -> Column:
        """Match if any non-null value of the field satisfies the predicate."""

        def cast_predicate(value: Column) -> Column:
            return predicate(value.try_cast(self.read_as)).eqNullSafe(True)

        value_predicate = cast_predicate if self.read_as else predicate
        return _any_value_matches(
            self.value, self.data_type, self.steps, value_predicate
        )

    def exists(self) -> Column:
        """Match if the field has a value. Nulls and empty or all-null arrays count as missing."""
        return self.any_value(lambda _: F.lit(True))

    def missing(self) -> Column:
        return ~self.exists()

    def term(self, value: object) -> Column:
        """Match if the exact, unanalyzed value is one of the field's terms."""
        return self.in_terms([value])

    def in_terms(self, values: Iterable[object]) -> Column:
        """Match if any exact, unanalyzed value is one of the field's terms. Nulls are ignored."""
        values = [value for value in dict.fromkeys(values) if value is not None]
        if self._is_variant:
            return self._typed_like(values).in_terms(values)
        if self.is_text:
            terms = [str(value) for value in values]
            return self.any_value(lambda text: self.analyzer.has_term(text, terms))
        literals = [_coerce_literal(value, self.value_type) for value in values]
        literals = [literal for literal in literals if literal is not None]
        return self.any_value(lambda value: value.isin(literals))

    def match(self, text: object, require_all: bool = False) -> Column:
        """Tokenize with the field's analyzer and match any term, or all with ``require_all``."""
        if self._is_variant:
            return self._typed_like([text]).match(text, require_all)
        if not self.is_text or text is None:
            return self.term(text)
        terms = self.analyzer.terms(str(text))
        return (
            all_of(map(self.term, terms))
            if require_all and terms
            else self.in_terms(terms)
        )

    def in_match(self, values: Iterable[object]) -> Column:
        """Match any of the values after analysis. Nulls are ignored."""
        if self._is_variant:
            return any_of(map(self.match, values))
        if not self.is_text:
            return self.in_terms(values)
        texts = [str(value) for value in values if value is not None]
        return self.in_terms(
            term for text in texts for term in self.analyzer.terms(text)
        )

    def equal_null_safe(self, value: object, strict: bool = False) -> Column:
        """Like :meth:`match`, or :meth:`term` if ``strict``; null matches a missing field."""
        if value is None:
            return self.missing()
        return self.term(value) if strict else self.match(value)

    def in_range(
        self,
        gt: object = None,
        gte: object = None,
        lt: object = None,
        lte: object = None,
    ) -> Column:
        """Match if a single value satisfies all bounds. Text compares unanalyzed, by code point."""
        if self._is_variant:
            return self._typed_like([gt, gte, lt, lte]).in_range(gt, gte, lt, lte)
        bounds = []
        for method, bound in (
            ("__gt__", gt),
            ("__ge__", gte),
            ("__lt__", lt),
            ("__le__", lte),
        ):
            if bound is None:
                continue
            literal = _coerce_literal(bound, self.value_type)
            if literal is None:
                raise SettingsError(
                    f"{bound!r} is no bound for {self.value_type.simpleString()}"
                )
            bounds.append((method, literal))
        return self.any_value(
            lambda value: all_of(
                getattr(value, method)(literal) for method, literal in bounds
            )
        )

    def wildcard(self, pattern: str, strict: bool = False) -> Column:
        """Match a whole term against a pattern where ``*`` is any text and ``?`` one character.

        The pattern is lowercased unless ``strict``. Numbers are matched as decimal strings.
        """
        pattern = pattern if strict else pattern.lower()
        analyzer = (
            self.analyzer if self.is_text or self._is_variant else KEYWORD_ANALYZER
        )
        return self.any_value(
            lambda value: analyzer.has_wildcard(value.cast("string"), pattern)
        )

    def prefix(self, text: str, strict: bool = False) -> Column:
        """Match if any term starts with the literal text."""
        return self.wildcard(f"{escape_wildcards(text)}*", strict)

    def suffix(self, text: str, strict: bool = False) -> Column:
        """Match if any term ends with the literal text."""
        return self.wildcard(f"*{escape_wildcards(text)}", strict)

    def contains(self, text: str, strict: bool = False) -> Column:
        """Match if any term contains the literal text."""
        return self.wildcard(f"*{escape_wildcards(text)}*", strict)

    @property
    def _is_variant(self) -> bool:
        return isinstance(self.value_type, VariantType)

    def _typed_like(self, arguments: Iterable[object]) -> Field:
        all_numeric = all(arg is None or type(arg) in (int, float) for arg in arguments)
        return replace(self, read_as=DoubleType() if all_numeric else StringType())


class SearchFields:
    """The searchable fields of a typed collection, looked up by dotted path.

    Args:
        keywords: Text fields that are matched as a single term instead of being tokenized.
        analyzers: Analyzer names for text fields that do not use the standard analyzer.
        on_missing: How to handle a path that is not in the schema. ``strict`` raises an error;
            ``warn`` and ``ignore`` treat it as a null field.
    """

    def __init__(
        self,
        documents: DataFrame,
        keywords: Iterable[str] = (),
        analyzers: Mapping[str, str] | None = None,
        on_missing: str = "strict",
    ):
        self._on_missing = on_missing
        self._schema = documents.schema
        analyzer_names = {**dict.fromkeys(keywords, "keyword"), **(analyzers or {})}
        self._analyzers = {
            path: get_analyzer(name) for path, name in analyzer_names.items()
        }

    def __getitem__(self, path: str) -> Field:
        try:
            root_field, *nested_fields = resolve_field_path(self._schema, path)
        except SettingsError:
            report_unknown_path(self._schema, path, self._on_missing)
            return Field(F.lit(None).cast("string"))
        analyzer = self._analyzers.get(path, STANDARD_ANALYZER)
        return Field(
            column(root_field.name), root_field.dataType, analyzer, tuple(nested_fields)
        )

    def free_text(
        self,
        terms: Sequence[str],
        fields: Sequence[str] | None = None,
        require_all: bool = False,
        analyzer: str = "standard",
        lenient: bool = True,
    ) -> Column:
        """Search multiple fields for terms and wildcard patterns.

        Args:
            fields: The fields to search. Defaults to all text and integer fields. Keyword fields
                are tokenized like any other text.
            require_all: Require every term to match, possibly in different fields, instead of any
                one. Terms that the analyzer drops, such as stop words, are not required.
            lenient: Do not raise on a type mismatch, such as a word against a numeric field.
        """
        search_analyzer = get_analyzer(analyzer)
        search_fields = [
            replace(self[path], analyzer=search_analyzer)
            for path in fields or self._all_paths()
        ]
        conditions = []
        for term in terms:
            is_pattern = "*" in term or "?" in term
            if not is_pattern and not search_analyzer.terms(term):
                continue
            if not lenient and any(
                _coerce_literal(term, field.value_type) is None
                for field in search_fields
            ):
                raise SettingsError(
                    f"term {term!r} does not fit the type of a searched field"
                )
            conditions.append(
                any_of(
                    (
                        field.match(term, require_all)
                        if field.is_text and not is_pattern
                        else field.wildcard(term)
                    )
                    for field in search_fields
                )
            )
        return all_of(conditions) if require_all and conditions else any_of(conditions)

    def _all_paths(self) -> list[str]:
        return [
            path
            for path, leaf_type in leaf_types(self._schema)
            if isinstance(leaf_type, (StringType, IntegralType))
            and path not in RESERVED_COLUMNS
        ]


def match_all() -> Column:
    """Return the default query, which matches every document."""
    return F.lit(True)


def search(
    documents: DataFrame, query: Column | None = None, filters: Iterable[Column] = ()
) -> DataFrame:
    """Return the documents that match the query and all filters."""
    return documents.filter(all_of([match_all() if query is None else query, *filters]))


def count_matching(documents: DataFrame, queries: Mapping[str, Column]) -> DataFrame:
    """Return one row with a count per named query, in a single scan that fetches no documents."""
    return documents.agg(
        *(F.count_if(query).alias(name) for name, query in queries.items())
    )


def matched_query_names(queries: Mapping[str, Column]) -> Column:
    """Return the names of the queries that a document matches, in the order given."""
    return all_matching_labels(queries.items())


def multi_search(
    documents: DataFrame, queries: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Run queries in one scan, returning a row per hit and query with its name in ``output_col``.

    If all queries can be pushed down to Parquet, filter the documents by their disjunction first.
    """
    matched_names = F.array(*(F.when(query, name) for name, query in queries.items()))
    # A separate projection lets the predicates share subexpressions, such as lowercasing text.
    # A plain explode would make Catalyst evaluate them again to filter out empty arrays.
    labeled = documents.withColumn(output_col, matched_names)
    return labeled.withColumn(output_col, F.explode_outer(column(output_col))).filter(
        column(output_col).isNotNull()
    )


def nested_hits(structs: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the structs in an array that satisfy the predicate, each with its ``position``.

    Predicates on paths such as ``employees.salary`` may be satisfied by different employees. Here
    a single array element must satisfy all of them.
    """
    indexed = F.transform(
        structs, lambda item, position: item.withField("position", position)
    )
    return F.coalesce(F.filter(indexed, predicate), F.array())


def _any_value_matches(
    value: Column,
    data_type: DataType,
    path_fields: Sequence[StructField],
    predicate: Callable[[Column], Column],
) -> Column:
    # The isNotNull guard prevents a null result and, unlike coalesce, preserves predicate pushdown.
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        return value.isNotNull() & F.exists(
            value,
            lambda item: _any_value_matches(item, item_type, path_fields, predicate),
        )
    if path_fields:
        return _any_value_matches(
            value[path_fields[0].name],
            path_fields[0].dataType,
            path_fields[1:],
            predicate,
        )
    return value.isNotNull() & predicate(value)


def _coerce_literal(value: object, data_type: DataType) -> Column | None:
    """Coerce a search argument to a literal comparable with ``data_type``, or return None."""
    if isinstance(data_type, StringType):
        return F.lit(str(value))
    if isinstance(data_type, DATE_TYPES):
        timestamp = _to_utc_datetime(value)
        if timestamp is None:
            return None
        if isinstance(data_type, TimestampType):
            return F.lit(timestamp.isoformat() + "Z").cast("timestamp")
        return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    if isinstance(data_type, BooleanType):
        bool_value = {"true": True, "false": False}.get(str(value).lower())
        return None if bool_value is None else F.lit(bool_value)
    if isinstance(data_type, NumericType) and isinstance(value, (str, bool)):
        if re.fullmatch(INTEGER_PATTERN, str(value)) and abs(int(value)) < 2**63:
            return F.lit(int(value))
        if not re.fullmatch(JSON_NUMBER_PATTERN, str(value)):
            return None
        return F.lit(
            Decimal(value) if isinstance(data_type, DecimalType) else float(value)
        )
    return F.lit(value)


def _to_utc_datetime(value: object) -> datetime | None:
    """Convert epoch milliseconds, an ISO string, a date or a datetime to a naive UTC datetime."""
    try:
        if isinstance(value, int):
            return datetime(1970, 1, 1) + timedelta(milliseconds=value)
        parsed = datetime.fromisoformat(
            value.isoformat() if isinstance(value, date) else value
        )
        return (
            parsed.astimezone(timezone.utc).replace(tzinfo=None)
            if parsed.tzinfo
            else parsed
        )
    except (TypeError, ValueError, OverflowError):
        return None
