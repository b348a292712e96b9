"""A config-driven job that reads, searches, projects and writes documents.

    {
      "read": {
        "resource": "travel/trips",
        "query": {"field": "notes", "match": "harbor"},
        "filters": [{"field": "participants", "gte": 2}],
        "fields": ["trip_id", "airport", "trip_date"]
      },
      "write": {"resource": "harbor/{trip_date:YYYY}", "id": "trip_id"}
    }

``read`` takes the attributes of :class:`ReadOptions`. ``write`` takes those of :class:`WriteOptions`
and a save ``mode``. A top-level ``resource`` is the default for both. ``skip_unchanged`` is enabled
by default, so jobs that insert or replace by id are idempotent.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from docsheaf.errors import SettingsError, check_choice
from docsheaf.functions.columns import all_of, any_of
from docsheaf.operators.discovery import Discovery
from docsheaf.operators.fields import FieldNames
from docsheaf.operators.scripts import RULES, Script
from docsheaf.operators.search import Field
from docsheaf.plans.loading import Query, ReadOptions, load
from docsheaf.plans.saving import SAVE_MODES, Saved, save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import ResourcePattern, ResourceTemplate
from docsheaf.sources.store import Store

log = logging.getLogger(__name__)

_RANGE_OPERATORS = ("gt", "gte", "lt", "lte")
_FIELD_PREDICATES = {
    "term": Field.term,
    "match": Field.match,
    "in_terms": Field.in_terms,
    "in_match": Field.in_match,
    "prefix": Field.prefix,
    "suffix": Field.suffix,
    "contains": Field.contains,
    "wildcard": Field.wildcard,
    "exists": lambda field, should_exist: (
        field.exists() if should_exist else field.missing()
    ),
}


class JobReport(NamedTuple):
    """Counts of documents read, accepted and rejected by a job, along with its save result."""

    docs_read: int
    docs_accepted: int
    docs_rejected: int
    saved: Saved

    def counts(self) -> dict[str, int]:
        return {
            name: value for name, value in self._asdict().items() if name != "saved"
        }


@dataclass(frozen=True)
class ConfiguredJob:
    """A job that reads matching documents from a source and saves them to a target in the same store."""

    source: str
    read: ReadOptions
    target: str
    write: WriteOptions
    mode: str = "append"

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> ConfiguredJob:
        """Build a job, validating all settings before any data is read or written."""
        _validate_setting_names("job", settings, ("resource", "read", "write"))
        read_settings = dict(settings.get("read", {}))
        write_settings = dict(settings.get("write", {}))
        source = read_settings.pop("resource", settings.get("resource"))
        target = write_settings.pop("resource", settings.get("resource"))
        if not (isinstance(source, str) and isinstance(target, str)):
            raise SettingsError(
                "a job needs both a resource to read and a resource to write"
            )
        ResourcePattern.parse(source)
        ResourceTemplate.parse(target)
        write_settings.setdefault("skip_unchanged", True)
        mode = write_settings.pop("mode", "append")
        check_choice("save mode", mode, SAVE_MODES)
        read_options = _build_options(
            ReadOptions,
            read_settings,
            query=condition_from,
            filters=lambda conditions: [
                condition_from(condition) for condition in conditions
            ],
            names=lambda names: _build_options(FieldNames, names),
            schema=lambda schema: (
                _build_options(Discovery, schema)
                if isinstance(schema, dict)
                else schema
            ),
        )
        write_options = _build_options(
            WriteOptions,
            write_settings,
            script=_script_from,
            names=lambda names: _build_options(FieldNames, names),
        )
        return cls(source, read_options, target, write_options, mode)

    def run(self, store: Store) -> JobReport:
        """Run the job. It commits atomically at the end, so an interrupted job is safe to rerun."""
        if self.read.missing_as_empty and not store.parts(self.source):
            return JobReport(0, 0, 0, Saved(store, "skipped"))
        source_df = load(store, self.source, self.read)
        save_result = save(
            store, source_df, self.target, self.write, mode=self.mode, figures=True
        )
        metrics = save_result.figures
        report = JobReport(
            metrics.docs_sent, metrics.docs_accepted, metrics.docs_rejected, save_result
        )
        log.info("%s to %s: %s", self.source, self.target, report.counts())
        return report


def condition_from(settings: Mapping[str, Any]) -> Query:
    """Parse a search condition from settings in one of these forms:

    - ``{"field": path, operator: argument, ...}`` with the operators ``term``, ``match``,
      ``in_terms``, ``in_match``, ``prefix``, ``suffix``, ``contains``, ``wildcard``, ``exists``,
      ``gt``, ``gte``, ``lt`` and ``lte``;
    - ``{"terms": [...]}`` with any additional arguments of :meth:`SearchFields.free_text`;
    - ``{"all": [...]}``, ``{"any": [...]}`` or ``{"not": ...}`` with nested conditions.
    """
    match settings:
        case {"all": [*parts], **rest} | {"any": [*parts], **rest} if not rest:
            combine = all_of if "all" in settings else any_of
            conditions = [condition_from(part) for part in parts]
            return lambda fields: combine(condition(fields) for condition in conditions)
        case {"not": part, **rest} if not rest:
            inner_condition = condition_from(part)
            return lambda fields: ~inner_condition(fields)
        case {"terms": [*terms], **arguments}:
            _validate_setting_names(
                "text search",
                arguments,
                ("fields", "require_all", "analyzer", "lenient"),
            )
            return lambda fields: fields.free_text(terms, **arguments)
        case {"field": str(path), **tests} if tests:
            _validate_setting_names(
                "condition", tests, (*_FIELD_PREDICATES, *_RANGE_OPERATORS)
            )
            bounds = {
                name: tests.pop(name) for name in _RANGE_OPERATORS if name in tests
            }
            return lambda fields: all_of(
                [
                    _FIELD_PREDICATES[name](fields[path], argument)
                    for name, argument in tests.items()
                ]
                + ([fields[path].in_range(**bounds)] if bounds else [])
            )
    raise SettingsError(f"not a search condition: {settings!r}")


def _script_from(settings: Mapping[str, Any]) -> Script:
    """Parse script settings, e.g. ``{"rules": {"plays": ["add", "n"]}, "params": {"n": "plays"}}``."""

    def parse_rules(rules: Mapping[str, list[str]]) -> dict:
        for rule_name, _ in rules.values():
            check_choice("rule", rule_name, RULES)
        return {
            field: RULES[rule_name](param)
            for field, (rule_name, param) in rules.items()
        }

    return _build_options(Script, settings, rules=parse_rules)


def _build_options(
    options_class: type, settings: Mapping[str, Any], **parsers: Callable
) -> Any:
    """Build an options object from settings, using ``parsers`` to convert structured values."""
    defaults = {
        field.name: field.default for field in dataclasses.fields(options_class)
    }
    _validate_setting_names(options_class.__name__, settings, defaults)
    values = {}
    for name, value in settings.items():
        expected = list if isinstance(defaults[name], tuple) else type(defaults[name])
        skip_type_check = name in parsers or defaults[name] in (
            None,
            dataclasses.MISSING,
        )
        if not skip_type_check and not isinstance(
            value, (int, float) if expected is float else expected
        ):
            raise SettingsError(
                f"setting {name!r} must be a {expected.__name__}, not {value!r}"
            )
        values[name] = parsers[name](value) if name in parsers else value
    return options_class(**values)


def _validate_setting_names(
    section: str, settings: Mapping[str, Any], allowed_names: Iterable[str]
) -> None:
    for name in settings:
        check_choice(f"{section} setting", name, allowed_names)
