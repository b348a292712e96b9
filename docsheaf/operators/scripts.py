"""Scripted updates that compute new field values from stored values and parameters.

    Script({"plays": add("n"), "tags": union("tags")}, params={"n": "plays", "tags": "tags"})

Rules are not evaluated once per write. Each rule defines how to aggregate a parameter over all
writes to a document and how to apply the result, so Spark can pre-aggregate before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, LongType, StructField, StructType

from docsheaf.documents import HASHED_KEY_COLUMNS, KEY_COLUMNS, with_key_hash
from docsheaf.errors import SettingsError
from docsheaf.functions.coercion import Coercion
from docsheaf.functions.columns import (
    as_schema,
    column,
    column_or_default,
    let,
    array_or_empty,
)
from docsheaf.functions.encoding import LOSSLESS_JSON
from docsheaf.functions.json_values import Json
from docsheaf.functions.nested import (
    resolve_field_path,
    leaf_types,
    build_nested_fields,
)
from docsheaf.operators.counters import WIDE_INTEGER, check_counter_overflow
from docsheaf.operators.merges import Update, with_patches_applied, deduplicate_writes
from docsheaf.operators.relations import union_all
from docsheaf.operators.routing import FieldSpec, RowValues
from docsheaf.runtime import checkpoint_rows


@dataclass(frozen=True)
class Rule:
    """An update rule for a single field.

    Attributes:
        param: The name of the parameter that the rule uses.
        summarize: Builds an aggregate from the parameter and sequence number of each write. It
            must ignore rows where both are null.
        apply: Computes the new value from the old value and the aggregate.
        per_element: If the parameter is an array, ``summarize`` receives its individual elements.
        is_counter: Whether the rule adds. For integers, every running total must fit in 64 bits.
    """

    param: str
    summarize: Callable[[Column, Column], Column]
    apply: Callable[[Column, Column], Column]
    per_element: bool = False
    is_counter: bool = False


def add(param: str) -> Rule:
    """Add the parameter to the field. Null counts as 0; a write that overflows fails the job."""

    def summarize(value: Column, _: Column) -> Column:
        return F.try_sum(F.coalesce(value, F.lit(0)))

    def apply(old: Column, total: Column) -> Column:
        overflow_error = F.raise_error(f"adding the parameter {param!r} overflows")
        return F.coalesce(F.try_add(F.coalesce(old, F.lit(0)), total), overflow_error)

    return Rule(param, summarize, apply, is_counter=True)


def assign(param: str) -> Rule:
    """Set the field to the latest value of the parameter, even if it is null."""
    return Rule(param, F.max_by, lambda _, latest: latest)


def greatest(param: str) -> Rule:
    """Keep the maximum of the stored value and the parameter values."""
    return Rule(param, lambda value, _: F.max(value), F.greatest)


def least(param: str) -> Rule:
    """Keep the minimum of the stored value and the parameter values."""
    return Rule(param, lambda value, _: F.min(value), F.least)


def union(param: str) -> Rule:
    """Add the parameter, or its elements, to a sorted set. Nulls are dropped."""

    def apply(old: Column, added: Column) -> Column:
        return F.sort_array(F.array_compact(F.array_union(array_or_empty(old), added)))

    return Rule(
        param, lambda element, _: F.collect_set(element), apply, per_element=True
    )


RULES = {rule.__name__: rule for rule in (add, assign, greatest, least, union)}


@dataclass(frozen=True)
class Script:
    """Update rules keyed by dotted field path, together with their parameters.

    Attributes:
        params: Maps each parameter to a path in the incoming row or a Column, such as ``lit(1)``.
        literal_params: Constant values that override all of ``params``.
        json_types: For JSON documents, the schema of the fields that the rules update. A parameter
            read from the incoming JSON is coerced to the type of its rule's field.
    """

    rules: Mapping[str, Rule]
    params: Mapping[str, FieldSpec] = field(default_factory=dict)
    literal_params: Mapping[str, object] | None = None
    json_types: StructType | str | None = None

    def __post_init__(self) -> None:
        bindings = self.literal_params or self.params
        unbound = sorted({rule.param for rule in self.rules.values()} - set(bindings))
        if unbound or not self.rules:
            raise SettingsError(
                f"a script needs rules and all their parameters; lacks {unbound}"
            )

    def bind(self, accessor: RowValues) -> Column:
        """Build the ``_params`` struct that holds the parameter values of each write."""

        def bind_param(path: str, rule: Rule) -> Column:
            if self.literal_params:
                return F.lit(self.literal_params[rule.param])
            resolved = accessor[self.params[rule.param]]
            return (
                self.read_json(resolved, path)
                if isinstance(resolved, Json)
                else resolved.value
            )

        params = {
            rule.param: bind_param(path, rule) for path, rule in self.rules.items()
        }
        return F.struct(*(value.alias(name) for name, value in params.items()))

    def read_json(self, value: Json, path: str) -> Column:
        """Coerce a JSON value to the type that ``json_types`` declares for ``path``."""
        target_field = resolve_field_path(as_schema(self.json_types), path)[-1]
        return Coercion(blank_as_null=False).read(value, target_field.dataType)


def run_script(
    stored: DataFrame,
    writes: DataFrame,
    script: Script,
    *,
    upsert: bool = False,
    copies: bool = False,
) -> DataFrame:
    """Apply the script's rules using each write's ``_params``. The incoming body is ignored.

    With ``upsert``, the first write to a new id inserts its body instead of applying the rules.
    With ``copies``, redelivered writes are deduplicated so that each is applied once.
    """
    raw_writes = writes
    writes = deduplicate_writes(writes) if copies else writes
    if upsert:
        inserts = checkpoint_rows(_select_inserts(stored, raw_writes.drop("_params")))
        writes = writes.join(
            inserts.select("_seq", *KEY_COLUMNS), ["_seq", *KEY_COLUMNS], "left_anti"
        )
        stored = union_all([stored, inserts])

    params_schema = writes.schema["_params"].dataType
    initial_values, counter_paths = _initial_counter_values(
        stored, script, params_schema
    )
    check_counter_overflow(
        initial_values,
        writes,
        [script.rules[path].param for path in counter_paths],
        raw_writes,
    )
    array_params = {
        param.name for param in params_schema if isinstance(param.dataType, ArrayType)
    }
    exploded_params = sorted(
        {rule.param for rule in script.rules.values() if rule.per_element}
        & array_params
    )
    update = Update(
        stored,
        _explode_array_params(writes, exploded_params) if exploded_params else writes,
    )
    updaters = {}
    for path, rule in script.rules.items():
        if path in counter_paths:
            rule = _widen_counter_rule(rule)
        source_col = (
            "_elements"
            if rule.per_element and rule.param in exploded_params
            else "_params"
        )
        summary = update.aggregate(
            rule.summarize(F.col(source_col)[rule.param], F.col("_seq"))
        )
        updaters[path] = partial(_changed, rule, summary, update.applies)
    if script.json_types is None:
        return update.result(_build_updated_columns(update, updaters), upsert=False)

    def build_patch(document: Column) -> Column:
        old = {
            path: script.read_json(Json(document).at(path), path) for path in updaters
        }
        fields = build_nested_fields(
            {tuple(path.split(".")): updaters[path](old[path]) for path in old}
        )
        return F.array(F.to_json(F.struct(*fields), LOSSLESS_JSON))

    patches = F.when(
        update.applies, let(F.try_parse_json(update.old("_source")), build_patch)
    )
    return with_patches_applied(update.result({"_patches": patches}, upsert=False))


def _initial_counter_values(
    stored: DataFrame, script: Script, params_schema: StructType
) -> tuple[DataFrame, list[str]]:
    """Return the stored integer counter values, as ``_starts``, and the counters' field paths."""
    schema = (
        stored.schema if script.json_types is None else as_schema(script.json_types)
    )
    types_by_path = dict(leaf_types(schema))
    initial_values = {}
    for path, rule in script.rules.items():
        operand_types = (
            params_schema[rule.param].dataType,
            types_by_path.get(path, LongType()),
        )
        if not (
            rule.is_counter
            and all(isinstance(dtype, IntegralType) for dtype in operand_types)
        ):
            continue
        if script.json_types is not None:
            document = F.try_parse_json(
                column_or_default(stored, "_source", F.lit("{}"))
            )
            initial_values[path] = script.read_json(Json(document).at(path), path)
        else:
            initial_values[path] = (
                RowValues(stored).column(path).value
                if path in types_by_path
                else F.lit(0)
            )
    values = F.array(
        *(F.coalesce(value, F.lit(0)) for value in initial_values.values())
    )
    return stored.select(*KEY_COLUMNS, values.alias("_starts")), list(initial_values)


def _widen_counter_rule(counter: Rule) -> Rule:
    """Aggregate in a wider type: the increments' sum can overflow even if no running total does."""
    return replace(
        counter,
        summarize=lambda value, seq: counter.summarize(value.cast(WIDE_INTEGER), seq),
        apply=lambda old, total: counter.apply(old, total).cast("long"),
    )


def _changed(rule: Rule, summary: Column, applies: Column, old: Column) -> Column:
    return F.when(applies, rule.apply(old, summary)).otherwise(old)


def _build_updated_columns(
    update: Update, updaters: Mapping[str, Callable]
) -> dict[str, Column]:
    """Build the updated top-level columns, creating missing parent structs as needed."""

    def update_fields(
        old: dict[str, Column], schema: StructType, path_updaters: Mapping
    ) -> dict:
        updaters_by_field: dict[str, dict] = defaultdict(dict)
        for path, updater in path_updaters.items():
            name, _, subpath = (path, "", "") if path in old else path.partition(".")
            updaters_by_field[name][subpath] = updater
        return {
            name: update_field(
                old.get(name, F.lit(None)),
                schema[name] if name in old else None,
                field_updaters,
            )
            for name, field_updaters in updaters_by_field.items()
        }

    def update_field(
        old: Column, field: StructField | None, path_updaters: Mapping
    ) -> Column:
        if "" in path_updaters:
            return path_updaters[""](old)
        data_type = field.dataType if field else StructType()
        if not isinstance(data_type, StructType):
            raise SettingsError(
                f"a rule cannot reach into {field.name!r}, which is no struct"
            )
        fields = {name: old[name] for name in data_type.names}
        fields |= update_fields(fields, data_type, path_updaters)
        struct = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(update.applies | old.isNotNull(), struct)

    columns = {name: column(name) for name in update.stored.columns}
    return update_fields(columns, update.stored.schema, updaters)


def _select_inserts(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the earliest write for each id that is not yet stored."""
    first_values = [
        F.min_by(column(name), "_seq").alias(name)
        for name in writes.drop(*KEY_COLUMNS).columns
    ]
    inserts = with_key_hash(writes).groupBy(*HASHED_KEY_COLUMNS).agg(*first_values)
    inserts = inserts.join(with_key_hash(stored), HASHED_KEY_COLUMNS, "left_anti")
    return inserts.withColumn(
        "_version", column_or_default(inserts, "_version", F.lit(1).cast("long"))
    )


def _explode_array_params(writes: DataFrame, array_params: list[str]) -> DataFrame:
    """Explode array parameters. Only the first row of each write keeps ``_seq`` and ``_params``."""
    arrays = [
        array_or_empty(F.col("_params")[name]).alias(name) for name in array_params
    ]
    exploded = writes.select(
        "*", F.posexplode_outer(F.arrays_zip(*arrays)).alias("_at", "_elements")
    )
    is_first = F.coalesce("_at", F.lit(0)) == 0
    return exploded.withColumns(
        {name: F.when(is_first, F.col(name)) for name in ("_seq", "_params")}
    )
