"""Write options, and the conversion of input rows into routed, validated writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.documents import OPERATIONS, WORKING_COLUMNS, body_fields
from docsheaf.errors import SettingsError, check_choice
from docsheaf.functions.coercion import Coercion
from docsheaf.functions.columns import column, first_matching_label
from docsheaf.functions.json_values import PARSED_COLUMN, Json, parse_objects
from docsheaf.functions.patterns import FieldFilter
from docsheaf.operators import fields
from docsheaf.operators.guards import VERSION_TYPES
from docsheaf.operators.rejects import REJECT_POLICIES, reject
from docsheaf.operators.routing import (
    METADATA_FORMS,
    Addressing,
    FieldSpec,
    RowValues,
    Target,
    map_metadata,
    route_rows,
)
from docsheaf.operators.scripts import Script
from docsheaf.resources import Resource, in_resources

# _seq values reserved for row positions when no order column is set; far below any real value.
_ROW_POSITION_RANGE = range(-(2**63), -(2**63) + 2**60)


@dataclass(frozen=True, eq=False)
class WriteOptions:
    """Options for writing rows as documents, shared by batch writes, streams and SQL inserts.

    Attributes:
        operation: ``index`` inserts or replaces, ``create`` only inserts, ``update`` merges into
            a stored document, and ``upsert`` merges or inserts.
        id, parent, routing, ttl, timestamp, version: The source of each metadata field: a dotted
            path, a ``<constant>`` or a Column. Without an id, each row is a new document.
        side_metadata: A column outside the body whose values override the mapped metadata.
        version_type: How a mapped version is compared; see :func:`guards.check_versions`.
            Without a version mapping, a version in the side metadata is stored but not checked.
        order: An integer or time column, unique per document, that determines the order in which
            writes are applied. Defaults to the DataFrame's row order.
        redelivered: Deduplicate rows with the same id and order value into a single write.
        late: Enforce the order across saves, so a late-arriving write is superseded by a newer
            one. Stale writes are skipped rather than rejected, and might not increment the version.
        unique_ids: Assume that ids are unique, which avoids a shuffle on the initial load.
        json: A column of serialized JSON, as text or UTF-8 bytes, to store unchanged in
            ``_source``. Field paths are then resolved against the JSON.
        numeric_names: Allow integers in the JSON to fill the placeholders of a resource name.
        include, exclude: Patterns for the fields to store. Metadata is extracted before pruning.
        names: The mapping from column names to document field names.
        converters: User-defined value converters.
        script: A script that computes the updated fields instead of merging the incoming ones.
        skip_nulls: In an update, treat a null as "not supplied".
        skip_unchanged: Keep the current version when a document is replaced by an identical one.
        auto_create: Create missing resources; otherwise refuse writes to them.
        on_reject: ``abort``, the strict setting, fails on a rejected row before anything is
            written. ``warn`` quarantines such rows and logs a warning; ``ignore`` quarantines
            them silently.
        max_docs_per_file: Start a new file after this many documents; 0 for no limit.
        flush_size: Flush a row group to the file after this many documents; 0 for no limit.
    """

    operation: str = "index"
    id: FieldSpec | None = None
    parent: FieldSpec | None = None
    routing: FieldSpec | None = None
    ttl: FieldSpec | None = None
    timestamp: FieldSpec | None = None
    version: FieldSpec | None = None
    side_metadata: str | None = None
    version_type: str = "external"
    order: str | None = None
    redelivered: bool = False
    late: bool = False
    unique_ids: bool = False
    json: str | None = None
    numeric_names: bool = True
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    names: fields.FieldNames = fields.FieldNames()
    converters: fields.Converters = fields.Converters()
    script: Script | None = None
    skip_nulls: bool = False
    skip_unchanged: bool = False
    auto_create: bool = True
    on_reject: str = "abort"
    max_docs_per_file: int = 0
    flush_size: int = 0

    def __post_init__(self) -> None:
        check_choice("operation", self.operation, OPERATIONS)
        check_choice("version type", self.version_type, VERSION_TYPES)
        check_choice("reject policy", self.on_reject, REJECT_POLICIES)
        is_internal = self.is_versioned and self.version_type == "internal"
        is_simple_update = not (
            self.script or self.skip_nulls or self.json or self.is_versioned
        )
        if self.is_update and not self.is_keyed:
            raise SettingsError(f"{self.operation} needs an id mapping")
        if self.is_versioned and not self.is_keyed:
            raise SettingsError("a version needs an id mapping")
        if self.operation == "create" and is_internal:
            raise SettingsError("create cannot name a stored version")
        if self.script and not self.is_update:
            raise SettingsError("a script needs the operation update or upsert")
        if self.script and bool(self.json) != bool(self.script.json_types):
            raise SettingsError(
                "a script needs json_types exactly if the rows are JSON"
            )
        if self.skip_nulls and self.json:
            raise SettingsError("skip_nulls needs typed rows")
        if (self.redelivered or self.late) and not (self.is_keyed and self.order):
            raise SettingsError("redelivered and late need an id mapping and an order")
        if self.late and (is_internal or (self.is_update and not is_simple_update)):
            raise SettingsError(
                "these writes cannot be late: their result depends on arrival"
            )

    @property
    def is_keyed(self) -> bool:
        return self.id is not None or self.side_metadata is not None

    @property
    def is_versioned(self) -> bool:
        return self.version is not None

    @property
    def is_update(self) -> bool:
        return self.operation in ("update", "upsert")

    @property
    def is_guarded(self) -> bool:
        """Whether a write can conflict with earlier writes."""
        compares_versions = self.is_versioned and self.version_type != "force"
        return (self.operation == "create" or compares_versions) and not self.late

    @property
    def reads_history(self) -> bool:
        """Whether a write depends on the document's previous state rather than just replacing it."""
        return self.is_keyed and (self.is_update or self.is_guarded)

    @property
    def only_adds(self) -> bool:
        """Whether writes are insert-only and never modify a stored document."""
        return not self.is_keyed or (self.operation == "create" and not self.late)

    @property
    def parquet_options(self) -> dict[str, int]:
        limits = {
            "maxRecordsPerFile": self.max_docs_per_file,
            "parquet.block.row.count.limit": self.flush_size,
        }
        return {name: limit for name, limit in limits.items() if limit}

    @property
    def _mapping(self) -> dict[str, FieldSpec]:
        specs = {name: getattr(self, name) for name in METADATA_FORMS}
        return {name: spec for name, spec in specs.items() if spec is not None}

    def address(
        self,
        df: DataFrame,
        target: Target,
        mappings: Mapping[Resource, StructType] | None = None,
    ) -> DataFrame:
        """Convert input rows to writes with metadata, ``_seq``, ``_reason`` and the full body.

        An existing ``_reason`` is preserved so that upstream steps can also reject rows.

        Args:
            mappings: The schemas to validate documents against, for resources that have one.
        """
        if conflicts := sorted(WORKING_COLUMNS.intersection(df.columns)):
            raise SettingsError(
                f"rename {', '.join(conflicts)}: writes use such columns themselves"
            )
        excluded = [self.side_metadata, *([self.json, "_source"] if self.json else [])]
        body = [
            column(field.name)
            for field in body_fields(df)
            if field.name not in excluded
        ]
        reasons = [F.col("_reason")] if "_reason" in df.columns else []
        document = None
        if self.json:
            source = column(self.json).cast("string")
            df, document = parse_objects(df, source)
            body.append(source.alias("_source"))
            is_missing = source.isNull() | (source == "")
            reasons.append(
                F.when(is_missing, "missing_body").when(~document.is_object, "bad_json")
            )

        addressing = self._addressing(RowValues(df, document), target)
        address = F.struct(
            *(value.alias(name) for name, value in addressing.columns.items())
        )
        reasons.append(
            first_matching_label(
                (reason, F.col("_address")[name].isNull() & condition)
                for name, reason, condition in addressing.checks
            )
        )
        reason = F.coalesce(*reasons).alias("_reason")
        parsed_cols = [PARSED_COLUMN] if self.json else []
        writes = df.withColumn("_address", address).select(
            "_address.*", reason, *body, *parsed_cols
        )
        if mappings:
            writes = writes.withColumn(
                "_reason",
                F.coalesce("_reason", *_mapping_mismatch_reasons(document, mappings)),
            )
        return reject(writes.drop(*parsed_cols), F.col("_reason"))

    def shape(self, writes: DataFrame) -> DataFrame:
        """Convert, rename and prune the body fields of the writes for storage."""
        if "_reason" in writes.columns:
            names = [field.name for field in body_fields(writes)]
            is_accepted = F.isnull("_reason")
            writes = writes.withColumns(
                {name: F.when(is_accepted, column(name)) for name in names}
            )
        converted = fields.convert_values(writes, self.converters)
        renamed = fields.to_document_names(converted, self.names)
        return fields.prune_fields(renamed, FieldFilter(self.include, self.exclude))

    def _addressing(self, accessor: RowValues, target: Target) -> Addressing:
        addressing = route_rows(accessor, target, self.numeric_names)
        addressing += map_metadata(accessor, self._mapping, self.side_metadata)
        columns = addressing.columns
        columns.setdefault("_id", F.lit(None).cast("string"))
        columns["_seq"] = self._sequence(accessor)
        if "_version" in columns:
            columns["_version_type"] = F.when(
                columns["_version"].isNotNull(), self.version_type
            )
        if self.script:
            columns["_params"] = self.script.bind(accessor)
        if self.id is None and (self.is_update or self.is_versioned):
            addressing.require("_id", "missing_id")
        if self.is_versioned:
            addressing.require("_version", "missing_version")
        if self.order:
            addressing.require("_seq", "missing_order")
        return addressing

    def _sequence(self, accessor: RowValues) -> Column:
        if self.order:
            return accessor.column(self.order).integer
        position = F.lit(0) if self.unique_ids else F.monotonically_increasing_id()
        return (
            position + _ROW_POSITION_RANGE.start
            if self.is_keyed
            else F.lit(None).cast("long")
        )


def _mapping_mismatch_reasons(
    document: Json | None, mappings: Mapping[Resource, StructType]
) -> Iterator[Column]:
    """Yield a rejection reason column per distinct mapping, set for writes that violate it."""
    resources_by_mapping = defaultdict(list)
    for resource, mapping in mappings.items():
        resources_by_mapping[mapping].append(resource)
    for mapping, resources in resources_by_mapping.items():
        if document is None:
            reason = F.lit("not_json")
        else:
            reason = F.concat(
                F.lit("misfit:"), Coercion().first_bad_path(document, mapping)
            )
        yield F.when(in_resources(resources), reason)


def clear_row_positions(documents: DataFrame) -> DataFrame:
    """Set ``_seq`` to null where it holds a row position, which is only valid within one save."""
    return documents.withColumn(
        "_seq", F.when(F.col("_seq") >= _ROW_POSITION_RANGE.stop, F.col("_seq"))
    )
