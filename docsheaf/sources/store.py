"""A store of named document collections, backed by plain Parquet directories.

See :mod:`docsheaf.sources.layout` for the layout. The store never deletes a directory, since a
running job may still be reading it; :meth:`Store.unused_folders` lists candidates for cleanup.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.documents import (
    REJECTION_COLUMNS,
    check_same_document_format,
    empty_documents,
)
from docsheaf.errors import ConcurrentWriteError, MissingResourceError, SettingsError
from docsheaf.functions.columns import as_schema
from docsheaf.functions.nested import check_compatible_types
from docsheaf.functions.patterns import Globs
from docsheaf.operators.rejects import QUARANTINE_SCHEMA, filter_rejected
from docsheaf.operators.relations import union_all
from docsheaf.resources import ALL_INDICES, Resource, ResourcePattern
from docsheaf.runtime import run_concurrently
from docsheaf.sources.layout import (
    DROPPED,
    EMPTY,
    MAPPING,
    Layout,
    ResourceListing,
    Part,
)
from docsheaf.sources.locations import Location
from docsheaf.sources.placement import (
    REJECTED_FOLDER,
    folder_name,
    parse_folder_name,
    assign_placement,
    resource_folder_name,
)

Selection = str | Resource | Iterable[Resource]

_STAGED_PREFIX = "_folder="


class StagedWrite(NamedTuple):
    """Directories that have been written but are not yet visible to readers."""

    parts: list[Part]
    rejects: list[str]
    schema: StructType | None = None


class Store:
    """A Parquet-backed document store.

    Reads take a *selection*: a pattern such as ``media-*/book``, or explicit resources.
    """

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = Location(spark, root)
        self.layout = Layout(spark, self.root)

    def parts(
        self, selection: Selection = ALL_INDICES, must_exist: bool = False
    ) -> list[Part]:
        """List the current parts of a selection, resolving aliases to their member indices."""
        listings = self._listings(selection, must_exist).values()
        return [part for listing in listings for part in listing.parts]

    def resources(self, selection: Selection = ALL_INDICES) -> list[Resource]:
        """List the selected resources that exist, including empty ones."""
        return sorted(self._listings(selection))

    def mappings(
        self, selection: Selection = ALL_INDICES
    ) -> dict[Resource, StructType]:
        """Return the mapping of each selected resource that has one."""
        listings = self._listings(selection).items()
        return {
            resource: self.layout.schema(listing.mapping)
            for resource, listing in listings
            if listing.mapping
        }

    def read(
        self,
        selection: Selection = ALL_INDICES,
        *,
        missing_as_empty: bool = False,
        expect: StructType | str | None = None,
        shard: int | None = None,
    ) -> DataFrame:
        """Read the selected documents, merging the schemas of their resources by field name.

        Args:
            missing_as_empty: Treat missing resources as empty instead of raising an error.
            expect: Treat a missing selection as empty, with these columns.
            shard: Read only this shard of each index. An unsharded index counts as shard 0.
        """
        parts = self.parts(
            selection, must_exist=not missing_as_empty and expect is None
        )
        if not parts:
            return empty_documents(self.spark, as_schema(expect))
        return self.read_parts(
            [
                part if shard in (None, part.shard) else part._replace(label=EMPTY)
                for part in parts
            ]
        )

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """Read the given parts, using one scan per schema."""
        dfs = [
            self._scan(folders, schema)
            for schema, folders in self.folders_by_schema(parts)
        ]
        return union_all(dfs or [empty_documents(self.spark)])

    def folders_by_schema(
        self, parts: list[Part]
    ) -> list[tuple[StructType, list[str]]]:
        """Group the parts' directories by schema so that each group can be read in one scan."""
        groups = defaultdict(list)
        for part in parts:
            groups[part.schema] += [part.folder] if part.is_filled else []
        return [(self.layout.schema(name), folders) for name, folders in groups.items()]

    def is_empty(self, selection: Selection, query: Column | None = None) -> bool:
        """Return True if the selection is missing or has no matching documents."""
        parts = [part for part in self.parts(selection) if part.is_filled]
        return not parts or (
            query is not None and self.read_parts(parts).filter(query).isEmpty()
        )

    def rejected(self, folders: list[str] | None = None) -> DataFrame:
        """Read quarantined rows (key, ``_reason``, ``_record``), only from ``folders`` if given."""
        if folders is None:
            folders = (
                [REJECTED_FOLDER] if (self.root / REJECTED_FOLDER).exists() else []
            )
        return self._scan(folders, as_schema(QUARANTINE_SCHEMA))

    def append(self, documents: DataFrame) -> None:
        """Append documents that already have metadata columns, without validating them."""
        self.replace([], documents)

    def replace(self, selection: Selection, documents: DataFrame) -> None:
        """Overwrite a selection with new documents, which may be derived from the existing ones."""
        old_parts = self.parts(selection)
        target_resource = selection if isinstance(selection, Resource) else None
        self.publish(self.stage(documents, target_resource), old_parts)

    def quarantine(self, df: DataFrame) -> list[str]:
        """Quarantine the rejected rows of ``df`` and return their directories."""
        return self.publish(StagedWrite([], self.stage_rejects(df)))

    def create(self, resource: str | Resource, schema: StructType | str) -> None:
        """Create an empty resource with the given body columns if it does not exist."""
        resource = Resource.parse(resource)
        if not self.parts(resource):
            stored_schema = empty_documents(self.spark, as_schema(schema)).schema
            self.publish(StagedWrite([self._stage_empty(resource, stored_schema)], []))

    def create_mapped(
        self, resource: str | Resource, mapping: StructType | str
    ) -> None:
        """Create an empty resource of JSON documents with an explicit mapping.

        Saves reject documents whose mapped values do not conform to the mapping, and reads use
        its types. It survives overwrites and truncation, and cannot be changed without dropping
        the resource.
        """
        resource = Resource.parse(resource)
        mapping = as_schema(mapping)
        if self.parts(resource):
            if self.mappings(resource) != {resource: mapping}:
                raise SettingsError(f"{resource} already exists without this mapping")
            return
        schema = empty_documents(self.spark, as_schema("_source string")).schema
        parts = [
            self._stage_empty(resource, schema),
            self._stage_mapping(resource, mapping),
        ]
        self.publish(StagedWrite(parts, []))

    def truncate(self, selection: Selection) -> None:
        """Replace the documents with an empty Parquet table. Missing resources are not created."""
        self.publish(
            StagedWrite([], []),
            [part for part in self.parts(selection) if part.is_filled],
        )

    def drop(self, selection: Selection) -> None:
        """Drop the selected resources."""
        self.publish(StagedWrite([], []), dropping=self.resources(selection))

    def compact(self, selection: Selection = ALL_INDICES) -> None:
        """Compact resources built from many small writes to speed up reads."""
        old_parts = [part for part in self.parts(selection) if part.is_filled]
        self.publish(self.stage_copy(self, old_parts), old_parts)

    def set_shards(self, index: str, shards: int) -> None:
        """Set the shard count of a new index, partitioning its resources by routing key."""
        has_data = any(
            part.resource.index == index and part.is_filled for part in self.parts()
        )
        if shards < 1 or (
            has_data and self.layout.setting("shards").get(index) != shards
        ):
            raise SettingsError(f"index {index!r} cannot be given {shards} shards")
        self.layout.change_setting("shards", {index: shards})

    def set_alias(self, alias: str, indices: Iterable[str]) -> None:
        """Define an alias that resolves to the given indices on read."""
        self.set_aliases({alias: indices})

    def set_aliases(self, aliases: Mapping[str, Iterable[str]]) -> None:
        """Define multiple aliases at once. See :meth:`set_alias`."""
        changes = {alias: sorted(set(indices)) for alias, indices in aliases.items()}
        self.layout.change_setting("aliases", changes)

    def indices(
        self, include: Iterable[str] = "*", exclude: Iterable[str] = ()
    ) -> list[str]:
        """List the index names that match an include pattern and no exclude pattern."""
        includes = Globs(include)
        excludes = Globs(exclude)
        names = sorted({resource.index for resource in self.resources()})
        return [
            name
            for name in names
            if includes.matches(name) and not excludes.matches(name)
        ]

    def unused_folders(self) -> list[str]:
        """List old-generation and staging directories, including those of in-progress writes."""
        unused = [
            self.root / "staging" / write_id
            for write_id in (self.root / "staging").names()
        ]
        for resource, listing in self.layout.listings(
            self.layout.known_resources()
        ).items():
            folder = self.root / self.layout.folder_of(resource)
            stale = [
                name for name in folder.names() if name < f"{listing.generation:010d}"
            ]
            unused += [
                folder / name for name in stale if not name.endswith((DROPPED, MAPPING))
            ]
        return list(map(str, unused))

    def stage(
        self,
        documents: DataFrame,
        resource: Resource | None = None,
        parquet_options: Mapping[str, object] | None = None,
        shards: dict[str, int] | None = None,
    ) -> StagedWrite:
        """Write documents, including any rejected rows, to staging directories.

        Args:
            resource: The target for all documents. If omitted, each goes to its own resource, and
                the data is first rebalanced so that each task writes few files while large
                resources are spread across many tasks.
            shards: Shard counts by index. Defaults to the store's settings.
        """
        if resource:
            documents = documents.withColumns(resource.columns())
        else:
            documents = documents.hint("rebalance", "_index", "_type")
        documents = assign_placement(
            documents, self.layout.setting("shards") if shards is None else shards
        )
        schema = documents.drop(*REJECTION_COLUMNS).schema.toNullable()
        folders = self._write(documents, folder_name(documents), parquet_options)
        rejects = [folders.pop(REJECTED_FOLDER)] if REJECTED_FOLDER in folders else []
        return StagedWrite(self._parts_in(folders, schema), rejects, schema)

    def stage_rejects(self, df: DataFrame) -> list[str]:
        """Stage only the rejected rows of ``df``. See :meth:`stage`."""
        return list(self._write(filter_rejected(df), F.lit(REJECTED_FOLDER)).values())

    def stage_copy(self, source: Store, parts: list[Part]) -> StagedWrite:
        """Stage a copy of whole resources from ``source``, with their schemas and mappings."""
        by_resource = defaultdict(list)
        for part in parts:
            by_resource[part.resource].append(part)
        staged_parts = [
            self._stage_mapping(*item) for item in source.mappings(by_resource).items()
        ]
        by_schema_set = defaultdict(list)
        for resource, resource_parts in by_resource.items():
            if resource_parts[0].is_filled:
                by_schema_set[
                    frozenset(part.schema for part in resource_parts)
                ] += resource_parts
            else:
                staged_parts.append(
                    self._stage_empty(
                        resource, source.layout.schema(resource_parts[0].schema)
                    )
                )
        shards = source.layout.setting("shards")
        for group in by_schema_set.values():
            staged_parts += self.stage(source.read_parts(group), shards=shards).parts
        return StagedWrite(staged_parts, [])

    def publish(
        self,
        staged: StagedWrite,
        replacing: Iterable[Part] = (),
        commit_id: str | None = None,
        dropping: Iterable[Resource] = (),
    ) -> list[str]:
        """Atomically commit a staged write and return the directories of its quarantined rows.

        Args:
            replacing: The parts to overwrite. A resource with no new parts is kept, but empty.
            commit_id: An ID for checking later, via :meth:`Layout.is_committed`, that this write
                took effect.
            dropping: Resources to drop first.
        """
        replacing, dropping, write_id = list(replacing), set(dropping), uuid.uuid4().hex
        parts = [*staged.parts, *self._stage_emptied(replacing, staged.parts)]
        replaced = {part.resource for part in replacing}
        quarantined = [
            f"{REJECTED_FOLDER}/{write_id}-{n}" for n in range(len(staged.rejects))
        ]
        moves = dict(zip(staged.rejects, quarantined))
        with self.layout.lock:
            listings = self.layout.listings(
                {*dropping, *(part.resource for part in parts)}
            )
            if any(part not in listings[part.resource].parts for part in replacing):
                raise ConcurrentWriteError(
                    "another writer has replaced the same resources"
                )
            for resource in dropping:
                generation = listings[resource].generation + 1
                moves[self._stage_note()] = self.layout.entry(
                    resource, generation, DROPPED
                )
                listings[resource] = ResourceListing(generation, [], None)
            for resource, schema, folder, label in parts:
                generation, current_parts, _ = listings[resource]
                retained_schemas = {
                    part.schema for part in current_parts if part.is_filled
                }
                if resource in replaced or not retained_schemas:
                    generation, retained_schemas = generation + 1, set()
                for existing in retained_schemas - {schema}:
                    check_same_document_format(
                        self.layout.schema(existing), self.layout.schema(schema)
                    )
                    check_compatible_types(
                        self.layout.schema(existing), self.layout.schema(schema)
                    )
                moves[folder] = (
                    f"{self.layout.entry(resource, generation, schema, label)}/{write_id}"
                )
            if moves or commit_id:
                self.layout.commit(commit_id or write_id, moves)
        return quarantined

    def _listings(
        self, selection: Selection, must_exist: bool = False
    ) -> dict[Resource, ResourceListing]:
        if isinstance(selection, str):
            pattern = ResourcePattern.parse(selection)
            known = self.layout.known_resources()
            exact_names = pattern.indices.exact_names
            aliases = self.layout.setting("aliases") if exact_names else {}
            alias_indices = {
                index for name in exact_names for index in aliases.get(name, [])
            }
            candidates = self._existing(
                res
                for res in known
                if res.index in alias_indices or pattern.indices.matches(res.index)
            )
            matched = {
                res: candidates[res]
                for res in candidates
                if pattern.types.matches(res.type)
            }
            existing_names = {*aliases, *(resource.index for resource in candidates)}
            missing = (
                [name for name in exact_names if name not in existing_names]
                if matched
                else [selection]
            )
        else:
            requested = (
                [selection]
                if isinstance(selection, Resource)
                else sorted(set(selection))
            )
            matched = self._existing(requested)
            missing = [
                str(resource) for resource in requested if resource not in matched
            ]
        if missing and must_exist:
            raise MissingResourceError(f"{', '.join(missing)} not found in {self.root}")
        return matched

    def _existing(
        self, resources: Iterable[Resource]
    ) -> dict[Resource, ResourceListing]:
        listings = self.layout.listings(resources)
        return {
            resource: listing for resource, listing in listings.items() if listing.parts
        }

    def _write(
        self,
        df: DataFrame,
        partition_col: Column,
        options: Mapping[str, object] | None = None,
    ) -> dict[str, str]:
        """Stage ``df`` partitioned by ``partition_col`` and return the paths by partition value."""
        staging_path = _new_staging_folder()
        writer = df.withColumn("_folder", partition_col).write.partitionBy("_folder")
        writer.options(**options or {}).parquet(str(self.root / staging_path))
        names = [
            name
            for name in (self.root / staging_path).names()
            if name.startswith(_STAGED_PREFIX)
        ]
        return {
            name.removeprefix(_STAGED_PREFIX): f"{staging_path}/{name}"
            for name in names
        }

    def _parts_in(self, folders: dict[str, str], schema: StructType) -> list[Part]:
        parsed = {name: parse_folder_name(name) for name in folders}
        hashed = [
            folders[name] for name, (resource, _) in parsed.items() if resource is None
        ]
        by_hash = self._resources_in(hashed) if hashed else {}
        schema_name = self.layout.name_schema(schema)
        parts = []
        for name, (resource, shard) in parsed.items():
            resource = resource or by_hash[name.removesuffix(f"@{shard}")]
            parts.append(Part(resource, schema_name, folders[name], shard))
        return parts

    def _resources_in(self, folders: list[str]) -> dict[str, Resource]:
        rows = (
            self._scan(folders, as_schema("_index string, _type string"))
            .distinct()
            .collect()
        )
        return {resource_folder_name(Resource(*row)): Resource(*row) for row in rows}

    def _stage_empty(self, resource: Resource, schema: StructType) -> Part:
        folder = _new_staging_folder()
        self._scan([], schema).write.parquet(str(self.root / folder))
        return Part(resource, self.layout.name_schema(schema), folder, EMPTY)

    def _stage_emptied(
        self, old_parts: list[Part], new_parts: list[Part]
    ) -> list[Part]:
        written = {part.resource for part in new_parts}
        schemas = {part.resource: self.layout.schema(part.schema) for part in old_parts}
        emptied = [item for item in schemas.items() if item[0] not in written]
        return run_concurrently(
            self.spark, [partial(self._stage_empty, *item) for item in emptied]
        )

    def _stage_mapping(self, resource: Resource, mapping: StructType) -> Part:
        return Part(
            resource, self.layout.name_schema(mapping), self._stage_note(), MAPPING
        )

    def _stage_note(self) -> str:
        """Stage an empty marker directory, whose meaning is encoded in its committed name."""
        folder = _new_staging_folder()
        (self.root / folder).make_folder()
        return folder

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_documents(self.spark, schema).to(schema)
        # A unique scanId stops Spark from treating scans before and after an append as identical.
        options = {"recursiveFileLookup": "true", "scanId": uuid.uuid4().hex}
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*(str(self.root / folder) for folder in folders))


def _new_staging_folder() -> str:
    return f"staging/{uuid.uuid4().hex}"
