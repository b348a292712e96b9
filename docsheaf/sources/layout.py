"""Directory layout of a store. A resource's state is derived from directory names alone.

    data/resource=<index>@<type>/<generation>.<schema>[@<shard>]/<write>/*.parquet
    rejected/<write>/*.parquet      quarantined rows
    schemas/<schema>.json           the Spark schema referenced by a directory name
    settings/<version>.json         aliases and shard counts; the highest version is current

A resource consists of the plain Parquet files in its latest generation. An append moves a
directory into that generation. Any other write starts a new one, so a job can safely read the
data it is overwriting.

Writes that span multiple directories must be atomic. Spark first writes them under ``staging/``.
A commit marker in ``pending/`` then lists the moves, and is moved to ``committed/`` once they are
complete. A reader that finds a marker in ``pending/`` completes its moves before reading.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable
from contextlib import suppress
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from docsheaf.resources import Resource
from docsheaf.runtime import run_concurrently
from docsheaf.sources.locations import Location
from docsheaf.sources.placement import parse_folder_name, resource_folder_name

EMPTY = "empty"
DROPPED = "dropped"
MAPPING = "mapping"

_RESOURCE_PREFIX = "resource="
_NAME_FILE = "_name.json"


class Part(NamedTuple):
    """The documents of one resource that share a schema and shard.

    Attributes:
        schema: The fingerprint of the schema of its files.
        folder: The directory path, relative to the store root.
        label: The shard, if the index is sharded; ``empty`` if the resource has no documents.
    """

    resource: Resource
    schema: str
    folder: str
    label: str = ""

    @property
    def is_filled(self) -> bool:
        return self.label != EMPTY

    @property
    def shard(self) -> int:
        return int(self.label) if self.label.isdigit() else 0


class ResourceListing(NamedTuple):
    """The current state of a resource. A resource with no parts does not exist."""

    generation: int
    parts: list[Part]
    mapping: str | None


class Layout:
    """Manages a store's directories. Thread-safe, but processes should serialize their access."""

    def __init__(self, spark: SparkSession, root: Location):
        self._spark, self._root = spark, root
        self._schemas: dict[str, StructType] = {}
        self.lock = threading.RLock()

    def known_resources(self) -> list[Resource]:
        """List all resources that have a directory, including dropped ones."""
        with self.lock:
            self._finish_pending()
            names = (self._root / "data").names()
        return sorted(
            self._resource_in(name)
            for name in names
            if name.startswith(_RESOURCE_PREFIX)
        )

    def listings(
        self, resources: Iterable[Resource]
    ) -> dict[Resource, ResourceListing]:
        with self.lock:
            self._finish_pending()
            return {resource: self._listing(resource) for resource in resources}

    def entry(
        self, resource: Resource, generation: int, schema_name: str, label: str = ""
    ) -> str:
        """Return the directory path for a part, a tombstone or a mapping marker."""
        folder = self.folder_of(resource)
        if parse_folder_name(resource_folder_name(resource))[0] is None:
            self._write_once(f"{folder}/{_NAME_FILE}", json.dumps(resource))
        return f"{folder}/{generation:010d}.{schema_name}" + (
            f"@{label}" if label else ""
        )

    @staticmethod
    def folder_of(resource: Resource) -> str:
        return f"data/{_RESOURCE_PREFIX}{resource_folder_name(resource)}"

    def commit(self, commit_id: str, moves: dict[str, str]) -> None:
        """Atomically move staged directories to their final paths, even if this process crashes."""
        with self.lock:
            (self._root / "pending" / f"{commit_id}.json").publish_text(
                json.dumps(moves)
            )
            self._finish(f"{commit_id}.json", moves)

    def is_committed(self, commit_id: str) -> bool:
        with self.lock:
            self._finish_pending()
            return (self._root / "committed" / f"{commit_id}.json").exists()

    def name_schema(self, schema: StructType) -> str:
        fingerprint = sha256(schema.json().encode()).hexdigest()[:16]
        with self.lock:
            if fingerprint not in self._schemas:
                self._write_once(f"schemas/{fingerprint}.json", schema.json())
                self._schemas[fingerprint] = schema
        return fingerprint

    def schema(self, fingerprint: str) -> StructType:
        if fingerprint not in self._schemas:
            text = (self._root / "schemas" / f"{fingerprint}.json").read_text()
            self._schemas[fingerprint] = StructType.fromJson(json.loads(text))
        return self._schemas[fingerprint]

    def setting(self, section: str) -> dict:
        """Return the current ``aliases`` or ``shards`` settings."""
        return self._settings()[1].get(section, {})

    def change_setting(self, section: str, changes: dict) -> None:
        """Update entries in a settings section. A value of None removes the entry."""
        with self.lock:
            version, settings = self._settings()
            current = settings.get(section, {})
            updated = {
                key: value
                for key, value in (current | changes).items()
                if value is not None
            }
            if updated != current:
                text = json.dumps(settings | {section: updated})
                (self._root / "settings" / f"{version + 1:010d}.json").publish_text(
                    text
                )

    def _settings(self) -> tuple[int, dict]:
        names = [
            name for name in (self._root / "settings").names() if name.endswith(".json")
        ]
        if not names:
            return 0, {}
        return int(names[-1][:10]), json.loads(
            (self._root / "settings" / names[-1]).read_text()
        )

    def _resource_in(self, folder: str) -> Resource:
        resource, _ = parse_folder_name(folder.removeprefix(_RESOURCE_PREFIX))
        name_file = self._root / "data" / folder / _NAME_FILE
        return resource or Resource(*json.loads(name_file.read_text()))

    def _listing(self, resource: Resource) -> ResourceListing:
        folder = self.folder_of(resource)
        listing = ResourceListing(0, [], None)
        for name in (self._root / folder).names():
            generation, _, suffix = name.partition(".")
            if not generation.isdigit():
                continue
            if int(generation) > listing.generation:
                listing = ResourceListing(int(generation), [], listing.mapping)
            schema_name, _, label = suffix.partition("@")
            if schema_name == DROPPED or label == MAPPING:
                listing = listing._replace(
                    mapping=schema_name if label == MAPPING else None
                )
            else:
                listing.parts.append(
                    Part(resource, schema_name, f"{folder}/{name}", label)
                )
        return listing

    def _finish_pending(self) -> None:
        for marker in (self._root / "pending").names():
            if marker.endswith(".json"):
                self._finish(
                    marker, json.loads((self._root / "pending" / marker).read_text())
                )

    def _finish(self, marker: str, moves: dict[str, str]) -> None:
        run_concurrently(
            self._spark, [partial(self._move, *move) for move in moves.items()]
        )
        self._move(f"pending/{marker}", f"committed/{marker}")

    def _move(self, source: str, target: str) -> None:
        (self._root / source).move_once(self._root / target)

    def _write_once(self, path: str, text: str) -> None:
        if not (self._root / path).exists():
            with suppress(FileExistsError):
                (self._root / path).publish_text(text)
