"""Snapshots: independent copies of whole indices in a repository directory.

A snapshot is itself a store, plus two marker files: a start marker that lists its indices, and a
completion marker written once all of them are copied. The copy runs on Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from docsheaf.errors import SettingsError, SnapshotError
from docsheaf.sources.locations import Location
from docsheaf.sources.store import Store

_STARTED_MARKER = "begun.json"
_COMPLETE_MARKER = "complete.json"


class Snapshot(NamedTuple):
    """Snapshot metadata. Only a complete snapshot can be restored."""

    name: str
    indices: list[str]
    is_complete: bool


class Repository:
    """A directory of named snapshots.

    Indices are selected by wildcard patterns, and excludes take precedence over includes.
    """

    def __init__(self, spark: SparkSession, root: object):
        self._spark = spark
        self._root = Location(spark, root)

    def snapshots(self) -> list[Snapshot]:
        started = (
            name
            for name in self._root.names()
            if (self._root / name / _STARTED_MARKER).exists()
        )
        return [self.describe(name) for name in started]

    def describe(self, name: str) -> Snapshot:
        folder = self._folder(name)
        if not (folder / _STARTED_MARKER).exists():
            raise SnapshotError(f"there is no snapshot {name!r} in {self._root}")
        indices = json.loads((folder / _STARTED_MARKER).read_text())["indices"]
        return Snapshot(name, indices, (folder / _COMPLETE_MARKER).exists())

    def take(
        self,
        store: Store,
        name: str,
        include: Iterable[str] = "*",
        exclude: Iterable[str] = (),
    ) -> Snapshot:
        """Create a point-in-time copy of indices. Writes committed during the copy are excluded."""
        folder = self._folder(name)
        indices = store.indices(include, exclude)
        manifest = json.dumps({"indices": indices})
        try:
            (folder / _STARTED_MARKER).publish_text(manifest)
        except FileExistsError as error:
            raise SnapshotError(
                f"snapshot {name!r} already exists in {self._root}"
            ) from error
        _copy_indices(store, Store(self._spark, folder), indices)
        (folder / _COMPLETE_MARKER).publish_text(manifest)
        return self.describe(name)

    def restore(
        self,
        name: str,
        store: Store,
        include: Iterable[str] = "*",
        exclude: Iterable[str] = (),
    ) -> list[str]:
        """Atomically restore the selected indices from a snapshot, leaving the others unchanged."""
        if not self.describe(name).is_complete:
            raise SnapshotError(f"snapshot {name!r} is incomplete")
        snapshot_store = Store(self._spark, self._folder(name))
        indices = snapshot_store.indices(include, exclude)
        _copy_indices(snapshot_store, store, indices)
        return indices

    def _folder(self, name: str) -> Location:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
            raise SettingsError(f"{name!r} is not a valid snapshot name")
        return self._root / name


def _copy_indices(source: Store, target: Store, indices: list[str]) -> None:
    selected = set(indices)
    parts = [part for part in source.parts() if part.resource.index in selected]
    existing = [
        resource for resource in target.resources() if resource.index in selected
    ]
    target.publish(target.stage_copy(source, parts), dropping=existing)
    shards = source.layout.setting("shards")
    target.layout.change_setting(
        "shards", {index: shards.get(index) for index in indices}
    )
