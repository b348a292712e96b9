"""Save rows to a store: route, validate and merge them, then commit the result atomically."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.documents import KEY_COLUMNS, check_same_document_format, empty_documents
from docsheaf.errors import ResourceExistsError, SettingsError, check_choice
from docsheaf.operators.rejects import filter_accepted, fail_on_rejected, reject
from docsheaf.operators.relations import fits_broadcast, union_all
from docsheaf.operators.routing import Target, get_static_resource
from docsheaf.plans.figures import WriteObserver, WriteMetrics
from docsheaf.plans.merging import apply_writes
from docsheaf.plans.write_options import WriteOptions, clear_row_positions
from docsheaf.resources import ALL_INDICES, Resource, in_resources
from docsheaf.runtime import cached, checkpoint_rows
from docsheaf.sources.layout import Part
from docsheaf.sources.placement import REJECTED_FOLDER
from docsheaf.sources.store import Selection, StagedWrite, Store

log = logging.getLogger(__name__)

SAVE_MODES = ("append", "overwrite", "error", "ignore")


@dataclass(frozen=True)
class Saved:
    """The result of a save. ``outcome`` is ``written``, or ``skipped`` if the save was a no-op."""

    store: Store
    outcome: str
    resources: list[Resource] = field(default_factory=list)
    rejects: list[str] = field(default_factory=list)
    schema: StructType | None = None
    figures: WriteMetrics | None = None

    def read(self, selection: Selection | None = None) -> DataFrame:
        """Read a selection, by default the resources just written. It may be empty or missing."""
        return self.store.read(selection or self.resources, expect=self.schema)

    def rejected(self) -> DataFrame:
        """Return the rows quarantined by this save."""
        return self.store.rejected(self.rejects)


def save(
    store: Store,
    rows: DataFrame,
    target: Target,
    options: WriteOptions = WriteOptions(),
    *,
    mode: str = "append",
    base: DataFrame | None = None,
    once_as: str | None = None,
    figures: bool = False,
) -> Saved:
    """Write rows to the target resources.

    The save is atomic, and ``rows`` may be read from the target itself. Resources that receive
    no rows are left unchanged. Appends and ordered initial loads write documents and quarantined
    rows in a single pass. Other writes and the ``abort`` policy read the input more than once,
    so persist it if it is expensive to compute.

    Args:
        target: ``index/type``, optionally with ``{field}`` placeholders, or a ``Route``.
        mode: What to do if the target already contains documents: ``append`` using the configured
            operation, ``overwrite`` it, raise an ``error``, or ``ignore`` the save.
        base: With ``overwrite``, external documents to use as the target's initial contents.
            This imports a table and applies writes to it in a single pass.
        once_as: An idempotency key, which must be a valid file name. Only the first save with
            a given key takes effect.
        figures: Collect metrics on the documents and bytes sent, accepted and rejected.
    """
    check_choice("save mode", mode, SAVE_MODES)
    if base is not None and mode != "overwrite":
        raise SettingsError(
            "a base takes the place of the target's content, so it needs overwrite"
        )
    metrics = WriteMetrics() if figures else None
    if once_as and store.layout.is_committed(once_as):
        return Saved(store, "skipped", figures=metrics)
    writes = options.address(
        rows, target, store.mappings(get_static_resource(target) or ALL_INDICES)
    )
    if not options.auto_create:
        writes = _reject_missing_resources(store, target, writes)
    # Cache JSON input that is read more than once to avoid parsing it again.
    may_merge = options.is_keyed and store.layout.known_resources()
    needs_cache = options.json and (options.reads_history or may_merge)
    if options.reads_history and not (options.order or options.unique_ids):
        # Row positions define the write order, so they must be stable across task retries.
        writes = checkpoint_rows(writes)
        needs_cache = False

    with cached(writes) if needs_cache else nullcontext():
        needs_existing_parts = options.is_keyed or mode != "append"
        existing_parts = (
            _target_parts(store, target, writes) if needs_existing_parts else []
        )
        non_empty = sorted({part.resource for part in existing_parts if part.is_filled})
        if non_empty and mode == "error":
            raise ResourceExistsError(
                f"{', '.join(map(str, non_empty))} already holds documents"
            )
        if non_empty and mode == "ignore":
            return Saved(store, "skipped", non_empty, figures=metrics)

        if mode == "overwrite" or not existing_parts:
            build_result = partial(_build_target_rows, base, writes, options)
        else:
            build_result = partial(
                _merge_into_stored,
                store.read_parts(existing_parts),
                bool(non_empty),
                writes,
                options,
            )
        observer = WriteObserver(writes) if figures else None
        result = (
            observer.watch(build_result(observer.writes))
            if observer
            else build_result(writes)
        )
        if options.on_reject == "abort":
            fail_on_rejected(build_result(writes) if observer else result)
        documents = result if options.order else clear_row_positions(result)
        staged = store.stage(
            documents, get_static_resource(target), options.parquet_options
        )

    if observer and (staged.parts or staged.rejects):
        metrics = observer.figures()
    if options.late:
        staged = _deduplicate_rejects(store, staged)
    replaced_parts = (
        existing_parts if mode == "overwrite" or not options.only_adds else []
    )
    rejects = store.publish(staged, replaced_parts, once_as)
    report_rejects(store, rejects, options.on_reject)
    resources = sorted({part.resource for part in existing_parts + staged.parts})
    return Saved(store, "written", resources, rejects, staged.schema, metrics)


def report_rejects(store: Store, folders: list[str], policy: str) -> None:
    """Log the location of any quarantined rows if the reject policy is ``warn``."""
    if folders and policy == "warn":
        log.warning("rejected rows are quarantined in %s", store.root / folders[0])


def _reject_missing_resources(
    store: Store, target: Target, writes: DataFrame
) -> DataFrame:
    if resource := get_static_resource(target):
        store.parts(resource, must_exist=True)
        return writes
    return reject(writes, F.when(~in_resources(store.resources()), "missing_resource"))


def _target_parts(store: Store, target: Target, writes: DataFrame) -> list[Part]:
    """Return the current parts of the resources targeted by the writes."""
    if resource := get_static_resource(target):
        return store.parts(resource)
    if not (known := store.layout.known_resources()):
        return []
    # The rows may target any number of resources, so only collect the names of existing ones.
    names = (
        filter_accepted(writes)
        .select("_index", "_type")
        .distinct()
        .filter(in_resources(known))
    )
    return store.parts(Resource(*name) for name in names.collect())


def _build_target_rows(
    base: DataFrame | None, writes: DataFrame, options: WriteOptions, watched: DataFrame
) -> DataFrame:
    """Build the target's full contents by applying the writes to ``base`` or an empty target."""
    if base is None and options.unique_ids and not options.reads_history:
        return options.shape(watched)
    initial = union_all(
        [empty_documents(writes.sparkSession), *([] if base is None else [base])]
    )
    rows = apply_writes(initial, writes, options, watched)
    return union_all([initial, rows]) if options.only_adds else rows


def _merge_into_stored(
    stored: DataFrame,
    is_filled: bool,
    writes: DataFrame,
    options: WriteOptions,
    watched: DataFrame,
) -> DataFrame:
    """Merge the writes into the stored documents. Insert-only writes return just the new rows."""
    if is_filled and options.operation != "update":
        check_same_document_format(stored.schema, writes.schema)
    keys = filter_accepted(writes).select(*KEY_COLUMNS).distinct()
    if options.only_adds or not is_filled or not fits_broadcast(keys):
        return apply_writes(stored, writes, options, watched)
    # Documents with no matching write bypass the merge to avoid being shuffled.
    matched, unmatched = (
        stored.join(F.broadcast(keys), KEY_COLUMNS, how) for how in ("semi", "anti")
    )
    return union_all([apply_writes(matched, writes, options, watched), unmatched])


def _deduplicate_rejects(store: Store, staged: StagedWrite) -> StagedWrite:
    """Drop staged rejects that are already quarantined, so redelivery adds no duplicates."""
    if not staged.rejects or not (store.root / REJECTED_FOLDER).exists():
        return staged
    new_rejects = store.rejected(staged.rejects).exceptAll(store.rejected())
    return staged._replace(rejects=store.stage_rejects(new_rejects))
