"""Select the conflict check and merge strategy for a keyed write based on its options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.operators import guards, merges
from docsheaf.operators.rejects import filter_accepted, filter_rejected
from docsheaf.operators.relations import union_all
from docsheaf.operators.scripts import run_script
from docsheaf.plans.write_options import WriteOptions
from docsheaf.runtime import checkpoint_rows


def apply_writes(
    stored: DataFrame,
    writes: DataFrame,
    options: WriteOptions,
    observed: DataFrame | None = None,
) -> DataFrame:
    """Apply the writes and return the resulting documents together with the rejected writes.

    For append-only writes, the result does not include the stored documents.

    Args:
        observed: The same writes with an observation attached. Only the returned DataFrame reads
            them, and it reads every row.
    """
    observed = writes if observed is None else observed
    if not options.is_keyed:
        return options.shape(observed)
    unmerged_dfs = []
    # Rejected rows can only pass through a replace if a deterministic order keeps them distinct.
    if options.reads_history or not options.order:
        unmerged_dfs.append(filter_rejected(observed))
        writes = filter_accepted(writes)
    else:
        writes = observed
    if options.id is None:
        unmerged_dfs.append(options.shape(writes.filter(F.isnull("_id"))))
        writes = writes.filter(F.isnotnull("_id"))
    if options.operation == "update":
        matched, unmatched = guards.split_by_existence(stored, writes)
        unmerged_dfs.append(filter_rejected(unmatched))
        # Without conflict checks, the merge itself drops unmatched ids after aggregating writes.
        writes = matched if options.is_guarded else writes
    if options.is_guarded:
        writes = _check_conflicts(stored, writes, options)
    if options.is_guarded and options.is_update:
        writes = checkpoint_rows(writes)
        unmerged_dfs.append(filter_rejected(writes))
        writes = filter_accepted(writes)
    return union_all(
        [_merge_writes(stored, options.shape(writes), options), *unmerged_dfs]
    )


def _check_conflicts(
    stored: DataFrame, writes: DataFrame, options: WriteOptions
) -> DataFrame:
    if options.operation == "create":
        return guards.check_create_conflicts(stored, writes, copies=options.redelivered)
    return guards.check_versions(
        stored, writes, options.version_type, copies=options.redelivered
    )


def _merge_writes(
    stored: DataFrame, writes: DataFrame, options: WriteOptions
) -> DataFrame:
    upsert = options.operation == "upsert"
    deduplicate = options.redelivered and not options.is_guarded
    if options.only_adds:
        return writes
    if not options.is_update:
        rank = _write_precedence(options) if options.late else None
        return merges.replace_documents(
            stored,
            writes,
            rank=rank,
            copies=deduplicate,
            skip_unchanged=options.skip_unchanged,
        )
    if options.script:
        return run_script(
            stored, writes, options.script, upsert=upsert, copies=deduplicate
        )
    if options.json:
        return merges.patch_documents(stored, writes, upsert=upsert, copies=deduplicate)
    return merges.update_documents(
        stored,
        writes,
        upsert=upsert,
        skip_nulls=options.skip_nulls,
        newer_only=options.late,
        copies=deduplicate,
    )


def _write_precedence(options: WriteOptions) -> Column:
    """Return a sort key that is highest for the write that would be kept with in-order delivery.

    A stored document without a ``_seq`` is treated as the earliest.
    """
    latest_rank = F.coalesce("_seq", F.lit(-(2**63)))
    earliest_rank = F.bitwise_not(latest_rank)
    if options.operation == "create":
        return earliest_rank
    if not options.is_versioned or options.version_type == "force":
        return latest_rank
    return F.struct(
        "_version",
        latest_rank if options.version_type == "external_gte" else earliest_rank,
    )
