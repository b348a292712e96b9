"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle et al., 2019).

A *trigger* is a short window whose rolling hash is below a threshold. A *phrase* runs from one
trigger to the end of the next, so identical text yields identical phrases regardless of position.
The *dictionary* is the set of distinct phrases, and the *parse* is the text as a sequence of them.
No phrase suffix that ends in a trigger is a proper prefix of another. Text suffixes can therefore
be ordered by the remainder of their first phrase, with ties broken by the following parse suffix.
For repetitive text, the dictionary and parse are much smaller than the input.

All functions operate on a batch of non-empty texts, given as a byte buffer and offsets. Suffixes
never cross text boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docsheaf.llm.batches import (
    iter_byte_slices,
    binary_to_buffers,
    segment_indices,
    run_offsets,
)

TRIGGER_BYTES = 8

# Odd 64-bit multipliers: the polynomial hash base, and a constant that mixes the high bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
_COMPARE_BATCH_BYTES = 2**19


class Phrases(NamedTuple):
    """Phrases of a batch of texts, in text order. Adjacent phrases overlap by one trigger."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    is_between_triggers: np.ndarray


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the window at each position. ``width`` must be a power of 2."""
    hashes = np.concatenate([data, np.zeros(width - 1, np.uint8)]).astype(np.uint64)
    span = 1
    while span < width:
        combined = hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64))
        combined += hashes[span:]
        hashes, span = combined, 2 * span
    hashes += np.uint64(1)
    hashes *= np.uint64(_HASH_MIX_MULTIPLIER)
    return hashes


def parse(data: np.ndarray, offsets: np.ndarray, phrase_bytes: int) -> Phrases:
    """Split texts into phrases at triggers, which are ``phrase_bytes`` apart on average."""
    is_trigger = rolling_hashes(data, TRIGGER_BYTES) <= np.uint64(
        (2**64 - 1) // phrase_bytes
    )
    triggers = np.flatnonzero(is_trigger)
    triggers = triggers[
        triggers + TRIGGER_BYTES <= offsets[segment_indices(offsets, triggers) + 1]
    ]
    starts = np.sort(np.concatenate([offsets[:-1], triggers]))
    starts = starts[run_offsets(starts)[:-1]]
    text_indices = segment_indices(offsets, starts)
    is_last = np.append(text_indices[1:] != text_indices[:-1], True)
    ends = np.where(
        is_last, offsets[text_indices + 1], np.roll(starts, -1) + TRIGGER_BYTES
    )
    return Phrases(starts, ends, text_indices, is_trigger[starts] & ~is_last)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of the sequences. Equal suffixes share a rank.

    Uses prefix doubling, where each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    slots = tied = np.arange(size)
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - slots
    keys, span = _pack_prefixes(symbols, lengths)
    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(slots[group_offsets[:-1]] + 1, group_sizes)
        is_unresolved = np.repeat(group_sizes > 1, group_sizes) & (
            lengths[tied] >= span
        )
        tied = tied[is_unresolved]
        slots = slots[is_unresolved]
        keys = (
            ranks[tied] << 32 | ranks[np.where(lengths[tied] > span, tied + span, size)]
        )
        span *= 2
    return ranks[:-1]


def argsort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, phrase_bytes: int
) -> np.ndarray:
    """Return the indices that sort the suffixes starting at ``positions``."""
    phrases = parse(data, offsets, phrase_bytes)
    encoded = pa.array(
        iter_byte_slices(data, phrases.starts, phrases.ends), pa.binary()
    ).dictionary_encode()
    dictionary, entry_offsets = binary_to_buffers(encoded.dictionary)
    entry_starts = entry_offsets[encoded.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, entry_offsets)
    parse_offsets = run_offsets(phrases.texts)
    next_ranks = np.roll(
        suffix_ranks(dictionary_ranks[entry_starts], parse_offsets), -1
    )
    next_ranks[parse_offsets[1:] - 1] = 0

    phrase_indices = segment_indices(phrases.starts, positions)
    dictionary_positions = positions + (entry_starts - phrases.starts)[phrase_indices]
    return np.argsort(
        dictionary_ranks[dictionary_positions] << 32 | next_ranks[phrase_indices]
    )


def prefix_intervals(
    data: np.ndarray, suffix_array: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of suffix array intervals that share a ``length``-byte prefix."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    is_boundary = np.ones(len(suffix_array) + 1, bool)
    step = max(_COMPARE_BATCH_BYTES // length, 1)
    for start in range(0, len(suffix_array) - 1, step):
        prefixes = windows[suffix_array[start : start + step + 1]]
        is_boundary[start + 1 : start + len(prefixes)] = (
            prefixes[1:] != prefixes[:-1]
        ).any(axis=1)
    return np.flatnonzero(is_boundary)


def _pack_prefixes(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64. Return the keys and symbols per key."""
    bits = (int(symbols.max()) + 1).bit_length()
    span = 63 // bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(span, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(span):
        keys <<= bits
        keys |= padded[shift : shift + len(symbols)]
    short_suffixes = np.flatnonzero(lengths < span)
    keys[short_suffixes] &= -1 << bits * (span - lengths[short_suffixes])
    return keys, span
