"""Line features for the quality model: byte class ratios, word statistics and repetition rates.

The features are vocabulary-independent, so one model covers all languages with whitespace-delimited words.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docsheaf.llm.batches import binary_to_buffers, segment_indices

# Order matters: each byte is assigned to the first class that contains it.
_BYTE_CLASSES = {
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".?",
    "exclamation": b"!",
    "pause": b",;:'\"()-",
    "symbol": bytes(range(128)),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_NAMES = list(_BYTE_CLASSES)
_BYTE_TO_CLASS = np.argmax(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    axis=1,
).astype(np.uint8)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_WORDS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

N_FEATURES = len(_BYTE_CLASS_NAMES) + 10


class LineFeatures(NamedTuple):
    """Per-line feature vectors and byte lengths for a batch of texts, with each text's line offsets."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract per-line features from UTF-8 texts. Every line, including the last, must end in a newline."""
    data, text_offsets = binary_to_buffers(texts)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    line_lengths = np.diff(line_offsets)
    n_classes = len(_BYTE_CLASS_NAMES)
    byte_classes = _BYTE_TO_CLASS[data]
    flat_indices = (
        np.repeat(np.arange(len(line_lengths)) * n_classes, line_lengths) + byte_classes
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(line_lengths) * n_classes
    ).reshape(-1, n_classes)

    word_boundaries = np.flatnonzero(
        np.diff(byte_classes != _BYTE_CLASS_NAMES.index("space"), prepend=False)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_lengths = ends - starts
    line_indices = segment_indices(line_offsets, starts)
    n_words = np.bincount(line_indices, minlength=len(line_lengths))
    word_hashes = _hash_words(data, starts, word_lengths)
    is_first_word = np.diff(line_indices, prepend=-1) != 0
    is_last_word = np.roll(is_first_word, -1)
    prev_hashes = np.where(is_first_word, np.uint64(0), np.roll(word_hashes, 1))

    def sum_by_line(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, word_values, len(line_lengths))

    def mean_by_line(word_values: np.ndarray) -> np.ndarray:
        return sum_by_line(word_values) / np.maximum(n_words, 1)

    columns = [
        class_counts / line_lengths[:, None],
        np.log(line_lengths),
        np.log1p(mean_by_line(word_lengths)),
        n_words == 0,
        n_words <= _SHORT_LINE_WORDS,
        mean_by_line(word_lengths <= _SHORT_WORD_BYTES),
        mean_by_line(word_lengths >= _LONG_WORD_BYTES),
        mean_by_line(word_hashes == prev_hashes),
        mean_by_line(
            _is_repeat_in_text(
                prev_hashes * _HASH_MULTIPLIER + word_hashes,
                segment_indices(text_offsets, starts),
            )
        ),
        sum_by_line(
            is_first_word & (byte_classes[starts] == _BYTE_CLASS_NAMES.index("lower"))
        ),
        sum_by_line(
            is_last_word & (byte_classes[ends - 1] == _BYTE_CLASS_NAMES.index("stop"))
        ),
    ]
    return LineFeatures(
        np.column_stack(columns),
        line_lengths,
        np.searchsorted(line_offsets, text_offsets),
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the features of the current, previous and next line, each with a bias term.

    At text boundaries, the missing neighbour's features and bias term are zero.
    """
    current = np.column_stack([features, np.ones(len(features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.hstack([current, previous, following])


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by its length and first eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    return (prefixes << unused_bits >> unused_bits) * _HASH_MULTIPLIER + lengths.astype(
        np.uint64
    )


def _is_repeat_in_text(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that already occurred earlier in the same text."""
    codes = (
        pa.array(keys * _HASH_MULTIPLIER + text_indices.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
