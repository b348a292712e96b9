"""Shard file format for token ids: fixed-size chunks, transposed into byte or bit planes and compressed.

Plane ``p`` of a chunk holds byte ``p`` (or bit ``p``) of every id. Frequent tokens have small ids,
so the high-order planes have low entropy, and planes beyond the width of the largest id are omitted.

File layout (all integers are little-endian)::

    planes          one checksummed zstandard frame per plane per chunk
    chunk index     int64: start offset of each frame, then the end offset of the last frame
    document index  int64: document ids, then their token start offsets, then the total token count
    trailer         see ``_TRAILER_FORMAT``

Training code can read any token range with :class:`ShardReader`, without a Spark session.
"""

from __future__ import annotations

import struct
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard

# Fields: ids per chunk, bits per plane, planes per chunk, chunk count, document count, magic bytes.
_TRAILER_FORMAT = "<IBBQQ8s"
_MAGIC = b"IDPLANE1"
_INDEX_TYPE = np.dtype("<i8")


class ShardLayout(NamedTuple):
    """Chunk and plane dimensions of a shard. Each plane holds 1 or 8 bits of every token id."""

    chunk_ids: int
    plane_bits: int
    n_planes: int

    def to_planes(self, token_ids: np.ndarray) -> list[bytes]:
        planes = [
            (token_ids >> self.plane_bits * i).astype(np.uint8)
            for i in range(self.n_planes)
        ]
        return [
            (np.packbits(p & 1) if self.plane_bits == 1 else p).tobytes()
            for p in planes
        ]

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        token_ids = np.zeros(count, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = (
                np.unpackbits(values, count=count) if self.plane_bits == 1 else values
            )
            token_ids |= values.astype("<u4") << self.plane_bits * plane_index
        return token_ids


class ShardWriter:
    """Appends documents to an open file, buffering only the indexes and one chunk in memory."""

    def __init__(self, file: BinaryIO, layout: ShardLayout, level: int):
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, "<u4")
        self._frame_bounds = [0]
        self._doc_ids: list[np.ndarray] = []
        self._doc_starts: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._doc_starts.append(doc_offsets[:-1] + self.n_tokens)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        indexes = [
            self._frame_bounds,
            *self._doc_ids,
            *self._doc_starts,
            [self.n_tokens],
        ]
        self._file.write(np.concatenate(indexes).astype(_INDEX_TYPE).tobytes())
        n_chunks = (len(self._frame_bounds) - 1) // self._layout.n_planes
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, *self._layout, n_chunks, self.n_documents, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for frame in map(self._compressor.compress, self._layout.to_planes(chunk)):
            self._file.write(frame)
            self._frame_bounds.append(self._frame_bounds[-1] + len(frame))


class ShardReader:
    """Random-access shard reader. ``bounds[i:i + 2]`` is the token range of document ``doc_ids[i]``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = file.seek(0, 2)
        index_end = file_size - struct.calcsize(_TRAILER_FORMAT)
        if index_end < 0 or not (trailer := self._bytes(index_end, file_size)).endswith(
            _MAGIC
        ):
            raise ValueError("not a complete shard of token ids")
        *layout, n_chunks, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self.layout = ShardLayout(*layout)

        n_frame_offsets = n_chunks * self.layout.n_planes + 1
        index_bytes = (n_frame_offsets + 2 * n_documents + 1) * _INDEX_TYPE.itemsize
        indexes = np.frombuffer(
            self._bytes(index_end - index_bytes, index_end), _INDEX_TYPE
        )
        sections = np.split(indexes, [n_frame_offsets, n_frame_offsets + n_documents])
        self._frame_bounds, self.doc_ids, self.bounds = sections

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the chunks that overlap the range."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(
                f"the shard has tokens 0 to {self.bounds[-1]}, not {start} to {end}"
            )
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        chunk_size, _, n_planes = self.layout
        frame_offsets = self._frame_bounds[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ]
        data = self._bytes(int(frame_offsets[0]), int(frame_offsets[-1]))
        planes = [
            self._decompressor.decompress(data[start:end])
            for start, end in pairwise(frame_offsets - frame_offsets[0])
        ]
        return self.layout.from_planes(
            planes, min(chunk_size, self.bounds[-1] - chunk_index * chunk_size)
        )

    def _bytes(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)
