"""Byte-level BPE backed by a sentencepiece model built from a rank file.

Rank-based BPE always merges the adjacent pair with the lowest rank, leftmost first. sentencepiece
does the same by highest score, so each token becomes a piece whose score is its negated rank.
sentencepiece operates on characters, so each byte is mapped to a character with no special meaning.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from docsheaf.errors import SettingsError
from docsheaf.functions.columns import column
from docsheaf.llm.batches import buffers_to_binary, binary_to_buffers, chunk_slices
from docsheaf.llm.tokenizing import ID_TYPE, read_vocabulary

# Matches contractions; words, numbers and symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to code point U+0100 + b.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from sentencepiece's ModelProto message.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_KIND_NORMAL = 1
_KIND_UNKNOWN = 2
_KIND_CONTROL = 3
_TRAINER_ALGORITHM, _ALGORITHM_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

_CHUNK_BYTES = 2**20
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_TOKEN_CHARS = 32


class ByteBpe:
    """A byte-level BPE encoder and decoder that produces the same token ids as ``tiktoken``.

    Args:
        rank_file: File with a Base64-encoded token and its rank per line. The rank is the token id.
        pattern: Pre-tokenization regex, without capturing groups. Each match is encoded separately.

    Token ids are packed into binary values as little-endian uint32, with no special tokens. Rows
    are processed independently without a shuffle, regardless of other columns or duplicate rows.
    Nulls are treated as empty for both encoding and decoding.
    """

    def __init__(
        self, spark: SparkSession, rank_file: object, pattern: str = SPLIT_PATTERN
    ):
        if regex.compile(pattern).groups:
            raise SettingsError("write the groups of a split pattern as (?:...)")
        lines = map(
            str.split, filter(str.strip, read_vocabulary(spark, rank_file).splitlines())
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self._model = spark.sparkContext.broadcast(serialize_model(tokens))
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, without truncation."""
        return self._in_tasks(_Codec.encode, "binary", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id fails the job."""
        return self._in_tasks(_Codec.decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        return self._in_tasks(_Codec.round_trip, "ids binary, decoded binary", text)

    def with_ids(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` and add or replace the ``ids`` and ``n_tokens`` columns."""
        n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
        return docs.withColumn("ids", self.encode("text")).withColumn(
            "n_tokens", n_tokens
        )

    def _in_tasks(
        self, func: Callable, result_type: str, value: Column | str
    ) -> Column:
        model, pattern = self._model, self._pattern

        @F.arrow_udf(result_type)
        def byte_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(model.value, pattern)
            for batch in batches:
                yield from (
                    func(codec, batch[rows])
                    for rows in chunk_slices(batch, _CHUNK_BYTES)
                )

        return byte_bpe(F.coalesce(column(value).cast("binary"), F.lit(b"")))


def serialize_model(tokens: Mapping[int, bytes]) -> bytes:
    """Serialize a sentencepiece BPE model with ranks as token ids and normalization disabled."""
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise SettingsError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Fill unused ranks with control pieces to keep ids aligned. No input text can produce them.
    pieces = [
        (
            _encode_piece(_token_to_chars(tokens[rank]), -rank, _KIND_NORMAL)
            if tokens.get(rank)
            else _encode_piece(f"<free {rank}>", 0, _KIND_CONTROL)
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append(_encode_piece("<unk>", 0, _KIND_UNKNOWN))
    flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer = _encode_proto_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_proto_field(flag, 0) for flag in flags
    )
    trainer = _encode_proto_field(_TRAINER_ALGORITHM, _ALGORITHM_BPE)
    return b"".join(
        [
            *pieces,
            _encode_proto_field(_MODEL_TRAINER, trainer),
            _encode_proto_field(_MODEL_NORMALIZER, normalizer),
        ]
    )


class _Codec(dict):
    """Per-task encoder and decoder. The dict caches the packed ids of short pre-tokens."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()
        self._splitter = regex.compile(pattern)
        self._token_bytes = _token_bytes(self._processor)

    def encode(self, texts: pa.Array) -> pa.Array:
        def encode_text(data: bytes) -> bytes:
            pre_tokens = self._splitter.findall(
                data.decode(errors="replace"), concurrent=False
            )
            return b"".join(map(self.__getitem__, pre_tokens))

        return pa.array(map(encode_text, texts.to_pylist()), pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = binary_to_buffers(ids)
        tokens = self._token_bytes.take(data.view(ID_TYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        decoded, token_offsets = binary_to_buffers(tokens)
        return buffers_to_binary(decoded, token_offsets[offsets // ID_TYPE.itemsize])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def __missing__(self, pre_token: str) -> bytes:
        chars = _token_to_chars(pre_token.encode())
        # A pre-token that is in the vocabulary maps to a single id, even if no merges produce it.
        token_id = self._processor.piece_to_id(chars)
        ids = self._processor.encode(chars) if token_id == self._unknown else [token_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_TOKEN_CHARS:
            self[pre_token] = packed
        return packed


def _token_bytes(processor: SentencePieceProcessor) -> pa.Array:
    """Build an id-to-bytes lookup by inverting the byte mapping. Ids without a token are null."""
    return pa.array(
        (
            piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            if ord(piece[0]) in _CHAR_TO_BYTE
            else None
        )
        for piece in processor.id_to_piece(list(range(len(processor))))
    )


def _token_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_piece(text: str, score: int, kind: int) -> bytes:
    fields = {_PIECE_TEXT: text.encode(), _PIECE_SCORE: float(score), _PIECE_KIND: kind}
    return _encode_proto_field(
        _MODEL_PIECES, b"".join(_encode_proto_field(*field) for field in fields.items())
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
