"""Tokenize text on executors with the ``tokenizers`` library.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, ID_TYPE)`` reads without copying.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from docsheaf.errors import SettingsError
from docsheaf.llm.batches import (
    buffers_to_binary,
    binary_to_buffers,
    chunk_text_batches,
)
from docsheaf.llm.frames import check_at_least
from docsheaf.sources.locations import Location

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 2**20
_MAX_CACHED_WORD_BYTES = 64

# Latin, Greek and Cyrillic letters that remain alphabetic when lowercased. No combining characters.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()]
# Punctuation that ends a word, excluding characters that may close a contraction or special token.
_PUNCTUATION = [char for char in string.punctuation if char not in "'_|>]"]
# Every kind of context that can surround a split point. Tokenizers are probed with all pairs.
_PROBE_CONTEXTS = [
    "the",
    "A",
    "7",
    "12",
    ".",
    "!?",
    "'s",
    "'",
    "é",
    "\u0301",
    "語",
    " ",
    "\n",
    "\xa0",
]


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of documents, with per-document offsets."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def resolve_tokenizer_path(name: str, folder: object | None = None) -> str:
    """Return a vocabulary file's path. ``folder`` defaults to the ``TOKENIZER_DIR`` env var."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, path: object) -> str:
    """Read a vocabulary file as text, from a URI or a path local to this process."""
    if ":/" in str(path):
        return Location(spark, path).read_text()
    with open(path, encoding="utf-8") as file:
        return file.read()


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A broadcast tokenizer definition and its end-of-document token id."""

    shared: Broadcast
    end_id: int
    specials_as_text: bool

    def largest_id(self) -> int:
        """Return the largest token id that can be emitted, with a minimum of 1."""
        vocabulary = Tokenizer.from_str(self.shared.value["definition"]).get_vocab()
        return max(1, self.end_id, *vocabulary.values())

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
        """Tokenize each ``text`` in a task, appending ``end_id`` but no other special tokens."""
        # Python workers retain a broadcast value while their tasks use it, so storing the encoder
        # in it preserves the word cache across tasks.
        worker_state = self.shared.value
        for docs in chunk_text_batches(batches, _CHUNK_BYTES):
            if "encoder" not in worker_state:
                worker_state["encoder"] = WordCachingEncoder(
                    worker_state["definition"], self.specials_as_text
                )
            ids, offsets = worker_state["encoder"].encode(docs["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield Tokens(
                docs["doc_id"].to_numpy(),
                terminated_ids,
                offsets + np.arange(len(offsets)),
            )


def broadcast_tokenizer(
    spark: SparkSession, path: object, end_id: int, specials_as_text: bool = False
) -> BroadcastTokenizer:
    """Broadcast a ``tokenizers`` JSON file to the executors.

    By default, that library maps special token strings in the input to their special ids. With
    ``specials_as_text`` they are encoded as ordinary text, so a document cannot inject a boundary.
    """
    check_at_least(0, end_id=end_id)
    payload = {"definition": read_vocabulary(spark, path)}
    return BroadcastTokenizer(
        spark.sparkContext.broadcast(payload), end_id, specials_as_text
    )


class WordCachingEncoder(dict):
    """Encoder that caches token ids per word and matches the wrapped tokenizer's output.

    Most tokenizers never merge a word with the following space or punctuation, so text can be
    split there. This is several times faster, and a long text needs little more memory than its
    ids. A word of plain letters also maps character by character to a single pre-token, so it is
    passed directly to the tokenizer's model. Both optimizations are probed up front and disabled
    if they would change the output. The instance itself is the cache of packed ids by word.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split_pre_token = self._tokenizer.model.tokenize
        self.cuts_words = self._allows_cuts()
        self.spelling = self._plain_spelling()
        letters = "".join(filter(str.isalpha, map(chr, self.spelling)))
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        data, offsets = binary_to_buffers(texts)
        word_offsets = (
            _find_word_boundaries(data, offsets) if self.cuts_words else offsets
        )
        words = buffers_to_binary(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        )
        ids, id_offsets = binary_to_buffers(packed.take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._is_plain(text):
            ids = [
                token.id
                for token in self._split_pre_token(text.translate(self.spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = packed
        return packed

    def _plain_spelling(self) -> dict[int, str]:
        """Map a leading space and each letter to its pre-token form, if context-independent."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(f"a{token.content.strip()}".isalpha() for token in added_tokens):
            return {}
        table = {ord(letter): "".join(self._pre_tokens(letter)) for letter in _LETTERS}
        table[ord(" ")] = "".join(self._pre_tokens(" a")).removesuffix(table[ord("a")])

        def is_context_independent(letter: str) -> bool:
            probes = (f" {letter}a{letter}{letter}A{letter}", f"{letter}a")
            return all(
                self._pre_tokens(word) == [word.translate(table)] for word in probes
            )

        safe_letters = [
            letter
            for letter in _LETTERS
            if table[ord(letter)] and is_context_independent(letter)
        ]
        return {ord(char): table[ord(char)] for char in [" ", *safe_letters]}

    def _allows_cuts(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or len(_words(token.content)) > 1 for token in added_tokens
        ):
            return False
        probe = "".join(
            map(
                "".join,
                product(_PROBE_CONTEXTS, [" ", ".", ",", ".\n"], _PROBE_CONTEXTS),
            )
        )
        probe += ".".join(_LETTERS) + "".join(
            map("".join, product("a", _PUNCTUATION, _PROBE_CONTEXTS))
        )
        split_pre_tokens = [
            piece for word in _words(probe) for piece in self._pre_tokens(word)
        ]
        return split_pre_tokens == self._pre_tokens(probe)

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]


def _build_utf8_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end one of the characters in UTF-8."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


_MAY_END_WITH_SPACE = _build_utf8_suffix_table(
    filter(str.isspace, map(chr, range(0x3001)))
)
_ENDS_WITH_LETTER = _build_utf8_suffix_table(_LETTERS)
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus word boundaries: before a space that follows a word, before
    punctuation that follows a letter, and before a letter that follows a period and newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_boundary[spaces] = ~_MAY_END_WITH_SPACE[data[spaces - 2], data[spaces - 1]]
    punctuation = (
        np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 1
    )
    is_boundary[punctuation] = _ENDS_WITH_LETTER[
        data[punctuation - 2], data[punctuation - 1]
    ]
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    is_boundary[line_starts] |= (data[line_starts - 2] == ord(".")) & _ENDS_WITH_LETTER[
        0, data[line_starts]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _words(text: str) -> list[str]:
    data, offsets = binary_to_buffers(pa.array([text.encode()]))
    return (
        buffers_to_binary(data, _find_word_boundaries(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )
