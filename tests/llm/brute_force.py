"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
import string
from collections import Counter
from functools import cache
from itertools import combinations, groupby

import xxhash
from tokenizers import Tokenizer

from docsheaf.llm.tokenizing import resolve_tokenizer_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_frequent_lines(texts, min_documents):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(normalize, lines))
        if key
    )
    return {
        doc_id: "\n".join(
            line for line in lines if doc_freq[normalize(line)] < min_documents
        )
        for doc_id, lines in lines_by_doc.items()
    }


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def simhash_groups(texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return fingerprints, smallest_reachable(fingerprints, close_pairs(fingerprints, 2))


def find_repeated_spans(texts, length):
    """Return each document's maximal byte spans covered by repeated ``length``-byte windows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        d[i : i + length] for d in encoded.values() for i in range(len(d) - length + 1)
    )
    spans = {}
    for doc_id, doc_bytes in encoded.items():
        mask = bytearray(len(doc_bytes))
        for start in range(len(doc_bytes) - length + 1):
            if counts[doc_bytes[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def kept_bytes(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def kept_text(text, spans):
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    retained_chars, offset = [], 0
    for character in text or "":
        retained_chars += [] if offset in removed_offsets else [character]
        offset += len(character.encode())
    return "".join(retained_chars)


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(name, text, eos_token_id):
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def integer_product(left, right):
    return sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right))


def cosine(left, right):
    return sum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def top_k(vectors, query_ids, k, score_fn):
    ranked = sorted(
        (query_id, -score_fn(vectors[query_id], vector), neighbor_id)
        for query_id in query_ids
        for neighbor_id, vector in vectors.items()
        if neighbor_id != query_id
    )
    return [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id, hits in groupby(ranked, lambda hit: hit[0])
        for rank, (_, neg_score, neighbor_id) in enumerate(list(hits)[:k], 1)
    ]
