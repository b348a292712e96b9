"""Test suffix sorting and substring deduplication against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docsheaf.llm.batches import binary_to_buffers
from docsheaf.llm.suffix_arrays import argsort_suffixes
from docsheaf.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import tuples
from tests.llm.brute_force import kept_bytes, kept_text, find_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_noisy_documents,
)

TEXT_FRAGMENTS = st.sampled_from(
    [b"a", b"ab", b"\x00", b"\xff", b"banana band", b"abracadabra " * 3]
)
REPETITIVE_TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, min_size=1).map(b"".join), min_size=1
)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(REPETITIVE_TEXTS, st.sampled_from([1, 2, 5, 1_000]))
def test_argsort_suffixes_matches_naive_sort(texts, phrase_bytes):
    data, bounds = binary_to_buffers(pa.array(texts))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    order = argsort_suffixes(data, bounds, np.arange(len(data)), phrase_bytes)
    assert [suffixes[position] for position in order] == sorted(suffixes)


def assert_matches_brute_force(result_df, texts, min_length):
    actual = tuples(result_df, "doc_id", "removed", "kept_bytes", "kept_text")
    assert [
        (doc_id, [tuple(span.values()) for span in spans], *rest)
        for doc_id, spans, *rest in actual
    ] == [
        (
            doc_id,
            spans,
            kept_bytes(texts[doc_id], spans),
            kept_text(texts[doc_id], spans),
        )
        for doc_id, spans in sorted(find_repeated_spans(texts, min_length).items())
    ]


def test_substring_dedup_matches_brute_force_on_edge_cases(spark):
    passage = generate_prose(1, 200).replace("é", "e")
    at_threshold = passage[:400]
    below_threshold = passage[401:800]
    split_text = passage[801:1301]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
    ]
    texts += [
        split_text[:250],
        split_text[250:],
        split_text,
        "ab" * 201,
        "cd" * 200 + "c",
    ]
    texts += [
        "é" + generate_prose(2, 90) + "é",
        "©" + generate_prose(2, 90) + "è",
        generate_prose(3, 80) * 2,
    ]
    texts += [generate_prose(4, 60_000) + at_threshold, *EDGE_CASE_TEXTS]
    texts = dict(enumerate(texts))
    result_df = remove_repeated_strings(create_noisy_documents(spark, texts))
    assert_matches_brute_force(result_df, texts, 400)
    assert tuples(result_df.select("start", "singles").distinct()) == [("mine", "mine")]


@pytest.mark.parametrize("length, shard_bytes", [(7, 50), (120, 300)])
def test_finds_all_repeats_when_anchors_are_split_across_shards(
    spark, any_layout, length, shard_bytes
):
    rng = random.Random(length)
    passages = [generate_prose(seed, 60) for seed in range(3)]

    def sample_excerpt():
        start = rng.randrange(150)
        return rng.choice(passages)[start : start + rng.randrange(250)] + rng.choice(
            "xyé"
        )

    texts = {
        n: sample_excerpt()
        + sample_excerpt()
        + generate_prose(100 + n, 10)
        + sample_excerpt()
        for n in range(60)
    }
    result_df = remove_repeated_strings(documents(spark, texts), length, shard_bytes)
    assert_matches_brute_force(result_df, texts, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0
