"""Test tokenization against the tokenizers library, and the token file round trip."""

import io
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from docsheaf.errors import SettingsError
from docsheaf.llm.plane_shards import ShardLayout, ShardReader, ShardWriter
from docsheaf.llm.token_files import read_manifest, read_token_files, write_token_files
from docsheaf.llm.tokenizing import ID_TYPE, WordCachingEncoder, resolve_tokenizer_path
from tests.helpers import tuples
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_noisy_documents,
)

VOCABULARY = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" .,'\n\t\xa0\x85\u2003\u3000\u0301aZ7éàİßя語Σ!",
    "  ",
    ".\n",
    "'s",
    "the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "-", "###"]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def assert_same_ids(encoder, reference, texts):
    ids, bounds = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = WordCachingEncoder(tokenizer(name).to_str())
    assert encoder.cuts_words and ord("é") in encoder.spelling

    @settings(deadline=None, database=None, derandomize=True, max_examples=400)
    @given(EDGE_CASE_TEXT_LISTS)
    def check(texts):
        assert_same_ids(encoder, tokenizer(name), texts)

    check()


def test_word_splitting_is_disabled_for_prefix_space_tokenizer():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer(VOCABULARY).to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    encoder = WordCachingEncoder(prefix_space_tokenizer.to_str())
    assert not encoder.cuts_words
    assert_same_ids(encoder, prefix_space_tokenizer, EDGE_CASE_TEXTS[1:])


@pytest.mark.parametrize("planes, end_id", [("byte", 2), ("bit", 70_000)])
def test_edge_cases_round_trip_in_doc_id_order(
    spark, any_layout, tmp_path, planes, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        *(generate_prose(seed, 20) for seed in range(30)),
    ]
    texts = {(n * 37) % 101 - 50: text for n, text in enumerate(texts)}
    docs_df = create_noisy_documents(spark, texts)
    output_dir = tmp_path / "my tokens"
    write_token_files(
        docs_df,
        output_dir,
        resolve_tokenizer_path(VOCABULARY),
        end_id,
        planes,
        chunk_ids=1_001,
    )
    (output_dir / "shards" / "left-by-a-failed-attempt.planes").write_bytes(b"cut off")

    ids = [token_ids(VOCABULARY, texts[doc_id], end_id) for doc_id in sorted(texts)]
    starts = accumulate(map(len, ids), initial=0)
    token_arrays = (np.array(i, ID_TYPE) for i in ids)
    assert tuples(read_token_files(spark, output_dir)) == [
        (doc_id, start, len(doc_tokens), doc_tokens.tobytes())
        for doc_id, start, doc_tokens in zip(sorted(texts), starts, token_arrays)
    ]


def test_task_rolls_over_to_new_shard_at_token_limit(spark, set_conf, tmp_path):
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs_df = documents(spark, ["a"] * 9)
    write_token_files(
        docs_df, tmp_path, resolve_tokenizer_path(VOCABULARY), 2, shard_tokens=8
    )
    shards = tuples(
        read_manifest(spark, tmp_path), "first_doc_id", "n_documents", "start"
    )
    assert shards == [(0, 4, 0), (4, 4, 8), (8, 1, 16)]


@pytest.mark.parametrize("layout", [ShardLayout(100, 8, 4), ShardLayout(100, 1, 32)])
def test_shard_reader_supports_random_access_and_rejects_truncated_files(layout):
    ids = np.random.default_rng(0).integers(2**32, size=350, dtype=ID_TYPE)
    file = io.BytesIO()
    writer = ShardWriter(file, layout, level=1)
    writer.append(np.array([5, 8]), ids, np.array([0, 120, 350]))
    writer.finish()
    reader = ShardReader(file)
    for start, end in [(0, 350), (99, 101), (100, 200), (349, 350), (200, 200)]:
        assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


def test_empty_input_returns_no_rows_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(
        documents(spark, []), tmp_path, resolve_tokenizer_path(VOCABULARY), 2
    )
    assert read_token_files(spark, tmp_path).count() == 0
    with pytest.raises(SettingsError, match="already holds"):
        write_token_files(
            documents(spark, ["a"]), tmp_path, resolve_tokenizer_path(VOCABULARY), 2
        )


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_literal_end_token_can_be_encoded_as_text(spark, tmp_path, name):
    reference = Tokenizer.from_str(tokenizer(name).to_str())
    reference.encode_special_tokens = True
    text = "a  <|endoftext|> b<|endoftext|>.\nc"
    end_id = reference.token_to_id("<|endoftext|>")
    docs_df = documents(spark, [text])
    write_token_files(
        docs_df, tmp_path, resolve_tokenizer_path(name), end_id, specials_as_text=True
    )
    ids = np.frombuffer(
        read_token_files(spark, tmp_path).first()["ids"], ID_TYPE
    ).tolist()
    assert ids == [*reference.encode(text, add_special_tokens=False).ids, end_id]
    assert ids.count(end_id) == 1
