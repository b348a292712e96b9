"""Test that byte-level BPE matches tiktoken and round-trips losslessly."""

import base64
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError
from docsheaf.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, serialize_model
from docsheaf.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from tests.helpers import tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_noisy_documents,
)


def assert_round_trip_matches_tiktoken(docs_df, rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    bpe = ByteBpe(docs_df.sparkSession, rank_file)
    rows = tuples(
        bpe.with_ids(docs_df.coalesce(2)), "text", "ids", "n_tokens", bpe.decode("ids")
    )
    assert len(rows) == docs_df.count()
    for text, ids, n_tokens, decoded in rows:
        expected = reference.encode_ordinary(text or "")
        assert np.frombuffer(ids, ID_TYPE).tolist() == expected and n_tokens == len(
            expected
        )
        assert decoded == (text or "").encode()


@pytest.fixture
def small_ranks(tmp_path):
    """Write a rank file with unassigned ranks and a token that no merge can produce."""
    tokens = {byte: bytes([byte]) for byte in range(256)} | {
        300: b"aa",
        301: b"xyz",
        302: b"aaa",
    }
    lines = [
        b"%s %d\n" % (base64.b64encode(token), rank) for rank, token in tokens.items()
    ]
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    return tmp_path / "ranks"


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    characters = map(chr, [*range(0x3100), *range(0x3100, sys.maxunicode, 13)])
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000),
        "".join(f"a{c}'s  {c}1" for c in assigned),
    ]
    docs_df = create_noisy_documents(spark, dict(enumerate(texts)))
    assert_round_trip_matches_tiktoken(docs_df, resolve_tokenizer_path(name))


def test_handles_merge_ties_unassigned_ranks_and_unreachable_tokens(spark, small_ranks):
    assert_round_trip_matches_tiktoken(
        documents(spark, ["aaaaa", "xyz", "xyzz"]), small_ranks
    )
    assert_round_trip_matches_tiktoken(documents(spark, []), small_ranks)


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, small_ranks):
    unknown_id = F.lit(np.array([299], ID_TYPE).tobytes())
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(0, 1, 1, 1).select(
            ByteBpe(spark, small_ranks).decode(unknown_id)
        ).collect()
    with pytest.raises(SettingsError, match="256 bytes"):
        serialize_model({0: b"a"})
