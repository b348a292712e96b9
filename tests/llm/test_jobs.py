"""Test the built-in corpus jobs on the sample tables."""

import zlib
from hashlib import sha256
from importlib.resources import files
from itertools import accumulate

import numpy as np
import pytest

from docsheaf.llm import jobs
from docsheaf.llm.tokenizing import ID_TYPE
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    records,
    read_table_rows,
    tuples,
)
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


def packed_ids(vocabulary, text, end_id):
    return np.array(brute_force.token_ids(vocabulary, text, end_id), ID_TYPE)


@pytest.mark.parametrize("job", [jobs.frequent_lines, jobs.top_inner_products])
def test_job_matches_reference_sql(spark, sample_dir, job):
    sql = (
        files("docsheaf.llm").joinpath("sql", f"{job.__name__}.sql").read_text("utf-8")
    )
    tables_dir = sample_dir.with_name("sf0.01")
    assert_same_rows(records(job(spark, tables_dir)), query_duckdb(tables_dir, sql))


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints, groups = brute_force.simhash_groups(texts)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    ]
    assert tuples(jobs.compute_simhash_groups(spark, sample_dir)) == expected


def test_repeated_strings(spark, sample_dir, texts):
    expected = []
    for doc_id, spans in brute_force.find_repeated_spans(texts, 400).items():
        size = len(texts[doc_id].encode())
        kept_bytes = brute_force.kept_bytes(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert tuples(jobs.report_repeated_strings(spark, sample_dir)) == expected


def test_nearest_neighbours(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    exact = brute_force.top_k(
        vectors, [n for n in vectors if n % 50 == 0], 5, brute_force.cosine
    )
    actual = tuples(
        jobs.find_nearest_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(exact)
    assert sum(
        (query_id, vec_id) in actual for query_id, _, vec_id, _ in exact
    ) >= 0.9 * len(exact)


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_dir):
    tables_dir = sample_dir.with_name("sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(tables_dir, "labels")
    }
    scored = tuples(
        jobs.quality_scores(spark, tables_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _ in scored
    )
    correct = [
        labels[n] == predicted
        for n, held_out, predicted in scored
        if held_out and n in labels
    ]
    assert np.mean(correct) >= 0.95


def test_token_file_contents(spark, sample_dir, texts):
    ids = [packed_ids("byte_bpe_50k.json", text, 2) for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert tuples(jobs.token_file_contents(spark, sample_dir)) == list(expected)


def test_bpe_round_trip(spark, sample_dir, texts):
    ids = {
        doc_id: packed_ids("byte_bpe_50k.json", text, 0)[:-1]
        for doc_id, text in texts.items()
    }
    assert tuples(jobs.verify_bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(ids[doc_id]).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]


def test_packed_pieces(spark, sample_dir, texts):
    ids = {
        doc_id: packed_ids("word_bpe_49k.json", text, 0)
        for doc_id, text in texts.items()
    }
    pieces = records(jobs.packed_pieces(spark, sample_dir))
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len({piece["sequence_id"] for piece in pieces}) <= total_tokens / 2048 + 2
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["doc_id"]][piece["start"] :][:2048]
        )
