"""Test the genetic operators and the round trip from documents to packed sequences."""

from collections import defaultdict

import numpy as np
import pytest

from docsheaf.llm.bin_evolution import Island
from docsheaf.llm.packing import EvolutionConfig, assemble_sequences, pack_documents
from docsheaf.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from tests.helpers import records, tuples
from tests.llm.brute_force import token_ids
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_noisy_documents,
)

VOCABULARY = "word_bpe_49k.json"


def island(sizes, capacity):
    return Island(np.sort(sizes)[::-1], capacity, np.random.default_rng(0))


def assert_valid_packing(pieces, texts, capacity):
    """Assert that pieces match the tokenized texts and fill sequences contiguously from offset 0."""
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(token_ids(VOCABULARY, text, 0), ID_TYPE)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_evolution_finds_optimum_missed_by_best_fit():
    solver = island([51, 27, 26, 23, 23] * 12, 100)
    population = solver.founders(6)
    best = solver.evolve(population, size=6, offspring=1_000)[0]
    assert (
        solver.cost(population[0])[0] == 22
        and solver.cost(best)[0] == solver.fewest_bins() == 18
    )


@pytest.mark.parametrize(
    "sizes", [[100], [100] * 3, [1] * 250, [51] * 4, list(range(1, 101))]
)
def test_offspring_assign_each_item_once_within_bin_capacity(sizes):
    solver = island(sizes, 100)
    first, *_, last = solver.founders(4)
    for child in (
        solver.crossover(first, last),
        solver.crossover(last, first),
        solver.mutate(last),
    ):
        loads = solver.loads(child)
        assert loads.sum() == sum(sizes) and 0 < loads.min() <= loads.max() <= 100
        assert len(loads) >= solver.fewest_bins()


def test_packing_is_lossless_dense_and_deterministic_on_edge_cases(spark, any_layout):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose(1, 5_000)]
    texts = dict(
        enumerate(
            [*texts, *(generate_prose(seed, 1 + seed % 23) for seed in range(150))]
        )
    )
    pack_args = (
        resolve_tokenizer_path(VOCABULARY),
        0,
        64,
        EvolutionConfig(shard_pieces=200, offspring=10),
    )
    packed_df = pack_documents(create_noisy_documents(spark, texts), *pack_args)
    sequence_lengths = assert_valid_packing(records(packed_df), texts, 64)
    assert sum(sequence_lengths.values()) > 0.98 * 64 * len(sequence_lengths)
    assert tuples(
        pack_documents(documents(spark, texts).coalesce(1), *pack_args)
    ) == tuples(packed_df)


def test_smaller_task_size_adds_partitions_without_changing_packing(spark):
    docs_df = documents(
        spark, [generate_prose(seed, 1 + seed % 9) for seed in range(200)]
    )
    pack_args = (
        resolve_tokenizer_path(VOCABULARY),
        0,
        128,
        EvolutionConfig(5, islands=1, epochs=1, offspring=1),
    )
    packed_df = pack_documents(docs_df, *pack_args, task_bytes=1)
    assert packed_df.rdd.getNumPartitions() == 40
    assert tuples(packed_df) == tuples(pack_documents(docs_df, *pack_args))


def test_assembles_sequences_in_offset_order(spark):
    pieces_df = pack_documents(
        documents(spark, ["a", "b c"]), resolve_tokenizer_path(VOCABULARY), 0
    )
    ids = np.array(
        token_ids(VOCABULARY, "b c", 0) + token_ids(VOCABULARY, "a", 0), ID_TYPE
    )
    assert tuples(assemble_sequences(pieces_df)) == [(0, ids.tobytes(), [1, 0], [0, 3])]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(VOCABULARY), 0
        ).count()
        == 0
    )


def test_literal_end_token_can_be_packed_as_text(spark):
    docs_df = documents(spark, ["a <|endoftext|> b"])
    end_id = 49_407
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(VOCABULARY), end_id, specials_as_text=True
    )
    assert np.frombuffer(pieces_df.first()["ids"], ID_TYPE).tolist().count(end_id) == 1
