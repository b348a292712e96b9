"""Pack tokenized documents into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into *shards* of bounded size. Each shard has the same length
distribution as the corpus, so packing shards independently costs about one extra sequence per
shard. Each shard is optimized by several *islands*, which evolve in separate groups using only the
piece lengths. Between epochs, a shuffle migrates each island's best packing to the next island in
a ring topology.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsheaf.llm.batches import (
    buffers_to_binary,
    lengths_to_offsets,
    binary_to_buffers,
    segment_indices,
    split_segments,
)
from docsheaf.llm.bin_evolution import BIN_TYPE, Island
from docsheaf.llm.frames import (
    check_at_least,
    deduplicate_documents,
    stored,
    texts_as_bytes,
)
from docsheaf.llm.tokenizing import ID_TYPE, BroadcastTokenizer, broadcast_tokenizer
from docsheaf.runtime import shuffle_partitions

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLAND_SCHEMA = (
    "shard long, island long, sizes array<long>, n_bins long, packing binary"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early once its sequence count is provably optimal.

    Attributes:
        shard_pieces: Average number of pieces per shard.
        islands: Number of populations per shard.
        population: Number of packings each island retains.
        epochs: Number of evolution rounds. Elites migrate between rounds.
        offspring: Number of offspring per island per epoch.
    """

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    offspring: int = 40


def pack_documents(
    docs: DataFrame,
    tokenizer: object,
    end_id: int,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
    task_bytes: int = 2**26,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into as few sequences as possible.

    Only documents longer than ``capacity`` are split, into full-length pieces plus a remainder.
    ``tokenizer`` is a JSON file for the ``tokenizers`` library; no special tokens are added. The
    result is deterministic and never worse than best-fit decreasing applied to each shard.
    Token ids are shuffled once. The task count is increased if the session's shuffle partitions
    would each receive more than ``task_bytes`` of token ids. With ``specials_as_text``, special
    token strings in the input are encoded as ordinary text.

    Returns:
        One row per piece, with only ``doc_id``, ``piece`` (zero-based), ``start`` (within the
        document), ``length``, ``ids``, ``sequence_id`` and ``offset`` (within the sequence, where
        pieces are contiguous).

    A null or empty text encodes to just ``end_id``. Rows with a null ``doc_id`` are dropped, and
    the rest are deduplicated by ``doc_id``, keeping the greatest text. Empty input returns no rows.
    """
    check_at_least(1, capacity=capacity, task_bytes=task_bytes, **asdict(evolution))
    tokenizer_bc = broadcast_tokenizer(
        docs.sparkSession, tokenizer, end_id, specials_as_text
    )
    # Store and shuffle token ids in the smallest dtype that fits, then upcast at the end.
    id_dtype = np.min_scalar_type(tokenizer_bc.largest_id()).newbyteorder("<")
    pieces = stored(
        _tokenize_and_split(
            deduplicate_documents(docs), tokenizer_bc, capacity, id_dtype
        )
    )
    n_pieces, n_tokens = pieces.agg(F.count("*"), F.sum("length")).first()
    n_shards = max(-(-n_pieces // evolution.shard_pieces), 1)
    pieces = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    )
    best_packings = stored(_find_best_packings(pieces, n_shards, capacity, evolution))
    n_partitions_by_size = (n_tokens or 0) * id_dtype.itemsize // task_bytes
    n_partitions = min(
        max(n_partitions_by_size, shuffle_partitions(docs.sparkSession)), n_shards
    )
    return (
        pieces.repartition(n_partitions, "shard")
        .groupBy("shard")
        .cogroup(best_packings.repartition(n_partitions, "shard").groupBy("shard"))
        .applyInArrow(
            lambda shard_pieces, packing: _placed(shard_pieces, packing, id_dtype),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_bc: BroadcastTokenizer, capacity: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in tokenizer_bc.encode(batches):
            piece_offsets = split_segments(doc_offsets, capacity)
            doc_indices = segment_indices(doc_offsets, piece_offsets[:-1])
            starts = piece_offsets[:-1] - doc_offsets[doc_indices]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "ids": buffers_to_binary(token_ids.astype(id_dtype), piece_offsets),
                }
            )

    return texts_as_bytes(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _find_best_packings(
    pieces: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    islands = (
        pieces.groupBy("shard")
        .agg(F.sort_array(F.collect_list("length"), asc=False).alias("sizes"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
        )
    )
    n_partitions = min(
        n_shards * evolution.islands, shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(evolution.epochs):
        islands = _run_epoch(islands, epoch, capacity, evolution, n_partitions)
    best_packing = F.min(F.struct("n_bins", "packing"))["packing"]
    return islands.groupBy("shard").agg(best_packing.alias("packing"))


def _run_epoch(
    islands: DataFrame,
    epoch: int,
    capacity: int,
    evolution: EvolutionConfig,
    n_partitions: int,
) -> DataFrame:
    """Evolve each island for one epoch and return one row per packing and destination island.

    Only one row per island has a non-null ``sizes``.
    """

    def evolve_island(rows: pa.Table) -> pa.Table:
        shard_id = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        sizes = rows["sizes"].drop_null()[0].values.to_numpy()
        island = Island(
            sizes, capacity, np.random.default_rng([shard_id, island_id, epoch])
        )
        if epoch == 0:
            packings = island.founders(evolution.population)
        else:
            packings = [
                np.frombuffer(p, BIN_TYPE) for p in sorted(rows["packing"].to_pylist())
            ]
        survivors = island.evolve(packings, evolution.population, evolution.offspring)
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % evolution.islands],
                "sizes": pa.array(
                    [sizes] + [None] * len(survivors), pa.list_(pa.int64())
                ),
                "n_bins": [int(packing.max()) + 1 for packing in packings],
                "packing": [packing.tobytes() for packing in packings],
            }
        )

    # Islands are small but CPU-intensive, so fix the partition count to stop AQE from coalescing them.
    repartitioned = islands.repartition(n_partitions, "shard", "island")
    return repartitioned.groupBy("shard", "island").applyInArrow(
        evolve_island, _ISLAND_SCHEMA
    )


def _placed(pieces: pa.Table, best_packing: pa.Table, id_dtype: np.dtype) -> pa.Table:
    """Assign a sequence id and offset to each piece in a shard, returning them in sequence order."""
    packing = np.frombuffer(best_packing["packing"][0].as_py(), BIN_TYPE).astype(
        np.int64
    )
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    bin_order = np.argsort(packing, kind="stable")
    pieces = pieces.take(pc.sort_indices(pieces, sort_keys).take(bin_order))
    bins = packing[bin_order]
    starts = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    data, byte_offsets = binary_to_buffers(pieces["ids"].combine_chunks())
    token_ids = buffers_to_binary(
        data.view(id_dtype).astype(ID_TYPE), byte_offsets // id_dtype.itemsize
    )
    return (
        pieces.drop_columns(["shard", "ids"])
        .append_column("ids", token_ids)
        .append_column("sequence_id", [best_packing["shard"][0].as_py() << 32 | bins])
        .append_column("offset", [starts - starts[np.searchsorted(bins, bins)]])
    )
