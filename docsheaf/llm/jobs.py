"""Predefined jobs that each apply one operator to a whole table and report per-row results.

Jobs read ``documents``, ``labels`` and ``embeddings`` from ``<data_dir>/<name>.parquet``. Texts and
token ids are reported as checksums, so two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.functions.columns import with_column_computed_once
from docsheaf.jobs.tables import read_table
from docsheaf.llm.byte_bpe import ByteBpe
from docsheaf.llm.exact_search import exact_top_k, integer_inner_product
from docsheaf.llm.forest_search import ForestIndex
from docsheaf.llm.line_dedup import drop_frequent_lines
from docsheaf.llm.packing import pack_documents
from docsheaf.llm.quality import fit_quality_model, score_quality
from docsheaf.llm.simhash import group_near_duplicates
from docsheaf.llm.suffix_dedup import remove_repeated_strings
from docsheaf.llm.token_files import read_token_files, write_token_files
from docsheaf.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from docsheaf.runtime import new_work_folder


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def compute_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for every 50th vector using a forest index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def report_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report per-document statistics."""
    deduplicated = remove_repeated_strings(
        _read_documents(spark, data_dir), min_bytes=400
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    scored = score_quality(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    out_path = out_dir or new_work_folder(spark)
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), out_path, tokenizer, end_id=2
    )
    tokenized = read_token_files(spark, out_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each document chunk."""
    tokenizer = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = pack_documents(
        _read_documents(spark, data_dir), tokenizer, end_id=0, capacity=2048
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and report per-document statistics."""
    return drop_frequent_lines(
        _read_documents(spark, data_dir), min_documents=10
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def verify_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and report token counts and checksums."""
    bpe = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    tokenized = with_column_computed_once(
        _read_documents(spark, data_dir), "coded", bpe.round_trip("text")
    )
    return tokenized.select(
        "doc_id",
        (F.length("coded.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top ten neighbours of every 100th vector by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors, vectors.filter("vec_id % 100 = 0"), 10, integer_inner_product(1024)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
