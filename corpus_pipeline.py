"""Build packed training sequences from raw documents: quality filter, three dedup stages, packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Stages that modify ``text`` also update
``n_chars``, if present, and convert null text to an empty string. From the second stage on, rows
with a null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``, keeping the one with
the maximum ``text`` value. Empty input produces empty output.

    spark-submit --py-files docsheaf.zip corpus_pipeline.py TABLES_FOLDER RESULT_FOLDER

With ``--stages FOLDER``, each stage's output is checkpointed so that an interrupted run can resume.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError
from docsheaf.functions.columns import column
from docsheaf.jobs.tables import read_table
from docsheaf.llm.frames import stored, work_tables
from docsheaf.llm.jobs import training_labels
from docsheaf.llm.line_dedup import drop_frequent_lines
from docsheaf.llm.packing import assemble_sequences, pack_documents
from docsheaf.llm.quality import fit_quality_model, score_quality
from docsheaf.llm.simhash import drop_near_duplicates
from docsheaf.llm.suffix_dedup import remove_repeated_strings
from docsheaf.llm.tokenizing import resolve_tokenizer_path
from docsheaf.runtime import build_session
from docsheaf.sources.locations import Location

# Low enough to catch any 50-word passage of prose, even one made of short words.
MIN_REPEAT_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled tables and drop the documents it rejects."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(training_docs, training_labels(spark, sf_dir))
    return (
        score_quality(_pack_metadata(docs), model)
        .filter("predicted = 1")
        .select(*_unpack_metadata(docs))
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    return drop_frequent_lines(_pack_metadata(docs), min_documents=10).select(
        *_columns_with_cleaned_text(docs)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any remaining duplicate passages."""
    return remove_repeated_strings(_pack_metadata(docs), MIN_REPEAT_BYTES).select(
        *_columns_with_cleaned_text(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 2,048-token sequence."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    *cleaning_stages, (_, final_stage) = STAGES
    with work_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, stage_dir: object
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``stage_dir`` and skip completed stages.

    A checkpoint is published under its stage number and name only once it is fully written. The
    directory is tied to one input and is rejected if the tables' paths or sizes have changed.
    """
    stages = Location(spark, stage_dir)
    _ensure_stage_manifest(stages, Location(spark, sf_dir))
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for number, (name, stage) in enumerate(STAGES, 1):
        checkpoint = stages / f"{number}-{name}"
        if not checkpoint.exists():
            with stages.scratch_folder() as temp_dir:
                stored(stage(spark, docs, sf_dir), temp_dir / name)
                (temp_dir / name).move_once(checkpoint)
        docs = spark.read.parquet(str(checkpoint))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="new Parquet folder for the sequences")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to resume from"
    )
    arguments = parser.parse_args()
    spark = build_session()
    if arguments.stages:
        chunks = run_with_checkpoints(spark, arguments.tables, arguments.stages)
    else:
        chunks = run(spark, arguments.tables)
    assemble_sequences(chunks).write.parquet(arguments.result)


def _ensure_stage_manifest(stages: Location, tables: Location) -> None:
    inputs = [tables / f"{name}.parquet" for name in ("documents", "labels")]
    manifest_text = "".join(f"{table.uri()}\t{table.size()}\n" for table in inputs)
    manifest = stages / "inputs.tsv"
    if not manifest.exists():
        manifest.publish_text(manifest_text)
    elif manifest.read_text() != manifest_text:
        raise SettingsError(
            f"{stages} holds the stages of other tables; see {manifest}"
        )


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operators cannot overwrite them."""
    metadata = F.struct(*(column(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", metadata.alias("box"))


def _unpack_metadata(docs: DataFrame, **overrides: Column) -> list[Column]:
    overrides = {"text": F.col("text"), **overrides}
    return [
        overrides.get(name, F.col("box")[name]).alias(name) for name in docs.columns
    ]


def _columns_with_cleaned_text(docs: DataFrame) -> list[Column]:
    return _unpack_metadata(
        docs, text=F.col("kept_text"), n_chars=F.length("kept_text").cast("long")
    )


if __name__ == "__main__":
    main()
