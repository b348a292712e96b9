"""Test the pipeline against brute-force references for its stages."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from docsheaf.errors import SettingsError
from docsheaf.llm.frames import stored
from tests.helpers import records, read_table_rows, tuples
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, create_noisy_documents
from tests.llm.test_packing import assert_valid_packing


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1_000_000))
    docs_df = create_noisy_documents(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = stored(stage(spark, docs_df, str(sample_dir)))
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter(
            "n_chars != length(text) OR kept_text != 'mine'"
        ).isEmpty()
        by_id = docs_df.dropna(subset="doc_id").groupBy("doc_id")
        stage_outputs.append(dict(tuples(by_id.agg({"text": "max"}))))
    filtered, line_deduped, doc_deduped, span_deduped = stage_outputs

    labels = read_table_rows(sample_dir, "labels")
    correct = [
        (filtered.get(row["doc_id"]) == texts[row["doc_id"]]) == row["quality"]
        for row in labels
    ]
    assert sum(correct) >= 0.95 * len(labels)
    assert line_deduped == brute_force.remove_frequent_lines(filtered, 10)
    _, groups = brute_force.simhash_groups(line_deduped)
    assert doc_deduped == {
        n: text for n, text in line_deduped.items() if groups[n] == n
    }
    spans = brute_force.find_repeated_spans(
        doc_deduped, corpus_pipeline.MIN_REPEAT_BYTES
    )
    assert span_deduped == {
        n: brute_force.kept_text(doc_deduped[n], spans[n]) for n in doc_deduped
    }
    assert len(doc_deduped) < len(line_deduped) and any(spans.values())
    assert_valid_packing(
        records(pack(spark, docs_df, str(sample_dir))), span_deduped, 2048
    )


def test_empty_input_produces_no_sequences(spark, sample_dir, tmp_path, monkeypatch):
    empty_table = pq.read_schema(sample_dir / "documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    shutil.copy(sample_dir / "labels.parquet", tmp_path)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "result")]
    )
    corpus_pipeline.main()
    assert spark.read.parquet(str(tmp_path / "result")).count() == 0


def test_resumed_run_skips_completed_stages(spark, sample_dir, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def filter_docs(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, filter_docs

    def run(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(spark, str(sample_dir), tmp_path)

    even_stage = make_stage("even", "doc_id % 2 = 0")
    thirds_stage = make_stage("thirds", "doc_id % 3 = 0")
    with pytest.raises(PySparkException, match="stopped"):
        run(
            even_stage,
            make_stage("thirds", "assert_true(doc_id % 3 = 0, 'stopped') IS NULL"),
        )
    ids = sorted(row["doc_id"] for row in read_table_rows(sample_dir, "documents"))
    assert sorted(tuples(run(even_stage, thirds_stage), "doc_id")) == [
        (n,) for n in ids if n % 6 == 0
    ]
    assert run(even_stage, thirds_stage, make_stage("none", "false")).isEmpty()
    assert started_stages == ["even", "thirds", "thirds", "none"]


def test_rejects_checkpoints_from_different_input_tables(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.run_with_checkpoints(spark, str(sample_dir), tmp_path)
    with pytest.raises(SettingsError, match="other tables"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(sample_dir.with_name("sf0.01")), tmp_path
        )
