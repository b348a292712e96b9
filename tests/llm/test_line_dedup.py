"""Test line deduplication against a brute-force reference."""

from docsheaf.llm.line_dedup import drop_frequent_lines
from tests.helpers import physical_plan, tuples
from tests.llm.brute_force import remove_frequent_lines
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_noisy_documents


def test_line_dedup_matches_brute_force_on_edge_cases(spark, any_layout):
    overlapping_texts = [
        "Menu\nfirst",
        " \tMENU\r\nsecond\n",
        "menu",
        "École\nTwice\ntwice\nTWICE",
    ]
    overlapping_texts += ["ÉCOLE\n\nkept", "École \n\xa0menu", "école"]
    long_text = "\n".join("menu" if n % 2 else f"line {n}" for n in range(60_000))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *overlapping_texts, long_text], -3))
    result_df = drop_frequent_lines(
        create_noisy_documents(spark, texts), min_documents=3
    )
    assert dict(tuples(result_df, "doc_id", "kept_text")) == remove_frequent_lines(
        texts, 3
    )
    assert tuples(result_df.select("line", "`a.b`").distinct()) == [("mine", "mine")]


def test_reports_positions_and_counts_without_python_udfs(spark):
    result_df = drop_frequent_lines(
        documents(spark, ["ab\nc\nab\nd", "c\nAB", None]), 2, min_length=2
    )
    assert tuples(result_df, "doc_id", "n_lines", "dropped_lines", "kept_text") == [
        (0, 4, [0, 2], "c\nd"),
        (1, 2, [1], "c"),
        (2, 1, [], ""),
    ]
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(documents(spark, [])).count() == 0
