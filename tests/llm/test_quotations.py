"""Test linking replies to their parents by quoted text. All messages are synthetic."""

import pytest

from docsheaf.llm.quotations import build_conversations, format_chats, link_replies
from tests.helpers import create_df, physical_plan, tuples
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

MESSAGE_SCHEMA = "thread_id string, message_id long, role string, text string"
THREAD = [
    ("t", 1, "user", "Where is the ferry to\nthe island? Thanks.\n\nIt is urgent."),
    (
        "t",
        2,
        "assistant",
        "Ada wrote:\r\n\r\n> WHERE is the\r\n>ferry to the island?\r\nPier 4.",
    ),
    ("t", 3, "user", "Found it. Thanks.\n\n> > It is urgent.\n> Pier 4."),
    ("t", 4, "assistant", "> It is urgent.\nTake a taxi.\n> Thanks.\nWelcome."),
    ("t", 5, None, ">> Take a taxi.\n> This message is lost.\nToo dear, as 9 > 4."),
    ("t", 6, "user", "> Written later.\nFirst."),
    ("t", 7, "user", "Written later."),
    ("u", 8, "user", "> Pier 4.\nAnother thread."),
]


def create_noisy_messages(spark, rows):
    ignored_rows = [
        (None, 0, "user", "Pier 4."),
        ("t", None, "user", "Pier 4."),
        ("t", 1, "user", "A"),
    ]
    return with_conflicting_columns(
        create_df(spark, MESSAGE_SCHEMA, *rows, *rows[::2], *ignored_rows)
    )


def test_replies_link_to_earlier_source_in_thread_with_lowest_quote_level(spark):
    links_df = link_replies(create_noisy_messages(spark, THREAD))
    assert tuples(links_df, "message_id", "parent_id", "quote_level") == [
        (2, 1, 1),
        (3, 2, 1),
        (4, 1, 1),
        (5, 4, 2),
    ]


def test_linking_ignores_whitespace_and_short_quotes(spark):
    rows = [
        ("t", 1, "user", "Yes. The  tide\tturns\u00a0at noon."),
        ("t", 2, "user", "Zoé a écrit :  \n \t> the tide \u2003 turns at noon.\nGood."),
        ("t", 3, "user", "> Yes.\nNo."),
    ]
    links_df = link_replies(create_df(spark, MESSAGE_SCHEMA, *rows), min_chars=5)
    assert tuples(links_df, "message_id", "parent_id") == [(2, 1)]


def test_turns_follow_reply_chain_with_quotes_removed(spark, any_layout):
    turns_df = build_conversations(create_noisy_messages(spark, THREAD))
    assert tuples(turns_df, "conversation_id", "turn", "message_id", "text") == [
        (1, 0, 1, THREAD[0][3]),
        (1, 1, 2, "Pier 4."),
        (1, 2, 3, "Found it. Thanks."),
        (4, 0, 1, THREAD[0][3]),
        (4, 1, 4, "Take a taxi.\nWelcome."),
        (4, 2, 5, "Too dear, as 9 > 4."),
        (6, 0, 6, "First."),
        (7, 0, 7, "Written later."),
        (8, 0, 8, "Another thread."),
    ]


def test_long_chain_is_numbered_and_rendered_in_parts(spark):
    rows = [
        ("t", n, None if n % 2 else "bot", f"> No {n - 1}.\nNo {n}.") for n in range(21)
    ]
    chats_df = format_chats(
        build_conversations(create_df(spark, MESSAGE_SCHEMA, *rows)), "%s: %s|", 19
    )
    first, second = tuples(chats_df, "part", "conversation_id", "message_ids", "chat")
    assert first[:3] == (0, 0, list(range(19)))
    assert second == (1, 0, [19, 20], "user: No 19.|bot: No 20.|")
    assert "Python" not in physical_plan(chats_df)


@pytest.mark.parametrize(
    "size, n_chains, message_id",
    [(9_000, 1, "id - 100"), (30, 3, "id"), (9, 1, "'mail ' || id")],
)
def test_chains_are_numbered_across_blocks_and_when_interleaved(
    spark, size, n_chains, message_id
):
    text_expr = f"printf('> No %d.%nNo %d.', id - {n_chains}, id) AS text"
    messages_df = spark.range(size).selectExpr(
        "'t' AS thread_id", f"{message_id} AS message_id", "'user' AS role", text_expr
    )
    ids = [msg_id for (msg_id,) in tuples(messages_df, "message_id")]
    assert tuples(
        build_conversations(messages_df), "message_id", "conversation_id", "turn"
    ) == [(msg_id, ids[n % n_chains], n // n_chains) for n, msg_id in enumerate(ids)]


def test_edge_case_texts_form_single_message_conversations(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        ">" * 50_000,
        "> only a quotation",
        generate_prose(1, 100_000, 5),
    ]
    messages_df = create_df(
        spark, MESSAGE_SCHEMA, *(("t", n, "user", text) for n, text in enumerate(texts))
    )
    unquoted = ["" if not text or text[0] == ">" else text for text in texts]
    expected = [
        (n, text.replace("\r\n", "\n").strip(" \t\n"))
        for n, text in enumerate(unquoted)
    ]
    assert (
        tuples(build_conversations(messages_df), "conversation_id", "text") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(build_conversations(create_df(spark, MESSAGE_SCHEMA))).count() == 0
    )
