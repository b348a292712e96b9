"""Reconstruct conversations from messages that quote each other. Uses only built-in functions.

Each message has a ``thread_id`` (any scope that replies do not cross, such as a subject or a whole
mailing list), a ``message_id`` that increases over time within the thread, a ``role`` and a
``text``. A quoted line starts with one ``>`` per nesting level.

All functions drop rows with a null thread or message id and deduplicate on the two ids, keeping
the greatest text. A null text is treated as empty. Other columns are ignored, and empty input
returns no rows. No step requires a whole thread or conversation to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsheaf.functions.columns import let, array_or_empty
from docsheaf.llm.frames import (
    Materializer,
    check_at_least,
    skew_aware_join,
    deduplicate_by_key,
    stored,
    text_or_empty,
    work_tables,
)

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_KEY_COLUMNS = ["thread_id", "message_id"]
_RUN_ID_BITS = 12
_QUOTE_MARKS = "> \t"
_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
# Matches a line such as "On Monday, Ada wrote:" before a quote, in English, German, French or Spanish.
_ATTRIBUTION = (
    r"(?md)^.*:(?<=(?:wrote|writes|schrieb|a écrit|escribió) ?:)[ \t]*\n(?=\s*>)"
)
# Matches any whitespace except a single space, which is too common to be worth a no-op replacement.
_IRREGULAR_WHITESPACE = r"(?U)\s(?:\s+|(?<! ))"
_SENTENCE_BOUNDARY = r" (?<=[.!?] )"


def link_replies(messages: DataFrame, min_chars: int = 1) -> DataFrame:
    """Link each reply to its parent message by matching quoted text.

    A passage is a sentence within a paragraph. Passages are compared after normalizing case and
    whitespace, so trimmed or rewrapped quotes still match. Passages shorter than ``min_chars`` are
    ignored. A passage's source is the first message in the thread that contains it unquoted, and it
    must precede the reply. The parent is the source at the lowest quote level that has a match.
    Ties are broken by the most quoted characters, then by the latest message.

    Returns:
        One row per message that has a parent, with ``thread_id``, ``message_id``, ``parent_id``
        and ``quote_level``, which is greater than 1 if the direct parent is missing.
    """
    with work_tables(messages.sparkSession) as materialize:
        return stored(
            _find_parent_links(
                materialize(_parsed(messages, min_chars).drop("role", "text")),
                materialize,
            )
        )


def build_conversations(messages: DataFrame, min_chars: int = 1) -> DataFrame:
    """Strip quoted text and group messages into conversations where each turn replies to the previous one.

    Parents are resolved as in :func:`link_replies`. A conversation starts at a message with no
    parent and follows the first reply to each turn. Each later reply starts a new conversation,
    which repeats the parent message as turn 0.

    Returns:
        ``thread_id``, ``conversation_id`` (the id of the message that started it), ``turn``
        (zero-based), ``message_id``, ``role`` and ``text``.
    """
    with work_tables(messages.sparkSession) as materialize:
        messages = materialize(_parsed(messages, min_chars))
        links = materialize(_find_parent_links(messages, materialize))
        first_replies = links.groupBy("thread_id", "parent_id").agg(
            F.min("message_id").alias("message_id"), F.lit(True).alias("continues")
        )
        chain_positions = materialize(
            messages.select(*_KEY_COLUMNS)
            .join(links, _KEY_COLUMNS, "left")
            .join(first_replies.drop("parent_id"), _KEY_COLUMNS, "left")
            .fillna({"continues": False})
            .transform(_with_reply_chains)
        )
        contents = messages.drop("passages")
        branch_parents = chain_positions.filter(
            "parent_id IS NOT NULL AND NOT continues"
        ).selectExpr(
            "thread_id",
            "message_id AS conversation_id",
            "0L AS turn",
            "parent_id AS message_id",
        )
        turns = (
            _assign_turn_numbers(chain_positions, materialize)
            .hint("shuffle_hash")
            .join(contents, _KEY_COLUMNS)
        )
        parent_turns = skew_aware_join(
            branch_parents, contents, _KEY_COLUMNS, spread="conversation_id"
        )
        columns = ["thread_id", "conversation_id", "turn", "message_id", "role", "text"]
        return stored(turns.unionByName(parent_turns).select(*columns))


def format_chats(
    turns: DataFrame,
    template: str = CHATML_TEMPLATE,
    max_turns: int = 128,
    default_role: str = "user",
) -> DataFrame:
    """Render the turns from :func:`build_conversations` as training text.

    ``template`` is a ``printf`` format string that takes a turn's role and text. Null roles fall
    back to ``default_role``. Conversations longer than ``max_turns`` are split across multiple rows.

    Returns:
        ``thread_id``, ``conversation_id``, ``part`` (zero-based), ``message_ids`` and ``chat``.
    """
    check_at_least(1, max_turns=max_turns)
    rendered = F.format_string(
        template, F.coalesce("role", F.lit(default_role)), text_or_empty()
    )
    turn = F.struct("turn", "message_id", rendered.alias("text"))
    return (
        turns.groupBy(
            "thread_id",
            "conversation_id",
            F.expr(f"turn DIV {max_turns}").alias("part"),
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("message_ids", F.col("turns.message_id"))
        .withColumn("chat", F.array_join("turns.text", ""))
        .drop("turns")
    )


def _parsed(messages: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per message, with its unquoted ``text`` and its quoted and unquoted ``passages``.

    Quoted text makes up most of a long thread and is not passed downstream.
    """
    text = F.replace(text_or_empty(), F.lit("\r\n"), F.lit("\n"))
    deduplicated = deduplicate_by_key(
        messages.select(*_KEY_COLUMNS, "role", "text"), _KEY_COLUMNS, "text"
    )
    cleaned = deduplicated.withColumn("text", F.regexp_replace(text, _ATTRIBUTION, ""))
    unquoted_text = F.btrim(F.regexp_replace("text", _QUOTED_LINE, ""), F.lit(" \t\n"))
    paragraphs = _split_paragraphs(F.split("text", "\n"))
    passages = F.flatten(
        F.transform(
            paragraphs, lambda paragraph: _extract_passages(paragraph, min_chars)
        )
    )
    return cleaned.withColumns({"text": unquoted_text, "passages": passages})


def _split_paragraphs(lines: Column) -> Column:
    """Group consecutive non-blank lines at the same quote level into ``"<level> <text>"`` strings."""

    def parse_line(line: Column) -> Column:
        body = F.ltrim(line, F.lit(_QUOTE_MARKS))
        prefix = F.left(line, F.octet_length(line) - F.octet_length(body))
        level = F.octet_length(prefix) - F.octet_length(F.replace(prefix, F.lit(">")))
        return F.struct(level.alias("level"), body.alias("body"))

    def format_line(line: Column, prev_line: Column) -> Column:
        is_continuation = (line["level"] == prev_line["level"]) & (
            prev_line["body"] != ""
        )
        prefix = F.when(is_continuation, "").otherwise(
            F.concat(F.lit("\n"), line["level"].cast("string"))
        )
        return F.concat(prefix, F.lit(" "), line["body"])

    def group_lines(parsed_lines: Column) -> Column:
        prev_lines = F.concat(F.array(F.lit(None)), parsed_lines)
        return F.split(
            F.array_join(F.zip_with(parsed_lines, prev_lines, format_line), ""), "\n"
        )

    return let(F.transform(lines, parse_line), group_lines)


def _extract_passages(paragraph: Column, min_chars: int) -> Column:
    """Return the quote level, length and hash of each sentence in a paragraph from :func:`_split_paragraphs`."""
    text = F.lower(F.get(F.split(paragraph, " ", 2), 1))
    sentences = F.split(
        F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")), _SENTENCE_BOUNDARY
    )

    def build_passages(level: Column) -> Column:
        return F.transform(
            array_or_empty(sentences),
            lambda sentence: F.struct(
                level.alias("level"),
                F.length(sentence).alias("chars"),
                F.xxhash64(sentence).alias("passage"),
            ),
        )

    passages = let(F.substring_index(paragraph, " ", 1).try_cast("int"), build_passages)
    return F.filter(passages, lambda passage: passage["chars"] >= max(min_chars, 1))


def _find_parent_links(messages: DataFrame, materialize: Materializer) -> DataFrame:
    passages = messages.select(*_KEY_COLUMNS, F.inline("passages"))
    join_keys = ["thread_id", "passage"]
    sources = materialize(
        passages.filter("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("message_id").alias("source"))
    )
    candidates = (
        skew_aware_join(
            passages.filter("level > 0"), sources, join_keys, spread="message_id"
        )
        .filter("source < message_id")
        .groupBy(*_KEY_COLUMNS, "level", "source")
        .agg(F.sum("chars").alias("chars"))
    )
    best_candidate = F.max(F.struct(-F.col("level"), "chars", "source", "level")).alias(
        "best"
    )
    return (
        candidates.groupBy(*_KEY_COLUMNS)
        .agg(best_candidate)
        .selectExpr(
            *_KEY_COLUMNS, "best.source AS parent_id", "best.level AS quote_level"
        )
    )


def _with_reply_chains(places: DataFrame) -> DataFrame:
    """Add the ``head`` of each message's reply chain and its distance from that head in ``steps``.

    Within a chain, each message is the first reply to the message immediately before it. Chains are
    detected within blocks of a few thousand ids, so a long thread is partitioned across many tasks.
    """
    numeric_id = F.col("message_id").cast("string").try_cast("long")
    block = F.coalesce(F.shiftright(numeric_id, _RUN_ID_BITS), F.xxhash64("message_id"))
    window = Window.partitionBy("thread_id", "block").orderBy("message_id")
    prev_message_id = F.lag("message_id").over(window)
    is_head = ~(F.col("continues") & F.col("parent_id").eqNullSafe(prev_message_id))

    def get_head_value(col_name: str) -> Column:
        return F.last(F.when(F.col("is_head"), F.col(col_name)), ignorenulls=True).over(
            window
        )

    return (
        places.withColumn("block", block)
        .withColumns({"is_head": is_head, "place": F.row_number().over(window)})
        .withColumns(
            {
                "head": get_head_value("message_id"),
                "steps": F.col("place") - get_head_value("place"),
            }
        )
        .drop("block", "is_head", "place")
    )


def _assign_turn_numbers(places: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each message a conversation id and turn number by pointer jumping over chain heads.

    Each unresolved head points to an ancestor ``turn`` steps back. The number of chains it spans
    doubles every iteration until it reaches a resolved head. No two unresolved heads share a
    target, so the joins have no hot keys.
    """
    heads = places.filter("steps = 0").drop("head", "steps")
    parents = places.selectExpr("thread_id", "message_id AS parent_id", "head", "steps")
    resolved = heads.filter("NOT continues").selectExpr(
        *_KEY_COLUMNS,
        "message_id AS target",
        "if(parent_id IS NULL, 0L, 1L) AS turn",
        "false AS waits",
    )
    unresolved = heads.filter("continues").join(parents, ["thread_id", "parent_id"])
    state = materialize(
        resolved.union(
            unresolved.selectExpr(*_KEY_COLUMNS, "head", "steps + 1L", "true")
        )
    )
    while not state.filter("waits").isEmpty():
        targets = state.toDF(
            "thread_id", "target", "next_target", "further", "still_waits"
        )
        updated_pointers = (
            state.filter("waits")
            .join(targets, ["thread_id", "target"])
            .selectExpr(*_KEY_COLUMNS, "next_target", "turn + further", "still_waits")
        )
        state = materialize(state.filter("NOT waits").union(updated_pointers))
    resolved_messages = places.join(
        state.withColumnRenamed("message_id", "head"), ["thread_id", "head"]
    )
    return resolved_messages.selectExpr(
        *_KEY_COLUMNS, "target AS conversation_id", "turn + steps AS turn"
    )
