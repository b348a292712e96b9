"""Small test DataFrames with edge-case rows. All texts are synthetic."""

import random

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words\r\n",
    "tabs\tand\x0bother\x0cspaces \xa0   here 　x \x85 y \x1c z",
    "naïve café, é. Ünïcödé İstanbul ΟΔΟΣ 語言 😀 \x00 ﻿",
    "it's they're I'LL 'd ' s 1,234.50 ...  ,,, a.b,c   end  ",
    "a  <|endoftext|> b<|startoftext|>. <unk> ▁ Ġ",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count row box key line position start end anchor shard bucket node parent rest singles
    removed kept_text n_lines dropped_lines fingerprint component_id score predicted ids length
    cells hits level _salt a.b""".split()


def generate_prose(seed, n_words, line_words=0):
    """Generate sentences of synthetic words. Different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta ver tho an el é qui dor".split()
    words = []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or "." in words[-1] else word
        ends_line = line_words and position % line_words == 0
        words.append(
            word + (".\n" if ends_line else rng.choice([" "] * 8 + [", ", ". "]))
        )
    return "".join(words).rstrip(" ,.\n") + "."


def documents(spark, texts):
    """Create a documents DataFrame from an id-to-text dict, or from texts numbered from 0."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", *pairs)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def create_noisy_documents(spark, texts):
    """Create documents with duplicate ids, null ids and conflicting column names.

    The extra rows and columns must not affect an operator's result.
    """
    rows = list(texts.items())
    truncated_rows = [
        (doc_id, text[:1]) for doc_id, text in rows if text and len(text) > 1
    ]
    null_id_rows = [(None, text) for _, text in rows]
    noisy_df = create_df(
        spark,
        "doc_id long, text string",
        *truncated_rows,
        *rows,
        *rows[::2],
        *null_id_rows,
    )
    return with_conflicting_columns(noisy_df)
