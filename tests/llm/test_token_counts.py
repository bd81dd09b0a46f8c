from functools import cache
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.token_counts import (
    Tokenizer,
    apply_edits,
    with_edit_log,
    with_token_trees,
)
from clickmill.llm.token_trees import Encoder, TokenTree, build_segment_trees
from clickmill.llm.vocabularies import resolve_vocabulary_path
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start int, length int, replacement string"
)
FRAGMENTS = [*"a1,.'s\n\té。语😀\xa0", " ", "  ", "'ll", "the", "ing", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def encoder():
    return Encoder(Path(resolve_vocabulary_path(BPE_RANKS_FILE)).read_bytes())


@cache
def other_library():
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def count_reference_tokens(text):
    return len(other_library().encode(text or "", add_special_tokens=False))


def build_token_tree(text, leaf_chars):
    return TokenTree(
        text, *build_segment_trees(text, encoder(), leaf_chars), encoder(), leaf_chars
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    TEXT_STRATEGY,
    st.integers(1, 9),
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 30), TEXT_STRATEGY)),
)
def test_token_count_matches_reference_after_each_edit(text, leaf_chars, edits):
    tree = build_token_tree(text, leaf_chars)
    assert tree.tokens[1] == count_reference_tokens(text)
    for start, length, replacement in edits:
        tree.replace(start, length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            count_reference_tokens(text),
        )


def test_counts_tokens_in_very_long_whitespace_run():
    assert build_token_tree(" " * 1_100_000 + "x", 128).tokens[1] == 1_100_000


def test_rejects_tree_built_from_different_text():
    with pytest.raises(ValueError):
        TokenTree("longer", *build_segment_trees("short", encoder(), 8), encoder(), 8)


def test_edit_log_updates_stored_trees_incrementally(spark, tmp_path):
    tokenizer = Tokenizer.load(spark, resolve_vocabulary_path(BPE_RANKS_FILE))
    long_text = generate_text("long", 100_000)
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "one two"),
        (4, "one two"),
        (None, "x"),
        (5, None),
    ]
    trees_df = with_token_trees(
        with_clashing_columns(documents(spark, rows)), tokenizer
    )
    trees_df.write.parquet(str(tmp_path / "trees"))
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    assert all(
        row.n_tokens == count_reference_tokens(row.text) for row in stored_df.collect()
    )

    edit_log = [
        (1, 1, 300_000, 10, " new words "),
        (2, 1, 5, None, "filled"),
        (9, 1, 0, 1, "lost"),
    ]
    edit_log += [
        (4, 2, 0, 4, None),
        *[(4, 1, 99, 9, " three")] * 2,
        (4, 3, None, 1, ""),
    ]
    pending_df = with_edit_log(
        stored_df, create_local_dataframe(spark, edit_log, EDIT_LOG_SCHEMA)
    )
    edited_rows = apply_edits(pending_df, tokenizer).collect()
    expected = {
        1: f"{long_text[:300_000]} new words {long_text[300_010:]}",
        2: "filled",
        4: "two three",
    }
    assert len(edited_rows) == len(rows)
    for row in edited_rows:
        assert row.text == {**dict(rows), **expected}[row.doc_id]
        assert row.n_tokens == count_reference_tokens(row.text)
        assert row.reencoded_chars < 400 and has_clashing_columns(row)
    assert apply_edits(pending_df.limit(0), tokenizer).count() == 0
