"""Maintain exact token counts incrementally as a corpus is edited.

``with_token_trees`` encodes every text once and adds a segment tree as a column that can be stored
with the table. ``apply_edits`` then updates texts, trees and counts together, re-encoding only the
leaves that overlap or are adjacent to an edit. Neither step shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickmill.llm.texts import sanitise_utf8, iter_text_slices
from clickmill.llm.token_trees import Encoder, TokenTree, build_segment_trees

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_RESULT_SCHEMA = (
    f"struct<text: string, token_tree: {_TREE_SCHEMA}, reencoded_chars: bigint>"
)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast byte-level BPE vocabulary and the target leaf size for segment trees.

    Smaller leaves make edits cheaper and trees larger.
    """

    rank_file: Broadcast
    leaf_chars: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, leaf_chars: int = 128) -> "Tokenizer":
        """Read and broadcast a ``.tiktoken`` rank file."""
        if leaf_chars < 1:
            raise ValueError("a leaf must hold at least one character")
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()), leaf_chars)


def with_token_trees(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_tree`` for ``text`` and the token count at its root, ``n_tokens``.

    Null and empty texts have 0 tokens, and long texts are not truncated. Each row is counted
    independently, regardless of its ID. Empty input produces empty output.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_TREE_SCHEMA))

    @arrow_udf(_TREE_SCHEMA)
    def build_trees_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.rank_file.value)
        for texts in batches:
            trees = (
                build_segment_trees(text.as_py(), encoder, tokenizer.leaf_chars)
                for text in texts
            )
            yield pa.array(trees, arrow_type)

    with_trees = docs.withColumn(
        "token_tree", build_trees_udf(sanitise_utf8(col("text")))
    )
    return with_trees.withColumn("n_tokens", col("token_tree.tokens")[1].cast("bigint"))


def with_edit_log(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits`` from rows of ``doc_id``, ``edit_no``, ``start``, ``length``, ``replacement``.

    Edits are sorted by ``edit_no`` and then by their other fields. Log rows are deduplicated, and
    those with no matching document are ignored.
    """
    edit = struct("edit_no", "start", "length", "replacement")
    edits_by_doc = edit_log.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply ``edits`` to ``text``, ``token_tree`` and ``n_tokens``, and add ``reencoded_chars``.

    An edit replaces ``length`` characters at ``start`` with ``replacement``, where ``start`` is a
    zero-based offset into the text after all previous edits. Ranges are clamped to the text. A null
    length is 0, a null replacement is empty, and a null list, edit or start is a no-op. A null text
    is treated as empty and stays null if the result is empty. Missing trees are built, and the
    ``edits`` column is dropped.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_EDIT_RESULT_SCHEMA))

    def edit_document(
        text: str, stored_tree: dict | None, edits: list | None, encoder: Encoder
    ) -> tuple:
        chars, tokens = (
            stored_tree.values()
            if stored_tree
            else build_segment_trees(text, encoder, tokenizer.leaf_chars)
        )
        tree = TokenTree(text, chars, tokens, encoder, tokenizer.leaf_chars)
        for edit in edits or ():
            if edit and edit["start"] is not None:
                tree.replace(
                    edit["start"], edit["length"] or 0, edit["replacement"] or ""
                )
        return tree.text, (tree.chars, tree.tokens), tree.reencoded_chars

    @arrow_udf(_EDIT_RESULT_SCHEMA)
    def apply_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.rank_file.value)
        for columns in batches:
            chunks = []
            for row_slice in iter_text_slices(columns[0]):
                rows = zip(*(column[row_slice].to_pylist() for column in columns))
                chunks.append(
                    pa.array([edit_document(*row, encoder) for row in rows], arrow_type)
                )
            yield pa.concat_arrays(chunks)

    # Store the result in the edits column to avoid a name collision with another column.
    edited = docs.withColumn(
        "edits", apply_edits_udf(sanitise_utf8(col("text")), "token_tree", "edits")
    )
    text = col("edits.text")
    return edited.withColumns(
        {
            "text": when(col("text").isNotNull() | (text != ""), text),
            "token_tree": col("edits.token_tree"),
            "n_tokens": col("edits.token_tree.tokens")[1].cast("bigint"),
            "reencoded_chars": col("edits.reencoded_chars"),
        }
    ).drop("edits")
