import random

import pytest
from pyspark.sql.functions import col, lit

from clickmill.llm.corpus import key_columns
from clickmill.llm.repeated_passages import bytes_outside, find_repeats, remove_repeats
from clickmill.llm.suffix_array import SamplingSettings, tied_suffixes
from clickmill.storage.scratch import ScratchTables
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    find_repeated_spans,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, rows, min_length):
    actual = find_repeats(with_clashing_columns(documents(spark, rows)), min_length)
    actual = actual.withColumn(
        "left", bytes_outside(col("text"), col("repeats"))
    ).collect()
    assert len(actual) == len(rows) and all(map(has_clashing_columns, actual))
    for row, spans in zip(
        actual, find_repeated_spans([row.text for row in actual], min_length)
    ):
        assert list(map(tuple, row.repeats)) == spans, row.doc_id
        remaining_bytes = bytearray((row.text or "").encode())
        for start, stop in reversed(spans):
            del remaining_bytes[start:stop]
        assert row.left == remaining_bytes


def test_repeated_byte_spans_match_brute_force(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=3000))
    boundary_passages = [letters[400 * i :][: 198 + i] for i in range(5)]
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in boundary_passages
        for delimiter in "<>"
    ]
    texts += [
        f"{generate_text(i, 30)}{generate_text('shared', 90)[i:]}{generate_text(-i, 30)}"
        for i in range(1, 40)
    ]
    texts += [
        generate_text("loop", 25) * 4,
        "a" * 200,
        "b" * 201,
        "xy" * 400,
        "",
        None,
        "short",
        "short",
    ]
    # These texts would only match if a window could cross a document boundary.
    texts += [letters[2500:2650], letters[2650:2800], letters[2500:2800]]
    texts += [f"{generate_text('long', 120_000)} {generate_text('shared', 90)}"]
    id_edge_cases = [
        (None, generate_text(1000, 60)),
        (None, generate_text(1000, 70)),
        (0, generate_text(1001, 80)),
    ]
    duplicate_rows = [(-5, generate_text(1002, 300)), (-6, generate_text(1003, 36))] * 2
    assert_matches_brute_force(
        spark, [*enumerate(texts), *id_edge_cases, *duplicate_rows], 200
    )


@pytest.mark.usefixtures("nothing_fits")
def test_handles_tied_suffixes_across_blocks_and_tasks(spark):
    rng = random.Random(3)
    fragments = ["".join(rng.choices("abc", k=rng.randint(5, 70))) for _ in range(25)]
    texts = [
        "".join(rng.choices([fragments[0]] * 12 + fragments, k=4)) + str(i)
        for i in range(400)
    ]
    assert_matches_brute_force(spark, texts, 60)


def test_prefix_doubling_resolves_most_of_a_long_repeat(spark):
    passage = generate_text("passage", 400)
    docs = documents(spark, [f"{generate_text(i, 200)} {passage}" for i in range(2)])
    with ScratchTables(spark) as scratch:
        keyed_df = docs.select(*key_columns(), "text")
        resolved_spans = tied_suffixes(
            keyed_df, SamplingSettings(200), scratch
        ).settled.collect()
    covered_positions = {
        (row.key_id, row.start + offset)
        for row in resolved_spans
        for offset in range(row.length)
    }
    assert 0.9 < len(covered_positions) / (2 * len(passage.encode())) <= 1.01


def test_remove_repeats_preserves_valid_utf8_and_drops_only_fully_repeated_documents(
    spark,
):
    passage = generate_text("passage", 60)
    # The two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    docs = documents(spark, [f"1{passage}é one", f"2{passage}è two", passage, "", None])
    docs = with_clashing_columns(docs).withColumns(
        {"n_chars": lit(7), "repeats": lit("mine")}
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = deduplicated_df.orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        ("1 one", 5),
        ("2 two", 5),
        ("", 0),
        (None, 7),
    ]
    assert all(has_clashing_columns(row) and row.repeats == "mine" for row in rows)


def test_empty_input_produces_no_rows(spark):
    assert find_repeats(documents(spark, [])).count() == 0


def test_rejects_threshold_too_short_to_sample():
    with pytest.raises(ValueError):
        SamplingSettings(9)
