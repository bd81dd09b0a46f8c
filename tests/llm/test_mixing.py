import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from clickmill.llm.mixing import plan_mix, take_mix, with_copies, word_count
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import has_clashing_columns, with_clashing_columns
from tests.support import assert_rows, get_physical_plan

SCHEMA = "doc_id bigint, source string, tokens bigint"


def test_targets_are_capped_redistributed_and_met_within_half_a_document(spark):
    rng = random.Random(0)
    doc_counts = {"B": 30_000, "a": 10, "b": 4000, "é": 9000, None: 8000}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(0, 40)) for doc_id, source in enumerate(sources)
    ]
    docs = create_local_dataframe(spark, rows, SCHEMA)
    size = col("tokens")
    plan = plan_mix(docs, size, (1, 2, 3), budgets=(0.2, 1.0))
    small_mix, full_mix = (
        with_copies(docs, size, plan, budget).collect() for budget in plan.budgets
    )

    source_tokens = Counter()
    sampled_tokens = Counter()
    for row in full_mix:
        source_tokens[row.source] += row.size
        sampled_tokens[row.source] += row.size * row.copies
    tokens_per_weight = (
        source_tokens.total() - 3 * source_tokens["a"] - 3 * source_tokens["b"]
    ) / 4
    targets = {
        "B": tokens_per_weight,
        "a": 3 * source_tokens["a"],
        "b": 3 * source_tokens["b"],
        "é": tokens_per_weight,
        None: 2 * tokens_per_weight,
    }
    assert {row.source: row.target for row in full_mix} == pytest.approx(targets)
    assert all(
        abs(sampled_tokens[source] - target) <= 20 for source, target in targets.items()
    )
    assert max(row.copies for row in full_mix) == 3

    max_copies = {row.doc_id: row.copies for row in full_mix}
    assert all(row.copies <= max_copies[row.doc_id] for row in small_mix)
    assert sum(row.size * row.copies for row in small_mix) == pytest.approx(
        source_tokens.total() / 5, abs=100
    )


@pytest.mark.usefixtures("nothing_fits")
def test_sampling_matches_sort_by_hash(spark):
    docs = create_local_dataframe(
        spark, [(doc_id, "web", 10) for doc_id in range(5000)], SCHEMA
    ).repartition(5)
    size = col("tokens")
    mix = take_mix(docs, size, plan_mix(docs, size, {"web": 1}, [0.37], seed=1), 0.37)
    sample_hash = shiftrightunsigned(xxhash64(lit(1), "doc_id", size), 1)
    expected_rows = docs.orderBy(sample_hash).limit(1850).collect()
    assert_rows(mix.select("doc_id"), [(row.doc_id,) for row in expected_rows])


def test_mix_handles_nulls_duplicates_and_unweighted_sources(spark):
    rows = [
        (1, "a", "x " * 200_000),
        (2, "a", None),
        (3, "empty", ""),
        (4, "unnamed", "x y"),
    ]
    rows += [(None, None, "one\ttwo\x0bthree")] * 2
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )
    docs = with_clashing_columns(docs)
    size = word_count(col("text"))
    mix = take_mix(docs, size, plan_mix(docs, size, {"a": 1, "empty": 1, None: 1}))
    assert all(
        operator not in get_physical_plan(mix)
        for operator in ("Python", "Arrow", "Pandas", "Sort")
    )
    sampled_rows = [row for row in mix.collect() if row.text]
    assert Counter(row.doc_id for row in sampled_rows) == {1: 1, None: 6}
    assert {row.epoch for row in sampled_rows} == {1, 2, 3} and all(
        map(has_clashing_columns, sampled_rows)
    )


def test_mix_handles_empty_input_and_rejects_negative_weights(spark):
    docs = create_local_dataframe(spark, [], SCHEMA)
    size = col("tokens")
    assert with_copies(docs, size, plan_mix(docs, size, [1])).count() == 0
    with pytest.raises(ValueError):
        plan_mix(docs, size, [-1])
