import numpy as np
import pytest
from pyspark.sql.functions import col, when

from clickmill.operators.search import approximate_top_scores, top_scores
from clickmill.operators.sizing import measure
from clickmill.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, session_settings
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows, get_physical_plan

PLAN_CONFIGS = {
    "candidates_broadcast": {},
    "queries_broadcast": {BROADCAST_BYTES_KEY: 30_000},
    "cells": {BROADCAST_BYTES_KEY: 0, TASK_ROWS_KEY: 4000},
}


@pytest.fixture(params=PLAN_CONFIGS)
def each_plan(spark, request):
    with session_settings(spark, PLAN_CONFIGS[request.param]):
        yield


def make_random_vectors(count, seed):
    """Return vectors by ID with widely varying norms; a third are duplicates and a few are zero."""
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(count, 6)) * rng.lognormal(size=(count, 1))).astype(
        np.float32
    )
    vectors[::3] = 4 * vectors[:1]
    vectors[1::50] = 0
    return dict(zip((rng.permutation(count) * 2**33 - 5).tolist(), vectors.tolist()))


def make_vectors_df(spark, vectors, id_col):
    return measure(
        create_local_dataframe(
            spark, list(vectors.items()), f"{id_col} bigint, features array<float>"
        )
    )


def dot(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_top_k(queries, candidates, limit, excluded=()):
    for query, vector in queries.items():
        eligible_keys = (key for key in candidates if (query, key) not in excluded)
        top_k = sorted((-dot(vector, candidates[key]), key) for key in eligible_keys)[
            :limit
        ]
        yield from (
            (query, rank, key, -score) for rank, (score, key) in enumerate(top_k, 1)
        )


@pytest.mark.usefixtures("each_plan")
@pytest.mark.parametrize(
    ("query_count", "candidate_count"), [(300, 2500), (5, 4), (0, 900), (5, 0)]
)
def test_top_scores_match_brute_force(spark, query_count, candidate_count):
    queries = make_random_vectors(query_count, 1)
    candidates = make_random_vectors(candidate_count, 2)
    actual_df = top_scores(
        make_vectors_df(spark, queries, "q"),
        make_vectors_df(spark, candidates, "c"),
        10,
    )
    assert "CartesianProduct" not in get_physical_plan(actual_df)
    assert_rows(actual_df, brute_force_top_k(queries, candidates, 10))


@pytest.mark.usefixtures("each_plan")
def test_extra_query_columns_are_passed_through(spark):
    queries = make_random_vectors(20, 7)
    candidates = make_random_vectors(600, 8)
    code_col = when(col("q") > 0, col("q").cast("string"))
    queries_with_code = measure(
        make_vectors_df(spark, queries, "q").frame.withColumn("code", code_col)
    )
    actual_df = top_scores(
        queries_with_code, make_vectors_df(spark, candidates, "c"), 2
    )
    expected_hits = brute_force_top_k(queries, candidates, 2)
    assert_rows(
        actual_df,
        [
            (query, str(query) if query > 0 else None, *hit)
            for query, *hit in expected_hits
        ],
    )


def test_large_candidate_set_is_not_shuffled_for_few_queries(spark):
    queries = make_random_vectors(4, 9)
    candidates = make_random_vectors(25_000, 10)
    actual_df = top_scores(
        make_vectors_df(spark, queries, "q"), make_vectors_df(spark, candidates, "c"), 3
    )
    assert "WindowGroupLimit" in get_physical_plan(actual_df)
    assert_rows(actual_df, brute_force_top_k(queries, candidates, 3))


@pytest.mark.usefixtures("each_plan")
def test_excluded_pairs_are_replaced_by_next_best_candidates(spark):
    queries = make_random_vectors(60, 3)
    candidates = make_random_vectors(1500, 4)
    first_query, second_query = list(queries)[:2]
    excluded = {
        (query, key) for query, _, key, _ in brute_force_top_k(queries, candidates, 15)
    }
    excluded |= {(first_query, key) for key in [*candidates, 1]}
    excluded |= {(second_query, key) for key in list(candidates)[3:]}
    excluded_df = create_local_dataframe(spark, list(excluded), "q bigint, c bigint")
    actual_df = top_scores(
        make_vectors_df(spark, queries, "q"),
        make_vectors_df(spark, candidates, "c"),
        10,
        excluded_df,
    )
    assert_rows(actual_df, brute_force_top_k(queries, candidates, 10, excluded))


@pytest.mark.usefixtures("each_plan")
def test_duplicate_vectors_with_higher_ids_are_returned_when_lower_ids_are_excluded(
    spark,
):
    exclusion_counts = [0, 6, 7, 54, 55, 300, 2995]
    queries = {count: [1.0, 2.0] for count in exclusion_counts}
    candidates = {key: [1.0, 1.0] if key < 3000 else [1.0, -1.0] for key in range(3100)}
    excluded = [(count, key) for count in exclusion_counts for key in range(count)]
    excluded_df = create_local_dataframe(spark, excluded, "q bigint, c bigint")
    actual_df = top_scores(
        make_vectors_df(spark, queries, "q"),
        make_vectors_df(spark, candidates, "c"),
        10,
        excluded_df,
    )
    assert_rows(actual_df, brute_force_top_k(queries, candidates, 10, set(excluded)))


@pytest.mark.usefixtures("each_plan")
@pytest.mark.parametrize("candidate_count", [7, 12, 1500])
def test_approximate_search_returns_k_hits_with_exact_scores_and_high_recall(
    spark, candidate_count
):
    queries = make_random_vectors(1500, 5)
    candidates = make_random_vectors(candidate_count, 6)
    tables = make_vectors_df(spark, queries, "q"), make_vectors_df(
        spark, candidates, "c"
    )
    hits_by_query = {query: [] for query in queries}
    for hit in sorted(approximate_top_scores(*tables, 10).collect()):
        assert hit.score == dot(queries[hit.q], candidates[hit.c])
        hits_by_query[hit.q].append((-hit.score, hit.c))
    expected_count = min(10, candidate_count)
    assert all(
        len(hits) == expected_count and hits == sorted(set(hits))
        for hits in hits_by_query.values()
    )
    kth_scores = {
        query: score
        for query, _, _, score in brute_force_top_k(queries, candidates, 10)
    }
    in_top_k = [
        -score >= kth_scores[query]
        for query, hits in hits_by_query.items()
        for score, _ in hits
    ]
    assert np.mean(in_top_k) >= 0.9
