import math

import numpy as np
import pytest

from clickmill.llm import block_search
from clickmill.llm.block_search import (
    build_block_index,
    quantise,
    search_blocks,
    search_shard,
)
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows


def make_quantised_vectors(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return quantise(with_clashing_columns(df), 64)


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        query = max(weights for vec_id, weights in vectors if vec_id == query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, weights)), vec_id)
            for vec_id, weights in vectors
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("limits", [None, "nothing_fits"])
def test_search_matches_brute_force(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    matrix = np.random.default_rng(0).normal(0, 0.05, (1500, 6))
    matrix[::3], matrix[20] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    rows += [
        rows[40],
        (-20, []),
        (-40, [0.5]),
        (-60, [0.01] * 300),
        (-1, [2.0**22] * 2),
    ]
    rows += [(-80, [2.0**22 + 1 / 64] * 2)]
    invalid_rows = [(None, [1.0]), (2000, None), (2020, [None])]
    invalid_rows += [(2040, [math.nan]), (2060, [-math.inf])]
    vectors = make_quantised_vectors(spark, rows + invalid_rows)
    actual_df = search_blocks(
        build_block_index(vectors, 16), vectors.where("vec_id % 20 = 0"), 7
    )
    quantised_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert_rows(
        actual_df,
        brute_force_top_k(
            quantised_rows, {vec_id for vec_id, _ in rows if vec_id % 20 == 0}, 7
        ),
    )


def test_prunes_most_blocks_when_ids_are_clustered_by_topic(spark):
    noise = np.random.default_rng(0).normal(0, 0.02, (2000, 20))
    vectors = make_quantised_vectors(
        spark, list(enumerate((np.repeat(np.eye(20), 100, 0) + noise).tolist()))
    )
    blocks = build_block_index(vectors, 20).frame.toArrow()
    queries = (
        vectors.where("vec_id % 50 = 0")
        .withColumnRenamed("vec_id", "query_id")
        .toArrow()
    )
    _, blocks_scanned = search_shard(queries, blocks, 10)
    assert blocks_scanned < len(queries) * len(blocks) / 10


@pytest.mark.parametrize("group_size", [None, 700])
def test_top_k_is_independent_of_query_group_size(spark, monkeypatch, group_size):
    if group_size:
        monkeypatch.setattr(block_search, "_QUERIES_PER_GROUP", group_size)
    weights = np.random.default_rng(0).integers(-4, 5, (2500, 5))
    vectors = make_quantised_vectors(spark, list(enumerate((weights / 64).tolist())))
    scores = weights @ weights.T
    np.fill_diagonal(scores, scores.min() - 1)
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    expected = [
        (query_id, rank + 1, int(vec_id), int(scores[query_id, vec_id]))
        for (query_id, rank), vec_id in np.ndenumerate(top_k_ids)
    ]
    assert_rows(search_blocks(build_block_index(vectors), vectors, 3), expected)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = make_quantised_vectors(spark, [(0, [-0.01]), (1, [1.0])])
    empty_df = make_quantised_vectors(spark, [])
    assert_rows(
        search_blocks(build_block_index(pair_df), pair_df, 5),
        [(0, 1, 1, -64), (1, 1, 0, -64)],
    )
    assert search_blocks(build_block_index(empty_df), pair_df, 5).count() == 0
    assert search_blocks(build_block_index(pair_df), empty_df, 5).count() == 0
