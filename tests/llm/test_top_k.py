import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm.threshold_search import SortedLists
from stayscope.llm.top_k import quantize, top_inner_products
from tests.comparing import collect_sorted
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.integers(1, 5),
    st.sampled_from([1, 2**28 + 1]),
)
def test_threshold_algorithm_is_exact_with_ties_and_large_values(vectors, k, scale):
    matrix = np.array(vectors) * scale
    ids = np.arange(len(vectors))

    actual = SortedLists(ids, matrix).search(ids[:2], matrix[:2], k)

    rows = list(enumerate(matrix.tolist()))
    assert list(zip(*actual)) == [
        (q, v, s) for q, _, v, s in brute_force_top_k(rows[:2], rows, k)
    ]


def test_search_terminates_early():
    rng = np.random.default_rng(0)
    index = SortedLists(
        np.arange(50_000), rng.normal(0, 1000, (50_000, 3)).astype(np.int64)
    )

    actual = index.search(np.array([-1]), np.array([[5, -2, 1]]), 10)

    assert (
        actual.score.tolist() == sorted(index.vectors @ [5, -2, 1], reverse=True)[:10]
    )
    assert index.scored < 2500
    with pytest.raises(OverflowError):
        index.search(np.array([-1]), np.array([[2**62, 0, 0]]), 1)


@pytest.mark.parametrize("block_components", [60, 2**20])
def test_results_are_independent_of_sharding_and_invalid_or_duplicate_rows(
    spark, block_components
):
    rng = random.Random(1)
    vectors = [[rng.randint(-4, 4) for _ in range(4)] for _ in range(150)]
    valid_rows = list(enumerate([[0] * 4, [], [7], *vectors, *[[3, 3, 3, 3]] * 70], -5))
    dirty_rows = [
        (900, None),
        (905, [1, None, 1, 1]),
        (None, [9] * 4),
        *valid_rows[:10],
    ]
    candidates = table(spark, valid_rows + dirty_rows, VECTORS_SCHEMA)

    actual = top_inner_products(
        candidates.where("vec_id % 5 = 0"), candidates, 6, block_components
    )

    assert collect_sorted(actual) == brute_force_top_k(
        [row for row in valid_rows if row[0] % 5 == 0], valid_rows, 6
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)

    assert collect_sorted(top_inner_products(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        collect_sorted(top_inner_products(vectors_df, empty_df, 20))
        == collect_sorted(top_inner_products(empty_df, empty_df, 1))
        == []
    )


def test_quantize_rounds_down_and_drops_null_or_non_finite_vectors(spark):
    input_rows = [
        [-0.01, 0.5, 0.999],
        None,
        [None],
        [float("nan")],
        [float("-inf")],
        [],
    ]
    embeddings = table(
        spark, enumerate(input_rows), "vec_id long, embedding array<float>"
    )

    assert collect_sorted(quantize(embeddings, 64)) == [(0, [-1, 32, 63]), (5, [])]
