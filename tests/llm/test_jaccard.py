import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm import components, jaccard
from stayscope.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from stayscope.llm.shingles import SimilarityConfig, overlap
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    words,
)


def shingles(text: str | None, size: int) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + size]) for start in starts)


def brute_force_links(
    texts: list, similarity: SimilarityConfig
) -> dict[tuple[int, int], Fraction]:
    shingle_sets = [
        (doc_id, shingles(text, similarity.words))
        for doc_id, text in enumerate(texts)
        if words(text)
    ]
    scores = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    }
    return {pair: score for pair, score in scores.items() if score >= similarity.ratio}


def connected_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_corpus(seed: int) -> list:
    """Build duplicates, near-threshold edits, chains, shared passages and tiny-vocabulary texts."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS) * 2
    passage = generate_text(rng, 80)
    for size in (6, 20, 45, 90, 200):
        original = variant = generate_text(rng, size)
        texts += [
            original.upper(),
            *(apply_random_edits(rng, original, rng.randrange(6)) for _ in range(14)),
        ]
        texts += [
            variant := apply_random_edits(rng, variant + " more", 1) for _ in range(12)
        ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(40)]
    texts += [generate_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(
    spark, texts: list, similarity: SimilarityConfig
) -> None:
    links = brute_force_links(texts, similarity)
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    join = JaccardJoin.of(documents(spark, texts), similarity)

    ids = range(len(texts))
    sizes = list(map(len, shingle_sets))
    assert collect_sorted(join.groups()) == list(
        zip(ids, sizes, connected_component_labels(len(texts), links))
    )
    assert collect_sorted(join.membership()) == list(zip(ids, sizes, canonical_ids))
    assert collect_sorted(join.links()) == [
        (i, j, float(score))
        for (i, j), score in links.items()
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.5)]
)
def test_groups_and_links_match_brute_force(spark, similarity):
    assert_matches_brute_force(
        spark, make_near_duplicate_corpus(similarity.words), similarity
    )


def test_salting_and_tile_splitting_preserve_results(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_SIDE", 4)
    assert_matches_brute_force(spark, make_near_duplicate_corpus(5), SimilarityConfig())


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    tokens = [f"n{number}" for number in range(103)]
    long_text = generate_text(rng, 150_000)
    texts = [" ".join(tokens), " ".join(tokens[:88]), " ".join(tokens[16:])]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2] + generate_text(rng, 75_000),
    ]

    actual = collect_sorted(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(4, 0.85))
    )

    assert actual[:3] == [(0, 100, 0), (1, 85, 0), (2, 84, 2)]
    assert [component for _, _, component in actual[3:]] == [3, 3, 5]


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(1), []
    original = generate_text(rng, 200)
    original_candidates = JaccardJoin._candidates

    def spy_candidates(join, signatures_df):
        candidate_counts.append(original_candidates(join, signatures_df).count())
        return original_candidates(join, signatures_df)

    monkeypatch.setattr(JaccardJoin, "_candidates", spy_candidates)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1500)] + [original]

    groups = near_duplicate_groups(documents(spark, texts))

    assert collect_sorted(groups.select("component_id")) == [(0,)] * 1501
    assert sum(candidate_counts) < 10 * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(random.Random(2), 100)
    input_rows = [
        (7, text),
        (7, text),
        (8, text + " end"),
        (None, text),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    docs = table(spark, input_rows, "doc_id long, text string")

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (None, text),
        (3, None),
        (4, ""),
        (5, "x"),
        (7, text),
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_signatures_upper_bound_overlap_and_prune_dissimilar_pairs():
    similarity = SimilarityConfig(3, 0.8)
    rng = random.Random(3)
    original = generate_text(rng, 300)
    texts = [
        apply_random_edits(rng, original, num_edits) for num_edits in range(0, 60, 3)
    ] + [generate_text(rng, 300)]
    shingle_sets = similarity.sets(pa.array(texts))
    signatures = similarity.signatures(
        shingle_sets, np.full(len(texts), similarity.bands(shingle_sets.lengths).max())
    )

    for (a, a_bits), (b, b_bits) in combinations(zip(shingle_sets, signatures), 2):
        upper_bound = (
            len(a) + len(b) - int(np.bitwise_count((a_bits ^ b_bits).view("u8")).sum())
        ) // 2
        assert overlap(a, b) == len(set(a) & set(b)) <= upper_bound
    assert upper_bound < similarity.overlap_share * (len(a) + len(b))


def test_connected_components_resolves_long_chain_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "CONTRACTED_BYTES", 256)
    nodes = random.Random(4).sample(range(80), 80)
    edges = [*zip(nodes[:59], nodes[1:60]), *((nodes[60], node) for node in nodes[60:])]

    result_df = components.connected_components(
        table(spark, edges, "a long, b long").select("a", "b")
    )

    expected = enumerate(connected_component_labels(80, edges))
    assert collect_sorted(result_df) == [
        (node, label) for node, label in expected if node != label
    ]
