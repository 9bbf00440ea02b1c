import random
from collections import Counter
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayscope.llm.bin_slack import (
    solve_subset_sum,
    generate_packing_patterns,
    plan_packing,
)
from stayscope.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    pack_pieces,
)
from stayscope.llm.tokenizing import DocumentEncoder, tokenizer_file
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_ids,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def encode(spark):
    return DocumentEncoder(spark, tokenizer_file("byte_bpe_50k.json"), end_id=1)


def total(length_counts) -> int:
    return sum(length * count for length, count in dict(length_counts).items())


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(histogram, capacity):
    subset = solve_subset_sum(histogram, capacity)

    sums = (
        total(zip(histogram, counts))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    assert total(subset) == max(value for value in sums if value <= capacity)
    assert subset <= Counter(histogram)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packs_all_pieces_with_bounded_pattern_count(histogram):
    patterns = list(generate_packing_patterns(histogram, 64))
    packed_counts = Counter()

    for length_counts, num_windows in patterns:
        assert total(length_counts) <= 64
        packed_counts.update(
            {length: count * num_windows for length, count in length_counts.items()}
        )
    assert packed_counts == histogram and len(patterns) <= 7 * len(histogram)


def test_finds_exact_fit_missed_by_greedy_packing():
    assert list(generate_packing_patterns({44: 10, 32: 10, 24: 10}, 100)) == [
        ({44: 1, 32: 1, 24: 1}, 10)
    ]
    with pytest.raises(ValueError):
        list(generate_packing_patterns({101: 1}, 100))


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**6)),
    st.sampled_from([64, 100]),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_plan_respects_max_padding_for_any_lengths(histogram, capacity, max_padding):
    splits, patterns = plan_packing(histogram, capacity, max_padding)

    num_windows = sum(pattern.windows for pattern in patterns)
    assert all(sum(parts) == length for length, parts in splits.items())
    assert sum(pattern.load * pattern.windows for pattern in patterns) == total(
        histogram
    )
    assert (num_windows - 1) * capacity * (1 - max_padding) <= total(histogram) + 1e-6


def test_splits_pieces_only_when_max_padding_is_exceeded():
    assert plan_packing({1100: 1000, 940: 1000}, 2048, 0.01).splits == {}
    assert plan_packing({1100: 1000, 2048: 5}, 2048, 0.01).splits == {1100: [1024, 76]}


def test_corpus_without_short_documents_is_split_to_fill_sequences(spark, encode):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    texts = [f"{n}" + " one two three" * (23 + 43 * (n % 2)) for n in range(200)]
    docs = table(spark, list(enumerate(texts)), "doc_id long, text string")

    pieces = (
        pack_documents(docs, encode, 128).orderBy("sequence_id", "offset").collect()
    )

    sequence_lengths = Counter()
    actual = [[] for _ in texts]
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(actual[piece.doc_id])
        actual[piece.doc_id] += unpack_ids(piece.ids)
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert max(
        sequence_lengths.values()
    ) == 128 and sequence_lengths.total() >= 0.99 * 128 * (len(sequence_lengths) - 1)


def test_packs_each_token_exactly_once_into_nearly_full_sequences(spark, encode):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(300)),
    ]
    input_rows = [*enumerate(texts), (None, "no id"), *[(3, texts[3])] * 150]
    docs = table(spark, input_rows, "doc_id long, text string")

    packed = pack_pieces(split_into_pieces(docs, encode, 128), 128)
    sequences = assemble_sequences(packed, 0, 128).orderBy("sequence_id").collect()

    expected, actual = Counter(), Counter()
    for doc_id, text in input_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, *ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    for index, (sequence_id, n_tokens, packed_ids, pieces) in enumerate(sequences):
        ends = list(accumulate(piece.length for piece in pieces))
        assert (sequence_id, n_tokens) == (index, ends[-1]) and n_tokens <= 128
        assert [piece.offset for piece in pieces] == [0, *ends[:-1]]
        actual.update(
            (doc, start, *unpack_ids(packed_ids)[offset : offset + n])
            for offset, n, doc, start in pieces
        )
    assert actual == expected
    assert len(sequences) <= sum(row.n_tokens for row in sequences) / 128 + 3


def test_packing_is_independent_of_partitioning_and_column_name_collisions(spark):
    pieces = [(number, number % 7 + 1, -1) for number in range(200)]
    schema = "number long, length long, sequence_id long"

    first, second = (
        collect_sorted(pack_pieces(table(spark, pieces, schema, n), 16)) for n in (1, 7)
    )

    assert first == second and len(first) == 200


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 0, 3, 1, 0, b"\7\0\0\0" * 3), (1, 0, 4, 2, 0, b"\7\0\0\0" * 4)]
    schema = "sequence_id long, offset long, length long, doc_id long, start long, ids binary"

    sequences = assemble_sequences(table(spark, pieces, schema), 300, 8)

    actual = sequences.orderBy("sequence_id").collect()
    assert [unpack_ids(row.ids) for row in actual] == [[7] * 3 + [300] * 5, [7] * 4]


def test_empty_input_produces_no_sequences(spark, encode):
    assert pack_pieces(split_into_pieces(documents(spark, []), encode)).count() == 0
    assert pack_documents(documents(spark, []), encode).count() == 0
