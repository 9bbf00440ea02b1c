import json
import random
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayscope.llm.addressable_codes import Shard, encode_shard
from stayscope.llm.ragged import Ragged
from stayscope.llm.token_store import TokenStore
from stayscope.llm.tokenizing import DocumentEncoder, CachingTokenizer, tokenizer_file
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_ids,
    generate_text,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'<aZé1Σ\u00a0\u0085\u2003\u3000\u0301\x1c\x7f日😀",
    *["  ", "\n\n", "'s", "word", "<|endoftext|>", "..."],
]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, CachingTokenizer]:
    definition = tokenizer_file(name).read_text()
    return Tokenizer.from_str(definition), CachingTokenizer(
        definition, max_remembered=50
    )


def shard_bytes(doc_ids: list, tokens: Ragged) -> bytes:
    return b"".join(encode_shard(pa.array(doc_ids, pa.int64()), tokens))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@example(texts=["\n\n", "."])
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_caching_tokenizer_matches_full_text_encoding(name, texts):
    reference_tokenizer, caching_tokenizer = tokenizers_of(name)

    actual = caching_tokenizer.encode(pa.array(texts, pa.string()))

    assert caching_tokenizer.splits_words
    assert [row.tolist() for row in actual] == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_falls_back_to_full_text_when_fragments_tokenize_differently():
    definition = json.loads(tokenizer_file("byte_bpe_50k.json").read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "One, two.\nThree"

    actual = CachingTokenizer(definition).encode(pa.array([text]))

    assert actual.values.tolist() == Tokenizer.from_str(definition).encode(text).ids


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_shard_round_trips_any_token_range(distinct):
    rng = np.random.default_rng(distinct)
    symbols = rng.choice(2**32, distinct, replace=False).astype(np.uint32)
    ids = rng.permutation(np.append(symbols, symbols[rng.zipf(1.3, 3000) % distinct]))
    tokens = Ragged.of_lengths(ids, [1, 0, len(ids) - 1])

    shard = Shard(pa.BufferReader(shard_bytes([None, -5, 2**62], tokens)))

    assert shard.documents()[0].to_pylist() == [None, -5, 2**62]
    boundary_ranges = [(0, len(ids)), (511, 513), (512, 512), (len(ids) - 1, len(ids))]
    for start, stop in [
        *boundary_ranges,
        *np.sort(rng.integers(len(ids), size=(200, 2))).tolist(),
    ]:
        assert np.array_equal(shard.tokens(start, stop), ids[start:stop])


def test_token_lookup_reads_few_bytes_and_truncated_shard_raises():
    ids = np.random.default_rng(0).zipf(1.2, 500_000).astype(np.uint32) % 50_000
    content = shard_bytes([1], Ragged.of_lengths(ids, [len(ids)]))
    read_sizes = []

    class CountingReader(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    shard = Shard(CountingReader(content))
    shard.tokens(0, 1)
    read_sizes.clear()

    assert shard.tokens(400_123, 400_124) == ids[400_123]
    assert sum(read_sizes) <= 80 and len(content) < 2 * len(ids)
    with pytest.raises(ValueError):
        Shard(pa.BufferReader(content[:-1]))


def test_store_keeps_all_rows_in_id_order_and_supports_random_access(spark, tmp_path):
    rng, (tokenizer, _) = random.Random(0), tokenizers_of("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 50) for _ in range(60)),
    ]
    input_rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    input_rows += [input_rows[-1], (None, "no id")]
    docs = table(spark, input_rows, "doc_id long, text string")
    encode = DocumentEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)

    store = TokenStore.write(docs, str(tmp_path / "a store"), encode, shard_tokens=600)

    input_rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in input_rows
    ]
    actual = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in input_rows]
    assert [unpack_ids(row.ids) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    assert store.manifest().count() > spark.sparkContext.defaultParallelism

    stream = [token for ids in expected for token in ids]
    valid_positions = sorted([0, len(stream) - 1, *rng.sample(range(len(stream)), 200)])
    positions_df = table(
        spark,
        [(pos,) for pos in [*valid_positions, -1, None, len(stream)]],
        "position long",
    )
    assert collect_sorted(store.tokens_at(positions_df)) == [
        (pos, stream[pos]) for pos in valid_positions
    ]


def test_identical_rows_are_written_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(4000, numPartitions=16).selectExpr(
        "7L AS doc_id", "'one two' AS text"
    )
    encode = DocumentEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)

    store = TokenStore.write(docs, str(tmp_path), encode)

    assert collect_sorted(store.documents().select("doc_id", "start")) == [
        (7, 3 * n) for n in range(4000)
    ]
    assert (
        store.manifest().count() >= min(spark.sparkContext.defaultParallelism, 16) // 2
    )


def test_empty_input_produces_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    encode = DocumentEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)

    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), encode)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, ["text"]), str(tmp_path), encode)
