"""Tests for the built-in corpus queries, run against the sample tables."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stayscope.llm import expected, queries
from stayscope.llm.tokenizing import tokenizer_file
from tests.comparing import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def token_ids(folder: str, tokenizer_name: str, end_id: int) -> dict[int, np.ndarray]:
    doc_ids, texts = zip(*read(folder, "documents", "doc_id", "text"))
    encodings = Tokenizer.from_file(str(tokenizer_file(tokenizer_name))).encode_batch(
        texts, add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    reference = connection.sql(expected.sql(name)).to_arrow_table()

    actual = getattr(queries, name)(spark, folder).toArrow()

    assert (actual.column_names, actual.schema.types) == (
        reference.column_names,
        reference.schema.types,
    )
    assert sort_rows(zip(*actual.to_pydict().values())) == sort_rows(
        zip(*reference.to_pydict().values())
    )


def test_language_id_is_accurate_on_held_out_documents(spark, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))

    predictions = queries.document_languages(spark, folder).collect()

    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_held_out_and_training_documents_have_similar_bits_per_byte(spark, folder):
    scored = queries.document_scores(spark, folder)

    median_bits = dict(
        scored.groupBy("held_out").agg({"bits_per_byte": "median"}).collect()
    )

    assert median_bits[True] < 1.05 * median_bits[False] < 2.5


def test_archived_pages_have_correct_size_and_digest(spark, folder):
    payloads = [
        (page_id, page.encode())
        for page_id, page in read(folder, "pages", "page_id", "html")
    ]

    actual = queries.archived_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest"
    )

    assert collect_sorted(actual) == [
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads
    ]


def test_page_texts_match_article_content(spark, folder):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read(folder, "pages", "page_id", "url", "html")

    assert collect_sorted(queries.page_texts(spark, folder)) == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]


def test_stored_tokens_match_tokenizer_output(spark, folder):
    docs = token_ids(folder, "word_bpe_49k.json", 2)
    starts = accumulate(map(len, docs.values()), initial=0)

    assert collect_sorted(queries.stored_tokens(spark, folder)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(docs.items(), starts)
    ]


def test_packed_pieces_cover_documents_with_little_padding(spark, folder):
    docs = token_ids(folder, "byte_bpe_50k.json", 1)
    doc_lengths = Counter()
    sequence_lengths = Counter()

    for piece in (
        queries.packed_documents(spark, folder)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = docs[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids),
            sequence_lengths[piece.sequence_id],
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length

    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in docs.items()}
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)
