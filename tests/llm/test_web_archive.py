import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscope.llm.loser_tree import merge_runs
from stayscope.llm.task_files import write_content_addressed_file
from stayscope.llm.warc_records import (
    Capture,
    build_capture_record,
    parse_record,
    url_key,
)
from stayscope.llm.web_archive import WebArchive, with_full_payloads
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string, seconds long"

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_headers_sequentially(path: Path) -> list[dict[str, str]]:
    """Read each WARC record's headers in file order without using the library's parser."""
    records = []
    with gzip.open(path) as stream:
        while version := stream.readline():
            lines = (
                line.decode().rstrip("\r\n") for line in iter(stream.readline, b"\r\n")
            )
            records.append(dict(line.split(": ", 1) for line in lines))
            stream.read(int(records[-1]["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(0)
    htmls = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        generate_text(rng, 400_000),
        *(generate_text(rng, 1, 60) for _ in range(200)),
    ]
    urls = [
        None,
        "",
        "not a url\r\nX: y",
        "http://example.org/é",
        *["http://example.com/hot"] * 3,
    ]
    return [
        (page_id, rng.choice(urls), html, rng.randrange(50))
        for page_id, html in enumerate(htmls)
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory) -> WebArchive:
    folder = str(tmp_path_factory.mktemp("warc"))
    capture_time = F.timestamp_seconds("seconds")
    return WebArchive.write(
        table(spark, pages, PAGES_SCHEMA), folder, capture_time, archive_bytes=6000
    )


@given(st.lists(st.lists(st.integers(0, 9) | st.integers(0, 9).map(float)).map(sorted)))
def test_loser_tree_merge_is_stable(runs):
    assert repr(list(merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A/b?z=1&a=2#top", "com,example)/a/b?a=2&z=1"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_pages_round_trip_with_duplicates_stored_as_revisits(archive, pages):
    records = with_full_payloads(archive.records(), html="CAST(payload AS string)")

    actual = collect_sorted(
        records.select("page_id", "html", "payload_digest", "record_type", "refers_to")
    )

    first_id_by_html = {html or "": page_id for page_id, _, html, _ in reversed(pages)}
    assert len(actual) == len(pages)
    for (page_id, _, html, _), record in zip(pages, actual):
        original_id = first_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert record == (page_id, html or "", digest(html), *type_and_ref)


def test_files_are_valid_warc_and_revisits_reference_responses(archive, pages):
    files = [
        read_headers_sequentially(path)
        for path in Path(archive.folder).glob("archives/*.warc.gz")
    ]

    captures = [record for records in files for record in records[1:]]
    by_id = {record["WARC-Record-ID"]: record for record in captures}
    assert len(files) > 10 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in files
    )
    assert len(by_id) == len(pages)
    for revisit in (record for record in captures if record["WARC-Type"] == "revisit"):
        response = by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_index_is_globally_sorted_by_url_key_and_time(archive, pages):
    files = sorted(Path(archive.folder).glob("index/*.parquet"))
    entries = [entry for path in files for entry in pq.read_table(path).to_pylist()]

    keys = [
        (entry["url_key"], entry["date"], entry["index_order"]) for entry in entries
    ]
    assert keys == sorted(keys) == sorted(keys, key=lambda key: key[2]) and len(
        keys
    ) == len(pages)
    assert max(pq.read_metadata(path).num_rows for path in files) < len(pages) / 3
    history = [
        pages[row.page_id][3]
        for row in archive.history("https://www.example.com/hot").collect()
    ]
    assert history == sorted(
        seconds for _, url, _, seconds in pages if url and url.endswith("hot")
    )


def test_deduplication_handles_small_payloads_duplicate_rows_and_null_ids(
    spark, tmp_path, as_if_huge
):
    input_rows = [
        (1, "a", "tiny"),
        (2, "b", "tiny"),
        (None, "c", "large"),
        *[(4, "d", "large")] * 2,
    ]
    pages = table(spark, [*input_rows, *[(5, "e", "large")] * 20], PAGES_SCHEMA)

    records = WebArchive.write(pages, str(tmp_path), min_revisit_bytes=5).records()

    assert collect_sorted(records.select("page_id", "record_type", "refers_to")) == [
        (None, "revisit", 4),
        *((page_id, "response", None) for page_id in (1, 2, 4, 4)),
        *[(5, "revisit", 4)] * 20,
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        WebArchive.write(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        .records()
        .count()
        == 0
    )


def test_corrupt_record_raises():
    capture = Capture(1, "http://example.com/", 0)
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            build_capture_record(capture, b"changed", digest("original"), None)
        )
    with pytest.raises(zlib.error):
        parse_record(
            build_capture_record(capture, b"original", digest("original"), None)[:-3]
        )


def test_content_addressed_write_is_atomic_and_idempotent(tmp_path):
    def fail_after_first_chunk():
        yield b"half"
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_content_addressed_file(
            tmp_path.as_uri(), fail_after_first_chunk(), ".bin"
        )
    names = {
        write_content_addressed_file(tmp_path.as_uri(), [b"half", b" and half"], ".bin")
        for _ in range(2)
    }

    assert {path.name for path in tmp_path.glob("*.bin")} == names and len(names) == 1
