"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import time
import uuid
import zlib
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
COMPRESSION_LEVEL = 1

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


class Capture(NamedTuple):
    """A single fetch of a page; ``seconds`` is the fetch time as a Unix timestamp."""

    page_id: int | None
    url: str | None
    seconds: int

    @property
    def target(self) -> str:
        """The URL percent-encoded to printable ASCII, so that it cannot break a header line."""
        return quote(self.url or NO_URL, safe=punctuation)

    @property
    def date(self) -> str:
        return "%04d-%02d-%02dT%02d:%02d:%02dZ" % time.gmtime(self.seconds)[:6]

    def record_id(self, digest: str) -> str:
        return _urn(f"{self.page_id} {self.target} {self.seconds} {digest}")


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``; it ``refers_to`` the page that does."""

    page_id: int | None
    url: str
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def url_key(url: str) -> str:
    """Return a SURT-style sort key that groups pages by site: ``com,example)/path?a=1&b=2``.

    The key ignores case, the scheme, a leading www, a default port, the fragment and the order of
    query parameters. A string that is not a URL is only lowercased.
    """
    parsed = _URL.fullmatch(url.lower())
    if parsed is None:
        return url.lower()
    scheme, host, port, path, query = parsed.groups("")
    reversed_host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = "" if port == _DEFAULT_PORTS.get(scheme) else port
    return f"{reversed_host}{port}){path or '/'}{'?' * bool(query)}{'&'.join(sorted(query.split('&')))}"


def base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def build_warcinfo_record(first_capture: Capture) -> bytes:
    """Build an archive's leading warcinfo record from its first capture."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": first_capture.record_id("warcinfo"),
        "WARC-Date": first_capture.date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: stayscope\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: Capture, payload: bytes, digest: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` is given."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def parse_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit record. Raise on corrupt data or a length or digest mismatch."""
    header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _BLANK_LINE
    )
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("malformed WARC record")
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length]
        if record_type == RESPONSE
        else None
    )
    if payload is not None and base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id, headers["WARC-Target-URI"], record_type, digest, refers_to, payload
    )


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(headers: dict[str, str | int | None], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]))
        + compressor.flush()
    )
