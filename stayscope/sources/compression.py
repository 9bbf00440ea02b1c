"""Streaming file reads on executors, for any compression codec Spark's text reader supports."""

from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa

from stayscope.sources.executors import resolve_filesystem

_READ_BYTES = 4096

# Maps Hadoop file suffixes to Arrow codecs. Arrow's gzip reader also accepts zlib streams.
_STREAM_CODECS = {".gz": "gzip", ".deflate": "gzip", ".bz2": "bz2", ".zst": "zstd"}

# Block-framed codecs, with the decompressed chunk size in bytes for Hadoop's default buffer size.
_BLOCK_CODECS = {".snappy": ("snappy", 218_422), ".lz4": ("lz4_raw", 261_100)}


def read_decompressed_chunks(uri: str) -> Iterator[bytes]:
    """Lazily read a file and yield its decompressed content in chunks."""
    fs, path = resolve_filesystem(uri)
    suffix = PurePosixPath(path).suffix
    with fs.open_input_stream(path, compression=_STREAM_CODECS.get(suffix)) as stream:
        if suffix in _BLOCK_CODECS:
            yield from _read_blocks(stream, *_BLOCK_CODECS[suffix])
        else:
            yield from iter(lambda: stream.read(_READ_BYTES), b"")


def _read_blocks(
    stream: pa.NativeFile, codec: str, chunk_bytes: int
) -> Iterator[bytes]:
    """Decode Hadoop blocks, each a decompressed size followed by length-prefixed chunks."""

    def read_size() -> int:
        return int.from_bytes(stream.read(4), "big")

    while block_size := read_size():
        for offset in range(0, block_size, chunk_bytes):
            chunk = stream.read(read_size())
            yield pa.decompress(
                chunk, min(chunk_bytes, block_size - offset), codec, asbytes=True
            )
