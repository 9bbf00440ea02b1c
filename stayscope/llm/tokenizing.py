"""Text tokenization with a word-level cache, so each distinct word is tokenized only once.

BPE tokenizers pre-tokenize text into words and never merge across word boundaries. Texts are
therefore split at boundaries common to all such tokenizers, and each fragment's ids are cached.
"""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stayscope.llm.ragged import Ragged

# About 30 MB per Python worker.
MAX_CACHE_ENTRIES = 800_000
FRAGMENTS_PER_CALL = 4096

# Larger chunks have more repeated words to deduplicate.
TOKENIZING_CHUNK_BYTES = 3 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# If splitting this text into fragments changes its token ids, fall back to tokenizing whole texts.
_PROBE_TEXT = (
    "It's 12,345 km.\nOr  so, e.g. café...\n\n  (x.y)\t\nend,word 日本語 \n z. "
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class DocumentEncoder:
    """Encodes texts as token ids followed by ``end_id``. Only the driver needs the file."""

    def __init__(self, spark: SparkSession, path: Path | str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return uint32 ids, adding no special tokens but ``end_id``. Nulls count as empty text."""
        return (
            _load_tokenizer(self._definition.value).encode(texts).ended_by(self._end_id)
        )


class CachingTokenizer:
    """A caching wrapper that returns the same ids as the underlying ``tokenizers`` definition."""

    def __init__(self, definition: str, max_remembered: int = MAX_CACHE_ENTRIES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_remembered = max_remembered
        self._fragments = pa.array([], pa.binary())
        self._ids = self._tokenize(self._fragments)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = 0
        probe = pa.array([_PROBE_TEXT])
        self.splits_words = np.array_equal(
            self._by_word(probe).values, self._tokenize(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._by_word(texts)
            if self.splits_words
            else self._tokenize(texts.fill_null(""))
        )

    def _by_word(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        boundaries = self._cuts(text_bytes)
        fragments = (
            Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        ids = self._look_up(fragments.dictionary).take(fragments.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        """Return the byte offsets of the fragment boundaries.

        Splits between texts, before a space or newline that precedes a word, and before a period
        or comma that follows an ASCII letter.
        """
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = self._opens_word[data[1:][spaces]]
        after_letter = (data[:-1] | 0x20) - ord("a") < 26
        is_boundary[1:-1] |= after_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[text_bytes.offsets - 1] = False
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_fragments: pa.Array) -> Ragged:
        if len(self._fragments) > self._max_remembered:
            # Evict the newest entries, since the fragments seen first tend to be the frequent ones.
            retained = np.arange(self._max_remembered // 2)
            self._fragments, self._ids = self._fragments.take(retained), self._ids.take(
                retained
            )
        input_idx = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_fragments), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = distinct_fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._fragments) + np.arange(len(cache_misses))
        self._ids = Ragged.stack([self._ids, self._tokenize(cache_misses)])
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        return self._ids.take(cache_idx)

    def _tokenize(self, texts: pa.Array) -> Ragged:
        parts = [Ragged.of_lengths(np.empty(0, np.uint32), [])]
        for start in range(0, len(texts), FRAGMENTS_PER_CALL):
            batch = texts.slice(start, FRAGMENTS_PER_CALL).cast(pa.large_binary())
            strings = [
                text.decode(errors="replace")
                for text in batch.to_numpy(zero_copy_only=False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            parts.append(Ragged.of_lengths(flat_ids, list(map(len, ids))))
        return Ragged.stack(parts)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> CachingTokenizer:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)
