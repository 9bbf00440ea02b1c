"""Word tokenization: split text on ASCII whitespace and lowercase ASCII letters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stayscope.llm.ragged import Ragged


class Words(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the vocabulary's ``hashes`` and byte ``sizes``."""

    codes: Ragged
    hashes: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. Null or blank text produces an empty list."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pa.ListArray.from_arrays(word_lists.offsets, word_lists.values)


def hash_words(word_lists: pa.ListArray) -> Words:
    """Hash each distinct word once, using a 64-bit hash that is stable across machines."""
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return Words(
        Ragged.of_lengths(
            encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        ),
        np.fromiter(hashes, np.uint64, len(vocabulary)),
        pc.binary_length(vocabulary).to_numpy(),
    )
