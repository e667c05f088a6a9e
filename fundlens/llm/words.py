"""Words of text columns inside Arrow batches.

A word is a run of characters other than ASCII white space (space and code
points 9 to 13). Texts are handled in slices of bounded size, so that a batch of
long texts never needs memory in proportion to the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2_000_000
DISTINCT_BYTES = 8_000_000  # for work on distinct words, of which longer slices have fewer in proportion


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in slices of about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the offsets at which each text's words begin (one more than texts).

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    kept = pc.greater(pc.binary_length(words), 0)
    if pc.all(kept, min_count=0).as_py():
        return words, offsets
    passed = np.concatenate(([0], np.cumsum(kept.to_numpy(zero_copy_only=False))))
    return words.filter(kept), passed[offsets]


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """XXH64 of each word; every distinct word is hashed once."""
    if not len(words):
        return np.empty(0, np.uint64)
    encoded = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    table = np.array([digest(w, seed) for w in encoded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    return table[encoded.indices.to_numpy()]


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text number of each word, from the offsets of ``split_words``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
