"""Packing of documents into training sequences along a space-filling curve through their contents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.tokens import WordTokenizer, tokenizer_path
from fundlens.llm.words import DISTINCT_BYTES, text_slices

DIMENSIONS = 4
CELL_BITS = 15
END_OF_TEXT = 1
PIECE_TYPE = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


def directions(texts: pa.Array) -> np.ndarray:
    """Each text's hashed vector of four-byte grams, projected to ``DIMENSIONS`` coordinates.

    Every gram adds 1 or -1 to each coordinate as bits of its hash say; the sum is divided by the root of
    the number of grams, which keeps long and short texts on one scale. Texts under four bytes lie at zero.
    """
    texts = texts.cast(pa.string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    out = np.zeros((len(texts), DIMENSIONS))
    if edges[-1] - edges[0] < 4:
        return out
    data = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]].astype(np.uint32)
    edges -= edges[0]
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    grams *= np.uint32(2654435769)
    grams ^= grams >> 15
    grams *= np.uint32(2246822519)
    counts = np.maximum(np.diff(edges) - 3, 0)
    some = counts > 0
    begin = edges[:-1][some]
    signs = grams >> np.uint32(32 - DIMENSIONS)
    for k in range(0, DIMENSIONS, 2):  # two coordinates share a sum, 32 bits each
        both = np.array([(n >> k & 1) << 32 | n >> k + 1 & 1 for n in range(1 << DIMENSIONS)], np.int64)
        total = np.concatenate(([0], np.cumsum(both[signs])))
        ones = total[begin + counts[some]] - total[begin]
        out[some, k] = 2.0 * (ones >> 32) - counts[some]
        out[some, k + 1] = 2.0 * (ones & 0xFFFFFFFF) - counts[some]
    out[some] /= np.sqrt(counts[some])[:, None]
    return out


def hilbert_key(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """The place of each cell (a row of coordinates under 2**bits) on the Hilbert curve through the grid."""
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):  # turn each sub-cube back to the first one's orientation
        below = (1 << bit) - 1
        for axis in axes:
            upper = axis >> bit & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axis ^= swap
            axes[0] ^= np.where(upper, below, 0 if axis is axes[0] else swap)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ flip) >> bit & 1
    return key


def curve_order(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``place``, range-partitioned and sorted by the place on the curve.

    Equal texts share a place; a hash of ``doc_id`` lets a range end among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scaled = (np.arctan(directions(part.column("text")) / 4) / np.pi + 0.5) * (1 << CELL_BITS)
            places = hilbert_key(np.minimum(scaled.astype(np.int64), (1 << CELL_BITS) - 1))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(places)], ["doc_id", "text", "place"])
    placed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, text string, place long")
    return (placed.repartitionByRange("place", F.xxhash64("doc_id"))
            .sortWithinPartitions("place", F.xxhash64("doc_id"), "doc_id", "text"))


class SequenceFiller:
    """Cuts a stream of documents into full sequences; what is left at the end becomes sequences of powers of two."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.filled = length, first_sequence, 0
        self.open: list[tuple] = []  # pieces of the sequence that isn't full yet

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            size = min(len(ids) - start, self.length - self.filled)
            self.open.append((doc_id, start, ids[start:start + size], len(ids), self.filled))
            start, self.filled = start + size, self.filled + size
            if self.filled == self.length:
                yield from self._close(self.length)

    def _close(self, size: int) -> Iterator[tuple]:
        """The open pieces' first ``size`` ids as one sequence; the rest stays open."""
        rest = []
        for doc_id, start, ids, total, offset in self.open:
            here = ids[:max(0, size - offset)]
            if len(here):
                yield doc_id, start, len(here), here.astype("<u4").tobytes(), total, self.sequence, offset
            if len(here) < len(ids):
                rest.append((doc_id, start + len(here), ids[len(here):], total, offset + len(here) - size))
        self.open, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1

    def finish(self) -> Iterator[tuple]:
        while self.filled:
            yield from self._close(1 << self.filled.bit_length() - 1)


def pack_sequences(docs: DataFrame, length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Sequences of ``length`` tokens filled with documents of similar content; one row for each piece.

    A piece holds ``length`` ids of its document from ``start`` on (``tokens``: little-endian 32-bit ids, of the
    ``doc_tokens`` ids with the end-of-text id), at ``offset`` in sequence ``sequence_id``. Documents follow the
    Hilbert curve through their projected vectors and are cut where a sequence is full. The last ids of each range
    fill sequences whose lengths are powers of two, so no sequence needs padding. Null texts count as
    empty and have the end-of-text id alone; repeated rows are packed each time. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.load(tokenizer_path(tokenizer, "word_bpe_49k.json"))
        filler = SequenceFiller(length, TaskContext.get().partitionId() << 40)

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            names = [field.split()[0] for field in PIECE_TYPE.split(", ")]
            kinds = [pa.binary() if name == "tokens" else pa.int64() for name in names]
            columns = zip(*pieces) if pieces else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        for part in text_slices(batches, limit=DISTINCT_BYTES):
            ids, offsets = encoder.encode(part.column("text"))
            pieces: list[tuple] = []
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                pieces += filler.add(doc_id, np.append(ids[offsets[k]:offsets[k + 1]], END_OF_TEXT))
            yield table(pieces)
        yield table(list(filler.finish()))
    return curve_order(docs).drop("place").mapInArrow(run, PIECE_TYPE)
