"""Benchmark passages inside documents, found by one Aho-Corasick automaton over the normalised benchmark texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import text_slices
from fundlens.session import work_root
from fundlens.sources.store import stage

ITEM_BYTES = 2_000_000  # of benchmark text in one automaton, which takes some 100 times as much memory
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Digits, letters and all bytes of characters beyond ASCII stay, A-Z in lower case; other bytes part words.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
PASSAGE = "array<struct<start: int, end: int>>"


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation; the n-th is the n-th match of ``WORD`` in the text."""
    return (text or "").encode().translate(PLAIN).split()


class BenchmarkAutomaton:
    """All windows of ``size`` consecutive words of the items, as sequences of word numbers.

    An item of fewer words is a window as a whole. Memory grows with the items, and a scan's time with the text.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normalised_words(text))
            for start in range(max(len(words) - size, 0) + 1 if words else 0):
                names = windows.setdefault(words[start:start + size], set())
                if name is not None:
                    names.add(name)
        self.machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in windows.items():
            self.machine.add_word(window, (len(window), names))
        self.machine.make_automaton()
        self.empty = not windows

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of words that lie in windows (start and end, merged), and the names of the items they come from."""
        if self.empty or not words:
            return [], set()
        number = self.numbers.get
        spans, names = [], set()
        for last, (size, items) in self.machine.iter(tuple([number(w, 0) for w in words])):
            start, end = last - size + 1, last + 1
            while spans and spans[-1][1] >= start:  # matches come by their ends
                start = min(start, spans.pop()[0])
            spans.append((start, end))
            if not items <= names:
                names |= items
        return spans, names


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """Add the stretches and names that these items give to ``hits`` and ``items``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = BenchmarkAutomaton(items, window)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for part in text_slices(batches):
            hits, names = [], []
            for text, known, named in zip(*(part.column(c).to_pylist() for c in ("text", "hits", "items"))):
                spans, found = automaton.scan(normalised_words(text))
                hits.append(known + [{"start": s, "end": e} for s, e in spans])
                names.append(sorted(found.union(named)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), pa.array(hits, pa.list_(span)),
                                              pa.array(names, pa.list_(pa.string()))], ["doc_id", "text", "hits", "items"])
    return docs.mapInArrow(run, docs.schema)


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and map merged stretches of words to places in the original text."""
    for part in text_slices(batches):
        counts, hit_counts, passages = [], [], []
        for text, hits in zip(part.column("text").to_pylist(), part.column("hits").to_pylist()):
            counts.append(len(normalised_words(text)))
            inside = np.zeros(counts[-1] + 2, np.int64)
            for hit in hits:
                inside[hit["start"] + 1] += 1
                inside[hit["end"] + 1] -= 1
            covered = np.cumsum(inside) > 0
            hit_counts.append(int(covered.sum()))
            edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
            places = [m.span() for m in WORD.finditer(text)] if edges else []
            passages.append([{"start": places[i][0], "end": places[j - 1][1]} for i, j in zip(edges[::2], edges[1::2])])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hit_counts, pa.int64()), part.column("items"),
             pa.array(passages, kind)], ["doc_id", "n_words", "n_hit", "items", "passages"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """One row a document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``passages``.

    A word is hit if it lies in ``window`` consecutive words that a benchmark item (``item_id``, ``text``) has too, or in
    the whole of a shorter item; case and punctuation don't count. ``items`` names the items found, sorted as strings,
    and ``passages`` holds the hit stretches as places in the original text (characters, the end not included).
    Benchmarks of up to ``item_bytes`` of text are searched in one pass; larger ones in several, with a part of the items each. Null
    and empty texts have no words, items without an id hit words but aren't named, and repeated rows are treated alike.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "text is not null")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes) or 1
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.array().cast(PASSAGE).alias("hits"), F.array().cast("array<string>").alias("items"))
    for turn in range(passes):
        part = [tuple(r) for r in items.where(place == turn).distinct().toLocalIterator()]  # about item_bytes
        found = _search(found, part, window)
        if passes > 1:  # each pass ends before the next one, so that a task never holds two automata
            found = stage(docs.sparkSession, work_root(docs.sparkSession), found, "benchmark-hits")
    return found.mapInArrow(_located, f"doc_id long, n_words long, n_hit long, items array<string>, passages {PASSAGE}")
