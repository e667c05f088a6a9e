"""Language identification by cross-parsing: how few phrases of a language's labelled text make up a document."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.words import DISTINCT_BYTES, split_words, text_slices

SAMPLE_CHARS = 40_000
SAMPLE_DOCS = 200
UNDETERMINED = "und"


def _letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")


def suffix_automaton(text: str, alphabet: dict[str, int]) -> np.ndarray:
    """The smallest automaton that reads every substring of ``text``: a row a state, a column a letter.

    Reading starts in state 0, which no move leads back to; 0 means that there is no move.
    """
    moves: list[dict[str, int]] = [{}]
    length, link, last = [0], [-1], 0
    for char in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state >= 0:
            target = moves[state][char]
            if length[target] > length[state] + 1:  # only its shorter readings end here: split them off
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(char) == target:
                    moves[state][char] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(moves), len(alphabet) + 1), np.int32)
    for state, edges in enumerate(moves):
        for char, to in edges.items():
            table[state, alphabet[char]] = to
    return table


class CrossParser:
    """Counts the phrases of texts against each language's sample."""

    _ready: tuple[tuple, "CrossParser"] | None = None

    def __init__(self, samples: dict[str, str]):
        letters = sorted(set("".join(samples.values())) | {" "})
        self.letters = np.array([ord(c) for c in letters], np.uint32)
        alphabet = {c: k for k, c in enumerate(letters)}
        self.automata = [suffix_automaton(text, alphabet) for text in samples.values()]
        self.bits = np.array([math.log2(len(text) + 2) for text in samples.values()])

    @classmethod
    def load(cls, samples: dict[str, str]) -> "CrossParser":
        """The parser of these samples, built once in each Python process."""
        key = tuple(samples.items())
        if cls._ready is None or cls._ready[0] != key:
            cls._ready = key, cls(samples)
        return cls._ready[1]

    def phrases(self, words: list[str]) -> np.ndarray:
        """For each word and language the longest matches that the word, with a space at either end, takes."""
        counts = np.zeros((len(words), len(self.automata)), np.int64)
        sizes = np.array([len(w) + 2 for w in words])
        widths = 1 << np.ceil(np.log2(sizes)).astype(int)
        for width in np.unique(widths):  # words of similar length are read side by side
            rows = np.flatnonzero(widths == width)
            chars = np.array([f" {words[i]} " for i in rows], f"U{width}").view(np.uint32).reshape(-1, width).T
            codes = np.minimum(np.searchsorted(self.letters, chars), len(self.letters) - 1)
            codes = np.where(self.letters[codes] == chars, codes, len(self.letters))
            for k, moves in enumerate(self.automata):
                state, found = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int64)
                for at in range(width):
                    after = moves[state, codes[at]]
                    begins = (state == 0) | (after == 0)
                    found += begins & (at < sizes[rows])
                    state = np.where(begins, moves[0, codes[at]], after)
                counts[rows, k] = found
        return counts

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and its bits a letter in each language: phrases times the bits that point to one."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        plain = _letters(encoded.dictionary).dictionary_encode()
        spelled = plain.dictionary.to_pylist()
        sizes = np.array([len(w) for w in spelled], np.int64)
        counts = np.column_stack((sizes, self.phrases(spelled) * (sizes > 0)[:, None]))
        places = plain.indices.to_numpy()[encoded.indices.to_numpy()]
        sums = np.column_stack([np.diff(np.concatenate(([0], np.cumsum(c[places])))[offsets]) for c in counts.T])
        return sums[:, 0], sums[:, 1:] * self.bits / np.maximum(sums[:, :1], 1)


def language_samples(labelled: DataFrame, docs_each: int = SAMPLE_DOCS, chars_each: int = SAMPLE_CHARS) -> dict[str, str]:
    """Lower-case words of up to ``docs_each`` documents a language, ``chars_each`` characters at most in equal shares.

    Rows with null ``lang``, ``text`` or ``doc_id`` teach nothing. Documents are chosen by a hash of ``doc_id``.
    """
    ids = labelled.where("lang is not null and text is not null and doc_id is not null").select(
        "lang", "doc_id", F.xxhash64("doc_id").alias("luck"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("luck", "doc_id"))
    chosen = [r["doc_id"] for r in ids.withColumn("rank", rank).where(F.col("rank") <= docs_each).select("doc_id").collect()]
    texts = labelled.where(F.col("doc_id").isin(chosen)).where("lang is not null and text is not null").select(
        "lang", F.substring("text", 1, 2 * chars_each // docs_each).alias("text")).distinct().collect() if chosen else []
    samples: dict[str, str] = {}
    for lang, text in sorted(map(tuple, texts)):
        words = " ".join(filter(None, _letters(split_words(pa.array([text]))[0]).to_pylist()))
        samples[lang] = f"{samples.get(lang, '')} {words}"[:chars_each]
    return {lang: text + " " for lang, text in samples.items() if text.strip()}


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """One row a document: ``doc_id``, ``lang_pred`` and ``score``, by ``doc_id`` and ``text`` alone.

    Every word is parsed from left to right into the longest phrases that a language's sample has anywhere, as
    its suffix automaton tells. Phrases times the bits of a pointer into the sample, a letter, estimate the cross entropy;
    the lowest wins, and ``score`` (0 to 1) is the share by which it undercuts the second. A null text, one without
    any letter, and every text when no language was learned, is ``und`` with score 0.
    """
    names = np.array([*samples, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser.load(samples)
        for part in text_slices(batches, limit=DISTINCT_BYTES):
            letters, costs = parser.costs(part.column("text"))
            order = np.sort(np.column_stack((costs, np.full((len(costs), 2), np.inf))), axis=1)
            known = (letters > 0) & bool(samples)
            best = np.where(known, costs.argmin(axis=1) if samples else 0, len(samples))
            score = np.where(known, 1 - order[:, 0] / np.maximum(order[:, 1], 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()),
                                              pa.array(np.nan_to_num(score))], ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
