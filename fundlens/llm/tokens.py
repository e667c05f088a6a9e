"""Token ids of whole texts from a tokenizer file, at the cost of encoding each frequent word once."""

from __future__ import annotations

import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa

from fundlens.llm.words import split_words

KNOWN_WORDS = 400_000
_LENGTH_BITS = 24
_loaded: dict[str, "WordTokenizer"] = {}


def tokenizer_path(path: str | None, default_name: str) -> str:
    """``path``, or the named file in the folder that the environment variable TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


class WordTokenizer:
    """Encodes texts word by word, exactly as the tokenizer encodes them whole.

    It takes tokenizers that drop white space, so that words don't influence each other. Ids of up
    to ``KNOWN_WORDS`` words are kept in memory; then the collection starts anew.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self._whole = Tokenizer.from_file(path)
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._simple = False
        words = ["Été", "walks", "THE", "don't", "12", "...", "x9,", "end.,"]
        apart = [self._ids(w) for w in words]
        if self._encode(" \n".join(words)) != sum(apart, []):
            raise ValueError(f"{path} keeps white space; its words can't be encoded one by one")
        self._simple = True  # tried out; words of letters then skip the tokenizer's own cleaning
        self._simple = [self._ids(w) for w in words] == apart
        self._forget()

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """The tokenizer of ``path``, read once in each Python process."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._flat = array("i")

    def _encode(self, text: str) -> list[int]:
        return self._whole.encode(text, add_special_tokens=False).ids

    def _ids(self, word: str) -> list[int]:
        """Letters with full stops or commas after them go straight to the merging step; anything else goes all the way."""
        letters = word.rstrip(".,")
        lower = letters.lower()
        if not (self._simple and lower.isalpha() and (lower.isascii() or (
                unicodedata.is_normalized("NFC", letters) and "Σ" not in letters and len(lower) == len(letters)))):
            return self._encode(word)
        piece = lower if lower.isascii() else self._bytes.pre_tokenize_str(lower)[0][0]
        found = [t.id for t in self._whole.model.tokenize(piece)]
        return found + self._encode(word[len(letters):]) if len(letters) < len(word) else found

    def _learn(self, word: str) -> int:
        ids = self._ids(word)
        place = self._known[word] = len(self._flat) << _LENGTH_BITS | len(ids)
        self._flat.extend(ids)
        return place

    def _places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word the first id's place and the number of ids; the words' offsets by text."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        known = map(self._known.get, distinct)
        places = np.array([self._learn(w) if p is None else p for w, p in zip(distinct, known)], np.int64)
        places = places[encoded.indices.to_numpy()]
        return places >> _LENGTH_BITS, places & ((1 << _LENGTH_BITS) - 1), offsets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        _, sizes, offsets = self._places(texts)
        return np.diff(np.concatenate(([0], np.cumsum(sizes)))[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and the offsets at which each text's ids begin."""
        firsts, sizes, offsets = self._places(texts)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(firsts - ends[:-1], sizes) + np.arange(ends[-1])
        return np.frombuffer(self._flat, np.int32)[source] if len(source) else np.empty(0, np.int32), ends[offsets]
