"""Chat formatting: whole conversations as token ids with a loss mask that follows the assistant's words exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.tokens import tokenizer_path

MARK = "<|endoftext|>"
_escapable = re.compile(r"<(\\*)\|endoftext\|>")
_escaped = re.compile(r"<\\(\\*)\|endoftext\|>")
_loaded: dict = {}


def escape(text: str) -> str:
    """``text`` without the mark: one backslash more inside anything that looks like it, escaped or not."""
    return _escapable.sub(r"<\\\1|endoftext|>", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"<\1|endoftext|>", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where each turn's words stand in it: mark, role, mark, words, ... and a last mark."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body
        at = spans[-1][1]
    return "".join(parts) + MARK, spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    parts = [unescape(p) for p in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def token_turns(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """For each token the turn whose words it stands in, or -1; both lists are sorted, so each token takes one binary search."""
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    turn = np.searchsorted(starts, offsets[:, 0], side="right") - 1
    inside = (turn >= 0) & (offsets[:, 1] <= ends[turn]) if len(starts) else np.zeros(len(offsets), bool)
    return np.where(inside, turn, -1)


def load_tokenizer(path: str | None):
    """A byte-level tokenizer that has the mark as a token of its own, and whose offsets keep white space."""
    path = tokenizer_path(path, "byte_bpe_50k.json")
    if path not in _loaded:
        from tokenizers import Tokenizer, processors
        _loaded[path] = Tokenizer.from_file(path)
        _loaded[path].post_processor = processors.ByteLevel(trim_offsets=False)
    return _loaded[path]


def masked_texts(tokens: np.ndarray, mask: np.ndarray, tokenizer) -> list[str]:
    """The unescaped text of each run of tokens under the mask."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return [unescape(tokenizer.decode(tokens[i:j].tolist(), skip_special_tokens=False))
            for i, j in zip(edges[::2], edges[1::2])]


def format_conversations(turns: DataFrame, learned_role: str = "assistant", tokenizer: str | None = None) -> DataFrame:
    """One row a conversation: ``conv_id``, ``formatted``, ``tokens`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows go by turn (null first), then role and text,
    and repeated rows stay. Null roles and texts count as empty, a null ``conv_id`` is a conversation of
    its own. The mask holds for the words of ``learned_role`` and nothing else: marks are
    single tokens, so no token reaches over the edge of a turn. A text that contains the mark is escaped;
    ``read_turns`` and ``masked_texts`` give back the originals.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                talks = [[(t["role"] or "", t["text"] or "") for t in talk] for talk in part.column("turns").to_pylist()]
                rendered = [render(talk) for talk in talks]
                encoded = encoder.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = []
                for talk, (_, spans), found in zip(talks, rendered, encoded):
                    learned = np.array([role == learned_role for role, _ in talk] + [False])
                    masks.append(learned[token_turns(np.array(found.offsets, np.int64).reshape(-1, 2), spans)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([text for text, _ in rendered], pa.string()),
                     pa.array([e.ids for e in encoded], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "tokens", "loss_mask"])
    talks = turns.select("conv_id", F.struct("turn", "role", "text").alias("row")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("row")).alias("turns"))
    return talks.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        run, "conv_id long, formatted string, tokens array<int>, loss_mask array<boolean>")
