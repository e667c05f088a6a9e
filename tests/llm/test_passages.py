"""Shared passages against a comparison of all stretches of small documents."""

from collections import Counter

import numpy as np

from fundlens.llm.passages import repeated_passages

SIZE = 50


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_every_repeated_stretch_is_found_and_every_passage_is_similar(spark):
    """Documents are put together from pieces of earlier ones, some with changed words, and lines that all of them have."""
    rng = np.random.default_rng(21)
    fresh = lambda n: [f"w{x}" for x in rng.integers(0, 3000, n)]
    line, texts = fresh(35), []
    for k in range(120):
        words = fresh(int(rng.integers(0, 60)))
        for _ in range(int(rng.integers(0, 4)) if texts else 0):
            source = texts[rng.integers(0, len(texts))]
            start = int(rng.integers(0, len(source) + 1))
            piece = source[start:start + int(rng.integers(20, 120))]
            for at in rng.integers(0, len(piece), int(rng.integers(0, 3))) if piece else []:
                piece = piece[:at] + fresh(1) + piece[at + 1:]
            words += piece + (line if rng.random() < 0.3 else fresh(int(rng.integers(0, 20))))
        texts.append(words)
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = repeated_passages(table, SIZE).collect()
    spans, seen, repeats = {}, set(), 0
    for r in found:
        spans.setdefault(r["doc_id"], []).append((r["start"], r["end"]))
        a = shingles(texts[r["doc_id"]][r["start"]:r["end"]])
        b = shingles(texts[r["source_id"]][r["source_start"]:r["source_end"]])
        assert r["source_id"] < r["doc_id"] and min(r["end"] - r["start"], r["source_end"] - r["source_start"]) >= SIZE
        assert (a & b).total() >= 0.8 * (a | b).total() - 1e-9
    for k, words in enumerate(texts):
        own = [tuple(words[i:i + SIZE]) for i in range(len(words) - SIZE + 1)]
        for i, stretch in enumerate(own):
            if stretch in seen:
                repeats += 1
                assert any(start <= i and i + SIZE <= end for start, end in spans.get(k, []))
        seen.update(own)
    assert repeats > 500
