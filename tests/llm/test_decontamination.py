"""Benchmark passages in documents against a comparison of all windows."""

import re

import numpy as np

from fundlens.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, items string, hits int", "item_id long, text string, doc_id long"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, benchmark, size):
    own, hit, names = words(text), set(), set()
    for name, item in benchmark:
        theirs = words(item)
        length = min(size, len(theirs))
        windows = {tuple(theirs[i:i + length]) for i in range(len(theirs) - length + 1)} if theirs else set()
        for start in range(len(own) - length + 1):
            if tuple(own[start:start + length]) in windows:
                hit.update(range(start, start + length))
                if name is not None:
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_hits_and_items_equal_a_comparison_of_all_windows(spark):
    rng = np.random.default_rng(8)
    text = lambda n: " ".join(rng.choice(["ab", "Ba", "c1", "é,", "数-字", "d"], n))
    items = [(i, text(int(rng.integers(3, 9)))) for i in range(6)]
    items += [(3, text(5)), (3, items[3][1]), (None, text(4)), (10, None), (11, "?!"), (12, "Zweig")]
    texts = [text(int(n)) for n in rng.integers(0, 60, 80)] + [None, "", " .,", "zweig", "the zweig's end", text(5000), "x " * 9 + items[2][1].upper()]
    docs = spark.createDataFrame([*((i, t, "x", 1) for i, t in enumerate(texts)), (None, "zweig", "x", 1), (84, texts[84], "x", 1)], DOCS)
    benchmark = spark.createDataFrame([(*r, 0) for r in items], ITEMS)
    for limit in (1_000_000, 60):  # one pass, and several
        found = benchmark_overlap(docs, benchmark, 4, limit).collect()
        assert len(found) == len(texts) + 2
        for row in found:
            source = "zweig" if row["doc_id"] is None else texts[row["doc_id"]]
            assert (row["n_words"], row["n_hit"], row["items"]) == brute_force(source, items, 4)
            cut = [source[p["start"]:p["end"]] for p in row["passages"]]
            assert sum(len(words(c)) for c in cut) == row["n_hit"] and all(words(c[:1]) or ord(c[0]) > 127 for c in cut)
    assert benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_overlap(docs.limit(0), benchmark).count() == 0
