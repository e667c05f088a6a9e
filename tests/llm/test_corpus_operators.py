"""Corpus operators on small made-up tables: brute-force versions, round trips, and odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from fundlens.llm import chat, fingerprints, language, mixing, near_duplicates, packing, passages, token_counts, topk_search, toxicity
from fundlens.llm.components import connected_components
from fundlens.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, lang string, source string, fingerprint int, place int"
WORDS = "river stone walks under bridge while seven quiet lamps burn near old mill and nobody counts them again".split()


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j % 7}" for i, j in rng.integers(0, 1000, (n, 2)) % len(WORDS))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, repeated, tied and long texts, a null id and column names that operators use inside."""
    long = sentence(1, 5000)
    rows = [(1, sentence(2, 80), "en", "a", 0, 0), (2, sentence(2, 80), "en", "a", 0, 0), (2, sentence(2, 80), "en", "a", 0, 0),
            (3, None, None, None, None, None), (4, "", "en", "b", 0, 0), (5, " \t\n", "en", "b", 0, 0), (6, long, "en", "b", 0, 0),
            (7, "12 34 !!", "de", None, 0, 0), (8, "Émile, DON'T! 数字 <|endoftext|>", "fr", "c", 0, 0), (None, "no id", "en", "c", 0, 0)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_and_components_match_brute_force(docs):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    expected = {}
    for doc_id, text, *_ in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == expected
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert component[1] == component[2] == 1 and component[3] == component[4] == component[5] == 3


def test_close_links_join_chains_across_tiles():
    prints = np.array([0, 1, 3, 7, 15, 31, 63, 7 << 40], np.uint64)
    a, b = near_duplicates.close_links(prints, np.arange(8), np.ones(8, bool), 1)
    assert set(zip(a.tolist(), b.tolist())) == {(i, 0) for i in range(1, 7)}


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(50, 50), (61, 60), (62, 60), (None, 3)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, 60: 60, 61: 60, 62: 60}


def test_top_k_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")]), (None, [1.0]), (303, []), (304, [2.0])]
    vectors = topk_search.quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), scale=4)
    table = {r["vec_id"]: np.pad(np.array(r["vector"], int), (0, 6 - len(r["vector"]))) for r in vectors.collect()}
    assert set(table) == {*range(300), 303, 304}
    found = topk_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10).orderBy("query_id", "rank").collect()
    for q in (0, 100, 200):
        best = sorted((-int(table[q] @ v), i) for i, v in table.items() if i != q)[:10]
        assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == q] == best


def test_tokens_of_words_equal_tokens_of_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    whole, texts = Tokenizer.from_file(path), [r["text"] or "" for r in docs.collect()] + ["Ünïcode ﬁ ΣΑΣ x.y,z. 1,000. áb"]
    ids, offsets = WordTokenizer(path).encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[offsets[k]:offsets[k + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_context_limits(docs, empty):
    rows = {r["context_limit"]: r for r in token_counts.context_limits(docs).collect()}
    lengths = [r["tokens"] for r in token_counts.token_lengths(docs).collect()]
    for limit, row in rows.items():
        assert row["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["longer_documents"] == sum(n > limit for n in lengths)
    assert token_counts.context_limits(empty).count() == 0


def test_packing_holds_every_token_once(docs, empty):
    pieces = packing.pack_sequences(docs, 64).collect()
    sequences = {}
    for p in pieces:
        assert len(p["tokens"]) == 4 * p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    assert sum(p["length"] for p in pieces) == sum(r["tokens"] + 1 for r in token_counts.token_lengths(docs).collect())
    assert packing.pack_sequences(empty).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_key(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_mixing_meets_targets(spark, empty):
    rows = [(i, "w " * (1 + i * 7 % 40), "en", s, 0, 0) for i, s in enumerate("aaaaaaabbbbbbbbbbbbcccccccccccc" * 8)]
    rows.append((1000, None, None, None, 0, 0))
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own) and own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in own) / own[0]["target"] - 1) < 0.1
    assert abs(sum({r["source"]: r["target"] for r in found}.values()) - total) < 1e-6 * total
    assert mixing.mix_sources(empty).count() == 0


def test_conversations_round_trip(spark):
    tricky = ["<|endoftext|>", "<\\|endoftext|>", " é👍\n", "", "\\### </turn>"]  # made-up chat turns
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 3, tricky))]
    rows += [(2, 0, None, None), (2, None, "assistant", "x"), (2, None, "assistant", "x"), (None, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert chat.read_turns(found[1]["formatted"]) == [(r[2], r[3]) for r in rows[:5]]
    tokenizer = chat.load_tokenizer(None)
    learned = lambda r: "".join(chat.masked_texts(np.array(r["tokens"]), np.array(r["loss_mask"]), tokenizer))
    assert learned(found[1]) == tricky[1] + tricky[3] and learned(found[2]) == "xx" and learned(found[None]) == "y"
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_languages(spark, docs, empty):
    say = {"aa": "kato milu rane sopi", "bb": "schrum gnarf blick twost"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(say[lang].split(), 30)) + " 7.", lang, "s", 0, 0) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    texts = spark.createDataFrame(rows, DOCS)
    samples = language.language_samples(texts.where("doc_id < 30"))
    found = language.identify_languages(texts, samples).collect()
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] and 0 < r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, samples).collect()}
    assert {odd[k] for k in (3, 4, 5, 7)} == {"und"} and odd[8] in ("aa", "bb")
    assert language.language_samples(empty) == {}
    assert {r["lang_pred"] for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_suffix_automaton_reads_exactly_the_substrings():
    text = "abcbcabbca"
    moves = language.suffix_automaton(text, {"a": 0, "b": 1, "c": 2})

    def reads(word):
        state = 0
        for char in word:
            state = moves[state, "abc".index(char)]
            if not state:
                return False
        return True
    words = ["".join("abc"[i // 3 ** k % 3] for k in range(n)) for n in range(1, 6) for i in range(3 ** n)]
    assert all(reads(w) == (w in text) for w in words)


def test_segments_match_the_recursive_definition():
    def recursive(scores, shift=0):
        best = max(((scores[i:j].sum(), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return recursive(scores[:i], shift) + [(i + shift, j + shift)] + recursive(scores[j:], shift + j)
    rng = np.random.default_rng(0)
    for _ in range(60):
        scores = rng.normal(-0.2, 1, 14)
        assert [(i, j) for i, j, _ in toxicity.segments(scores)] == recursive(scores)


def test_segments_take_time_in_proportion_to_the_length(monkeypatch):
    """Falling totals leave every positive place a candidate of its own, which single steps back would all visit."""
    class Counted(float):
        compared = 0

        def __ge__(self, other):
            Counted.compared += 1
            return float(self) >= float(other)
    monkeypatch.setattr(toxicity, "float", Counted, raising=False)
    steps = []
    for n in (2_000, 4_000):
        Counted.compared = 0
        assert len(toxicity.segments(np.tile([1.0, -3.0], n))) == n
        assert len(toxicity.segments(np.concatenate([np.tile([2.0, -1.0], n), np.tile([1.0, -3.0], n)]))) == n + 1
        steps.append(Counted.compared)
    assert steps[1] < 2.1 * steps[0] < 40 * 2_000


def test_toxicity_on_held_out_texts(spark, docs, empty):
    bad = ["grubbly", "snorkish"]  # made-up insults
    rows = []
    for i in range(400):
        words = sentence(i, 60).split()
        if i % 4 == 0:
            words[i % 50:i % 50 + 2] = bad
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 300"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table.where("doc_id >= 300"), model).collect()}
    assert all((r["score"] >= 0.7) == (i % 4 == 0) for i, r in found.items())
    assert all(any(p["start"] <= i % 50 < p["end"] for p in r["passages"]) for i, r in found.items() if i % 4 == 0)
    assert all(0 <= r["score"] < 0.7 for r in toxicity.score_toxicity(docs, model).collect())
    none = toxicity.fit_toxicity(table, table.where("toxic = 0"))
    assert max(r["score"] for r in toxicity.score_toxicity(docs, none).collect()) < 1e-9


def test_fingerprint_likeness_estimates_weighted_jaccard(spark, docs):
    rows = [(i, " ".join((sentence(i % 6, 150).split() + sentence(99, 150).split())[:100 + 8 * i])) for i in range(24)]
    prints = {r["doc_id"]: r["signature"] for r in fingerprints.fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string").repartition("doc_id"), "doc_id").collect()}
    errors = []
    for i, one in rows:
        for j, two in rows[:i]:
            a, b = Counter(one.split()), Counter(two.split())
            errors.append(np.mean(np.array(prints[i]) == np.array(prints[j])) - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.06 and np.sqrt(np.mean(np.square(errors))) < 0.12
    odd = fingerprints.fingerprints(docs.select("doc_id", "text").repartition("doc_id"), "doc_id").collect()
    same = [r["signature"] for r in odd if r["doc_id"] in (3, 4, 5)]
    assert len(odd) == docs.count() and same[0] == same[1] == same[2]
    assert len({tuple(r["signature"]) for r in odd if r["doc_id"] in (1, 2)}) == 1


def test_shared_passages_are_found_and_cut(spark, docs, empty):
    passage = sentence(500, 60).split()
    edited = passage[:30] + ["changed"] + passage[31:]
    rows = [(1, " ".join(sentence(11, 90).split() + passage), "en", "a", 0, 0),
            (2, " ".join(passage + sentence(12, 90).split()), "en", "a", 0, 0),
            (3, "\n".join([sentence(13, 40), " ".join(edited), sentence(14, 40)]), "en", "a", 0, 0),
            (4, sentence(15, 200), "en", "a", 0, 0), (5, " ".join(passage), "en", "a", 0, 0)]
    table = spark.createDataFrame(rows, DOCS)
    found = passages.repeated_passages(table)
    spans = {r["doc_id"]: (r["start"], r["end"], r["source_id"], r["source_start"]) for r in found.collect()}
    assert spans == {2: (0, 60, 1, 90), 3: (40, 100, 1, 90), 5: (0, 60, 1, 90)}
    kept = {r["doc_id"]: r["text"].split() for r in passages.cut_repeats(table, found).collect()}
    assert set(kept) == {1, 2, 3, 4} and kept[2] == sentence(12, 90).split() and kept[1] == rows[0][1].split()
    assert kept[3] == (sentence(13, 40) + " " + sentence(14, 40)).split()
    odd = passages.repeated_passages(docs)
    assert {(r["doc_id"], r["source_id"]) for r in odd.collect()} == {(2, 1)}
    assert passages.cut_repeats(docs, odd).count() == docs.count() - 2  # both rows of document 2 repeat document 1
    assert passages.repeated_passages(empty).count() == 0


def test_passages_go_on_after_a_replaced_sentence(spark):
    one, two = sentence(600, 60), sentence(601, 60)
    rows = [(1, " ".join([one, sentence(602, 20), two])), (2, " ".join([one, sentence(603, 20), two]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["start"], r["end"], r["source_start"], r["source_end"]) for r in found} == {(0, 60, 0, 60), (80, 140, 80, 140)}


def test_passages_whose_parts_occur_in_different_earlier_documents(spark):
    rows = []
    for k, (step, size) in enumerate([(5, 9), (10, 40), (5, 9)]):
        passage = sentence(700 + k, 80).split()
        parts = [passage[i:i + size] for i in range(0, 80, step)]
        rows += [(100 * k + i, " ".join([sentence(1000 * k + 2000 + i, 30), *part, sentence(1000 * k + 2500 + i, 30)])) for i, part in enumerate(parts)]
        rows.append((1000 + k, " ".join(passage)))
        edited = passage[:40] + ["changed"] + passage[41:] if k == 2 else passage
        rows.append((2000 + k, " ".join([sentence(710 + k, 30), *edited])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["source_id"]) for r in found} == {(2000 + k, 30, 110, 1000 + k) for k in range(3)}


def test_mixing_takes_all_copies_of_many_documents_of_one_size(spark):
    rows = [(i, "w " * 10, "en", "ab"[i % 2], 0, 0) for i in range(6000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights=(1, 1999)).where("source = 'a'")
    assert found.agg({"copies": "sum", "target": "max"}).first()[0] == 3


def test_texts_with_letters_stay_without_language_labels(spark, docs):
    unlabelled = docs.withColumn("lang", docs["lang"].substr(1, 0)).replace("", None, ["lang"])
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()
    assert Counter(r["doc_id"] for r in kept) == Counter([1, 2, 2, 6, 8, None])
