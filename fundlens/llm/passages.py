"""Passages that documents share, exactly or nearly: seeds, collinear chains of seeds, alignment, and whole repeats."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.components import join_apart
from fundlens.llm.words import owners, split_words, text_slices, word_hashes
from fundlens.session import work_root
from fundlens.sources.store import stage

SHINGLE = 5
WINDOW = 16
SEED_GAIN = 8.0
GAP_COST = 0.15
MARGIN = 64
RESYNC = 16
LONGEST_GAP = 48
FILTER_BITS = 1 << 25
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
FACTOR = 0x9E3779B97F4A7C15


def _running(values: np.ndarray, size: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) over each stretch of ``size`` values that begins at a place."""
    padded = np.full(-(-(len(values) + size) // size) * size, fill)
    padded[:len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = pick.accumulate(rows, axis=1).ravel()
    back = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:len(values)], ahead[size - 1:size - 1 + len(values)])


def seeds(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places and hashes of the seeds: the lowest of each ``WINDOW`` consecutive shingles.

    Texts that share WINDOW + SHINGLE - 1 words in a row share a seed there. A shingle equal to one of the ``WINDOW`` before
    it is left out, so that words which go on repeating themselves have seeds only where they begin.
    """
    count = len(hashes) - SHINGLE + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        mixed = (mixed ^ hashes[k:k + count]) * np.uint64(FACTOR)
        mixed ^= mixed >> np.uint64(29)
    text = owners(offsets)
    whole = text[:count] == text[SHINGLE - 1:]
    for back in range(1, min(WINDOW, count - 1) + 1):
        whole[back:] &= (mixed[back:] != mixed[:-back]) | (text[back:count] != text[:count - back])
    mixed = np.where(whole, mixed, NONE)
    lowest = _running(mixed, WINDOW, np.minimum, NONE)
    best = _running(lowest[::-1], WINDOW, np.maximum, np.uint64(0))[::-1]  # over the windows that hold a place
    at = np.flatnonzero((best == mixed) & whole)
    return at, mixed[at]


def _key_rows(keys: np.ndarray, docs: pa.Array, text: np.ndarray, at: np.ndarray, pair: np.ndarray) -> pa.RecordBatch:
    """Keys with their documents and places there; ``first`` marks a key's first place in its text."""
    order = np.lexsort((keys, text))
    first = np.ones(len(keys), bool)
    first[order[1:]] = (np.diff(text[order]) != 0) | (keys[order[1:]] != keys[order[:-1]])
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), docs.take(pa.array(text)), pa.array(at.astype(np.int32)),
                                       pa.array(first), pa.array(pair)], ["seed", "doc_id", "at", "first", "pair"])


KEY_TYPE = "seed long, doc_id long, at int, first boolean, pair boolean"


def _seed_rows(docs: DataFrame) -> DataFrame:
    """All seeds, and all pairs of neighbouring seeds at the place of the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, offsets = split_words(pc.ascii_lower(part.column("text")))
            at, seed = seeds(word_hashes(words), offsets)
            text = owners(offsets)[at]
            both = np.flatnonzero(text[1:] == text[:-1])
            paired = (seed[both] * np.uint64(FACTOR) ^ seed[both + 1]) * np.uint64(FACTOR)
            places = np.concatenate((np.arange(len(at)), both))
            yield _key_rows(np.concatenate((seed, paired)), part.column("doc_id"), text[places], (at - offsets[text])[places],
                            np.arange(len(places)) >= len(at))
    return docs.mapInArrow(run, KEY_TYPE)


def _matches(found: DataFrame) -> DataFrame:
    """Each key that several documents have, with its place in the first of them.

    So a passage in thousands of documents gives one match a key and document. The first document matches itself.
    """
    firsts = found.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"),
        F.min_by("at", F.when(F.col("first"), F.col("doc_id"))).alias("source_at")).where("source_id < last_id")
    firsts = firsts.select("seed", "source_id", "source_at")
    return join_apart(found, firsts, "seed").select("doc_id", "source_id", "at", "source_at", "pair")


def _stretch_hashes(docs: DataFrame, matches: DataFrame, passages: DataFrame, size: int) -> DataFrame:
    """One row a document with the stretches of ``size`` words that can be repeats: their places, hashes, and which are open.

    Each window in such a stretch has a seed that matches. It is open if each has one that an earlier document has, and no
    passage found so far holds the stretch.
    """
    place = F.when(F.col("doc_id") == F.col("source_id"), -F.col("at") - 1).otherwise(F.col("at"))  # own ones are negative
    known = matches.where("not pair").groupBy("doc_id").agg(F.collect_list(place).alias("known"))
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.array("start", "end")).alias("spans"))
    windows = max(size - SHINGLE - WINDOW + 2, 0)

    def covered(at: np.ndarray, start: np.ndarray, count: int) -> np.ndarray:
        """Whether each window of the stretches from ``start`` holds one of the places ``at``."""
        hit = np.zeros(count, np.int64)
        hit[at] = 1
        passed = np.concatenate(([0], np.cumsum(hit)))
        bare = np.concatenate(([0], np.cumsum(passed[WINDOW:] == passed[:-WINDOW])))
        return bare[np.minimum(start + windows, len(bare) - 1)] == bare[np.minimum(start, len(bare) - 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, offsets = split_words(pc.ascii_lower(part.column("text")))
            hashes, text, rows = word_hashes(words), owners(offsets), []
            if len(hashes) < max(size, WINDOW):
                continue
            row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("known")).to_numpy())
            at = part.column("known").flatten().to_numpy().astype(np.int64)
            earlier, at = at >= 0, np.where(at < 0, -at - 1, at) + offsets[row]
            inside = at < offsets[row + 1]
            start = np.arange(len(hashes) - size + 1)
            start = start[(text[start] == text[start + size - 1]) & covered(at[inside], start, len(hashes))]
            is_open = covered(at[inside & earlier], start, len(hashes))
            change = np.zeros(len(hashes) + 2, np.int64)
            for k, spans in enumerate(part.column("spans").to_pylist()):
                for first, end in spans or []:
                    if end - first >= size:
                        change[[offsets[k] + first, offsets[k] + end - size + 1]] += (1, -1)
            is_open &= np.cumsum(change)[start] == 0
            power, inverse = (np.multiply.accumulate(np.full(len(hashes), f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power, dtype=np.uint64)))
            keys = (sums[start + size] - sums[start]) * inverse[start]
            edges = np.searchsorted(start, offsets)
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                own = slice(edges[k], edges[k + 1])
                if edges[k] < edges[k + 1]:
                    rows.append((doc_id, (start[own] - offsets[k]).astype("<i4").tobytes(), keys[own].tobytes(), is_open[own].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (
                pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["doc_id", "places", "keys", "open"])
    return docs.join(known.join(spans, "doc_id", "left").hint("merge"), "doc_id").select("doc_id", "text", "known", "spans").mapInArrow(
        run, "doc_id long, places binary, keys binary, open binary")


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for part in text_slices(batches, "keys"):
        for doc_id, places, keys, is_open in zip(*(c.to_pylist() for c in part.columns)):
            yield doc_id, np.frombuffer(places, "<i4"), np.frombuffer(keys, np.uint64), np.frombuffer(is_open, bool)


def _open_stretches(stretches: DataFrame) -> DataFrame:
    """Key rows of the open stretches and of all others that may equal one.

    These are told by a bit map of ``FILTER_BITS`` bits, whatever the number of stretches: where it fills up, more stretches
    are compared in vain, but none is missed.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, is_open in _arrays(batches):
            bit = np.unique(keys[is_open] % np.uint64(FILTER_BITS))
            if len(bit):
                slot, start = np.unique(bit >> np.uint64(6), return_index=True)
                bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), start)
                yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int64)), pa.array(bits.view(np.int64))], ["slot", "bits"])
    marked = stretches.mapInArrow(mark, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.uint64)
    table[marked["slot"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    shared = stretches.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, places, keys, _ in _arrays(batches):
            bit = keys % np.uint64(FILTER_BITS)
            at = np.flatnonzero(shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
            if len(at):
                yield _key_rows(keys[at], pa.array([doc_id]), np.zeros(len(at), np.int64), places[at], np.zeros(len(at), bool))
    return stretches.mapInArrow(pick, KEY_TYPE)


def _whole_repeats(matches: DataFrame, size: int) -> DataFrame:
    """Exact repeats of ``size`` words or more, from the matches of all stretches of ``size`` words."""
    shifted = matches.where("doc_id <> source_id").withColumn("shift", F.col("source_at") - F.col("at"))
    nth = F.dense_rank().over(Window.partitionBy("doc_id", "source_id", "shift").orderBy("at"))
    runs = shifted.withColumn("run", F.col("at") - nth).groupBy("doc_id", "source_id", "shift", "run").agg(
        F.min("at").cast("long").alias("start"), (F.max("at") + size).cast("long").alias("end"))
    return runs.select("doc_id", "start", "end", "source_id", (F.col("start") + F.col("shift")).alias("source_start"),
                       (F.col("end") + F.col("shift")).alias("source_end"), F.lit(1.0).alias("similarity"))


def chains(at: np.ndarray, source_at: np.ndarray, pair: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """Chains of matches that go on in both documents, as the places of each one's matches in either.

    A match adds ``SEED_GAIN`` to the best chain that ends before it in both documents, less ``GAP_COST`` for every word
    between in either. As that cost is a difference of terms of the two ends, the best chain is a prefix maximum over
    source places, kept in a Fenwick tree. Chains are then taken best first; none uses a match twice.
    A chain has two matches or more, or a match of a pair of seeds; it is cut where a gap exceeds ``LONGEST_GAP`` words.
    """
    order = np.lexsort((-source_at, at))  # at one place, later source places first: they can't follow each other
    x, y = at[order].tolist(), source_at[order].tolist()
    paired = pair[order].tolist()
    ranks = (np.unique(source_at, return_inverse=True)[1][order] + 1).tolist()
    size = max(ranks)
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i, rank in enumerate(ranks):
        best, k = (0.0, -1), rank - 1
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        place = GAP_COST * (x[i] + y[i])
        score[i] = SEED_GAIN
        if best[1] >= 0 and best[0] - place > 0:
            score[i], before[i] = SEED_GAIN + best[0] - place, best[1]
        entry = (score[i] + place, i)
        while rank <= size:
            tree[rank] = max(tree[rank], entry)
            rank += rank & -rank
    used, found = [False] * len(x), []
    for end in sorted(range(len(x)), key=lambda i: -score[i]):
        pieces, k = [[]], end
        while k >= 0 and not used[k]:
            used[k] = True
            if k != end and max(x[pieces[-1][-1]] - x[k], y[pieces[-1][-1]] - y[k]) > LONGEST_GAP:
                pieces.append([])
            pieces[-1].append(k)
            k = before[k]
        if sum(map(len, pieces)) > 1 or any(paired[k] for k in pieces[0]):
            found += [([x[k] for k in piece[::-1]], [y[k] for k in piece[::-1]]) for piece in pieces]
    return found


def _mark_main(linked: list[dict]) -> None:
    """Mark the chains that span a place which no chain before them does, the longest first."""
    linked.sort(key=lambda c: (c["at"][0] - c["at"][-1], -len(c["at"]), c["source_id"], c["at"][0]))
    places = np.unique(np.concatenate([c["at"] for c in linked]))
    spanned = np.zeros(len(places), bool)
    for chain in linked:
        inside = slice(*np.searchsorted(places, (chain["at"][0], chain["at"][-1] + 1)))
        chain["main"] = not spanned[inside].all()
        spanned[inside] = True


def _chain_rows(matches: DataFrame) -> DataFrame:
    """One row a document with the chains of its matches with each source; ``main`` ones together span all places that match."""
    link_type = pa.struct([("source_id", pa.int64()), ("at", pa.list_(pa.int64())), ("source_at", pa.list_(pa.int64())), ("main", pa.bool_())])

    def link(rows: pa.Table) -> pa.RecordBatch:
        table = [rows[c].to_numpy() for c in ("doc_id", "source_id", "at", "source_at", "pair")]
        again = np.logical_and.reduce([np.diff(c, prepend=c[:1] - 1) == 0 for c in table[:4]])  # a pair's match comes first
        doc, source, at, source_at, pair = (c[~again] for c in table)
        edges = np.flatnonzero((np.diff(doc, prepend=doc[:1] - 1) != 0) | (np.diff(source, prepend=source[:1] - 1) != 0))
        found: dict[int, list] = {}
        for i, j in zip(edges.tolist(), [*edges[1:].tolist(), len(doc)]):
            if j - i > 1 or pair[i]:
                for chain in chains(at[i:j], source_at[i:j], pair[i:j]):
                    found.setdefault(int(doc[i]), []).append(dict(zip(("source_id", "at", "source_at"), (int(source[i]), *chain))))
        for linked in found.values():
            _mark_main(linked)
        return pa.RecordBatch.from_arrays([pa.array([*found], pa.int64()), pa.array([*found.values()], pa.list_(link_type))],
                                          ["doc_id", "chains"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            if rows.num_rows:
                doc = rows["doc_id"].to_numpy()
                last = int(np.flatnonzero(doc != doc[-1])[-1]) + 1 if doc[0] != doc[-1] else 0
                kept = rows.slice(last)  # the last document may go on in the next batch
                if last:
                    yield link(rows.slice(0, last))
        if kept is not None:
            yield link(kept)
    return matches.repartition("doc_id").sortWithinPartitions(
        "doc_id", "source_id", "at", "source_at", F.desc("pair")).mapInArrow(
        run, "doc_id long, chains array<struct<source_id: long, at: array<long>, source_at: array<long>, main: boolean>>")


REQUEST = {"doc_id": pa.int64(), "low": pa.int64(), "at": pa.list_(pa.int64()), "source_at": pa.list_(pa.int64()), "words": pa.binary()}
REQUEST_TYPE = "doc_id long, low long, at array<long>, source_at array<long>, words binary"


def _hashed_texts(part: pa.RecordBatch) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(part.column("text")))
    hashes = word_hashes(words).astype("<u4")
    return [hashes[i:j] for i, j in zip(offsets[:-1], offsets[1:])]


def _requests(texts: DataFrame, chained: DataFrame) -> DataFrame:
    """Each chain with the hashed words around it in its document, in rows that hold several chains with one source.

    A source's chains are brought together, but those of a source that very many documents share are split over tasks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for doc_id, own, links in zip(part.column("doc_id").to_pylist(), _hashed_texts(part), part.column("chains").to_pylist()):
                for c in links:
                    low = max(c["at"][0] - MARGIN, 0)
                    rows.append((c["source_id"], doc_id, low, c["at"], c["source_at"], own[low:c["at"][-1] + 2 * MARGIN].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *REQUEST.values()))],
                                             ["source_id", *REQUEST])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "words"):
            source = part.column("source_id").to_numpy()
            starts = np.flatnonzero(np.diff(source, prepend=source[:1] - 1))
            rows = pa.StructArray.from_arrays([part.column(c) for c in REQUEST], [*REQUEST])
            yield pa.RecordBatch.from_arrays([pa.array(source[starts]), pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(source)).astype(np.int32)), rows)], ["source_id", "requests"])
    own = texts.join(chained, "doc_id").select("doc_id", "text", "chains").mapInArrow(cut, f"source_id long, {REQUEST_TYPE}")
    fields = REQUEST_TYPE.replace("_id long", "_id: long").replace("low long", "low: long").replace(" array", ": array").replace(" binary", ": binary")
    return own.hint("rebalance", "source_id").sortWithinPartitions("source_id").mapInArrow(
        gather, f"source_id long, requests array<struct<{fields}>>")


def _runs(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[tuple[int, int, int]]:
    """Equal runs (place in a, place in b, length) from (i, j) to the right; up to ``RESYNC`` words may differ between two."""
    runs = []
    while i < len(a) and j < len(b):
        size = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i:i + size] != b[j:j + size])
        same = int(differ[0]) if len(differ) else size
        if same:
            runs.append((i, j, same))
        i, j = i + same, j + same
        near = a[i:i + RESYNC + 3, None] == b[None, j:j + RESYNC + 3]
        if min(near.shape) < 3:
            break
        three = near[:-2, :-2] & near[1:-1, 1:-1] & near[2:, 2:]
        if not three.any():
            break
        di, dj = np.nonzero(three)
        nearest = np.lexsort((di, np.maximum(di, dj)))[0]
        i, j = i + int(di[nearest]), j + int(dj[nearest])
    return runs


def _chain_runs(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Equal runs along a chain of seeds; where they stop before the chain does, its next seed starts them again."""
    runs, x, y = [], 0, 0
    for i, j in seeds:
        if i < x or j < y:
            continue
        runs += [(i - u - n, j - v - n, n) for u, v, n in _runs(a[x:i][::-1], b[y:j][::-1], 0, 0)[::-1]]
        right = _runs(a, b, i, j)
        if runs and right and runs[-1][0] + runs[-1][2] == right[0][0] and runs[-1][1] + runs[-1][2] == right[0][1]:
            right[0] = (*runs[-1][:2], runs.pop()[2] + right[0][2])
        runs += right
        if runs:
            x, y = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
    return runs


def align(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]], similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages along the alignment through a chain of seeds: start and end in a, then in b, and the shingles' similarity.

    The longest stretch of equal runs that is similar enough comes first, then the longest of what is left on either side.
    """
    runs = np.array(_chain_runs(a, b, seeds), np.int64).reshape(-1, 3)
    common = np.concatenate(([0], np.cumsum(np.maximum(runs[:, 2] - SHINGLE + 1, 0))))
    found, open_ranges = [], [(0, len(runs))]
    while open_ranges:
        low, high = open_ranges.pop()
        best = (0, 0, 0, 0.0)
        for k in range(low, high):
            (x, y, _), ends, source_ends = runs[k], runs[k:high, 0] + runs[k:high, 2], runs[k:high, 1] + runs[k:high, 2]
            if ends[-1] - x <= best[0]:
                break
            shared = common[k + 1:high + 1] - common[k]
            every = np.maximum(ends - x + source_ends - y - 2 * (SHINGLE - 1) - shared, 1)
            good = np.flatnonzero((shared >= similarity * every) & (shared > 0))
            if len(good) and ends[good[-1]] - x > best[0]:
                best = (int(ends[good[-1]] - x), k, k + int(good[-1]), float(shared[good[-1]] / every[good[-1]]))
        if best[0]:
            _, first, last, alike = best
            found.append((int(runs[first, 0]), int(runs[last, 0] + runs[last, 2]),
                          int(runs[first, 1]), int(runs[last, 1] + runs[last, 2]), alike))
            open_ranges += [(low, first), (last + 1, high)]
    return found


def _aligned(texts: DataFrame, chained: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages of ``min_words`` words or more along these chains."""
    requests = stage(texts.sparkSession, work_root(texts.sparkSession), _requests(texts, chained), "requests")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for source_id, source, requests in zip(part.column("doc_id").to_pylist(), _hashed_texts(part), part.column("requests")):
                for r in requests.as_py():
                    source_low = max(r["source_at"][0] - MARGIN, 0)
                    a, b = np.frombuffer(r["words"], "<u4"), source[source_low:r["source_at"][-1] + 2 * MARGIN]
                    chain = [(x - r["low"], y - source_low) for x, y in zip(r["at"], r["source_at"])]
                    for x, x_end, y, y_end, alike in align(a, b, chain, similarity):
                        if min(x_end - x, y_end - y) >= min_words:
                            rows.append((r["doc_id"], x + r["low"], x_end + r["low"], source_id, y + source_low, y_end + source_low, alike))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if n == "similarity" else pa.int64())
                                              for c, n in zip(zip(*rows) if rows else [[]] * 7, PASSAGE)], PASSAGE)
    kinds = ", ".join(f"{n} {'double' if n == 'similarity' else 'long'}" for n in PASSAGE)
    both = texts.join(requests.withColumnRenamed("source_id", "doc_id"), "doc_id")
    return both.select("doc_id", "text", "requests").mapInArrow(run, kinds).distinct()


PASSAGE = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"]


def _unexplained(chained: DataFrame, passages: DataFrame) -> DataFrame:
    """The chains that aren't main ones and don't lie in a passage of their document, one row a document."""
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    inside = lambda c: F.exists("spans", lambda s: (s["start"] <= F.get(c["at"], F.lit(0))) & (s["end"] > F.element_at(c["at"], -1)))
    others = chained.select("doc_id", F.filter("chains", lambda c: ~c["main"]).alias("chains")).where(F.size("chains") > 0)
    return others.join(spans, "doc_id", "left").select("doc_id", F.filter(
        "chains", lambda c: F.col("spans").isNull() | ~inside(c)).alias("chains")).where(F.size("chains") > 0)


def _longest(passages: DataFrame) -> DataFrame:
    """Passages that no other passage of their document holds; of equal ones the first source's."""
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "source_id", "source_start", F.desc("source_end")).rowsBetween(
        Window.unboundedPreceding, -1)
    return passages.withColumn("reached", F.max("end").over(before)).where("reached is null or end > reached").drop("reached")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``min_words`` words or more that a document shares with an earlier one (by ``doc_id``).

    Columns ``doc_id``, ``start``, ``end`` (word numbers, the end not included), ``source_id``, ``source_start``,
    ``source_end`` and ``similarity``, the Jaccard similarity of the passages' five-word shingles, at least ``similarity``.
    Letters A-Z count as lower case. Each seed, and each pair of neighbouring seeds, is compared with the first document
    that has it. So the rows grow with the repeated text, not with pairs of documents. Of the chains that span the same
    places the longest is aligned first, and the others where it gives no passage. Exact repeats that this leaves out,
    as earlier documents have their seeds in other contexts, are found by comparing the stretches of ``min_words`` words
    whose seeds recur but which no passage explains. Words that repeat themselves at once match from their beginning only. A passage within another one of its document is left out. Repeats
    within one document, null texts and rows without ``doc_id`` give nothing; of rows that repeat a ``doc_id`` each is searched.
    """
    spark = docs.sparkSession
    root = work_root(spark)
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    matches = stage(spark, root, _matches(stage(spark, root, _seed_rows(texts), "seeds")), "matches")
    chained = stage(spark, root, _chain_rows(matches.where("doc_id <> source_id")), "chains")
    main = chained.select("doc_id", F.filter("chains", lambda c: c["main"]).alias("chains"))
    found = stage(spark, root, _aligned(texts, main, min_words, similarity), "passages")
    others = stage(spark, root, _unexplained(chained, found), "other-chains")
    found = stage(spark, root, _longest(found.union(_aligned(texts, others, min_words, similarity))), "passages")
    stretches = stage(spark, root, _stretch_hashes(texts, matches, found, min_words), "stretches")
    compared = stage(spark, root, _open_stretches(stretches), "open-stretches")
    return _longest(found.union(_whole_repeats(_matches(compared), min_words)))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of these spans and the white space after them."""
    places = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        start, end = max(start, at), min(end, len(places) - 1)
        if start < end:
            kept.append(text[places[at] if at else 0:places[start]])
            at = end
    return "".join(kept) + text[places[at] if at else 0:]


def _cutter(schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [text if text is None or not spans else without_spans(text, [(s["start"], s["end"]) for s in spans])
                     for text, spans in zip(part.column("text").to_pylist(), part.column("cut_spans").to_pylist())]
            columns = [pa.array(texts, schema.field(n).type) if n == "text" else part.column(n) for n in schema.names]
            left = [not spans or bool(WORD.search(text)) for text, spans in zip(texts, part.column("cut_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(left, pa.bool_()))
    return run


def cut_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages that ``repeated_passages`` found in them; the first document with a passage keeps it.

    All columns stay. Documents of which nothing but white space is left are dropped.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("cut_spans"))
    joined = docs.join(spans, docs["doc_id"] == F.col("cut_id"), "left").drop("cut_id")
    return joined.mapInArrow(_cutter(to_arrow_schema(docs.schema)), docs.schema)
