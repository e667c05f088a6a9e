"""SimHash near-duplicates: 64-bit fingerprints of word shingles, compared exactly tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.components import connected_components, unite
from fundlens.llm.words import owners, split_words, text_slices
from fundlens.session import work_root
from fundlens.sources.store import stage

SEED = 42
BITS = 64
TILE_ROWS = 65_536
PAIRS_AT_ONCE = 1 << 20


def simhash(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text (unsigned): a bit is set if over half of its shingle hashes have it.

    A-Z become lower case; a shingle is ``shingle_words`` consecutive words joined by
    single spaces, hashed with XXH64. A shorter text is one shingle; a text without words, or null, gives zero.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    counts = np.diff(offsets)
    prints = np.zeros(len(counts), np.uint64)
    if not len(words):
        return prints
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer()
    text = joined.to_pybytes()
    per_text = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    text_of = np.repeat(np.arange(len(counts)), per_text)
    firsts = np.cumsum(per_text) - per_text
    begin = offsets[text_of] + np.arange(len(text_of)) - firsts[text_of]
    end = np.minimum(begin + shingle_words, offsets[text_of + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[i:j], SEED) for i, j in
                       zip(starts[begin].tolist(), (starts[end] + sizes[end]).tolist())], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    some = per_text > 0
    ones = np.add.reduceat(bits, firsts[some], axis=0, dtype=np.int32)
    packed = np.packbits(2 * ones > per_text[some][:, None], axis=1)
    prints[some] = np.ascontiguousarray(packed).view(">u8")[:, 0]
    return prints


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = simhash(part.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def close_links(prints: np.ndarray, ids: np.ndarray, mine: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest member) that connect what differs in ``radius`` bits or fewer across two tiles.

    ``mine`` marks the rows of the first tile; if all rows are marked, the tile is compared with itself.
    Only one link a member is returned, however many pairs are close.
    """
    order = np.argsort(ids, kind="stable")
    prints, ids, mine = prints[order], ids[order], mine[order]
    left = np.flatnonzero(mine)
    right = left if mine.all() else np.flatnonzero(~mine)
    root = np.arange(len(ids))
    step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
    for start in range(0, len(left), step):
        rows = left[start:start + step]
        near = np.bitwise_count(prints[rows, None] ^ prints[right]) <= radius
        if near.any():
            i, j = np.nonzero(near)
            root = unite(root, rows[i], right[j])
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def _compare(classes: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprint classes within ``radius`` bits; every pair of tiles is one group.

    Tiles hold classes of one population count and are numbered by it. Two fingerprints whose
    population counts differ by more than the radius differ in more bits than that, so a tile only
    meets the contiguous run of tiles within the radius.
    """
    classes = classes.withColumn("ones", F.bit_count("fingerprint"))
    counts = {r["ones"]: r["count"] for r in classes.groupBy("ones").count().collect()}  # 65 rows at most
    total = sum(counts.values())
    size = min(TILE_ROWS, max(1024, -(-total // 24)))
    tiles = [-(-counts.get(k, 0) // size) for k in range(BITS + 1)]
    first = np.concatenate(([0], np.cumsum(tiles)))
    low = [int(first[max(0, k - radius)]) for k in range(BITS + 1)]
    high = [int(first[min(BITS, k + radius) + 1]) - 1 for k in range(BITS + 1)]
    at = lambda values: F.array(*map(F.lit, values))[F.col("ones")]
    spread = F.pmod(F.xxhash64("fingerprint"), F.greatest(at(tiles), F.lit(1)))
    placed = (classes.withColumn("tile", (at([int(x) for x in first[:-1]]) + spread).cast("int"))
              .withColumn("other", F.explode(F.sequence(at(low), at(high)).cast("array<int>")))
              .select(F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"),
                      "tile", "fingerprint", "representative"))

    def run(group: pa.Table) -> pa.Table:
        tile = group["tile"].to_numpy()
        alone = (tile == tile[0]).all() and group["one"][0] != group["two"][0]  # the other tile is empty
        rows = group.slice(0, 0) if alone else group
        a, b = close_links(rows["fingerprint"].to_numpy().view(np.uint64), rows["representative"].to_numpy(),
                           tile[:rows.num_rows] == tile[0], radius)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return placed.groupBy("one", "two").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row a document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their SimHash fingerprints differ in ``radius`` bits or fewer, and a
    component is named by the smallest ``doc_id`` reachable over links. Equal fingerprints are
    first merged to a class with one representative; all classes are then compared exactly.
    Null and empty texts have fingerprint zero and link like any other. Repeated rows stay
    repeated. A row without ``doc_id`` gets its class's component, which is null if no member has an id.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    prints = stage(spark, work_root(spark), _fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("representative"))
    found = connected_components(_compare(classes.where("representative is not null"), radius))
    named = classes.join(found, F.col("representative") == F.col("vertex"), "left").select(
        "fingerprint", F.coalesce("component", "representative").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
