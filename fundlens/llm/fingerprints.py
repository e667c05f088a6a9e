"""Document fingerprints by consistent weighted sampling, in DataFrame functions alone.

Each of ``SAMPLES`` draws picks one of a text's weighted terms so that two texts pick the same with a probability
equal to their generalised Jaccard similarity, the sum of the smaller over the sum of the larger weights.
A term's weight is how often it occurs; terms are lower-case words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
AT_ONCE = 8
LEVEL_BITS = 9
WHITE_SPACE = " \t\n\x0b\f\r"


def gamma_quantiles(finest: float) -> np.ndarray:
    """Gamma(2, 1) values in the middle of equally likely ranges of all probabilities up to ``finest``.

    They solve 1 - (1 + x) exp(-x) = p.
    """
    p = (np.arange(1 << LEVEL_BITS) + 0.5) / (1 << LEVEL_BITS) * finest
    x = np.sqrt(2 * p) + p
    for _ in range(60):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - p) / (x * np.exp(-x)), 1e-9)
    return x


def _draws() -> list[Column]:
    """A term's entries in ``AT_ONCE`` draws of each ``turn``; the lowest entry of a text wins.

    The upper bits of an entry compare, the lower 24 name the pick.

    With r and c from gamma(2, 1) and b uniform, all fixed by term and draw, the weight w counts only by its step
    t = floor(ln w / r + b); the entry is ln c - r (t + 1 - b). Values of r and c come from short tables; the
    lowest range of c, which decides long texts, has a finer table of its own.
    """
    table = lambda values: F.lit(np.round(values, 4))
    gamma, log_gamma = table(gamma_quantiles(1.0)), table(np.log(gamma_quantiles(1.0)))
    log_lowest = table(np.log(gamma_quantiles(1 / (1 << LEVEL_BITS))))

    def draw(k: int) -> Column:
        luck = F.xxhash64(F.lit(k), "turn", "term")
        part = lambda shift, bits: F.shiftrightunsigned(luck, shift).bitwiseAND(F.lit((1 << bits) - 1))
        level = lambda number: part(number * LEVEL_BITS, LEVEL_BITS).cast("int")
        r = gamma[level(0)]
        log_c = F.when(level(1) > 0, log_gamma[level(1)]).otherwise(log_lowest[level(2)])
        b = part(27, 20) / F.lit(float(1 << 20))
        step = F.floor(F.col("log_weight") / r + b)
        order = F.shiftleft(((log_c - r * (step + 1 - b) + 64) * F.lit(float(1 << 26))).cast("long"), 24)
        return order.bitwiseOR(part(40, 24).bitwiseXOR(step.bitwiseAND(F.lit((1 << 24) - 1))))
    return [draw(k) for k in range(AT_ONCE)]


def fingerprints(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``texts`` as rows of ``key``, its other columns but ``text``, and ``signature``: an array of ``SAMPLES`` whole numbers.

    Other columns become keys of an aggregation, so keep them few and short. Draws are merged where a key's rows lie, so hand over rows
    that are partitioned by ``key`` (after a join on it, or ``repartition(key)``); nothing but the signatures is then shuffled.
    A few draws at a time keep the
    compiled code small. Null and empty texts, and texts of white space, share one signature. Repeated rows each get theirs.
    """
    others = [c for c in texts.columns if c != text]
    words = F.split(F.lower(F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))), r"[\x20\x09-\x0D]+")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    sorted_terms = texts.select(*others, F.monotonically_increasing_id().alias("_row"), hashes.alias("terms"))
    new = lambda i: (i == 0) | (F.col("terms")[i] != F.get("terms", i - 1))
    counted = (sorted_terms.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("terms") - 1), new))
               .select(*others, "_row", "terms", "starts", F.posexplode_outer("starts").alias("nth", "start")))
    until = F.coalesce(F.get("starts", F.col("nth") + 1), F.size("terms"))
    terms = counted.select(*others, "_row", F.col("terms")[F.col("start")].alias("term"),
                           F.log(until - F.col("start")).alias("log_weight"))
    turns = terms.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // AT_ONCE - 1))))
    drawn = turns.groupBy(*others, "_row", "turn").agg(*[F.min(entry).alias(f"_{k}") for k, entry in enumerate(_draws())])
    picks = F.array(*[F.col(f"_{k}").bitwiseAND(F.lit(0xFFFF)).cast("int") for k in range(AT_ONCE)])
    signature = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("turn", picks.alias("picks")))), lambda x: x["picks"]))
    return drawn.groupBy(*others, "_row").agg(signature.alias("signature")).drop("_row")


def as_text(signature: Column) -> Column:
    """The signature as a string of hex digits."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of draws that two signatures have in common, an estimate of the texts' generalised Jaccard similarity."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda x: x)
    return F.size(same) / F.lit(float(SAMPLES))
