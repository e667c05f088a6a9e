"""Fill-in-the-middle texts against a version in plain Python, and back to the original."""

import hashlib
import re

from pyspark.sql import functions as F

from fundlens.llm.fill_in_middle import fill_in_middle, original_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form string, low int, h1 int"
ODD = [None, "", " ", "one", " \t\n  ", "a<P>b", "x <S", "<M>", "$1 \\2 {3}", "é👍 数字 x y\x85z\x1c", "S> <", "word " * 30_000, "tail  \n"]


def expected(doc_id, text, share=50, first=80, seed=42):
    text, name = text or "", "" if doc_id is None else doc_id
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNITS.findall(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(units), "plain", text, None, None
    if h[3] % 100 < first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_forms_lengths_and_round_trip(spark):
    rows = [(100 * k + i, text, "f", 1, 2) for k in range(12) for i, text in enumerate(ODD)]
    rows += [(None, "no id at all", "f", 1, 2), (3, "one", "f", 1, 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    for options in ({}, {"share": 100, "suffix_first": 50, "seed": 7}):
        found = fill_in_middle(table, **options).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
        key = lambda r: (r[0] is None, str(r))
        mine = [(r[0], *expected(r[0], r[1], options.get("share", 50), options.get("suffix_first", 80), options.get("seed", 42)),
                 r[1] or "") for r in rows]
        assert sorted(map(tuple, found), key=key) == sorted(mine, key=key)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0
