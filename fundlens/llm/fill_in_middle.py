"""Fill-in-the-middle texts: prefix, middle and suffix of a text, told apart by markers and put in another order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A word with the white space before it, or white space at the end. Possessive: a unit never gives characters back.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PSM = rf"\A{PREFIX}([\s\S]*?){SUFFIX}([\s\S]*?){MIDDLE}([\s\S]*)\z"
SPM = rf"\A{SUFFIX}([\s\S]*?){PREFIX}([\s\S]*?){MIDDLE}([\s\S]*)\z"


def _draws(seed: int) -> list[Column]:
    """Four whole numbers below 2^32 from a document's id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """One row a document: ``doc_id``, ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``share`` per cent of the texts are cut at two places between units (words with the white space before them), drawn
    from a hash of ``doc_id``. Of these, ``suffix_first`` per cent become ``spm`` (suffix, prefix, middle), the others
    ``psm``. The rest stay ``plain``, with null lengths, and so do empty texts and those that hold a marker. One match of a pattern with the
    row's own counts captures all three parts. Null texts count as empty, a null id as an empty one; repeated rows are
    treated alike, and no other column is read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), *[h.alias(f"h{i}") for i, h in enumerate(_draws(seed), 1)])
    rows = rows.withColumn("n_units", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    cuts = [F.col(h) % (F.col("n_units") + 1) for h in ("h1", "h2")]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= share), "plain").when(
        F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n_units", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))
    pattern = F.format_string(rf"\A(%s{{%d}}+)(%s{{%d}}+)([\s\S]*)\z", F.lit(UNIT), "low", F.lit(UNIT), F.col("high") - F.col("low"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("doc_id", "n_units", "form", output.alias("output"))
    # Markers can't overlap each other or arise where parts meet, so their first places bound the parts.
    place = lambda marker: F.position(F.lit(marker), F.col("output")).cast("long")
    prefix = F.when(F.col("form") == "psm", place(SUFFIX) - 4).when(F.col("form") == "spm", place(MIDDLE) - place(PREFIX) - 3)
    middle = F.when(F.col("form") != "plain", F.char_length("output") - place(MIDDLE) - 2)
    return rows.select("doc_id", "n_units", "form", "output", prefix.alias("prefix_chars"), middle.cast("long").alias("middle_chars"))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    return (F.when(form == "psm", F.regexp_replace(output, F.lit(PSM), F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(output, F.lit(SPM), F.lit("$2$3$1"))).otherwise(output))
