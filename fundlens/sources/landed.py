"""Header CSV files of a landing folder, read in blocks by many tasks, with each record's place in its file.

Spark reads a CSV file whose fields hold line breaks in one task. Here the file is read as lines, block by block, and
an odd number of quotes tells where a record opens or closes. Only lines of records that go over several lines are
brought together; all others are records as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.session import work_root
from fundlens.sources.store import CSV_OPTIONS, stage

# A landed file is one file or, when Spark wrote it, a folder of part files under that name.
FILE_NAME = r"/([^/]+\.csv)(?:/[^/]+)?$"


def _odd_quotes(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit('"'), F.lit("")))) % 2


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records below ``folder``: ``file`` (its name), ``line_no``, ``record`` (the raw text) and ``header``.

    ``line_no`` is the number of the record's first line among the file's lines; ``header`` marks the first record of each
    physical file. A quote that is never closed makes the rest of its file one record.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), _odd_quotes(F.col("value")).alias("odd"), "value"))
    lines = stage(spark, work_root(spark), lines, "landed-lines", "zstd")  # so that places stay what they are
    # One row a block of a file, some 128 MB of text.
    earlier = Window.partitionBy("file").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_path = Window.partitionBy("file", "path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    blocks = lines.groupBy("path", "block").agg(F.count("*").alias("n"), F.sum("odd").alias("odds"), F.min("place").alias("first"))
    blocks = blocks.withColumn("file", F.regexp_extract(F.url_decode("path"), FILE_NAME, 1)).select(
        "path", "block", "file", "first", "odds", sums("n", earlier).alias("lines_before"), sums("odds", in_path).alias("odds_before"),
        (sums("n", in_path) == 0).alias("opens_path"))
    rows = lines.join(F.broadcast(blocks), ["path", "block"]).withColumns({
        "line_no": F.col("lines_before") + F.col("place") - F.col("first"), "header": F.col("opens_path") & (F.col("place") == F.col("first"))})
    plain = (F.col("odds") == 0) & (F.col("odds_before") % 2 == 0)
    in_block = Window.partitionBy("path", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    quoted = rows.where(~plain).withColumn("before", F.col("odds_before") + sums("odd", in_block))
    whole = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    out = ["file", "line_no", "record", "header"]
    single = rows.where(plain).withColumnRenamed("value", "record").select(*out).union(
        quoted.where(whole).withColumnRenamed("value", "record").select(*out))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    joined = quoted.where(~whole).groupBy("file", "path", F.floor(F.col("before") / 2).alias("nth")).agg(
        parts.alias("parts"), F.bool_or("header").alias("header")).select(
        "file", F.get("parts", F.lit(0))["line_no"].alias("line_no"), F.array_join("parts.value", "\n").alias("record"), "header")
    return single.union(joined).withColumn("record", F.regexp_replace("record", "\r$", ""))


def parse_records(records: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """The fields of records whose files share one header, with ``file`` and ``line_no``; empty lines are skipped.

    An empty field is null without quotes and an empty text with them. Columns are found by name; those that ``schema`` doesn't name stay text. Columns of ``schema`` that the files lack are null.
    """
    headers = [r["record"] for r in records.where("header").select("record").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise ValueError(f"files of one kind have different headers: {headers}")
    spark, known = records.sparkSession, {f.name: f for f in schema or []}
    names = [] if not headers else spark.createDataFrame([(headers[0],)], "h string").select(
        F.from_csv("h", ", ".join(f"_{i} string" for i in range(headers[0].count(",") + 1)), CSV_OPTIONS).alias("h")).first()["h"]
    found = T.StructType([known.get(n, T.StructField(n, T.StringType())) for n in names if n is not None])
    rows = records.where("not header and record <> ''").select(
        "file", F.col("line_no").alias("_place"),
        F.from_csv("record", found.simpleString()[7:-1].replace(":", " "), {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}).alias("r")
        if len(found) else F.struct(F.lit(None).alias("_none")).alias("r"))
    fields = [F.col("r")[f.name].alias(f.name) for f in found if f.name != "line_no"]
    place = F.col("r")["line_no"].cast("long") if "line_no" in found.names else F.col("_place")
    missing = [F.lit(None).cast(f.dataType).alias(n) for n, f in known.items() if n not in found.names and n not in ("line_no", "source_file")]
    return rows.select("file", place.alias("line_no"), *fields, *missing)
