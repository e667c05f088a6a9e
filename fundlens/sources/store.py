"""Versioned table store: atomic replace of whole tables and reports, readable during a failure.

Each write goes to a new folder ``<root>/<name>/v=<version>`` and is made
current by appending one row to a manifest table only after the data is fully
written and counted. Readers resolve the latest manifest row, so they never see
a half-written table, and a failed run leaves the previous version current.
Several tables can be written first and made current together by one manifest
append (``put`` then ``commit``), so a multi-table refresh is all-or-nothing.
A large table can be kept in parts (``put_parts``), of which a refresh writes only those that change.
Nothing is deleted: replaced versions stay on storage until the owner prunes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "name string, path string, format string, row_count bigint, version string, committed_at timestamp"


# A null differs from an empty text, and texts with quotes, line breaks or outer spaces read back as they were.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# A CSV file whose fields may hold line breaks is read by one task, so long outputs are cut into files of so many rows.
CSV_FILE_ROWS = 500_000


def _hadoop_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def file_status(spark: SparkSession, path: str):
    """The Hadoop file status of ``path``, or None where nothing is; any other fault is raised."""
    fs, location = _hadoop_path(spark, path)
    return fs.getFileStatus(location) if fs.exists(location) else None


def _new_version() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest_path(self) -> str:
        return f"{self.root}/{MANIFEST}"

    def _manifest(self) -> DataFrame | None:
        if file_status(self.spark, self._manifest_path()) is None:
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path())

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", sort_by: list[str] | None = None,
              single_file: bool = False) -> int:
        """Store ``df`` as the new current version of ``name``; returns the row count read back."""
        staged = self.put(name, df, fmt, sort_by, single_file)
        self.commit([staged])
        return staged["row_count"]

    def put(self, name: str, df: DataFrame, fmt: str = "parquet", sort_by: list[str] | None = None,
            single_file: bool = False) -> dict:
        """Write a new version of ``name`` without making it current; see ``commit``.

        Returns the version's manifest entry, whose ``path`` can be read at once.
        """
        version = _new_version()
        path = f"{self.root}/{name}/v={version}"
        out = df.repartition(1) if single_file else df  # only finished rows move to one task
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS, maxRecordsPerFile=0 if single_file else CSV_FILE_ROWS).csv(path)
        else:
            writer.parquet(path)
        count = self._read_path(path, fmt, df.schema if fmt == "csv" else None).count()
        return {"name": name, "path": path, "format": fmt, "row_count": int(count), "version": version}

    def put_parts(self, name: str, df: DataFrame, by: str) -> list[dict]:
        """Write parts of ``name``, one per value of the whole-number column ``by``, which itself isn't stored.

        Returns one manifest entry per part. Once committed they replace the parts of the same values; the table's other
        parts stay as they are. The table itself must have been written before, if only without rows.
        """
        path = f"{self.root}/{name}/v={_new_version()}"
        df.write.mode("errorifexists").partitionBy(by).parquet(path)
        counts = self.spark.read.schema(df.schema).parquet(path).groupBy(by).count().collect()
        return [{"name": f"{name}/{by}={value}", "format": "parquet", "row_count": count, "version": path.rsplit("=", 1)[1],
                 "path": f"{path}/{by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"} for value, count in counts]

    def put_many(self, items: dict[str, DataFrame], fmt: str = "parquet", single_file: bool = False,
                 workers: int = 4) -> dict[str, dict | Exception]:
        """``put`` several independent outputs as concurrent Spark jobs.

        Small outputs leave most cores idle when written one after another;
        Spark schedules jobs submitted from several threads side by side. The
        result maps each name to its entry, or to the exception it raised.
        """
        def one(name: str):
            try:
                return self.put(name, items[name], fmt=fmt, single_file=single_file)
            except Exception as exc:  # returned to the caller, which decides
                return exc
        with ThreadPoolExecutor(max_workers=workers) as pool:
            return dict(zip(items, pool.map(one, list(items))))

    def commit(self, entries: list[dict]) -> None:
        """Make the written versions current together, with one manifest append."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(e["name"], e["path"], e["format"], e["row_count"], e["version"], now) for e in entries]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._manifest_path()))

    def read_entry(self, entry: dict, schema=None) -> DataFrame:
        return self._read_path(entry["path"], entry["format"], schema)

    def _read_path(self, path: str, fmt: str, schema=None) -> DataFrame:
        if fmt == "csv":
            reader = self.spark.read.options(multiLine=True, **CSV_OPTIONS)
            if schema is not None:
                reader = reader.schema(schema)
            return reader.csv(path)
        return self.spark.read.parquet(path)

    def current(self, name: str) -> dict | None:
        m = self._manifest()
        if m is None:
            return None
        rows = (m.filter(F.col("name") == name).orderBy(F.col("committed_at").desc(), F.col("version").desc())
                .limit(1).collect())
        return rows[0].asDict() if rows else None

    def read(self, name: str, schema=None, parts: list[str] | None = None) -> DataFrame:
        """The current version of ``name``; CSV reads take an optional schema.

        Of a table kept in parts, ``parts`` (such as ``["year=2024"]``) reads only those.
        """
        m = self._manifest()
        latest = F.max_by(F.struct("*"), F.struct("committed_at", "version")).alias("entry")
        found = {} if m is None else {r["name"]: r["entry"] for r in m.filter(
            (F.col("name") == name) | F.col("name").startswith(f"{name}/")).groupBy("name").agg(latest).collect()}
        if name not in found:
            raise FileNotFoundError(f"no committed version of {name!r} under {self.root}")
        cur = found.pop(name)
        chosen = [e["path"] for key, e in found.items() if e["committed_at"] >= cur["committed_at"]  # a whole write replaces older parts
                  and (parts is None or key[len(name) + 1:] in parts)]
        return self.spark.read.parquet(cur["path"], *chosen) if chosen else self._read_path(cur["path"], cur["format"], schema)


def stage(spark: SparkSession, root: str, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under ``<root>/_staged`` and return the stored copy.

    Unlike an RDD checkpoint, which evaluates the plan a second time to save it,
    this evaluates it once; readers of the copy start from stored data, so the
    lineage is cut and a lost executor rereads the files instead of recomputing.
    The copy is deleted when the session's JVM ends.
    """
    path = f"{root.rstrip('/')}/_staged/{name}-{uuid.uuid4().hex[:12]}"
    fs, location = _hadoop_path(spark, path)
    fs.deleteOnExit(location)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
