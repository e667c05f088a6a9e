"""Structured Streaming upsert of landed price-service payloads into the NAV table.

Payload files are read as a file stream. Each micro-batch appends its parsed
prices and its rejected payloads to append-only tables, each attempt in its own
folder. The winner per (fund, date) is the update with the latest fetched_at,
then the larger payload_id, then the smaller position; that choice is a maximum,
so it does not depend on arrival order or batch boundaries, and a replayed batch
(same rows again after a restart) changes nothing. The stream's checkpoint
records which files were consumed, so a restart neither loses nor repeats one.
When the available input is consumed, the merged NAV table is published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.cleaning import merge_nav_sources
from fundlens.session import work_root
from fundlens.sources import payloads as S
from fundlens.sources.store import TableStore, file_status
from fundlens.sources.tables import Tables, stream_table

UPDATE_SCHEMA = "payload_id bigint, position int, amfi_code string, fetched_at timestamp_ntz, date date, nav double"
REJECT_SCHEMA = "payload_id bigint, amfi_code string, fetched_at timestamp_ntz, reason string"


def append_batch(root: str):
    """Handler that appends a batch's parsed prices and its rejected payloads below ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        S.parse_nav_payloads(batch).write.parquet(f"{root}/updates/batch={batch_id}/attempt={attempt}")
        S.rejected_payloads(batch).write.parquet(f"{root}/rejected/batch={batch_id}/attempt={attempt}")
    return handle


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended at ``path``; none before the first batch."""
    if file_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_updates(spark: SparkSession, root: str) -> DataFrame:
    """All parsed payload prices appended so far (replays collapse: rows are keyed by payload and position)."""
    rows = _appended(spark, f"{root}/updates", UPDATE_SCHEMA)
    return rows.select(*[c.split()[0] for c in UPDATE_SCHEMA.split(", ")]).dropDuplicates(["payload_id", "position"])


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payloads with their reason, one row per payload."""
    rows = _appended(spark, f"{root}/rejected", REJECT_SCHEMA)
    return rows.select("payload_id", "amfi_code", "fetched_at", "reason").dropDuplicates(["payload_id"])


def run_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available payloads, then publish and return the upserted NAV table."""
    payloads, tag = stream_table(spark, data_dir, "nav_payloads")
    root = f"{work_root(spark)}/payload_stream/{tag}"  # a single file that is replaced counts alone, not with what it held before
    query = (payloads.writeStream
             .foreachBatch(append_batch(root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    base = merge_nav_sources(Tables(spark, data_dir).nav_history)
    merged = S.upsert_nav(base, S.payload_updates(stored_updates(spark, root)))
    store = TableStore(spark, root)
    store.write("nav", merged)
    return store.read("nav").select("amfi_code", "date", "nav", F.col("source"))
