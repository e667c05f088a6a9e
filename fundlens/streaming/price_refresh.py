"""Weekly refresh of the stored NAV table from arriving price payloads, with a log of every price that changed.

Arrived files are consumed as a checkpointed stream that appends parsed prices. The log and the stored table are pure functions
of the first table and all prices so far, so neither the order of files nor a restart or a repeated batch changes them.
Both are functions of each year's prices alone, and the table is stored by year, so a refresh reads and writes only the years
that new prices fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.sources import payloads as S
from fundlens.sources.store import TableStore, file_status
from fundlens.sources.tables import RAW_SCHEMAS
from fundlens.streaming.payload_stream import UPDATE_SCHEMA, append_batch, quarantined, stored_updates


def price_changes(base: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per fund, date and week whose winning price adds to the stored one or differs from it.

    Weeks run from Monday to Sunday of ``fetched_at``. A week's winner is the latest fetch, then the larger payload_id, then the
    lower position; the stored price is the winner of the week before that had one, or the price of ``base``.
    """
    good = parsed.where("date is not null and nav > 0").withColumn("week_start", F.to_date(F.date_trunc("week", "fetched_at")))
    winners = good.groupBy("amfi_code", "date", "week_start").agg(
        F.max(F.struct("fetched_at", "payload_id", -F.col("position"), "nav"))["nav"].alias("new_nav"))
    before = F.lag("new_nav").over(Window.partitionBy("amfi_code", "date").orderBy("week_start"))
    known = base.select("amfi_code", "date", F.col("nav").alias("base_nav"))
    rows = winners.withColumn("before", before).join(known, ["amfi_code", "date"], "left").withColumn(
        "old_nav", F.coalesce("before", "base_nav"))
    return rows.where("old_nav is null or new_nav <> old_nav").select(
        "amfi_code", "date", "week_start", "old_nav", "new_nav", ((F.col("new_nav") / F.col("old_nav") - 1) * 100).alias("change_pct"))


def appended_years(spark: SparkSession, root: str, after: int) -> dict[int, int]:
    """The years that prices of batches later than ``after`` fall in, each with its last such batch."""
    if file_status(spark, f"{root}/updates") is None:
        return {}
    rows = spark.read.schema(f"{UPDATE_SCHEMA}, batch int").parquet(f"{root}/updates")
    found = rows.where((F.col("batch") > after) & F.col("date").isNotNull()).groupBy(F.year("date").alias("year")).agg(F.max("batch").alias("batch"))
    return {r["year"]: r["batch"] for r in found.collect()}


def _start(store: TableStore, first: DataFrame) -> None:
    """Store ``first`` by year as the table that all refreshes build on, which is also the first state of ``nav``."""
    rows = first.select("amfi_code", "date", "nav", F.lit("file").alias("source"))
    no_prices = store.spark.createDataFrame([], rows.schema)
    written = [store.put("first_nav", no_prices), *store.put_parts("first_nav", rows.withColumn("year", F.year("date")), "year")]
    no_changes = price_changes(no_prices, store.spark.createDataFrame([], UPDATE_SCHEMA))
    store.commit([*written, *({**e, "name": e["name"].replace("first_nav", "nav", 1)} for e in written),
                  store.put("price_changes", no_changes), store.put("applied", store.spark.createDataFrame([(-1,)], "batch int"))])


def refresh_prices(spark: SparkSession, arrivals: str, root: str, first: DataFrame) -> TableStore:
    """Consume the payload files that arrived in the folder ``arrivals`` since the last call; ``root`` keeps the state.

    The store returned holds ``nav`` (the prices now), ``price_changes`` and ``rejected_payloads``, made current together.
    ``first`` is the NAV table that the first call starts from; later calls don't read it.
    """
    store = TableStore(spark, root)
    if store.current("applied") is None:
        whole = store.current("first_nav")  # of a state from before tables were stored by year
        _start(store, store.read_entry(whole) if whole else first)
    arrived = spark.readStream.schema(RAW_SCHEMAS["nav_payloads"]).parquet(arrivals)
    arrived.writeStream.foreachBatch(append_batch(root)).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    applied = store.read("applied").first()["batch"]
    new = appended_years(spark, root, applied)
    years = list(new)
    in_years = F.year("date").isin(years)
    base = store.read("first_nav", parts=[f"year={y}" for y in years])
    parsed = stored_updates(spark, root).where(in_years)
    changes = store.read("price_changes").where(~in_years).unionByName(price_changes(base, parsed))
    nav = S.upsert_nav(base, S.payload_updates(parsed)).withColumn("year", F.year("date"))
    store.commit([store.put("price_changes", changes), store.put("rejected_payloads", quarantined(spark, root)),
                  *store.put_parts("nav", nav, "year"),
                  store.put("applied", spark.createDataFrame([(max([applied, *new.values()]),)], "batch int"))])
    return store
