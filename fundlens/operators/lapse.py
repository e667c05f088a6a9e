"""Which investors will stop buying: a model of their rhythm, learned from what came of it earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["since_last", "usual_gap", "purchases", "long_ago", "over_window", "over_half_window"]


def _activity(bought: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """How often and how lately each investor had bought by the cutoff, and whether none followed within ``days``."""
    date, upto = F.col("transaction_date"), F.col("transaction_date") <= F.lit(cutoff)
    rows = bought.where(date <= F.lit(cutoff + dt.timedelta(days))).groupBy("investor_id").agg(
        F.min("transaction_date").alias("first"), F.max(F.when(upto, date)).alias("last"),
        F.count(F.when(upto, 1)).alias("n"), F.max("transaction_date").alias("latest")).where("last is not null")
    since = F.datediff(F.lit(cutoff), "last")
    gap = F.when(F.col("n") > 1, F.datediff("last", "first") / (F.col("n") - 1)).otherwise(400)
    in_steps = lambda x, step: F.round(F.log1p(x) * step) / step  # steps keep the number of different cases small
    return rows.select("investor_id", (F.col("latest") == F.col("last")).alias("lapsed"), in_steps(since, 8).alias("since_last"),
                       in_steps(gap, 8).alias("usual_gap"), in_steps(F.col("n"), 4).alias("purchases"),
                       (F.round(F.least(since, F.lit(400)) / 20) / 5).alias("long_ago"), _over(since, days), _over(since, days // 2, "half_"))


def _over(since: Column, days: int, part: str = "") -> Column:
    return (since > days).cast("double").alias(f"over_{part}window")


def lapse_probabilities(txn_clean: DataFrame, days: int = 90) -> DataFrame:
    """``lapse_probability`` and ``lapsed`` of every investor who had bought by the cutoff, ``days`` before the latest transaction.

    The model learns from the state ``days`` before the cutoff and what followed until the cutoff, so later rows change no
    probability. Investors are first counted by their features in steps: the fit sees one weighted row for each
    case, in a fixed order, whatever the number of investors, and reruns agree. Without earlier investors every probability is 0.5.
    """
    bought = txn_clean.where("transaction_type in ('SIP', 'Lumpsum') and investor_id is not null").groupBy(
        "investor_id", "transaction_date").agg(F.lit(1).alias("bought"))
    latest = txn_clean.agg(F.max("transaction_date")).first()[0] or dt.date(1970, 1, 1)
    cutoff = latest - dt.timedelta(days)
    cases = _activity(bought, cutoff - dt.timedelta(days), days).groupBy("lapsed", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    # Only counted cases move to one task; merging the partitions there would keep the memory of all their counts.
    cases = cases.withColumn("label", F.col("lapsed").cast("double")).repartition(1).sortWithinPartitions("label", *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = vectors.transform(cases).cache()
    scored = vectors.transform(_activity(bought, cutoff, days))
    if known.isEmpty():
        probability = F.lit(0.5)
    else:
        scored = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100).fit(known).transform(scored)
        probability = F.get(vector_to_array("probability"), F.lit(1))
    known.unpersist()
    return scored.select("investor_id", probability.alias("lapse_probability"), "lapsed")
