"""The lapse model: labels by brute force, ranking and error limits, and no use of rows after the cutoff."""

import datetime as dt

from pyspark.sql import functions as F

from fundlens.operators import cleaning as C
from fundlens.operators.lapse import lapse_probabilities
from fundlens.sources.tables import Tables


def test_labels_limits_and_no_look_ahead(spark, data_root):
    clean = C.clean_transactions(Tables(spark, f"{data_root}/sf0.01").investor_transactions)
    found = lapse_probabilities(clean).toPandas().set_index("investor_id")
    rows = clean.select("investor_id", "transaction_date", "transaction_type").toPandas()
    cutoff = rows.transaction_date.max() - dt.timedelta(90)
    bought = rows[rows.transaction_type != "Redemption"]
    later = set(bought[bought.transaction_date > cutoff].investor_id)
    assert set(found.index) == set(bought[bought.transaction_date <= cutoff].investor_id.dropna()) and found.index.is_unique
    assert all(lapsed == (i not in later) for i, lapsed in found.lapsed.items()) and len(found) >= 1000
    ranks, share, n = found.lapse_probability.rank(), found.lapsed.mean(), found.lapsed.sum()
    assert (ranks[found.lapsed].sum() - n * (n + 1) / 2) / (n * (len(found) - n)) >= 0.9
    assert ((found.lapse_probability - found.lapsed) ** 2).mean() <= 0.8 * share * (1 - share)
    late = F.col("transaction_date") > F.lit(cutoff)  # nobody buys after the cutoff, whose date stays
    changed = clean.withColumn("transaction_type", F.when(late, "Redemption").otherwise(F.col("transaction_type")))
    again = lapse_probabilities(changed).toPandas().set_index("investor_id")
    assert again.lapsed.all() and (again.lapse_probability == found.lapse_probability.reindex(again.index)).all() and len(again) == len(found)


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1), "SIP"), ("b", dt.date(2024, 5, 1), "Redemption"), (None, dt.date(2024, 1, 1), "SIP")],
                                 "investor_id string, transaction_date date, transaction_type string")
    assert [tuple(r) for r in lapse_probabilities(rows).collect()] == [("a", 0.5, True)]
    assert lapse_probabilities(rows.limit(0)).count() == 0
