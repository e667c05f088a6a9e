"""Spark session settings and the shared work folder.

Outputs that must outlive a task (written reports, warehouse versions, stream
checkpoints, lineage cuts) go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
private folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "fundlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution (coalescing and skew-join splitting) on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable outputs: ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a new private folder is made
    and registered, so checkpoints and written tables still have a home.
    """
    sc = spark.sparkContext
    configured = (sc.getConf().get(CHECKPOINT_KEY, None)
                  or spark.conf.get(LOCAL_ROOT_KEY, None))
    if configured:
        root = configured.rstrip("/")
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fundlens-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


LOCAL_ROOT_KEY = "fundlens.local.work.dir"
