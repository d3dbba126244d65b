"""Session settings the jobs rely on, for local runs and tests.

On a cluster the session comes from the platform; these helpers only fill in what is unset.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime re-planning of joins, partition
# coalescing and skew splitting), UTC session time, and no web UI.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortlens") -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    on_one_machine = master == "local" or master.startswith("local[")
    ensure_checkpoint_dir(spark, fallback=tempfile.mkdtemp(prefix="cohortlens-ckpt-") if on_one_machine else None)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint directory, set only if none is configured.

    The cluster's ``spark.checkpoint.dir`` is used when present. Otherwise ``fallback`` if
    given (local runs and tests pass a scratch folder), else a folder under the SQL warehouse
    directory, which on a cluster is shared storage like the tables themselves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and not fallback:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        fallback = warehouse.rstrip("/") + "/cohortlens-checkpoints"
    sc.setCheckpointDir(conf or fallback)
    return sc.getCheckpointDir()
