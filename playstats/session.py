"""Session settings and the shared scratch location.

Callers normally own their SparkSession. ``create_session`` is a convenience
for scripts and tests: it turns on adaptive execution (runtime join strategy,
skew splitting, partition coalescing) and keeps the web UI off.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

ROWS_A_TASK = 500_000

# Settings every analysis benefits from. Adaptive execution picks broadcast
# joins from runtime sizes, splits skewed join partitions (one listener or one
# song can hold a large share of all plays) and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (per-listener, per-week and per-hour counts) lives in
    # RocksDB, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Stored intermediate results are removed by Spark once no DataFrame
    # refers to them, so a long-lived session does not keep every one.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str = "playstats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location is ``spark.checkpoint.dir`` as configured, which stays the
    same when an application is started again, so results written under it
    replace those of an earlier run. Without that setting, the folder set by
    ``setCheckpointDir`` is used. Only a local-mode session with neither, as
    in a test run on one machine, gets a fresh folder registered as its
    checkpoint directory; on a cluster a machine-local folder would not be
    shared, so the setting is required there. Reliable checkpoints are always
    written where Spark keeps them for the running application.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="playstats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts]) if parts else root


def default_parallelism(spark: SparkSession) -> int:
    """Number of partitions used for explicit repartitioning.

    The session's shuffle partition count, or the cluster's default
    parallelism when that setting is not a number (some platforms use "auto").
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def tasks_for(df: DataFrame, rows: int = ROWS_A_TASK) -> int:
    """Number of partitions that gives each about ``rows`` rows of ``df``, so that a task's memory does not grow with them.

    Adaptive execution goes by compressed bytes. Where a step makes several rows of
    one, or widens them, its partitions would need many times that in memory.
    Stored tables know their number of rows, so counting them reads no data.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
