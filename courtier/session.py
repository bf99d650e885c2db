"""Session settings and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on.  Adaptive execution coalesces
# small shuffles and splits skewed join partitions at run time; streaming
# aggregation state (agents x months) lives in RocksDB rather than the heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffles to ~128 MB partitions rather than to the core count,
    # so a high spark.sql.shuffle.partitions suits both small and 100 TB runs.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "courtier", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  The library never invents a
    machine-local folder: a session without the setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write below the shared folder."""
    path = shared_dir(spark)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect reads spark.checkpoint.dir itself
        return path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/courtier/{job}-{uuid.uuid4().hex[:12]}"


def parallelism(spark: SparkSession) -> int:
    """Cores the session can use (shuffle partitions when no SparkContext is reachable)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no SparkContext
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_if_narrow(df: DataFrame, key: str | None = None) -> DataFrame:
    """Deal a DataFrame with fewer partitions than cores over all cores.

    Large inputs already have many partitions and are returned unchanged; so
    is any DataFrame whose partition count cannot be read.
    """
    cores = parallelism(df.sparkSession)
    try:
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        return df
    if not narrow:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)
