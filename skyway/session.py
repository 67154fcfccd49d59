"""Spark session defaults used by the command line and the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "skyway", master: str | None = None,
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session configured for this library.

    Times are kept as ``timestamp_ntz`` throughout, but the session zone is
    pinned to UTC so that any conversion is reproducible.  AQE stays on so that
    joins are re-planned from runtime sizes and skewed partitions are split.
    Streaming state goes to RocksDB, which spills to local disk and
    checkpoints incrementally.  A checkpoint folder is only chosen here when
    the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if the cluster named none.

    ``spark.checkpoint.dir`` (shared storage named by the cluster) wins.  When
    it is unset, as in local tests, a ``_checkpoints`` folder inside the
    warehouse is used, never a machine-local temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
