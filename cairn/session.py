"""Session settings the jobs rely on, and where jobs may write scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC for date_trunc/date_format, the last value of
# a repeated JSON key (as the collector's JSON decoder keeps it), and streaming
# state off-heap in RocksDB, which the rate limiter's keyed state needs.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings suited to the event log at scale; applied only by build_session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def ship_code() -> None:
    """Send the package's functions to Python workers by value.

    Arrow UDFs and ``mapInPandas`` functions then run on executors that do not
    have the package installed.
    """
    from pyspark import cloudpickle

    import cairn

    try:
        cloudpickle.register_pickle_by_value(cairn)
    except ValueError:
        pass


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators depend on."""
    ship_code()
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "cairn", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**DEFAULT_CONF, **REQUIRED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    # Variant functions recurse over a value; payloads may nest about 1,000 levels.
    conf.update({f"spark.{side}.extraJavaOptions": "-Xss16m" for side in ("driver", "executor")})
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so they survive the
    loss of an executor and never depend on a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/cairn-runs/{label}-{uuid.uuid4().hex[:12]}"
