"""Writers: the partitioned event log, next-state tables and small result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cairn import schemas
from cairn.sources.tables import scan_events

LOG_PARTITIONS = ("created_date",)


def write_event_log(rows: DataFrame, path: str, run_id: str | None = None) -> None:
    """Append event-log rows partitioned by ``created_date`` (and ``ingest_run`` when given).

    With a ``run_id`` the run's own partitions are replaced (dynamic partition
    overwrite), so re-running a failed run with the same id stores nothing twice.
    """
    if run_id is None:
        rows.write.mode("append").partitionBy(*LOG_PARTITIONS).parquet(path)
        return
    from pyspark.sql import functions as F
    (rows.withColumn("ingest_run", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LOG_PARTITIONS, "ingest_run").parquet(path))


def write_by_run(df: DataFrame, path: str, run_id: str, by: tuple = ()) -> None:
    """Replace run ``run_id``'s partition of a table partitioned by the columns ``by`` and the run."""
    from pyspark.sql import functions as F
    (df.withColumn("ingest_run", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "ingest_run").parquet(path))


def write_state(events: DataFrame, path: str) -> None:
    """Write a next state of the event log to a new location, partitioned by ``created_date``."""
    from pyspark.sql import functions as F
    df = events if "created_date" in events.columns else events.withColumn("created_date", F.to_date("created_at"))
    cols = [f.name for f in schemas.EVENTS_LOG.fields if f.name in df.columns] + ["created_date"]
    extra = [c for c in df.columns if c not in cols]
    df.select(*cols, *extra).write.mode("errorifexists").partitionBy(*LOG_PARTITIONS).parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a state written by :func:`write_state`."""
    return scan_events(spark, path, partitioned=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list:
    """Paths of the entries directly below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(st.getPath().toString()) for st in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def bytes_under(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (Hadoop filesystem listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


RECEIPT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("reject_reason", T.StringType()),
    T.StructField("client_id", T.StringType()), T.StructField("events_processed", T.LongType()),
    T.StructField("batch_size", T.LongType()), T.StructField("ingest_run", T.StringType()),
])
