"""Reading the collector's tables under declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn import schemas
from cairn.functions.jsonv import is_single_object


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed collection requests, one row per distinct ``request_id``.

    Redelivered lines repeat a whole row under the same ``request_id``, so any
    copy represents the request.  The aggregation runs map-side first, so a
    request redelivered many times never concentrates in one task.
    """
    return distinct_requests(read_table(spark, data_dir, "requests"))


def distinct_requests(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keep one copy of each ``request_id``.

    Copies of a request are whole-row repeats, so they share ``received_at``;
    de-duplicating on ``(received_at, request_id)`` after range partitioning
    on those columns is the same result in the same single exchange, and
    leaves each task a contiguous span of arrival time.  Writers partitioned
    by arrival date then create about one file per task instead of one per
    task and date, and a busy day is split over several tasks.
    """
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (requests.repartitionByRange(n, "received_at", "request_id")
            .dropDuplicates(["received_at", "request_id"]))


def scan_events(spark: SparkSession, path: str, since=None, until=None, partitioned: bool = False) -> DataFrame:
    """Read the stored event log with its declared schema.

    Adds ``created_date`` (UTC date of ``created_at``).  A log written by
    :func:`cairn.sources.sinks.write_event_log` is partitioned by
    ``created_date`` (``partitioned=True``); a time range then prunes whole
    partitions, and the ``created_at`` bound is also pushed to the Parquet row
    groups.  Nothing is dropped or deduplicated.
    """
    if partitioned:
        schema = T.StructType(list(schemas.EVENTS_LOG.fields) + [T.StructField("created_date", T.DateType())])
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    else:
        df = spark.read.schema(schemas.EVENTS_LOG).parquet(path).withColumn("created_date", F.to_date("created_at"))
    if since is not None:
        since_ts = F.lit(since).cast("timestamp")
        df = df.filter((F.col("created_date") >= F.to_date(since_ts)) & (F.col("created_at") >= since_ts))
    if until is not None:
        until_ts = F.lit(until).cast("timestamp")
        df = df.filter((F.col("created_date") <= F.to_date(until_ts)) & (F.col("created_at") < until_ts))
    return df


def raw_document_ok(text: Column) -> Column:
    """True when the stored text is exactly one JSON object."""
    return is_single_object(text)
