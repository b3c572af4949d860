"""Streaming jobs over tables on disk: each runs its stream over what has landed
(``availableNow``), then returns the rows read back from the stream's sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import session
from cairn.plans.ingest_jobs import _stored_from
from cairn.sources.tables import read_table, table_path
from cairn.streaming import jobs, ratelimit


def stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_dir = session.new_run_dir(spark, "stream-ingest")
    source = jobs.read_stream(spark, table_path(data_dir, "requests"), "requests", max_files_per_trigger)
    jobs.stream_ingest(source, read_table(spark, data_dir, "domains"), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return _stored_from(spark, f"{run_dir}/out/events_log")


def stream_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = session.new_run_dir(spark, "stream-volume")
    source = jobs.read_stream(spark, table_path(data_dir, "events_log"), "events_log")
    jobs.stream_volume(source, f"{run_dir}/volume", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/volume")


def stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = session.new_run_dir(spark, "stream-export")
    source = jobs.read_stream(spark, table_path(data_dir, "events_log"), "events_log")
    jobs.stream_export(source, f"{run_dir}/out", f"{run_dir}/checkpoint")
    ids_path = f"{run_dir}/out/exported_ids"
    from cairn.sources.sinks import path_exists
    if not path_exists(spark, ids_path):
        return spark.createDataFrame([], "id bigint, export_id string, created_at timestamp")
    return spark.read.parquet(ids_path).select("id", "export_id", "created_at")


def stream_rate_limit(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_dir = session.new_run_dir(spark, "stream-rate-limit")
    source = jobs.read_stream(spark, table_path(data_dir, "access_log"), "access_log", max_files_per_trigger)
    return ratelimit.run_to_end(source, f"{run_dir}/decisions", f"{run_dir}/checkpoint")
