"""Retention and privacy jobs: each writes the log's next state to a new folder.

The input is never overwritten; the returned rows are read back from the
written state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import session
from cairn.operators import maintenance
from cairn.plans import REPORT_AS_OF
from cairn.plans.report_jobs import events as read_events
from cairn.sources import sinks
from cairn.sources.tables import read_table


def _write_next(spark: SparkSession, label: str, state: DataFrame) -> DataFrame:
    path = f"{session.new_run_dir(spark, label)}/state"
    sinks.write_state(state, path)
    return sinks.read_state(spark, path)


def mark_aged_exported(spark: SparkSession, data_dir: str, client_id: str = "tn_q7hotk", as_of=REPORT_AS_OF) -> DataFrame:
    state = maintenance.mark_aged_exported(read_events(spark, data_dir), client_id, as_of)
    return _write_next(spark, "mark-aged", state).select("id", "processed_at")


def purge_exported(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    state = maintenance.purge_exported(read_events(spark, data_dir), as_of, days)
    return _write_next(spark, "purge", state).select("id", "processed_at")


def expire_pending(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    state = maintenance.expire_pending(read_events(spark, data_dir), as_of, days)
    return _write_next(spark, "expire", state).select("id", "processed_at")


def run_retention(events: DataFrame, as_of, state_path: str, report_path: str) -> None:
    """Write the retention report (rows expired and deleted), then the next state."""
    maintenance.retention_report(events, as_of).write.mode("overwrite").parquet(report_path)
    sinks.write_state(maintenance.retention_cycle(events, as_of), state_path)


def retention_cycle(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    run_dir = session.new_run_dir(spark, "retention")
    run_retention(read_events(spark, data_dir), as_of, f"{run_dir}/state", f"{run_dir}/report")
    return sinks.read_state(spark, f"{run_dir}/state").select("id", "processed_at")


def retention_report(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Run the retention cycle and return its report."""
    run_dir = session.new_run_dir(spark, "retention")
    run_retention(read_events(spark, data_dir), as_of, f"{run_dir}/state", f"{run_dir}/report")
    return spark.read.parquet(f"{run_dir}/report")


def pseudonymize_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    state = maintenance.pseudonymize_ips(read_events(spark, data_dir), read_table(spark, data_dir, "tenants"))
    return _write_next(spark, "pseudonymize", state).select("id", "ip_address")


def run_erasure(events: DataFrame, erasures: DataFrame, run_dir: str) -> None:
    """Write the erased next state to ``run_dir/state`` and its report beside it."""
    maintenance.erasure_report(events, erasures).write.mode("overwrite").parquet(f"{run_dir}/report")
    sinks.write_state(maintenance.erase_visitors(events, erasures), f"{run_dir}/state")


def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = session.new_run_dir(spark, "erase")
    run_erasure(read_events(spark, data_dir), read_table(spark, data_dir, "erasures"), run_dir)
    return sinks.read_state(spark, f"{run_dir}/state").select("id", "visitor_id", "client_id")


def erasure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the erasure and return its report."""
    run_dir = session.new_run_dir(spark, "erase")
    run_erasure(read_events(spark, data_dir), read_table(spark, data_dir, "erasures"), run_dir)
    return spark.read.parquet(f"{run_dir}/report")


def remove_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without retried events, and the rows removed per tenant beside it."""
    run_dir, events = session.new_run_dir(spark, "retries"), read_events(spark, data_dir)
    sinks.write_state(maintenance.remove_retries(events), f"{run_dir}/state")
    state = sinks.read_state(spark, f"{run_dir}/state")
    per_tenant = lambda df, sign: df.groupBy("client_id").agg((F.count(F.lit(1)) * sign).alias("n"))
    removed = per_tenant(events, 1).union(per_tenant(state, -1)).groupBy("client_id").agg(F.sum("n").alias("rows_removed"))
    removed.write.parquet(f"{run_dir}/report")
    return state.select("id", "client_id")


def reattribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with repaired tenants, and the rows reattributed per tenant beside it."""
    run_dir = session.new_run_dir(spark, "reattribute")
    sinks.write_state(maintenance.reattribute_events(read_events(spark, data_dir), read_table(spark, data_dir, "domains")), f"{run_dir}/state")
    state = spark.read.parquet(f"{run_dir}/state")
    state.where("reattributed").groupBy("client_id").agg(F.count(F.lit(1)).alias("rows_reattributed")).write.parquet(f"{run_dir}/report")
    return state.select("id", "client_id", "reattributed")


def redact_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with redacted documents to a new place and return what each became."""
    path = f"{session.new_run_dir(spark, 'redact')}/state"
    sinks.write_state(maintenance.redact_stored_events(read_events(spark, data_dir)), path)
    return spark.read.parquet(path).select("id", "raw_event_data", "status")


def privacy_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    state = maintenance.privacy_maintenance(read_events(spark, data_dir), read_table(spark, data_dir, "erasures"),
                                            read_table(spark, data_dir, "tenants"))
    return _write_next(spark, "privacy", state).select("id", "ip_address")
