"""Load-test and monitor telemetry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import telemetry, throttle
from cairn.sources.tables import read_table


def _load(spark, data_dir):
    return read_table(spark, data_dir, "load_results")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.load_summary(_load(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latency_p95(_load(spark, data_dir))


def worker_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.worker_rollup(_load(spark, data_dir))


def capacity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.capacity_analysis(_load(spark, data_dir))


def slo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.slo_check(_load(spark, data_dir))


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.load_test_report(_load(spark, data_dir))


def latency_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latency_stability(read_table(spark, data_dir, "snapshots"))


def service_cpu_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.service_cpu_stats(read_table(spark, data_dir, "container_stats"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.counter_rates(read_table(spark, data_dir, "snapshots"))


def monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.monitor_summary(read_table(spark, data_dir, "snapshots"),
                                     read_table(spark, data_dir, "container_stats"))


def assign_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return throttle.assign_rate_limits(read_table(spark, data_dir, "access_log"))


def rate_limit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return throttle.rate_limit_decisions(read_table(spark, data_dir, "access_log"))


def blocked_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return throttle.blocked_ip_traffic(read_table(spark, data_dir, "access_log"))


def probe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.probe_load(read_table(spark, data_dir, "snapshots"), read_table(spark, data_dir, "container_stats"))


def denied_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return throttle.denied_by_ip(read_table(spark, data_dir, "access_log"))
