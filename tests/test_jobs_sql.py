"""Telemetry, tenant, export-selection and maintenance jobs against their reference SQL (DuckDB)."""

import os

import pytest

from cairn.operators import export, maintenance, telemetry, throttle
from cairn.plans import export_jobs, maintenance_jobs, report_jobs, telemetry_jobs
from tests.sqlcheck import compare

CASES = [
    ("load_summary", telemetry_jobs.load_summary, telemetry.LOAD_SUMMARY_SQL),
    ("worker_rollup", telemetry_jobs.worker_rollup, telemetry.WORKER_ROLLUP_SQL),
    ("latency_p95", telemetry_jobs.latency_p95, telemetry.LATENCY_P95_SQL),
    ("slo_check", telemetry_jobs.slo_check, telemetry.SLO_CHECK_SQL),
    ("capacity_analysis", telemetry_jobs.capacity_analysis, telemetry.CAPACITY_ANALYSIS_SQL),
    ("latency_stability", telemetry_jobs.latency_stability, telemetry.LATENCY_STABILITY_SQL),
    ("service_cpu_stats", telemetry_jobs.service_cpu_stats, telemetry.SERVICE_CPU_STATS_SQL),
    ("assign_rate_limits", telemetry_jobs.assign_rate_limits, throttle.ASSIGN_RATE_LIMITS_SQL),
    ("mark_aged_exported", maintenance_jobs.mark_aged_exported, maintenance.MARK_AGED_EXPORTED_SQL),
    ("purge_exported", maintenance_jobs.purge_exported, maintenance.PURGE_EXPORTED_SQL),
    ("expire_pending", maintenance_jobs.expire_pending, maintenance.EXPIRE_PENDING_SQL),
    ("retention_cycle", maintenance_jobs.retention_cycle, maintenance.RETENTION_CYCLE_SQL),
    ("erase_visitors", maintenance_jobs.erase_visitors, maintenance.ERASE_VISITORS_SQL),
    ("pseudonymize_ips", maintenance_jobs.pseudonymize_ips, maintenance.PSEUDONYMIZE_IPS_SQL),
    ("privacy_maintenance", maintenance_jobs.privacy_maintenance, maintenance.PRIVACY_MAINTENANCE_SQL),
    ("erasure_report", maintenance_jobs.erasure_report, maintenance.ERASURE_REPORT_SQL),
    ("retention_report", maintenance_jobs.retention_report, maintenance.RETENTION_REPORT_SQL),
    ("remove_retries", maintenance_jobs.remove_retries, maintenance.REMOVE_RETRIES_SQL),
    ("reattribute_events", maintenance_jobs.reattribute_events, maintenance.REATTRIBUTE_EVENTS_SQL),
    ("probe_load", telemetry_jobs.probe_load, telemetry.PROBE_LOAD_SQL),
    ("attach_tenant_config", report_jobs.attach_tenant_config, maintenance.ATTACH_TENANT_CONFIG_SQL),
    ("validate_tenants", report_jobs.validate_tenants, maintenance.VALIDATE_TENANTS_SQL),
    ("select_pending", export_jobs.select_pending, export.SELECT_PENDING_SQL),
    ("mark_exported", export_jobs.mark_exported, export.MARK_EXPORTED_SQL),
    ("export_by_tenant", export_jobs.export_by_tenant, export.EXPORT_BY_TENANT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    sf_dir = os.path.join(data_root, folder)
    ok, msg = compare(job(spark, sf_dir), sf_dir, sql)
    assert ok, msg
