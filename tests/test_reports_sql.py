"""Event-log reports against their reference SQL, run by DuckDB over the same Parquet table."""

import pytest

from cairn.operators import reports
from cairn.plans import report_jobs
from tests.sqlcheck import compare

CASES = [
    ("count_events", report_jobs.count_events, reports.COUNT_EVENTS_SQL),
    ("hourly_client_volume", report_jobs.hourly_client_volume, reports.HOURLY_CLIENT_VOLUME_SQL),
    ("event_type_counts", report_jobs.event_type_counts, reports.EVENT_TYPE_COUNTS_SQL),
    ("client_activity", report_jobs.client_activity, reports.CLIENT_ACTIVITY_SQL),
    ("export_status", report_jobs.export_status, reports.EXPORT_STATUS_SQL),
    ("billing_export_metrics", report_jobs.billing_export_metrics, reports.BILLING_EXPORT_METRICS_SQL),
    ("attribution_rate", report_jobs.attribution_rate, reports.ATTRIBUTION_RATE_SQL),
    ("export_backlog_health", report_jobs.export_backlog_health, reports.EXPORT_BACKLOG_HEALTH_SQL),
    ("usage_metering", report_jobs.usage_metering, reports.USAGE_METERING_SQL),
    ("usage_breakdown", report_jobs.usage_breakdown, reports.USAGE_BREAKDOWN_SQL),
    ("recent_events", report_jobs.recent_events, reports.RECENT_EVENTS_SQL),
    ("filter_events", report_jobs.filter_events, reports.FILTER_EVENTS_SQL),
    ("unattributed_events", report_jobs.unattributed_events, reports.UNATTRIBUTED_EVENTS_SQL),
    ("audit_trail", report_jobs.audit_trail, reports.AUDIT_TRAIL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, job, sql):
    import os
    sf_dir = os.path.join(data_root, folder)
    ok, msg = compare(job(spark, sf_dir), sf_dir, sql)
    assert ok, msg
