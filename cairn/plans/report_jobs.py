"""Report jobs over the stored event log (``events_log``).

Each reads the log under its declared schema; filters and the referenced
columns reach the Parquet scan, and aggregates combine map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import maintenance, reports
from cairn.plans import REPORT_AS_OF
from cairn.sources.tables import raw_document_ok, read_table, scan_events, table_path


def events(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    return scan_events(spark, table_path(data_dir, "events_log"), since=since, until=until)


def scan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with ``created_date`` and ``raw_ok`` (the stored document is one well-formed JSON object)."""
    return events(spark, data_dir).withColumn("raw_ok", raw_document_ok(F.col("raw_event_data")))


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_events(events(spark, data_dir))


def hourly_client_volume(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return reports.hourly_client_volume(events(spark, data_dir), limit)


def event_type_counts(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, client_id=None) -> DataFrame:
    df = reports.event_type_counts(events(spark, data_dir), as_of)
    return df if client_id is None else df.filter(F.col("client_id") == client_id)


def client_activity(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.client_activity(events(spark, data_dir), as_of)


def export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.export_status(events(spark, data_dir))


def billing_export_metrics(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.billing_export_metrics(events(spark, data_dir), as_of)


def attribution_rate(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.attribution_rate(events(spark, data_dir), as_of)


def export_backlog_health(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.export_backlog_health(events(spark, data_dir), as_of)


def table_growth(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.table_growth(events(spark, data_dir), as_of)


def usage_metering(spark: SparkSession, data_dir: str, price: float = 0.01) -> DataFrame:
    return reports.usage_metering(events(spark, data_dir), price)


def usage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.usage_breakdown(events(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return reports.recent_events(events(spark, data_dir), limit)


def filter_events(spark: SparkSession, data_dir: str, client_id="tn_q7hotk",
                  since="2026-03-24 23:30:00", until=None, **keys) -> DataFrame:
    return reports.filter_events(events(spark, data_dir), since=since, until=until, client_id=client_id, **keys)


def unattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unattributed_events(events(spark, data_dir))


def search_payload(spark: SparkSession, data_dir: str, path=("eventData", "order_id"), value=None) -> DataFrame:
    return reports.search_payload(events(spark, data_dir), path, value)


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extract_payload_fields(events(spark, data_dir))


def purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchase_items(events(spark, data_dir))


def audit_trail(spark: SparkSession, data_dir: str, visitor_id=None) -> DataFrame:
    df = reports.audit_trail(events(spark, data_dir))
    return df if visitor_id is None else df.filter(F.col("visitor_id") == visitor_id)


def attach_tenant_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.attach_tenant_config(events(spark, data_dir), read_table(spark, data_dir, "tenants"))


def validate_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    from cairn.operators.validate import validate_tenants as check
    return check(read_table(spark, data_dir, "tenants"))
