"""Jobs over small made-up tables with answers worked out by hand."""

import json
from datetime import date, timedelta

import pytest

from cairn import schemas
from cairn.plans import ingest_jobs, report_jobs, telemetry_jobs
from tests.helpers import T0, event_row, request

AS_OF = str(T0)
PURCHASE = {"eventData": {"order_id": "o1", "currency": "usd", "value": 12, "depth": 1.5, "title": 7, "items": [
    {"product_id": "p1", "quantity": 2, "price": 3}, "not an item", {"product_id": 9, "quantity": 1.5, "price": 2.5}]}}
BATCH = {"eventType": "batch", "events": [{"eventType": "click"}] * 3}
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "requests": [
            request(1, BATCH, origin="https://Shop.example.com:443"), request(1, BATCH, origin="https://Shop.example.com:443"),
            request(2, {"eventType": "click"}, origin="https://evil.example"), request(3, {"eventType": "click"}, host="nobody.example"),
            request(4, "{", origin="null"), request(5, {"eventType": "x" * 60}), request(6, {**BATCH, "events": [{"eventType": "click"}]})],
        "domains": [("shop.example.com", "tn_shop", False)],
        "events_log": [
            event_row(1, created_at=T0 - 3 * 60 * MINUTE, event_type="purchase", raw=json.dumps(PURCHASE)),
            event_row(2, created_at=T0 - 24 * 60 * MINUTE, processed_at=T0), event_row(3, event_type="purchase", raw='{"eventData":{"items":{}}} x'),
            event_row(4, created_at=T0 + MINUTE, event_type="Purchase", raw=json.dumps(PURCHASE))],
        "snapshots": [("r", T0, 10.0, 100), ("r", T0, 10.0, 100), ("r", T0 + 2 * MINUTE, 20.0, 160), ("r", T0 + 3 * MINUTE, None, None)],
        "container_stats": [("r", T0, "fastapi_1", "10%"), ("r", T0, "fastapi_2", "30%"), ("only", T0, "postgres", " 5 %")],
        "load_results": [(i, 0, 20, 30, 1, i < 99, 10.0 if i < 98 else 210.0, 2, None, None) for i in range(100)],
        "access_log": [(i, T0 + i * MINUTE / 60, "a", "/api/v1/admin/x") for i in range(32)] + [(50, T0, "a", "/pixel/x"), (51, T0, "b", "/collect")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_split_by_origin(spark, data_dir):
    got = {r["request_id"]: (r["origin_domain"], r["decision"]) for r in ingest_jobs.split_by_origin(spark, data_dir).collect()}
    assert got[1] == ("shop.example.com", "allowed") and got[2] == ("evil.example", "denied") and got[3] == ("", "no_origin")
    assert len(got) == 6


def test_ingest_reports(spark, data_dir):
    reasons = {r["reject_reason"]: (r["requests"], r["share"]) for r in ingest_jobs.reject_reason_counts(spark, data_dir).collect()}
    assert reasons == {None: (4, pytest.approx(4 / 6)), "invalid_json": (1, pytest.approx(1 / 6)), "not_storable": (1, pytest.approx(1 / 6))}
    assert rows(ingest_jobs.batch_size_histogram(spark, data_dir)) == [(1, 1), (3, 1)]
    assert rows(ingest_jobs.ingest_mix(spark, data_dir)) == [(6, 4, 2, 3, 2, 2)]
    assert {r["client_id"]: tuple(r)[1:] for r in ingest_jobs.reconcile_counts(spark, data_dir).collect()} == {
        "tn_shop": (7, 7, 0), "unauthorized_nobody.example": (1, 1, 0)}


def test_health_alerts(spark, data_dir):
    got = {r["metric"]: (r["value"], r["threshold"], r["firing"]) for r in ingest_jobs.health_alerts(spark, data_dir, AS_OF).collect()}
    assert got == {"insert_failure_pct": (pytest.approx(100 / 6), 1.0, True), "attribution_failure_pct": (25.0, 0.1, True),
                   "export_lag_hours": (3.0, 1.0, True), "avg_batch_size": (2.0, 5.0, True)}


def test_table_scans(spark, data_dir):
    growth = report_jobs.table_growth(spark, data_dir, AS_OF).first()
    assert growth["total_rows"] == 4 and growth["last_24h"] == 2 and growth["stored_bytes"] > 0
    scanned = {r["id"]: (r["created_date"], r["raw_ok"]) for r in report_jobs.scan_events_job(spark, data_dir).collect()}
    assert scanned == {1: (date(2026, 3, 1), True), 2: (date(2026, 2, 28), True), 3: (None, False), 4: (date(2026, 3, 1), True)}


def test_payload_fields_keep_their_type(spark, data_dir):
    got = {r["id"]: r for r in report_jobs.extract_payload_fields(spark, data_dir).collect()}
    assert set(got) == {1, 2, 3}  # "Purchase" is another type
    assert (got[1]["order_id"], got[1]["value"], got[1]["depth"], got[1]["title"]) == ("o1", 12.0, None, None)
    assert rows(report_jobs.purchase_items(spark, data_dir)) == [(1, 0, "o1", "usd", "p1", 2, 3.0), (1, 2, "o1", "usd", None, None, 2.5)]


def test_load_test_report(spark, data_dir):
    r = telemetry_jobs.load_test_report(spark, data_dir).first()
    assert r["step"] == 0 and r["success_pct"] == 99.0 and r["events_per_s"] == pytest.approx(99 * 2 / 30)
    assert r["avg_response_ms"] == pytest.approx((98 * 10 + 210) / 99) and r["p95_response_ms"] == 10.0 and r["passed"] is True and r["misses"] == []


def test_monitor_summary(spark, data_dir):
    got = {r["run_id"]: r.asDict() for r in telemetry_jobs.monitor_summary(spark, data_dir).collect()}
    assert got["r"] == {"run_id": "r", "snapshots_n": 3, "mean_ms": 15.0, "stddev_ms": pytest.approx(50 ** 0.5), "events_per_minute": 30.0, "api_cpu": 20.0, "db_cpu": None}
    assert got["only"]["db_cpu"] == 5.0 and got["only"]["mean_ms"] is None


def test_denied_by_ip(spark, data_dir):
    got = {(r["ip"], r["rule"]): tuple(r)[2:] for r in telemetry_jobs.denied_by_ip(spark, data_dir).collect()}
    # The pixel request counts toward the admin limit of 30, so requests 29, 30 and 31 are denied.
    assert got == {("a", "/pixel/"): (1, 0, None, None), ("a", "/api/v1/admin/"): (32, 3, T0 + 29 * MINUTE / 60, T0 + 31 * MINUTE / 60)}
