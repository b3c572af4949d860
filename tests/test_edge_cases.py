"""Unusual requests, stored texts and quiet stream batches; all values are made up for the test."""

import json
from datetime import timedelta

from cairn.functions.payload import redact_object
from cairn.operators import export, ingest
from cairn.plans.ingest_jobs import run_ingest
from tests.helpers import T0, domains_df, event_row, events_df, request, requests_df


def nested(depth):
    return '{"eventType":"click","eventData":' + '{"a":' * depth + "1" + "}" * (depth + 1)


def test_deep_payloads_do_not_stop_ingest(spark, tmp_path):
    rows = [request(1, nested(900)), request(2, nested(990)), request(3, {"eventType": "click"})]
    paths = run_ingest(requests_df(spark, rows), domains_df(spark), str(tmp_path))
    receipts = spark.read.parquet(paths["receipts"]).collect()
    assert {r.request_id for r in receipts} == {1, 2, 3}
    assert spark.read.parquet(paths["events"]).count() >= 1


def test_redaction_of_nested_objects():
    deep = {"Email": "x"}
    for _ in range(5000):
        deep = {"a": deep}
    redact_object(deep)
    while "a" in deep:
        deep = deep["a"]
    assert deep == {"Email": "[REDACTED]"}
    assert redact_object({"t": "y" * 101, "list": [{"email": 1}], "my_token": {"a": 1}}) == {
        "t": "y" * 100 + "...", "list": [{"email": 1}], "my_token": "[REDACTED]"}


def test_numeric_child_time_gives_arrival(spark):
    times = [5, None, "2026-03-01T10:00:00Z"]
    body = {"eventType": "batch", "timestamp": "2026-03-01T09:00:00Z",
            "events": [{"eventType": "a", "timestamp": t} for t in times]}
    prepared = ingest.prepare_requests(requests_df(spark, [request(1, body)]), domains_df(spark))
    rows = ingest.with_event_time(ingest.explode_rows(prepared)).orderBy("pos").collect()
    assert [r.timestamp for r in rows] == [T0.replace(hour=9), rows[0].received_at, T0.replace(hour=9), T0.replace(hour=10)]


def test_json_export_keeps_malformed_documents(spark, tmp_path):
    raws = ['{"a":1}', '{"a":', '{"a":1} tail', "5", None, ""]
    events = events_df(spark, [event_row(i, created_at=T0 + timedelta(seconds=i), raw=r) for i, r in enumerate(raws)])
    records = export.export_records(export.select_pending(events))
    manifest = export.export_manifest(export.select_pending(events), T0)
    export.write_json_document(records, manifest, str(tmp_path / "out"))
    line = spark.read.text(str(tmp_path / "out")).first()[0]
    assert [e["raw_event_data"] for e in json.loads(line)["events"]] == [{"a": 1}, '{"a":', '{"a":1} tail', 5, None, ""]


def test_empty_tenant_is_not_the_missing_one(spark, tmp_path):
    events = events_df(spark, [event_row(i, client_id=c, created_at=T0) for i, c in enumerate(["", None, "tn_a", "none"])])
    export.write_by_tenant(export.tenant_export_order(events), str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {r.id: (r.client_id, r.seq) for r in rows} == {0: ("", 1), 1: (None, 1), 2: ("tn_a", 1), 3: ("none", 1)}

