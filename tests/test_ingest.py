"""Ingest semantics on hand-made requests: validation order, flattening, time, IPs, redaction."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cairn.functions.timeparse import parse_iso_timestamp
from cairn.operators import enrich, ingest, validate
from cairn.operators.decode import decode_requests
from tests.helpers import T0, domains_df, request, requests_df


def _prepared(spark, rows, domains=None):
    return ingest.prepare_requests(requests_df(spark, rows), domains or domains_df(spark))


def _reasons(spark, rows):
    p = _prepared(spark, rows)
    return {r["request_id"]: r["reject_reason"] for r in p.select("request_id", "reject_reason").collect()}


def test_batch_of_three_children_gives_four_rows(spark):
    body = {"eventType": "batch", "sessionId": "s", "visitorId": "v", "url": "https://a.test/", "path": "/p",
            "events": [{"eventType": " click ", "eventData": {"x": 1}},
                       {"eventType": "scroll", "timestamp": "2026-03-01T10:00:00Z"},
                       {"eventType": "pageview"}]}
    rows = ingest.stored_rows(_prepared(spark, [request(1, body)])).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == [0, 1, 2, 3]
    assert [r["event_type"] for r in rows] == ["batch", "click", "scroll", "pageview"]
    assert all(r["session_id"] == "s" and r["path"] == "/p" for r in rows)
    assert rows[2]["timestamp"] == datetime(2026, 3, 1, 10, 0, 0)
    assert [r["id"] for r in rows] == [128, 129, 130, 131]
    child = json.loads(rows[1]["raw_event_data"])
    assert child["eventType"] == "click" and child["referrer"] is None and child["eventData"] == {"x": 1}
    wrapper = json.loads(rows[0]["raw_event_data"])
    assert len(wrapper["events"]) == 3 and wrapper["siteId"] is None


def test_non_batch_with_events_is_one_row(spark):
    body = {"eventType": "Batch", "events": [{"eventType": "click"}]}
    rows = ingest.stored_rows(_prepared(spark, [request(1, body)])).collect()
    assert len(rows) == 1


def test_reject_reasons_in_order(spark):
    big = "x" * 10_000
    rows = [
        request(1, {"eventType": "a"}, content_length="2000000", content_type="text/plain"),
        request(2, {"eventType": "a"}, content_type="Application/JSON"),
        request(3, '{"eventType": "a"'),  # made-up truncated body
        request(4, {"eventType": 5}),
        request(5, {"eventType": "batch", "events": [{"eventType": "   "}]}),
        request(6, {"eventType": "a", "eventData": {"b": big}}),
        request(7, {"eventType": "a" * 60}),
        request(8, {"eventType": "a"}, content_type="application/json; charset=utf-8", content_length=" 12 "),
        request(9, '[{"eventType": "a"}]'),
        request(10, '{"eventType": "a"} {"x": 1}'),
        request(11, {"eventType": "a", "url": "ftp://x"}),
        request(12, {"eventType": ""}),
    ]
    got = _reasons(spark, rows)
    assert got == {1: "too_large", 2: "bad_content_type", 3: "invalid_json", 4: "invalid_envelope",
                   5: "invalid_child", 6: "payload_too_large", 7: "not_storable", 8: None,
                   9: "invalid_json", 10: "invalid_json", 11: "invalid_envelope", 12: None}


def test_payload_size_uses_python_json_text(spark):
    ok = {"eventType": "a", "eventData": {"a": "b" * 9_991}}
    too_big = {"eventType": "a", "eventData": {"a": "é" * 1_666}}
    got = _reasons(spark, [request(1, ok), request(2, too_big)])
    assert got == {1: None, 2: "payload_too_large"}


def test_repeated_key_keeps_last_value(spark):
    d = decode_requests(requests_df(spark, [request(1, '{"eventType": "a", "eventType": "b"}')]))
    assert d.select("event_type").first()[0] == "b"


def test_event_time_forms(spark):
    texts = ["2025-07-11T12:00:00+02:00", "2025-07-11", "20250711T120000", "2025-W28-5", "2025-07-11 12:00:00.1234567Z",
             "junk", "2026", "12:00:00", "1700000000", None, "2025-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got[0] == datetime(2025, 7, 11, 10, 0)
    assert got[1] == datetime(2025, 7, 11)
    assert got[2] == datetime(2025, 7, 11, 12, 0)
    assert got[3] == datetime(2025, 7, 11)
    assert got[4] == datetime(2025, 7, 11, 12, 0, 0, 123456)
    assert got[5:] == [None] * 6


def test_unparsable_time_falls_back_to_arrival(spark):
    body = {"eventType": "batch", "timestamp": "2025-01-01T00:00:00Z",
            "events": [{"eventType": "click", "timestamp": "junk"}]}
    rows = ingest.stored_rows(_prepared(spark, [request(1, body)])).orderBy("pos").collect()
    assert rows[0]["timestamp"] == datetime(2025, 1, 1)
    assert rows[1]["timestamp"] == T0 + timedelta(seconds=1)


def test_client_ip_modes(spark):
    rows = [request(1, {"eventType": "a"}, xff=" 203.0.113.5 , 10.0.0.1"),
            request(2, {"eventType": "a"}, xff="999.1.1.1"),
            request(3, {"eventType": "a"}, xff="", real_ip="198.51.100.7", peer="10.0.0.2"),
            request(4, {"eventType": "a"}, xff="2001:db8::1"),
            request(5, {"eventType": "a"}, xff="01.2.3.4")]
    got = {r[0]: (r[1], r[2]) for r in enrich.resolve_client_ip(requests_df(spark, rows)).collect()}
    assert got == {1: ("203.0.113.5", "203.0.113.5"), 2: ("127.0.0.1", "999.1.1.1"),
                   3: ("10.0.0.2", "198.51.100.7"), 4: ("2001:db8::1", "2001:db8::1"), 5: ("127.0.0.1", "01.2.3.4")}


def test_domains_and_attribution(spark):
    rows = [request(1, {"eventType": "a"}, host="shop.example.com:8080", origin="https://Shop.Example.com:8443"),
            request(2, {"eventType": "a"}, host="Shop.example.com"),
            request(3, {"eventType": "a"}, host=None),
            request(4, {"eventType": "a"}, host="known.test"),
            request(5, {"eventType": "a"}, host="broken.test")]
    doms = domains_df(spark, [("shop.example.com", "tn_shop", False), ("known.test", None, False),
                              ("broken.test", "tn_b", True)])
    req = requests_df(spark, rows)
    nd = {r[0]: (r[1], r[2]) for r in enrich.normalize_domains(req).collect()}
    assert nd[1] == ("shop.example.com", "shop.example.com") and nd[3] == ("", "")
    got = {r[0]: r[2] for r in enrich.attribute_clients(req, doms).collect()}
    assert got == {1: "tn_shop", 2: "unauthorized_Shop.example.com", 3: "unauthorized_",
                   4: "unknown_known.test", 5: "error_broken.test"}


def test_redaction_rule_and_idempotence(spark):
    # Made-up payload for the test: the sensitive-looking keys hold no real data.
    data = {"className": "btn", "keyword": "k", "field": "email", "nested": {"Token": 1, "deep": {"note": "n" * 150}},
            "list": [{"password": "x"}], "n": 1.5}
    body = {"eventType": "form", "eventData": data}
    row = ingest.explode_rows(_prepared(spark, [request(1, body)])).select("event_data").first()[0]
    red = json.loads(row)
    assert red["className"] == "[REDACTED]" and red["keyword"] == "[REDACTED]"
    assert red["field"] == "email" and red["nested"]["Token"] == "[REDACTED]"
    assert red["nested"]["deep"]["note"] == "n" * 100 + "..."
    assert red["list"] == [{"password": "x"}] and red["n"] == 1.5
    again = ingest.explode_rows(_prepared(spark, [request(2, {"eventType": "form", "eventData": red})]))
    assert json.loads(again.select("event_data").first()[0]) == red


def test_wrapper_embeds_redacted_children(spark):
    # Made-up contact values for the test.
    body = {"eventType": "batch", "batchMetadata": {"email": "a@b.test"},
            "events": [{"eventType": "click", "eventData": {"phone": "1"}}]}
    raw = ingest.stored_rows(_prepared(spark, [request(1, body)])).filter("pos = 0").first()["raw_event_data"]
    doc = json.loads(raw)
    assert doc["batchMetadata"] == {"email": "[REDACTED]"}
    assert doc["events"][0]["eventData"] == {"phone": "[REDACTED]"}


def test_receipts_counts(spark):
    rows = [request(1, {"eventType": "batch", "events": [{"eventType": "a"}, {"eventType": "b"}]}),
            request(2, {"eventType": 1})]
    got = {r["request_id"]: r for r in ingest.receipts(_prepared(spark, rows)).collect()}
    assert got[1]["status"] == "success" and got[1]["events_processed"] == 3 and got[1]["batch_size"] == 3
    assert got[2]["status"] == "rejected" and got[2]["events_processed"] == 0 and got[2]["batch_size"] is None


def test_tenant_id_format(spark):
    from cairn.operators.validate import validate_tenants
    df = spark.createDataFrame([("ab",), ("tn_ok-1",), ("tn x",), ("tn_é",), ("a" * 101,)], "client_id string")
    got = {r[0]: r[1] for r in validate_tenants(df).collect()}
    assert got == {"ab": False, "tn_ok-1": True, "tn x": False, "tn_é": False, "a" * 101: False}


def test_screen_reason_numbers(spark):
    df = spark.createDataFrame([("1048576", "application/json"), ("1048577", "application/json"),
                                ("+0001048577", "application/json"), ("abc", "application/json"),
                                ("-5", None)], "cl string, ct string")
    got = [r[0] for r in df.select(validate.screen_reason(F.col("cl"), F.col("ct"))).collect()]
    assert got == [None, "too_large", "too_large", None, "bad_content_type"]


def test_rerun_with_same_run_id_stores_nothing_twice(spark, tmp_path):
    from cairn.plans.ingest_jobs import run_ingest
    rows = [request(1, {"eventType": "batch", "events": [{"eventType": "a"}]}), request(2, {"eventType": "b"}),
            request(3, {"eventType": 7})]
    out = str(tmp_path / "ingest")
    for _ in range(2):
        paths = run_ingest(requests_df(spark, rows), domains_df(spark), out, run_id="r1")
    assert spark.read.parquet(paths["events"]).count() == 3
    assert spark.read.parquet(paths["receipts"]).count() == 3
    assert spark.read.parquet(paths["quarantine"]).select("request_id").collect()[0][0] == 3


def test_pipeline_redaction_equals_rule_at_any_depth(spark):
    from cairn.functions.payload import redact_text
    # Made-up payloads for the test, including one nested deeper than the native depth.
    deep = {"a": {"b": {"c": {"d": {"e": {"password": "p", "f": "x" * 120}}}}}}
    payloads = [
        {"note": "é" * 150, "Key": 1, "arr": [{"token": "t"}], "q": 'say "hi"\n', "n": None, "ok": True},
        deep,
        {"emailAddress": {"nested": 1}, "plain": {"inner": {"cvv": 123, "x": "y"}}},
        {},
    ]
    rows = [request(i + 1, {"eventType": "form", "eventData": p}) for i, p in enumerate(payloads)]
    got = {r[0]: r[1] for r in ingest.explode_rows(_prepared(spark, rows)).select("request_id", "event_data").collect()}
    for i, p in enumerate(payloads):
        assert json.loads(got[i + 1]) == json.loads(redact_text(json.dumps(p)))


def test_landings_add_up_and_reruns_do_not(spark, tmp_path):
    from cairn.plans.ingest_jobs import run_ingest

    landings = [requests_df(spark, [request(i, {"eventType": "click"})]) for i in (1, 2)]
    for landing in (*landings, landings[0]):
        paths = run_ingest(landing, domains_df(spark), str(tmp_path / "log"))
    assert spark.read.parquet(paths["events"]).count() == 2
    assert spark.read.parquet(paths["receipts"]).count() == 2
