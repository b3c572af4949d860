"""Reports on a stored log, payload search, and repairs of the log, on hand-made rows."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cairn.functions.payload import REDACTED
from cairn.operators import export, maintenance, reports, throttle
from cairn.plans import export_jobs, telemetry_jobs
from cairn.sources import sinks
from tests.helpers import T0, event_row, events_df


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A log over 40 days, stored by arrival date."""
    path = str(tmp_path_factory.mktemp("log") / "state")
    sinks.write_state(events_df(spark, [event_row(i, created_at=T0 - timedelta(days=i)) for i in range(40)]), path)
    return sinks.read_state(spark, path)


@pytest.mark.parametrize("report", [
    reports.event_type_counts, reports.client_activity, reports.billing_export_metrics, reports.attribution_rate, reports.export_backlog_health,
    lambda events, as_of: reports.filter_events(events, since=as_of)],
    ids=["event_type_counts", "client_activity", "billing_export_metrics", "attribution_rate", "export_backlog_health", "filter_events"])
def test_time_bounded_reports_read_only_their_days(stored, report):
    plan = report(stored, str(T0))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "created_date" in filters and ">=" in filters


def test_export_selection_runs_no_python(stored):
    assert "Python" not in export.select_pending(stored)._jdf.queryExecution().executedPlan().toString()


def test_search_finds_any_key(spark):
    docs = ['{"a":{"it\'s":1}}', '{"a":{"x.y[0]":null}}', '{"a":[{"x":1}]}', '{"a":{"x":{"q":1,"p":"5"}}}', '{"a":{"X":5}}', "no json", '{"a":{"\\"\\\\":true}}']
    events = events_df(spark, [event_row(i, raw=doc) for i, doc in enumerate(docs)])
    find = lambda *path, value=None: {r["id"]: json.loads(r["found"]) for r in reports.search_payload(events, path, value).collect()}
    assert find("a", "it's") == {0: 1} and find("a", "x.y[0]") == {1: None} and find("a", '"\\') == {6: True}
    assert find("a", "x") == find("a", "x", value='{"p":"5","q":1}') == {3: {"q": 1, "p": "5"}}
    assert find("a", "x", "p", value="5") == {} and find("b") == {} and len(find()) == 6


def test_stored_documents_are_redacted_once(spark):
    deep = '{"a":' * 300 + '{"password":"x"}' + "}" * 300
    # Made-up secrets in every place a stored document holds payloads.
    docs = ['{"eventType":"batch","eventData":{"email":"a@b.c"},"batchMetadata":{"n":{"api_key":1}},"events":[{"eventData":{"token":"t","ok":1}},7,{"eventData":[1]}]}',
            '{"email":"kept outside payloads","eventData":{"ok":[{"email":"in a list"}]}}', '[{"eventData":{"email":1}}]', '{"eventData":{"email":1}} x', f'{{"eventData":{deep}}}']
    once = maintenance.redact_stored_events(events_df(spark, [event_row(i, raw=doc) for i, doc in enumerate(docs)]))
    got = {r["id"]: (r["status"], r["raw_event_data"]) for r in once.collect()}
    assert [got[i][0] for i in range(5)] == ["redacted", "unchanged", "unreadable", "unreadable", "redacted"]
    assert all(got[i][1] == docs[i] for i in (1, 2, 3)) and '"x"' not in got[4][1]
    assert json.loads(got[0][1]) == {"eventType": "batch", "eventData": {"email": REDACTED}, "batchMetadata": {"n": {"api_key": REDACTED}},
                                     "events": [{"eventData": {"token": REDACTED, "ok": 1}}, 7, {"eventData": [1]}]}
    assert maintenance.redact_stored_events(once.drop("status")).where("status = 'redacted'").count() == 0


def test_only_later_deliveries_are_retries(spark):
    seconds = [0, 0.5, 1, 30, None]
    rows = [event_row(i, created_at=None if s is None else T0 + timedelta(seconds=s)) for i, s in enumerate(seconds)]
    rows = [(*r[:6], T0, *r[7:]) for r in rows] + [(*event_row(9, created_at=T0 + timedelta(hours=1), client_id=None)[:6], T0, *event_row(9, created_at=T0 + timedelta(hours=1), client_id=None)[7:])]
    kept = maintenance.remove_retries(events_df(spark, rows))
    assert sorted(r["id"] for r in kept.collect()) == [0, 1, 4, 9]
    assert maintenance.remove_retries(kept).count() == 4


def test_export_report_names_the_failed_target(spark, tmp_path):
    events = events_df(spark, [event_row(i, created_at=T0) for i in range(3)])
    (tmp_path / "file").write_text("a file where the backup folder should be")
    reports_of = {}
    for name, backup, rows in (("good", tmp_path / "backup", events), ("bad", tmp_path / "file" / "x", events), ("none", tmp_path / "other", events.limit(0))):
        config = export_jobs.ExportConfig(client=str(tmp_path / name), backup=str(backup))
        export_jobs.run_export(rows, config, str(T0), str(tmp_path / f"run-{name}"))
        reports_of[name] = {r["target"]: r for r in export_jobs.read_export_report(spark, str(tmp_path / f"run-{name}")).collect()}
    assert {k: (r["success"], r["events_exported"]) for k, r in reports_of["good"].items()} == {"client": (True, 3), "backup": (True, 3)}
    assert {k: (r["success"], r["events_exported"], r["error"] is None) for k, r in reports_of["bad"].items()} == {"client": (True, 0, True), "backup": (False, 0, False)}
    assert {k: (r["success"], r["events_exported"], r["key"]) for k, r in reports_of["none"].items()} == {"client": (True, 0, None), "backup": (True, 0, None)}


def test_blocked_traffic_matches_a_plain_loop(spark, sf001):
    log = {r["request_id"]: r["path"] for r in spark.read.parquet(f"{sf001}/access_log.parquet").collect()}
    blocks, served, want = {}, [], {}
    for r in telemetry_jobs.rate_limit_decisions(spark, sf001).collect():
        if r["decision"] == "denied":
            blocks.setdefault(r["ip"], []).append((r["ts"], r["ts"] + timedelta(seconds=r["retry_after"])))
        else:
            served.append((r["ip"], r["ts"], log[r["request_id"]]))
    for ip, spans in blocks.items():
        hit = [path for other, ts, path in served if other == ip and any(a <= ts < b for a, b in spans)]
        want[ip] = (len(spans), len(hit), hit.count("/collect"))
    assert {r[0]: tuple(r)[1:] for r in telemetry_jobs.blocked_ip_traffic(spark, sf001).collect()} == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_replay_is_the_same_with_busy_ips_split(spark, sf001):
    log = spark.read.parquet(f"{sf001}/access_log.parquet").where(F.col("path").startswith("/"))
    log = log.withColumn("ip", F.when(F.col("request_id") % 3 == 0, F.lit("10.0.0.1")).otherwise(F.col("ip")))
    one, many = (throttle.rate_limit_decisions_full(log, partitions=n) for n in (1, 16))
    assert one.exceptAll(many).count() == 0 and one.count() == many.count()
