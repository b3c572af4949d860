"""Retention, privacy and export semantics on hand-made event-log rows."""

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cairn import schemas
from cairn.operators import export, maintenance
from tests.helpers import event_row, events_df

AS_OF = "2026-03-31 23:30:00"
T = datetime(2026, 3, 31, 23, 30)


def test_purge_and_expire_boundaries(spark):
    rows = [event_row(1, created_at=T - timedelta(days=40)),
            event_row(2, created_at=T - timedelta(days=10), processed_at=T - timedelta(days=7)),
            event_row(3, created_at=T - timedelta(days=10), processed_at=T - timedelta(days=7, seconds=1)),
            event_row(4, created_at=None),
            event_row(5, created_at=T - timedelta(days=29))]
    ev = events_df(spark, rows)
    kept = {r[0] for r in maintenance.purge_exported(ev, AS_OF).select("id").collect()}
    assert kept == {1, 2, 4, 5}
    exp = {r[0]: r[1] for r in maintenance.expire_pending(ev, AS_OF).select("id", "processed_at").collect()}
    assert exp[1] == T and exp[4] is None and exp[5] is None
    cycle = {r[0]: r[1] for r in maintenance.retention_cycle(ev, AS_OF).select("id", "processed_at").collect()}
    assert set(cycle) == {1, 2, 4, 5} and cycle[1] == T
    twice = maintenance.retention_cycle(maintenance.retention_cycle(ev, AS_OF), AS_OF)
    assert {r[0]: r[1] for r in twice.select("id", "processed_at").collect()} == cycle


def test_mark_aged_only_one_tenant(spark):
    rows = [event_row(1, client_id="tn_q7hotk", created_at=T - timedelta(hours=2)),
            event_row(2, client_id="tn_q7hotk", created_at=T - timedelta(minutes=30)),
            event_row(3, client_id="tn_other", created_at=T - timedelta(hours=2)),
            event_row(4, client_id="tn_q7hotk", created_at=None)]
    got = {r[0]: r[1] for r in maintenance.mark_aged_exported(events_df(spark, rows), "tn_q7hotk", AS_OF)
           .select("id", "processed_at").collect()}
    assert got == {1: T, 2: None, 3: None, 4: None}


def test_pseudonymize_exact_gdpr_and_idempotent(spark):
    # Made-up tenants, salts and addresses for the test.
    tenants = spark.createDataFrame([("tn_g", "gdpr", "s1", True), ("tn_G", "GDPR", "s2", True),
                                     ("tn_n", "gdpr", None, True), ("tn_s", "standard", "x", True)], schemas.TENANTS)
    rows = [event_row(1, client_id="tn_g", ip="1.2.3.4"), event_row(2, client_id="tn_G", ip="1.2.3.4"),
            event_row(3, client_id="tn_n", ip="5.6.7.8"), event_row(4, client_id="tn_s", ip="1.1.1.1"),
            event_row(5, client_id="tn_g", ip=None)]
    once = maintenance.pseudonymize_ips(events_df(spark, rows), tenants)
    got = {r[0]: r[1] for r in once.select("id", "ip_address").collect()}
    assert got[1] == hashlib.sha256(b"s11.2.3.4").hexdigest()
    assert got[2] == "1.2.3.4" and got[3] == hashlib.sha256(b"5.6.7.8").hexdigest() and got[4] == "1.1.1.1"
    assert got[5] is None
    twice = {r[0]: r[1] for r in maintenance.pseudonymize_ips(once, tenants).select("id", "ip_address").collect()}
    assert twice == got


def test_erasure_pairs_exact(spark):
    erasures = spark.createDataFrame([("tn_a", "v1", T), ("tn_a", "v1", T), ("tn_a", None, T), ("tn_a", " V2", T)],
                                     schemas.ERASURES)
    rows = [event_row(1, client_id="tn_a", visitor_id="v1"), event_row(2, client_id="tn_b", visitor_id="v1"),
            event_row(3, client_id="tn_a", visitor_id=None), event_row(4, client_id="tn_a", visitor_id="V2"),
            event_row(5, client_id=None, visitor_id="v1")]
    ev = events_df(spark, rows)
    assert {r[0] for r in maintenance.erase_visitors(ev, erasures).select("id").collect()} == {2, 3, 4, 5}
    report = {(r[0], r[1]): r[2] for r in maintenance.erasure_report(ev, erasures).collect()}
    assert report == {("tn_a", "v1"): 1, ("tn_a", " V2"): 0, ("tn_a", None): 0}


def test_select_pending_and_mark(spark):
    rows = [event_row(3, created_at=T - timedelta(hours=1)), event_row(1, created_at=T - timedelta(hours=1)),
            event_row(2, created_at=None), event_row(4, created_at=T - timedelta(hours=3), processed_at=T),
            event_row(5, created_at=T - timedelta(hours=2))]
    ev = events_df(spark, rows)
    sel = export.select_pending(ev, limit=3).orderBy("seq").select("seq", "id").collect()
    assert [(r[0], r[1]) for r in sel] == [(1, 5), (2, 1), (3, 3)]
    marked = export.mark_exported(ev, export.select_pending(ev, limit=3).select("id"), AS_OF)
    got = {r[0]: (r[1], r[2]) for r in marked.select("id", "processed_at", "export_status").collect()}
    assert got[5] == (T, "exported") and got[2] == (None, "pending") and got[4] == (T, "exported")
    again = export.mark_exported(marked, export.select_pending(ev, limit=3).select("id"), AS_OF)
    assert {r[0]: (r[1], r[2]) for r in again.select("id", "processed_at", "export_status").collect()} == got


def test_export_records_iso_text(spark):
    rows = [event_row(1, created_at=datetime(2026, 3, 1, 12, 0, 0)),
            event_row(2, created_at=datetime(2026, 3, 1, 12, 0, 0, 120))]
    got = {r[0]: r[1] for r in export.export_records(events_df(spark, rows)).select("id", "created_at").collect()}
    assert got == {1: "2026-03-01T12:00:00+00:00", 2: "2026-03-01T12:00:00.000120+00:00"}


def test_export_formats_round_trip(spark, tmp_path):
    raw = '{"eventType":"click","eventData":{"a":"x,\\"y\\"\\nz"}}'
    rows = [event_row(i, created_at=T - timedelta(minutes=i), raw=raw, session_id=None) for i in range(1, 6)]
    sel = export.select_pending(events_df(spark, rows))
    records = export.export_records(sel)
    manifest = export.export_manifest(sel, AS_OF, "json")
    want = sorted(tuple(r) for r in records.drop("seq").collect())
    for fmt in export.FORMATS:
        dest = str(tmp_path / fmt)
        export.write_export(records, manifest, fmt, dest)
        back = export.READERS[fmt](spark, dest)
        got = sorted(tuple(r) for r in back.collect())
        if fmt == "json":
            import json
            got = [g[:-1] + (json.dumps(json.loads(g[-1]), sort_keys=True),) for g in got]
            exp = [w[:-1] + (json.dumps(json.loads(w[-1]), sort_keys=True),) for w in want]
            assert got == exp
        else:
            assert got == want
    m = manifest.first()
    assert m["export_id"] == "export_20260331_233000" and m["event_count"] == 5
    assert m["time_range"]["start"] == "2026-03-31T23:25:00+00:00"


def test_tenant_status(spark):
    tenants = spark.createDataFrame([("tn_a", "gdpr", "s", True), ("tn_b", None, None, False),
                                     ("tn_c", "standard", None, None)], schemas.TENANTS)
    rows = [event_row(i, client_id=c) for i, c in enumerate(["tn_a", "tn_b", "tn_c", "unknown_x", None])]
    got = {r[0]: r[5] for r in maintenance.attach_tenant_config(events_df(spark, rows), tenants).collect()}
    assert got == {0: "active", 1: "inactive", 2: "unknown", 3: "missing", 4: "missing"}


def test_run_export_marks_only_when_every_target_succeeds(spark, tmp_path):
    import pytest
    from cairn.plans.export_jobs import ExportConfig, run_export
    from cairn.sources.sinks import read_state
    rows = [event_row(i, created_at=T - timedelta(minutes=i)) for i in range(1, 4)]
    ev = events_df(spark, rows)
    blocker = tmp_path / "blocker"
    blocker.write_text("a file where the backup folder should go")
    bad = ExportConfig(client=str(tmp_path / "client"), backup=str(blocker / "backup"), fmt="parquet")
    result = run_export(ev, bad, AS_OF, str(tmp_path / "run1"))
    assert not result.success and result.rows_exported == 0
    assert [u[1] for u in result.uploads] == [True, False]
    state = read_state(spark, result.state_path)
    assert state.filter(F.col("processed_at").isNotNull()).count() == 0
    good = ExportConfig(client=str(tmp_path / "client2"), fmt="csv")
    result = run_export(ev, good, AS_OF, str(tmp_path / "run2"))
    assert result.success and result.rows_exported == 3
    assert read_state(spark, result.state_path).filter(F.col("processed_at") == T).count() == 3
    with pytest.raises(ValueError):
        run_export(ev, ExportConfig(client=None), AS_OF, str(tmp_path / "run3"))
    with pytest.raises(ValueError):
        run_export(ev, ExportConfig(client=str(tmp_path / "c"), fmt="xml"), AS_OF, str(tmp_path / "run4"))


def test_csv_keeps_spaces_at_the_edges(spark, tmp_path):
    from cairn.operators import export

    row = {f.name: None for f in export.EXPORT_SCHEMA.fields} | {"event_type": " click "}
    name = next(n for n in row if n in ("event_type", "eventType"))
    records = spark.createDataFrame([tuple(row[f.name] for f in export.EXPORT_SCHEMA.fields)], export.EXPORT_SCHEMA)
    export.write_csv(records.withColumn("seq", F.lit(1)), str(tmp_path / "csv"))
    assert export.read_csv(spark, str(tmp_path / "csv")).first()[name] == " click "
