"""Load-test statistics and the rate limiter on hand-made rows with known answers."""

from datetime import datetime, timedelta

import pytest

from cairn import schemas
from cairn.operators import telemetry, throttle

T0 = datetime(2026, 3, 1)


def _load(spark, rows):
    return spark.createDataFrame(rows, schemas.LOAD_RESULTS)


def _result(rid, step, ms, success=True, batch=10, worker=1):
    return (rid, step, 20 + 10 * step, 30, worker, success, ms, batch, None, None)


def test_p95_interpolates_and_falls_back(spark):
    rows = [_result(i, 0, float(i)) for i in range(1, 21)]
    rows += [_result(100 + i, 1, float(i)) for i in range(1, 20)]
    rows += [_result(200, 2, None, success=False)]
    rows += [_result(300, 3, 5.0), _result(301, 3, 5.0)]
    got = {r[0]: r[1] for r in telemetry.latency_p95(_load(spark, rows)).collect()}
    assert got[0] == pytest.approx(19.95) and got[1] == 19.0 and got[2] == 0.0 and got[3] == 5.0


def test_load_summary_uses_successes(spark):
    rows = [_result(1, 0, 10.0, batch=8), _result(2, 0, 30.0, batch=12), _result(3, 0, 10000.0, success=False)]
    r = telemetry.load_summary(_load(spark, rows)).first()
    assert r["requests"] == 3 and r["failures"] == 1 and r["events"] == 20
    assert r["avg_response_ms"] == 20.0 and r["max_response_ms"] == 30.0 and r["avg_batch_size"] == 10.0
    assert r["events_per_s"] == pytest.approx(20 / 30) and r["success_pct"] == pytest.approx(200 / 3)


def test_worker_rollup_plain_mean_of_worker_means(spark):
    rows = [_result(1, 0, 10.0, worker=1), _result(2, 0, 30.0, worker=1), _result(3, 0, 100.0, worker=2),
            _result(4, 0, None, success=False, worker=3)]
    r = telemetry.worker_rollup(_load(spark, rows)).first()
    assert r["workers"] == 3 and r["avg_response_ms"] == 60.0 and r["failures"] == 1


def test_slo_misses_in_order(spark):
    rows = [_result(i, 0, 150.0, batch=1) for i in range(10)] + [_result(99, 0, None, success=False)]
    r = telemetry.slo_check(_load(spark, rows)).first()
    assert r["passed"] is False and r["misses"] == ["success_rate", "throughput", "latency"]


def test_counter_rates_example(spark):
    rows = [("r", T0, 1.0, 0), ("r", T0 + timedelta(seconds=30), 2.0, 30), ("r", T0 + timedelta(seconds=60), 3.0, 90),
            ("r", T0 + timedelta(seconds=60), 3.0, 90), ("one", T0, 1.0, 5)]
    snaps = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    got = {r["run_id"]: r for r in telemetry.counter_rates(snaps).collect()}
    assert set(got) == {"r"}
    r = got["r"]
    assert r["growth"] == 90 and r["events_per_minute"] == 90.0 and r["delta_stddev"] == pytest.approx(21.2132, abs=1e-3)
    stab = telemetry.latency_stability(snaps).filter("run_id = 'r'").first()
    assert stab["samples"] == 3 and stab["mean_ms"] == 2.0 and stab["stddev_ms"] == 1.0


def test_cpu_text_parsing(spark):
    rows = [("r", T0, "stack_fastapi_1", "12.5%"), ("r", T0, "stack-FastAPI-2", " 3.5 %"), ("r", T0, "pg-postgres", "--"),
            ("r", T0, "stack_postgres_1", "150%%"), ("r", T0, "stack_nginx_1", "50%"), ("r", T0, "stack_postgres_1", None)]
    stats = spark.createDataFrame(rows, schemas.CONTAINER_STATS)
    got = {r["service"]: r for r in telemetry.service_cpu_stats(stats).collect()}
    assert got["fastapi"]["samples"] == 2 and got["fastapi"]["mean_cpu"] == 8.0
    assert got["postgres"]["samples"] == 1 and got["postgres"]["max_cpu"] == 150.0 and got["postgres"]["stddev_cpu"] == 0.0


def _access(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCESS_LOG)


def test_rule_assignment(spark):
    rows = [(1, T0, "ip", "/api/v1/admin/x"), (2, T0, "ip", "/api/v1/admin"), (3, T0, "ip", "/PIXEL/a"),
            (4, T0, "ip", "/health"), (5, T0, "ip", "/pixel/a"), (6, T0, "ip", "/api/v1/config/z")]
    got = {r[0]: (r[1], r[2], r[3]) for r in throttle.assign_rate_limits(_access(spark, rows)).collect()}
    assert got == {1: ("/api/v1/admin/", 30, False), 2: (None, 0, False), 3: (None, 0, False),
                   4: (None, 0, True), 5: ("/pixel/", 100, False), 6: ("/api/v1/config/", 60, False)}


def test_sliding_minute_example(spark):
    rows = [(i, T0, "1.2.3.4", "/api/v1/admin/a") for i in range(30)]
    rows += [(100, T0 + timedelta(seconds=10), "1.2.3.4", "/api/v1/admin/a"),
             (101, T0 + timedelta(seconds=60), "1.2.3.4", "/api/v1/admin/a"),
             (102, T0 + timedelta(seconds=60, milliseconds=1), "1.2.3.4", "/api/v1/admin/a"),
             (103, T0 + timedelta(seconds=10), "5.6.7.8", "/api/v1/admin/a"),
             (104, T0 + timedelta(seconds=10), "1.2.3.4", "/collect")]
    got = {r["request_id"]: (r["decision"], r["retry_after"])
           for r in throttle.rate_limit_decisions(_access(spark, rows)).collect()}
    assert all(got[i] == ("admitted", None) for i in range(30))
    assert got[100] == ("denied", 51) and got[101] == ("denied", 1) and got[102] == ("admitted", None)
    assert got[103] == ("admitted", None) and got[104] == ("unlimited", None)


def test_denied_requests_do_not_enter_history(spark):
    rows = [(i, T0 + timedelta(seconds=i), "ip", "/api/v1/admin/a") for i in range(40)]
    rows += [(100, T0 + timedelta(seconds=61), "ip", "/pixel/a")]
    got = {r["request_id"]: r["decision"] for r in throttle.rate_limit_decisions(_access(spark, rows)).collect()}
    assert sum(1 for i in range(40) if got[i] == "admitted") == 30
    assert got[100] == "admitted"
