"""The streaming limiter against a plain replay over the requests that are not late."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

from cairn import schemas
from cairn.streaming import jobs, ratelimit

T0 = datetime(2026, 3, 1, 12)
LIMITS = {"/api/v1/admin/x": 30, "/pixel/a": 100, "/collect": 0, "/health": 0}


def replay(rows):
    """Decisions by one loop over all rows in time order."""
    history, out = defaultdict(deque), {}
    for request_id, ts, ip, path in sorted(rows, key=lambda r: (r[1], r[0])):
        limit, admitted = LIMITS[path], history[ip]
        if not limit:
            out[request_id] = "exempt" if path == "/health" else "unlimited", None
            continue
        while admitted and admitted[0] < ts - timedelta(seconds=60):
            admitted.popleft()
        if len(admitted) >= limit:
            out[request_id] = "denied", int((timedelta(seconds=60) - (ts - admitted[0])).total_seconds()) + 1
        else:
            admitted.append(ts)
            out[request_id] = "admitted", None
    return out


def test_batches_late_rows_restart_and_eviction(spark, tmp_path):
    # Made-up traffic: a burst out of order over several files, then one unlimited request that moves the watermark on.
    rng = random.Random(3)
    burst = [(i, T0 + timedelta(seconds=rng.randrange(150), milliseconds=rng.choice([0, 0, 350])), rng.choice("ab"),
              rng.choice(["/api/v1/admin/x", "/api/v1/admin/x", "/pixel/a", "/collect"])) for i in range(400)]
    ahead = [(1000, T0 + timedelta(minutes=30), "c", "/collect")]
    late = [(2000 + i, T0 + timedelta(minutes=19), "b", "/api/v1/admin/x") for i in range(40)]
    on_time = [(3000, T0 + timedelta(minutes=20, seconds=5), "b", "/api/v1/admin/x")]
    files = [burst[:200], burst[200:], ahead, late + on_time, [(4000, T0 + timedelta(minutes=50), "d", "/health")],
             [(5000 + i, T0 + timedelta(minutes=49, seconds=i % 7), "a", "/api/v1/admin/x") for i in range(35)]]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "decisions", "checkpoint"))
    for k, part in enumerate(files):
        spark.createDataFrame(part, schemas.TABLES["access_log"].fieldNames()).coalesce(1).write.mode("append").parquet(landing)
        if k in (1, 5):  # the stream stops after two files and later resumes
            ratelimit.stream_rate_limit(jobs.read_stream(spark, landing, "access_log", 1), out, checkpoint)
    waiting = ratelimit.waiting_decisions(spark, checkpoint)
    got = spark.read.parquet(out).unionByName(waiting).collect()
    rows = [r for part in files for r in part]
    assert sorted(r["request_id"] for r in got) == sorted(r[0] for r in rows)
    decided = {r["request_id"]: (r["decision"], r["retry_after"]) for r in got}
    want = replay([r for r in rows if r not in late])
    assert {i: decided[i] for i in want} == want
    assert all(decided[r[0]][0] in ("admitted", "denied") for r in late)
    # After minute 50 only the requests of minute 49 are kept: b's state is gone.
    state = spark.read.format("statestore").option("stateVarName", ratelimit.STATE_NAME).load(checkpoint)
    assert [r[0] for r in state.select("key.ip").collect()] == ["a"]
