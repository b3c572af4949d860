"""Load-test and monitor telemetry: per-step summaries, percentiles, SLOs, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import strip_ws
from cairn.operators.joins import broadcast_if_small
from cairn.operators.sequence import last_known, numbered_within

RELIABLE_PCT = 95.0
DEGRADED_PCT = 98.0
DEGRADED_P95_MS = 200.0
STOP_PCT = 95.0
P95_MIN_SAMPLES = 20
# Service targets of a load-test step.
SLO_SUCCESS_PCT = 99.0
SLO_EVENTS_PER_S = 5.5
SLO_MEAN_MS = 100.0


def load_summary(results: DataFrame) -> DataFrame:
    """Per step: volume, success, throughput, latency (successes only) and peak resources."""
    ok = F.col("success")
    succ_ms = F.when(ok, F.col("response_ms"))
    agg = results.groupBy("step").agg(
        F.max("target_eps").alias("target_eps"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~ok).alias("failures"),
        F.count_if(ok).alias("_successes"),
        F.coalesce(F.sum(F.when(ok, F.col("batch_size"))), F.lit(0)).cast("long").alias("events"),
        F.max("duration_s").alias("_duration"),
        F.coalesce(F.avg(succ_ms), F.lit(0.0)).alias("avg_response_ms"),
        F.coalesce(F.max(succ_ms), F.lit(0.0)).alias("max_response_ms"),
        F.coalesce(F.avg(F.when(ok, F.col("batch_size"))), F.lit(0.0)).alias("avg_batch_size"),
        F.max("cpu_percent").alias("max_cpu"),
        F.max("memory_percent").alias("max_memory"),
    )
    return agg.select(
        "step", "target_eps", "requests", "failures",
        (F.col("_successes") * 100.0 / F.col("requests")).cast("double").alias("success_pct"),
        "events",
        F.try_divide(F.col("events").cast("double"), F.col("_duration")).alias("events_per_s"),
        F.try_divide(F.col("_successes").cast("double"), F.col("_duration")).alias("requests_per_s"),
        "avg_response_ms", "max_response_ms", "avg_batch_size", "max_cpu", "max_memory")


def latency_p95(results: DataFrame) -> DataFrame:
    """95th percentile of successful latencies per step, at 1-based rank 0.95 * (n + 1).

    With at least 20 samples the value is interpolated between the two ranks
    around that position; with fewer it is the maximum; with none, 0.  Ranks
    come from :func:`numbered_within`, so a step holding most of the rows is
    still sorted by many tasks; only the two rows at the wanted ranks per
    step reach the final aggregate.
    """
    steps = results.select("step").distinct()
    ok = results.filter(F.col("success") & F.col("response_ms").isNotNull()).select("step", "request_id", "response_ms")
    per = ok.groupBy("step").agg(F.count(F.lit(1)).alias("_n"), F.max("response_ms").alias("_max"))
    r = F.lit(0.95) * (F.col("_n") + 1)
    per = per.select("step", "_n", "_max", F.floor(r).alias("_lo_rank"), (r - F.floor(r)).alias("_frac"))
    ranked = numbered_within(ok, "step", [F.col("response_ms").asc(), F.col("request_id").asc()], out="_rank")
    picked = (ranked.join(broadcast_if_small(per, 1_000_000), "step")
              .filter((F.col("_rank") == F.col("_lo_rank")) | (F.col("_rank") == F.col("_lo_rank") + 1))
              .groupBy("step").agg(
                  F.max(F.when(F.col("_rank") == F.col("_lo_rank"), F.col("response_ms"))).alias("_lo"),
                  F.max(F.when(F.col("_rank") == F.col("_lo_rank") + 1, F.col("response_ms"))).alias("_hi")))
    stats = per.join(picked, "step", "left")
    p95 = (F.when(F.col("_n") >= P95_MIN_SAMPLES,
                  F.col("_lo") + F.col("_frac") * (F.coalesce(F.col("_hi"), F.col("_lo")) - F.col("_lo")))
           .otherwise(F.col("_max")))
    return (steps.join(stats, "step", "left")
            .select("step", F.coalesce(p95, F.lit(0.0)).cast("double").alias("p95_response_ms")))


def worker_rollup(results: DataFrame) -> DataFrame:
    """Per-worker totals, then per step; latency is the plain mean of worker means above 0."""
    ok = F.col("success")
    per_worker = results.groupBy("step", "worker_id").agg(
        F.count_if(ok).alias("successes"), F.count_if(~ok).alias("failures"),
        F.coalesce(F.sum(F.when(ok, F.col("batch_size"))), F.lit(0)).alias("events"),
        F.coalesce(F.avg(F.when(ok, F.col("response_ms"))), F.lit(0.0)).alias("worker_ms"),
        F.max("duration_s").alias("duration"))
    agg = per_worker.groupBy("step").agg(
        F.count(F.lit(1)).alias("workers"),
        F.sum("successes").cast("long").alias("successes"), F.sum("failures").cast("long").alias("failures"),
        F.sum("events").cast("long").alias("events"), F.max("duration").alias("_duration"),
        F.coalesce(F.avg(F.when(F.col("worker_ms") > 0, F.col("worker_ms"))), F.lit(0.0)).alias("avg_response_ms"))
    total = F.col("successes") + F.col("failures")
    return agg.select(
        "step", "workers", "successes", "failures", "events",
        F.try_divide(F.col("successes") * 100.0, total).cast("double").alias("success_pct"),
        F.try_divide(F.col("events").cast("double"), F.col("_duration")).alias("events_per_s"),
        "avg_response_ms")


def _per_step_report(results: DataFrame) -> DataFrame:
    summary = load_summary(results)
    p95 = broadcast_if_small(latency_p95(results), 100_000)
    return summary.join(p95, "step", "left")


def capacity_analysis(results: DataFrame) -> DataFrame:
    """Reliable peak throughput, degradation and stop points, and peak resources, in one row."""
    steps = _per_step_report(results)
    pct, eps, step, tgt = F.col("success_pct"), F.col("events_per_s"), F.col("step"), F.col("target_eps")
    reliable = pct >= RELIABLE_PCT
    # Largest throughput, ties to the smallest step: maximise (eps, -step).
    best = F.struct(eps.alias("eps"), (-step).alias("neg_step"))
    degraded = (pct < DEGRADED_PCT) | (F.col("p95_response_ms") > DEGRADED_P95_MS)
    row = steps.agg(
        F.coalesce(F.max(F.when(reliable, best)), F.max(best)).alias("_best"),
        F.min(F.when(degraded, F.struct(step.alias("s"), tgt.alias("t")))).alias("_deg"),
        F.min(F.when(pct < STOP_PCT, F.struct(step.alias("s"), tgt.alias("t")))).alias("_stop"),
        F.max("max_cpu").alias("max_cpu"), F.max("max_memory").alias("max_memory"),
        F.sum("events").cast("long").alias("total_events"), F.count(F.lit(1)).alias("steps"))
    return row.select(
        F.col("_best.eps").alias("max_reliable_eps"), (-F.col("_best.neg_step")).alias("peak_step"),
        F.col("_deg.t").alias("degradation_eps"), F.col("_stop.t").alias("stop_eps"),
        "max_cpu", "max_memory", "total_events", "steps")


def _slo_columns():
    checks = [("success_rate", F.col("success_pct") >= SLO_SUCCESS_PCT),
              ("throughput", F.col("events_per_s") >= SLO_EVENTS_PER_S),
              ("latency", F.col("avg_response_ms") <= SLO_MEAN_MS)]
    passed = F.lit(True)
    misses = []
    for name, cond in checks:
        ok = F.coalesce(cond, F.lit(False))
        passed = passed & ok
        misses.append(F.when(~ok, F.lit(name)))
    return passed.alias("passed"), F.filter(F.array(*misses), lambda m: m.isNotNull()).alias("misses")


def slo_check(results: DataFrame) -> DataFrame:
    return load_summary(results).select("step", *_slo_columns())


def load_test_report(results: DataFrame) -> DataFrame:
    """Every load_summary column, the p95 latency and the SLO verdict, per step."""
    return _per_step_report(results).select("*", *_slo_columns())


def _distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates()


def latency_stability(snapshots: DataFrame) -> DataFrame:
    ms = F.col("response_time_ms")
    agg = _distinct_snapshots(snapshots).groupBy("run_id").agg(
        F.count(ms).alias("samples"), F.avg(ms).alias("mean_ms"), F.min(ms).alias("min_ms"),
        F.max(ms).alias("max_ms"), F.stddev_samp(ms).alias("_sd"))
    sd = F.when(F.col("samples") == 1, F.lit(0.0)).when(F.col("samples") > 1, F.col("_sd"))
    return agg.select("run_id", "samples", "mean_ms", "min_ms", "max_ms", sd.alias("stddev_ms"))


CPU_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def cpu_readings(stats: DataFrame) -> DataFrame:
    """Readable CPU samples of the API ('fastapi') and database ('postgres') containers."""
    name = F.lower(F.col("container"))
    service = F.when(name.contains("fastapi"), F.lit("fastapi")).when(name.contains("postgres"), F.lit("postgres"))
    text = strip_ws(F.regexp_replace(F.col("cpu_percent"), "%+\\z", ""))
    value = F.when(text.rlike(CPU_NUMBER), text.cast("double"))
    return stats.select("run_id", "ts", service.alias("service"), value.alias("v")).filter(
        F.col("service").isNotNull() & F.col("v").isNotNull())


def service_cpu_stats(stats: DataFrame) -> DataFrame:
    """CPU of the API ('fastapi') and database ('postgres') containers per run."""
    agg = cpu_readings(stats).groupBy("run_id", "service").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("v").alias("mean_cpu"), F.max("v").alias("max_cpu"),
        F.stddev_samp("v").alias("_sd"))
    return agg.select("run_id", "service", "samples", "mean_cpu", "max_cpu",
                      F.when(F.col("samples") == 1, F.lit(0.0)).otherwise(F.col("_sd")).alias("stddev_cpu"))


def probe_load(snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Each health probe with the latest CPU reading of API and database up to then, in the same run.

    Of readings at one time the largest counts.  A reading holds until the
    next one, however long that takes.
    """
    reading = lambda service: F.max(F.when(F.col("service") == service, F.struct("v", "ts")))
    readings = cpu_readings(stats).groupBy("run_id", "ts").agg(reading("fastapi").alias("api"), reading("postgres").alias("db"))
    probes = _distinct_snapshots(snapshots).select("run_id", "ts", F.struct("response_time_ms").alias("probe"))
    both = last_known(probes.unionByName(readings, allowMissingColumns=True), ["run_id"], "ts", ["api", "db"])
    return both.where("probe is not null").select(
        "run_id", "ts", "probe.response_time_ms", F.col("api.v").alias("api_cpu"), F.col("api.ts").alias("api_sampled_at"),
        F.col("db.v").alias("db_cpu"), F.col("db.ts").alias("db_sampled_at"))


PROBE_LOAD_SQL = """
WITH c AS (SELECT run_id, ts, lower(container) AS name, TRY_CAST(trim(rtrim(cpu_percent, '%')) AS DOUBLE) AS v FROM container_stats),
     a AS (SELECT run_id, ts, max(v) AS v FROM c WHERE name LIKE '%fastapi%' AND v IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT run_id, ts, max(v) AS v FROM c WHERE name NOT LIKE '%fastapi%' AND name LIKE '%postgres%' AND v IS NOT NULL GROUP BY 1, 2)
SELECT s.run_id, s.ts, s.response_time_ms, a.v AS api_cpu, a.ts AS api_sampled_at, d.v AS db_cpu, d.ts AS db_sampled_at
FROM (SELECT DISTINCT * FROM snapshots) s
ASOF LEFT JOIN a ON s.run_id = a.run_id AND s.ts >= a.ts
ASOF LEFT JOIN d ON s.run_id = d.run_id AND s.ts >= d.ts"""


def counter_rates(snapshots: DataFrame) -> DataFrame:
    """Event-count growth and rates over the real elapsed time, per run (two counts at least).

    Counts are numbered within their run in time order (balanced even when
    one run holds most polls), and each is joined to its predecessor on
    ``(run_id, position)`` to form the successive increments.
    """
    df = _distinct_snapshots(snapshots).filter(F.col("total_events").isNotNull()).select("run_id", "ts", "total_events")
    numbered = numbered_within(df, "run_id", [F.col("ts").asc(), F.col("total_events").asc()], out="_i")
    prev = numbered.select("run_id", (F.col("_i") + 1).alias("_i"), F.col("total_events").alias("_prev"))
    deltas = (numbered.join(prev, ["run_id", "_i"], "inner")
              .groupBy("run_id").agg(F.stddev_samp(F.col("total_events") - F.col("_prev")).alias("_sd")))
    agg = numbered.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("total_events", "_i").alias("_first"), F.max_by("total_events", "_i").alias("_last"),
        F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    agg = agg.join(deltas, "run_id", "left")
    minutes = (F.unix_micros("_t1") - F.unix_micros("_t0")) / 60_000_000.0
    per_min = F.when(F.col("minutes") != 0, (F.col("growth") / F.col("minutes")))
    return (agg.filter(F.col("_n") >= 2)
            .select("run_id", (F.col("_last") - F.col("_first")).alias("growth"), minutes.alias("minutes"),
                    F.when(F.col("_n") == 2, F.lit(0.0)).otherwise(F.col("_sd")).alias("delta_stddev"))
            .select("run_id", "growth", "minutes", per_min.alias("events_per_minute"),
                    (per_min / 60.0).alias("events_per_second"), "delta_stddev"))


def monitor_summary(snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Probe latency, event-count rate and API/database CPU per run, from either table."""
    snaps = _distinct_snapshots(snapshots)
    n = snaps.groupBy("run_id").agg(F.count(F.lit(1)).alias("snapshots_n"))
    lat = latency_stability(snapshots).select("run_id", "mean_ms", "stddev_ms")
    rates = counter_rates(snapshots).select("run_id", "events_per_minute")
    cpu = service_cpu_stats(stats).groupBy("run_id").agg(
        F.max(F.when(F.col("service") == "fastapi", F.col("mean_cpu"))).alias("api_cpu"),
        F.max(F.when(F.col("service") == "postgres", F.col("mean_cpu"))).alias("db_cpu"))
    runs = snapshots.select("run_id").union(stats.select("run_id")).distinct()
    out = runs
    for part in (n, lat, rates, cpu):
        out = out.join(part, "run_id", "left")
    return out.select("run_id", "snapshots_n", "mean_ms", "stddev_ms", "events_per_minute", "api_cpu", "db_cpu")


LOAD_SUMMARY_SQL = """
SELECT step, max(target_eps) AS target_eps, count(*) AS requests,
       count(*) FILTER (WHERE NOT success) AS failures,
       100.0 * count(*) FILTER (WHERE success) / count(*) AS success_pct,
       coalesce(sum(batch_size) FILTER (WHERE success), 0) AS events,
       coalesce(sum(batch_size) FILTER (WHERE success), 0) / max(duration_s) AS events_per_s,
       count(*) FILTER (WHERE success) / max(duration_s) AS requests_per_s,
       coalesce(avg(response_ms) FILTER (WHERE success), 0) AS avg_response_ms,
       coalesce(max(response_ms) FILTER (WHERE success), 0) AS max_response_ms,
       coalesce(avg(batch_size) FILTER (WHERE success), 0) AS avg_batch_size,
       max(cpu_percent) AS max_cpu, max(memory_percent) AS max_memory
FROM load_results GROUP BY step"""

WORKER_ROLLUP_SQL = """
WITH w AS (
  SELECT step, worker_id, count(*) FILTER (WHERE success) AS s, count(*) FILTER (WHERE NOT success) AS f,
         coalesce(sum(batch_size) FILTER (WHERE success), 0) AS e,
         coalesce(avg(response_ms) FILTER (WHERE success), 0) AS ms, max(duration_s) AS d
  FROM load_results GROUP BY step, worker_id)
SELECT step, count(*) AS workers, sum(s) AS successes, sum(f) AS failures, sum(e) AS events,
       100.0 * sum(s) / (sum(s) + sum(f)) AS success_pct, sum(e) / max(d) AS events_per_s,
       coalesce(avg(ms) FILTER (WHERE ms > 0), 0) AS avg_response_ms
FROM w GROUP BY step"""

LATENCY_P95_SQL = """
WITH ok AS (
  SELECT step, response_ms, row_number() OVER (PARTITION BY step ORDER BY response_ms, request_id) AS rk,
         count(*) OVER (PARTITION BY step) AS n
  FROM load_results WHERE success AND response_ms IS NOT NULL),
agg AS (
  SELECT step, max(n) AS n, max(response_ms) AS mx,
         max(response_ms) FILTER (WHERE rk = floor(0.95 * (n + 1))) AS lo,
         max(response_ms) FILTER (WHERE rk = floor(0.95 * (n + 1)) + 1) AS hi,
         max(0.95 * (n + 1) - floor(0.95 * (n + 1))) AS fr
  FROM ok GROUP BY step)
SELECT s.step, CAST(coalesce(CASE WHEN n >= 20 THEN lo + fr * (hi - lo) ELSE mx END, 0.0) AS DOUBLE) AS p95_response_ms
FROM (SELECT DISTINCT step FROM load_results) s LEFT JOIN agg USING (step)"""

LATENCY_STABILITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM snapshots)
SELECT run_id, count(response_time_ms) AS samples, avg(response_time_ms) AS mean_ms,
       min(response_time_ms) AS min_ms, max(response_time_ms) AS max_ms,
       CASE WHEN count(response_time_ms) = 1 THEN 0.0 ELSE stddev_samp(response_time_ms) END AS stddev_ms
FROM s GROUP BY run_id"""

SERVICE_CPU_STATS_SQL = """
WITH v AS (
  SELECT run_id,
         CASE WHEN lower(container) LIKE '%fastapi%' THEN 'fastapi'
              WHEN lower(container) LIKE '%postgres%' THEN 'postgres' END AS service,
         TRY_CAST(trim(rtrim(cpu_percent, '%')) AS DOUBLE) AS v
  FROM container_stats)
SELECT run_id, service, count(*) AS samples, avg(v) AS mean_cpu, max(v) AS max_cpu,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(v) END AS stddev_cpu
FROM v WHERE service IS NOT NULL AND v IS NOT NULL GROUP BY run_id, service"""

SLO_CHECK_SQL = f"""
WITH s AS ({LOAD_SUMMARY_SQL})
SELECT step,
       coalesce(success_pct >= 99, false) AND coalesce(events_per_s >= 5.5, false)
         AND coalesce(avg_response_ms <= 100, false) AS passed,
       list_filter([CASE WHEN NOT coalesce(success_pct >= 99, false) THEN 'success_rate' END,
                    CASE WHEN NOT coalesce(events_per_s >= 5.5, false) THEN 'throughput' END,
                    CASE WHEN NOT coalesce(avg_response_ms <= 100, false) THEN 'latency' END], lambda x: x IS NOT NULL) AS misses
FROM s"""

CAPACITY_ANALYSIS_SQL = f"""
WITH s AS ({LOAD_SUMMARY_SQL}), p AS ({LATENCY_P95_SQL}),
j AS (SELECT s.*, p.p95_response_ms FROM s JOIN p USING (step)),
best AS (SELECT events_per_s, step FROM j
         WHERE success_pct >= 95 OR NOT EXISTS (SELECT 1 FROM j WHERE success_pct >= 95)
         ORDER BY events_per_s DESC, step ASC LIMIT 1)
SELECT (SELECT events_per_s FROM best) AS max_reliable_eps, (SELECT step FROM best) AS peak_step,
       (SELECT target_eps FROM j WHERE success_pct < 98 OR p95_response_ms > 200 ORDER BY step LIMIT 1) AS degradation_eps,
       (SELECT target_eps FROM j WHERE success_pct < 95 ORDER BY step LIMIT 1) AS stop_eps,
       (SELECT max(max_cpu) FROM j) AS max_cpu, (SELECT max(max_memory) FROM j) AS max_memory,
       (SELECT sum(events) FROM j) AS total_events, (SELECT count(*) FROM j) AS steps"""
