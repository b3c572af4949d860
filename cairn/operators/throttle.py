"""Rate limiting: rule assignment and an exact replay of the sliding-minute limiter.

The limiter keeps, per client IP, the times of its admitted limited requests;
a request is denied when at least ``limit`` of them fall in the last 60
seconds.  Each decision depends on earlier decisions, so the replay is a
sequential scan.  A pause of more than 60 seconds clears an IP's history, so
its requests are cut into runs there, and a busy IP's runs are scanned by
different tasks: sorted by (ip, run, ts, request_id), by ``mapInPandas``, with
a bounded state (at most ``limit`` admitted times).  Unlimited and exempt
requests never reach Python.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.sequence import runs_by_gap

# Rate-limit rules: path prefix and requests per minute; the first match wins.
RULES = (("/api/v1/admin/", 30), ("/api/v1/config/", 60), ("/pixel/", 100))
EXEMPT_PATHS = ("/health",)
WINDOW_MICROS = 60_000_000

DECISION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("path", T.StringType()), T.StructField("rule", T.StringType()),
    T.StructField("limit_per_minute", T.IntegerType()), T.StructField("decision", T.StringType()),
    T.StructField("retry_after", T.IntegerType()),
])


def rule_of(path: Column, rules=RULES) -> Column:
    expr = None
    for prefix, _ in rules:
        expr = (F.when(path.startswith(prefix), F.lit(prefix)) if expr is None
                else expr.when(path.startswith(prefix), F.lit(prefix)))
    return expr


def limit_of(path: Column, rules=RULES) -> Column:
    expr = None
    for prefix, limit in rules:
        expr = (F.when(path.startswith(prefix), F.lit(limit)) if expr is None
                else expr.when(path.startswith(prefix), F.lit(limit)))
    return expr.otherwise(F.lit(0)).cast("int")


def with_rules(access_log: DataFrame, rules=RULES) -> DataFrame:
    path = F.col("path")
    exempt = path.isin(*EXEMPT_PATHS)
    return (access_log
            .withColumn("exempt", exempt)
            .withColumn("rule", F.when(~exempt, rule_of(path, rules)))
            .withColumn("limit_per_minute", F.when(exempt, F.lit(0)).otherwise(limit_of(path, rules)).cast("int")))


def assign_rate_limits(access_log: DataFrame, rules=RULES) -> DataFrame:
    return with_rules(access_log, rules).select("request_id", "rule", "limit_per_minute", "exempt")


def decide(admitted: deque, t: int, limit: int, window_micros: int = WINDOW_MICROS):
    """(decision, retry_after) of a request at ``t``, given the admitted times up to then; adds it if admitted."""
    while admitted and admitted[0] < t - window_micros:
        admitted.popleft()
    if len(admitted) >= limit:
        return "denied", (window_micros - (t - admitted[0])) // 1_000_000 + 1
    admitted.append(t)
    return "admitted", None


def replay_partition(batches):
    """Scan limited requests sorted by (ip, run, ts, request_id), carrying the admitted times of each run."""
    current, admitted = None, deque()
    for pdf in batches:
        if pdf.empty:
            continue
        ts_us = pdf["ts"].values.astype("datetime64[us]").astype("int64")
        decisions = []
        for ip, run, t, limit in zip(pdf["ip"], pdf["run"], ts_us.tolist(), pdf["limit_per_minute"]):
            if (ip, run) != current:
                current, admitted = (ip, run), deque()
            decisions.append(decide(admitted, t, limit))
        out = pdf[["request_id", "ip", "ts", "path", "rule", "limit_per_minute"]].copy()
        out["decision"] = [d for d, _ in decisions]
        out["retry_after"] = pd.array([r for _, r in decisions], dtype="Int32")
        yield out


def unlimited_decisions(ruled: DataFrame) -> DataFrame:
    """Decisions of the requests that no rule limits."""
    return ruled.filter(F.col("rule").isNull()).select(
        "request_id", "ip", "ts", "path", "rule", "limit_per_minute",
        F.when(F.col("exempt"), F.lit("exempt")).otherwise(F.lit("unlimited")).alias("decision"),
        F.lit(None).cast("int").alias("retry_after"))


def rate_limit_decisions_full(access_log: DataFrame, rules=RULES, partitions: int | None = None) -> DataFrame:
    """Decision for every request, with its rule (see module docstring)."""
    ruled = with_rules(access_log, rules)
    limited = ruled.filter(F.col("rule").isNotNull()).select("request_id", "ip", "ts", "path", "rule", "limit_per_minute")
    n = partitions or int(access_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replayed = (runs_by_gap(limited, ["ip"], "ts", WINDOW_MICROS, out="run")
                .repartition(n, "ip", "run").sortWithinPartitions("ip", "run", "ts", "request_id")
                .mapInPandas(replay_partition, DECISION_SCHEMA))
    return replayed.unionByName(unlimited_decisions(ruled))


def rate_limit_decisions(access_log: DataFrame, rules=RULES) -> DataFrame:
    return rate_limit_decisions_full(access_log, rules).select(
        "request_id", "ip", "ts", "limit_per_minute", "decision", "retry_after")


def denied_by_ip(access_log: DataFrame, rules=RULES) -> DataFrame:
    """Per IP and rule: limited requests, denials and the first and last denial."""
    d = rate_limit_decisions_full(access_log, rules).filter(F.col("rule").isNotNull())
    denied = F.col("decision") == "denied"
    return d.groupBy("ip", "rule").agg(
        F.count(F.lit(1)).alias("limited"), F.count_if(denied).alias("denied"),
        F.min(F.when(denied, F.col("ts"))).alias("first_denied"),
        F.max(F.when(denied, F.col("ts"))).alias("last_denied"))


def blocked_ip_traffic(access_log: DataFrame, rules=RULES, bin_seconds: int = 60) -> DataFrame:
    """Per denied IP, the requests served to it while a denial told it to wait.

    A denial blocks its IP from its time for ``retry_after`` seconds.  Time is
    cut into bins; a denial is placed in each bin its block meets, so whether
    a request is blocked shows from the latest block end before it in its own
    bin.  No task needs all requests of an IP, and no pair of request and
    denial is formed.
    """
    d = rate_limit_decisions_full(access_log, rules)
    width, at = bin_seconds * 1_000_000, F.unix_micros("ts")
    denied = F.col("decision") == "denied"
    end = F.when(denied, at + F.col("retry_after") * 1_000_000)
    first = F.floor(at / width)
    rows = d.select("ip", "path", at.alias("at"), end.alias("end"), first.alias("first"),
                    F.explode(F.sequence(first, F.coalesce(F.floor((end - 1) / width), first))).alias("bin"))
    start = F.greatest(F.col("at"), F.col("bin") * width)
    until = F.max("end").over(Window.partitionBy("ip", "bin").orderBy("start"))
    seen = rows.withColumn("start", start).withColumn("blocked", F.col("end").isNull() & F.coalesce(until > F.col("at"), F.lit(False)))
    return seen.groupBy("ip").agg(
        F.count_if(F.col("end").isNotNull() & (F.col("bin") == F.col("first"))).alias("denied"), F.count_if("blocked").alias("served_while_blocked"),
        F.count_if(F.col("blocked") & (F.col("path") == "/collect")).alias("collected_while_blocked")).where("denied > 0")


ASSIGN_RATE_LIMITS_SQL = """
SELECT request_id,
       CASE WHEN path = '/health' THEN NULL
            WHEN starts_with(path, '/api/v1/admin/') THEN '/api/v1/admin/'
            WHEN starts_with(path, '/api/v1/config/') THEN '/api/v1/config/'
            WHEN starts_with(path, '/pixel/') THEN '/pixel/' END AS rule,
       CAST(CASE WHEN path = '/health' THEN 0
            WHEN starts_with(path, '/api/v1/admin/') THEN 30
            WHEN starts_with(path, '/api/v1/config/') THEN 60
            WHEN starts_with(path, '/pixel/') THEN 100 ELSE 0 END AS INTEGER) AS limit_per_minute,
       path = '/health' AS exempt
FROM access_log"""
