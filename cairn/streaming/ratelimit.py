"""The sliding-minute rate limiter over the access log as a stream.

Spark keeps one state per client IP: requests that an earlier one may still
precede, and the admitted times of the last minute.  The watermark is the
largest ``ts`` of earlier micro-batches, unlimited requests included, minus
``LATENESS``.  Once it passes a request, every request before that one is
known, and it is decided in ``(ts, request_id)`` order, so requests that are
not late get the decisions of a replay over the whole table.  Late requests
are decided at once and never enter the history.  An event-time timer per IP
decides what the watermark has passed while the IP sends nothing, and removes
the IP's state a minute after its last admission.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from cairn.operators import throttle

LATENESS = "10 minutes"
STATE_NAME = "limiter"
STATE_SCHEMA = "waiting binary, admitted binary, timer long"
DECIDED = "request_id long, ip string, us long, limit_per_minute int, decision string, retry_after int"
FIELDS = ["us", "request_id", "limit_per_minute"]


def settle_due(ip: str, waiting: np.ndarray, admitted: np.ndarray, late: np.ndarray, mark: int):
    """Decide the late requests and those before ``mark`` (microseconds).

    Returns the decisions, the requests still waiting and the admitted times
    that can still count.
    """
    due = waiting[waiting[:, 0] < mark]
    due = due[np.lexsort((due[:, 1], due[:, 0]))]
    known, history, rows = admitted.tolist(), deque(admitted.tolist()), []
    for us, request_id, limit in late.tolist():
        near = deque(t for t in known if us - throttle.WINDOW_MICROS <= t <= us)
        rows.append((request_id, ip, us, limit, *throttle.decide(near, us, limit)))
    for us, request_id, limit in due.tolist():
        rows.append((request_id, ip, us, limit, *throttle.decide(history, us, limit)))
    decided = pd.DataFrame(rows, columns=["request_id", "ip", "us", "limit_per_minute", "decision", "retry_after"])
    decided["retry_after"] = decided["retry_after"].astype("Int32")
    left = np.array(history, np.int64)
    return decided, waiting[waiting[:, 0] >= mark], left[left >= mark - throttle.WINDOW_MICROS]


class Limiter(StatefulProcessor):
    """Per-IP limiter state and its timer."""

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState(STATE_NAME, STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues):
        new = np.concatenate([batch[FIELDS].to_numpy(np.int64) for batch in rows])
        yield self._advance(key[0], new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield self._advance(key[0], np.empty((0, 3), np.int64), timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())

    def _advance(self, ip, new, watermark_ms, fired=None):
        waiting, admitted, timer = unpacked(*self.state.get()) if self.state.exists() else unpacked(b"", b"", None)
        mark = watermark_ms * 1000
        late = new[:, 0] < mark
        decided, waiting, admitted = settle_due(ip, np.concatenate([waiting, new[~late]]), admitted, new[late], mark)
        if len(waiting):
            wake = int(waiting[:, 0].min()) // 1000 + 1
        elif len(admitted):
            wake = (int(admitted.max()) + throttle.WINDOW_MICROS) // 1000 + 1
        else:
            wake = None
        if timer is not None and timer not in (wake, fired):
            self.handle.deleteTimer(timer)
        if wake is None:
            self.state.clear()
        else:
            if wake != timer or wake == fired:
                self.handle.registerTimer(wake)
            self.state.update((waiting.tobytes(), admitted.tobytes(), wake))
        return decided

    def close(self) -> None:
        pass


def unpacked(waiting, admitted, timer):
    return np.frombuffer(waiting, np.int64).reshape(-1, 3), np.frombuffer(admitted, np.int64), timer


def _shaped(decided: DataFrame) -> DataFrame:
    return decided.select("request_id", "ip", F.timestamp_micros("us").alias("ts"), "limit_per_minute", "decision", "retry_after")


def streamed_decisions(access_log: DataFrame, rules=throttle.RULES) -> DataFrame:
    """Streaming decisions for an access log read as a stream.

    Unlimited and exempt requests need no state and pass at once.
    """
    others = throttle.unlimited_decisions(throttle.with_rules(access_log, rules)).drop("rule", "path")
    # The condition also reads ts: Spark would move a filter on the path below the watermark, which must see every request.
    limited = F.when(F.col("ts").isNotNull(), F.col("rule")).isNotNull()
    decided = (throttle.with_rules(access_log.withWatermark("ts", LATENESS), rules).where(limited)
               .select("request_id", "ip", "limit_per_minute", F.unix_micros("ts").alias("us"))
               .groupBy("ip").transformWithStateInPandas(Limiter(), DECIDED, "Append", "EventTime"))
    return _shaped(decided).unionByName(others)


def stream_rate_limit(access_log: DataFrame, out_path: str, checkpoint: str, **trigger):
    """Run the streaming limiter; decisions are appended to ``out_path`` exactly once."""
    from cairn.streaming.jobs import _run

    writer = (streamed_decisions(access_log).writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    return _run(writer, **trigger)


def waiting_decisions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Decisions for the requests that still wait in the state of a stopped stream, as if no others came.

    The state is only read: a restarted stream decides them itself.
    """
    def run(batches):
        for batch in batches:
            for ip, waiting, admitted in zip(batch["ip"], batch["waiting"], batch["admitted"]):
                waiting, admitted, _ = unpacked(waiting, admitted, None)
                yield settle_due(ip, waiting, admitted, waiting[:0], 1 << 62)[0]

    state = spark.read.format("statestore").option("stateVarName", STATE_NAME).load(checkpoint)
    return _shaped(state.select("key.ip", "value.waiting", "value.admitted").mapInPandas(run, DECIDED))


def run_to_end(access_log_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """A bounded run: stream what has landed and return all decisions, those of waiting requests included."""
    spark = access_log_stream.sparkSession
    stream_rate_limit(access_log_stream, out_path, checkpoint)
    return spark.read.parquet(out_path).unionByName(waiting_decisions(spark, checkpoint))
