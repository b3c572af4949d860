"""Ingest jobs: decode, validate, attribute, flatten, redact and store requests.

Every job reads ``requests`` (one row per distinct ``request_id``) and, where
attribution is involved, the ``domains`` directory (broadcast after a size
check).  Apart from the ``request_id`` de-duplication, all per-request work is
one narrow projection; storing appends to a ``created_date``-partitioned log.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn import schemas, session
from cairn.operators import decode, enrich, ingest, validate
from cairn.operators.enrich import is_sentinel
from cairn.operators.joins import broadcast_if_small
from cairn.sources import sinks
from cairn.sources.tables import distinct_requests, load_requests, read_table, scan_events


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_requests(spark, data_dir)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.prepare_requests(_requests(spark, data_dir), read_table(spark, data_dir, "domains"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fields and headers of each distinct request."""
    return decode.read_requests(_requests(spark, data_dir))


def screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header screen: declared size over 1 MiB, then a non-JSON content type."""
    r = _requests(spark, data_dir)
    return r.select("request_id", validate.screen_reason(F.col("content_length"), F.col("content_type"))
                    .alias("reject_reason"))


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``invalid_json`` or ``invalid_envelope`` per request."""
    d = decode.decode_requests(_requests(spark, data_dir))
    return d.select("request_id", validate.envelope_reason().alias("reject_reason"))


def validate_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """``invalid_child`` per request whose body is one JSON object."""
    d = decode.decode_requests(_requests(spark, data_dir)).filter(F.col("is_object"))
    return d.select("request_id", validate.children_reason().alias("reject_reason"))


def limit_payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payload_too_large`` per request whose body is one JSON object."""
    d = decode.decode_requests(_requests(spark, data_dir)).filter(F.col("is_object"))
    return d.select("request_id", validate.payload_size_reason().alias("reject_reason"))


def check_storable(spark: SparkSession, data_dir: str) -> DataFrame:
    """``not_storable`` per request whose body is one JSON object."""
    p = _prepared(spark, data_dir).filter(F.col("is_object"))
    return p.select("request_id", F.col("storable_reason").alias("reject_reason"))


def normalize_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.normalize_domains(_requests(spark, data_dir))


def attribute_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.attribute_clients(_requests(spark, data_dir), read_table(spark, data_dir, "domains"))


def resolve_client_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.resolve_client_ip(_requests(spark, data_dir))


def split_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.split_by_origin(_requests(spark, data_dir), read_table(spark, data_dir, "domains"))


def _flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every request whose body is one JSON object, before any other validation."""
    return ingest.explode_rows(_prepared(spark, data_dir).filter(F.col("is_object")))


def flatten_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _flattened(spark, data_dir)
    return rows.select("request_id", "pos", F.col("row_event_type").alias("event_type"),
                       F.col("row_time_text").alias("event_time_text"),
                       "session_id", "visitor_id", "site_id", "url", "path")


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ingest.with_event_time(_flattened(spark, data_dir))
    return rows.select("request_id", "pos", "timestamp", "parsed")


def redact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened(spark, data_dir).select("request_id", "pos", "event_data")


def build_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _flattened(spark, data_dir)
    return rows.select(
        "request_id", "pos", F.col("row_event_type").alias("event_type"), "session_id", "visitor_id",
        "site_id", "url", "path", F.coalesce(F.col("user_agent"), F.lit(ingest.UNKNOWN_AGENT)).alias("user_agent"),
        "raw_event_data")


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.receipts(_prepared(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per reject reason (NULL = stored) and their share of all requests."""
    counts = (_prepared(spark, data_dir).groupBy("reject_reason")
              .agg(F.count(F.lit(1)).alias("requests")))
    # At most one row per reason: the total is a window over a handful of rows.
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select("reject_reason", "requests", (F.col("requests") / total).cast("double").alias("share"))


def batch_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prepared(spark, data_dir).filter(F.col("reject_reason").isNull() & F.col("_is_batch"))
    return (p.groupBy(F.col("n_children").cast("int").alias("children"))
            .agg(F.count(F.lit(1)).alias("batches")))


def _ingest_mix_of(receipts: DataFrame) -> DataFrame:
    stored = F.col("status") == "success"
    return receipts.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(stored).alias("stored"),
        F.count_if(~stored).alias("rejected"),
        F.count_if(stored & ~is_sentinel(F.col("client_id"))).alias("attributed"),
        F.count_if(stored & (F.col("batch_size") > 1)).alias("batch_requests"),
        F.count_if(stored & (F.col("batch_size") == 1)).alias("single_requests"))


def ingest_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_mix_of(ingest_receipts(spark, data_dir))


ALERT_THRESHOLDS = (("insert_failure_pct", 1.0), ("attribution_failure_pct", 0.1),
                    ("export_lag_hours", 1.0), ("avg_batch_size", 5.0))


def health_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The four collector alerts, always four rows.

    Request metrics come from one aggregate over the prepared requests, the
    export lag from one aggregate over the event log; both are single rows.
    """
    from cairn.plans import REPORT_AS_OF
    t = F.lit(as_of or REPORT_AS_OF).cast("timestamp")
    p = _prepared(spark, data_dir)
    ok = F.col("reject_reason").isNull()
    n_rows = F.when(F.col("_is_batch"), F.size("_events") + 1).otherwise(F.lit(1))
    req = p.agg(
        F.count(F.lit(1)).alias("_requests"),
        F.count_if(F.col("is_object") & F.col("storable_reason").isNotNull()).alias("_unstorable"),
        F.count_if(ok).alias("_stored"),
        F.count_if(ok & is_sentinel(F.col("client_id"))).alias("_sentinel"),
        F.avg(F.when(ok, n_rows)).alias("avg_batch_size"))
    events = scan_events(spark, f"{data_dir.rstrip('/')}/events_log.parquet")
    lag = events.filter(F.col("processed_at").isNull() & F.col("created_at").isNotNull()).agg(
        ((F.unix_micros(t) - F.unix_micros(F.min("created_at"))) / 3_600_000_000.0).alias("export_lag_hours"))
    # Both aggregates are global, so each is exactly one row; they are stacked, not joined.
    def pct(num, den):
        return F.try_divide(F.col(num) * 100.0, F.col(den)).cast("double")
    request_metrics = req.select(F.explode(F.array(
        F.struct(F.lit("insert_failure_pct").alias("metric"), pct("_unstorable", "_requests").alias("value")),
        F.struct(F.lit("attribution_failure_pct").alias("metric"), pct("_sentinel", "_stored").alias("value")),
        F.struct(F.lit("avg_batch_size").alias("metric"), F.col("avg_batch_size").cast("double").alias("value")),
    )).alias("m")).select("m.*")
    lag_metric = lag.select(F.lit("export_lag_hours").alias("metric"), F.col("export_lag_hours").cast("double").alias("value"))
    thresholds = F.create_map(*[x for m, th in ALERT_THRESHOLDS for x in (F.lit(m), F.lit(float(th)))])
    long = request_metrics.unionByName(lag_metric).withColumn("threshold", thresholds[F.col("metric")])
    firing = F.coalesce(F.when(F.col("metric") == "avg_batch_size", F.col("value") < F.col("threshold"))
                        .otherwise(F.col("value") > F.col("threshold")), F.lit(False))
    return long.select("metric", "value", "threshold", firing.alias("firing"))


OUTPUTS = {"events": "events_log", "quarantine": "quarantine", "receipts": "receipts"}


def _known_requests(spark: SparkSession, paths: dict, days: list, run_id: str) -> DataFrame | None:
    """Requests that other runs have ingested on ``days``: ``stored`` in the log or the quarantine, ``answered`` by a receipt.

    Both are looked up, not derived from one another, so a run that failed
    between its outputs is completed and not repeated.  Only the ids are
    read, and only of the days the landing touches.
    """
    found = []
    for name, path in paths.items():
        if sinks.path_exists(spark, path):
            rows = spark.read.schema(f"request_id long, {'pos int, ' if name == 'events' else ''}created_date date, ingest_run string").parquet(path)
            rows = rows.where(F.col("created_date").isin(days) & (F.col("ingest_run") != run_id))
            rows = rows.where("pos = 0") if name == "events" else rows
            found.append(rows.select("request_id", F.lit(name != "receipts").alias("stored"), F.lit(name == "receipts").alias("answered")))
    if not found:
        return None
    known = found[0]
    for more in found[1:]:
        known = known.union(more)
    return known.groupBy("request_id").agg(F.max("stored").alias("stored"), F.max("answered").alias("answered"))


def run_ingest(requests: DataFrame, domains: DataFrame, out_dir: str, run_id: str | None = None) -> dict:
    """Ingest ``requests`` into ``out_dir``: event log, quarantine and receipts.

    The prepared requests are persisted once (memory, then local disk) so the
    three outputs share one evaluation of parsing, validation and redaction.
    Each output replaces only this run's partitions, so rerunning a run with
    the same ``run_id`` stores nothing twice; a request's rows are written by
    one task, so a request is stored whole or not at all.

    Without a ``run_id`` the requests are a landing, which may repeat requests
    of earlier ones.  Its id is derived from its rows, and requests that other
    runs have ingested are left out: landings add up to the same log in any
    order and however often each arrives.  Copies of a request share their
    ``received_at``, so only the days of the landing are searched.
    Returns the output paths.
    """
    spark = requests.sparkSession
    paths = {name: f"{out_dir}/{folder}" for name, folder in OUTPUTS.items()}
    known = None
    if run_id is None:
        n, mark, days = requests.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("request_id", "received_at")),
                                     F.collect_set(F.to_date("received_at"))).first()
        run_id = f"landing-{n}-{(mark or 0) & (2**64 - 1):016x}"
        known = _known_requests(spark, paths, days, run_id)
    if known is None:
        requests = requests.select("*", F.lit(True).alias("_new_events"), F.lit(True).alias("_new_receipts"))
    else:
        # At most one row per request of the landing; bodies are shuffled only if those are too many to broadcast.
        known = broadcast_if_small(known.join(requests.select("request_id"), "request_id", "left_semi"))
        new = [(~F.coalesce(c, F.lit(False))).alias(f"_new_{name}") for c, name in (("stored", "events"), ("answered", "receipts"))]
        requests = requests.join(known, "request_id", "left").select(*requests.columns, *new).where("_new_events or _new_receipts")
    prepared = ingest.store_inputs(ingest.prepare_requests(requests, domains))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    day = F.to_date("received_at").alias("created_date")
    try:
        fresh = prepared.filter("_new_events")
        sinks.write_event_log(ingest.event_log_rows(fresh), paths["events"], run_id)
        quarantine = fresh.filter(F.col("reject_reason").isNotNull()).select(*decode.HEADER_COLUMNS, "body", "reject_reason", day)
        sinks.write_by_run(quarantine, paths["quarantine"], run_id, ("created_date",))
        sinks.write_by_run(ingest.receipts(prepared.filter("_new_receipts")).select("*", day), paths["receipts"], run_id, ("created_date",))
    finally:
        prepared.unpersist()
    return paths


def ingest_landings(landings: list, domains: DataFrame, out_dir: str) -> dict:
    """Ingest successive landings into one log, each by a run of its own; returns the output paths."""
    paths = {}
    for landing in landings:
        paths = run_ingest(distinct_requests(landing), domains, out_dir)
    return paths


def daily_volume(events: DataFrame) -> DataFrame:
    """Stored rows and requests per tenant and arrival day, from a log that ingest wrote."""
    # A request's rows share tenant and day, and exactly one of them has position 0.
    return events.groupBy("client_id", "created_date").agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("pos") == 0).alias("requests"))


def _stored_from(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of a log that ingest wrote, with the columns of ``schemas.STORED_EVENT_COLUMNS``."""
    log = spark.read.option("basePath", path).parquet(path)
    return log.select(*schemas.STORED_EVENT_COLUMNS)


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the requests into a fresh event log and return the stored rows read back."""
    out = session.new_run_dir(spark, "ingest")
    paths = run_ingest(_requests(spark, data_dir), read_table(spark, data_dir, "domains"), out)
    return _stored_from(spark, paths["events"])


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events acknowledged in receipts against rows read back from the written log, per tenant."""
    out = session.new_run_dir(spark, "reconcile")
    paths = run_ingest(_requests(spark, data_dir), read_table(spark, data_dir, "domains"), out)
    receipts = spark.read.parquet(paths["receipts"])
    acked = (receipts.filter(F.col("status") == "success").groupBy("client_id")
             .agg(F.sum("events_processed").cast("long").alias("acknowledged")))
    stored = (spark.read.parquet(paths["events"]).groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("stored")))
    joined = acked.join(stored, acked["client_id"].eqNullSafe(stored["client_id"]), "full_outer")
    a = F.coalesce(F.col("acknowledged"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return joined.select(F.coalesce(acked["client_id"], stored["client_id"]).alias("client_id"),
                         a.alias("acknowledged"), s.alias("stored"), (s - a).alias("difference"))


def hourly_volume_from_requests(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Tenant volume per arrival hour straight from raw requests (validated, attributed, flattened)."""
    from cairn.operators.reports import hourly_client_volume
    return hourly_client_volume(ingest.event_log_rows(_prepared(spark, data_dir)), limit)
