"""Ingest: requests -> validated, attributed, flattened, redacted event rows.

Everything is computed per request in one narrow projection (the only
exchange in a batch ingest is the ``request_id`` de-duplication of the
source, and the tenant directory is broadcast).  Rows are generated with one
``posexplode``: the envelope or batch wrapper at ``pos = 0``, then children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import jsonv, payload
from cairn.functions.text import strip_ws
from cairn.functions.timeparse import parse_iso_timestamp
from cairn.operators import validate
from cairn.operators.decode import decode_requests
from cairn.operators.enrich import storage_ip, with_attribution

ID_STRIDE = 128  # id = request_id * 128 + pos; a request holds at most 101 rows
UNKNOWN_AGENT = "unknown"
# Keys every child document carries that the envelope schema never fills.
UNDECLARED_CHILD_KEYS = ("referrer", "attribution", "browser", "page")


def _payload_text(v: Column) -> Column:
    """JSON text of a present payload value, NULL when absent or JSON null."""
    return F.when(jsonv.is_present(v), F.to_json(v))


def with_redacted_payloads(df: DataFrame) -> DataFrame:
    """Add ``_red``: redacted JSON texts [eventData, batchMetadata, child eventData...].

    Payloads that certainly need no change are passed through natively; only
    requests holding a payload that may need redaction cross to Python.
    """
    children = F.coalesce(F.col("_events"), F.array().cast("array<variant>"))
    texts = F.concat(
        F.array(_payload_text(F.col("_f_eventData")), _payload_text(F.col("_f_batchMetadata"))),
        F.transform(children, lambda ch: _payload_text(jsonv.field(ch, "eventData"))),
    )
    df = df.withColumn("_texts", texts)
    need = F.exists(F.col("_texts"), payload.needs_redaction)
    df = df.withColumn("_need_redact", need)
    redacted = payload.redact_texts_udf(F.when(F.col("_need_redact"), F.col("_texts")))
    return df.withColumn("_red", F.when(F.col("_need_redact"), redacted).otherwise(F.col("_texts"))).drop("_texts")


def prepare_requests(requests: DataFrame, domains: DataFrame, key: str = "host") -> DataFrame:
    """Decode, attribute, resolve the IP and evaluate every check, per request.

    ``requests`` must hold one row per ``request_id``.  Adds ``client_id``,
    ``domain``, ``ip_address``, each check's reason and ``reject_reason`` (the
    first failure in the collector's order), ``_is_batch`` and ``_red``.
    """
    df = decode_requests(requests)
    df = with_attribution(df, domains, key)
    events = F.col("_events")
    df = df.withColumn("_is_batch", F.coalesce(
        (F.col("event_type") == "batch") & events.isNotNull() & (F.size(events) >= 1), F.lit(False)))
    df = (df.withColumn("screen_reason", validate.screen_reason(F.col("content_length"), F.col("content_type")))
            .withColumn("envelope_reason", validate.envelope_reason())
            .withColumn("children_reason", validate.children_reason())
            .withColumn("payload_reason", validate.payload_size_reason())
            .withColumn("storable_reason", validate.storable_reason()))
    df = df.withColumn("reject_reason", validate.first_reject_reason(
        F.col("screen_reason"), F.col("envelope_reason"), F.col("children_reason"),
        F.col("payload_reason"), F.col("storable_reason")))
    df = df.withColumn("ip_address", storage_ip(F.col("x_forwarded_for"), F.col("peer_ip")))
    return with_redacted_payloads(df)


# Columns of a prepared request that storing, quarantining and receipts read.
STORE_INPUT_COLUMNS = [
    "request_id", "received_at", "host", "origin", "content_type", "content_length", "x_forwarded_for",
    "x_real_ip", "peer_ip", "user_agent", "body", "event_type", "session_id", "visitor_id", "site_id",
    "event_time_text", "url", "path", "client_id", "ip_address", "reject_reason", "_is_batch", "_events", "_red",
    "_new_events", "_new_receipts",
]


def store_inputs(prepared: DataFrame) -> DataFrame:
    """The prepared requests narrowed to what the ingest outputs read (cheaper to cache)."""
    return prepared.select(*STORE_INPUT_COLUMNS)


def _child_fields(ch: Column):
    own_time = jsonv.string_field(ch, "timestamp")
    return strip_ws(jsonv.string_field(ch, "eventType")), own_time


def _child_time(ch: Column) -> Column:
    """A child's own time if it has one, else the envelope's; a time that is not text stays unreadable (NULL)."""
    own = jsonv.is_present(jsonv.field(ch, "timestamp"))
    return F.when(F.coalesce(own, F.lit(False)), _child_fields(ch)[1]).otherwise(F.col("event_time_text"))


def _document(fields: list, texts: dict) -> Column:
    """JSON text of an object: ``fields`` as values and ``texts``, which hold JSON already; nulls are written."""
    head = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    parts = [F.substr(head, F.lit(1), F.length(head) - 1)]
    for key, text in texts.items():
        parts += [F.lit(f',"{key}":'), F.coalesce(text, F.lit("null"))]
    return F.concat(*parts, F.lit("}"))


def _embedded_children(red: Column) -> Column:
    """Children as the wrapper document embeds them: stripped type, own time, redacted payload."""
    child = lambda ch, i: _document([_child_fields(ch)[0].alias("eventType"), _child_fields(ch)[1].alias("timestamp")],
                                    {"eventData": F.element_at(red, i + 3)})
    return F.concat(F.lit("["), F.array_join(F.transform(F.col("_events"), child), ","), F.lit("]"))


def _wrapper_document() -> Column:
    c = F.col
    return _document(
        [c("event_type").alias("eventType"), c("session_id").alias("sessionId"), c("visitor_id").alias("visitorId"), c("site_id").alias("siteId"),
         c("event_time_text").alias("timestamp"), c("url").alias("url"), c("path").alias("path")],
        {"events": _embedded_children(c("_red")), "eventData": F.element_at(c("_red"), 1), "batchMetadata": F.element_at(c("_red"), 2)})


def _child_document(ch: Column, i: Column) -> Column:
    c = F.col
    return _document(
        [_child_fields(ch)[0].alias("eventType"), c("session_id").alias("sessionId"), c("visitor_id").alias("visitorId"), c("site_id").alias("siteId"),
         _child_time(ch).alias("timestamp"), c("url").alias("url"), c("path").alias("path"),
         *[F.lit(None).cast("string").alias(k) for k in UNDECLARED_CHILD_KEYS]],
        {"eventData": F.element_at(c("_red"), i + 3)})


def explode_rows(prepared: DataFrame) -> DataFrame:
    """One row per stored event (wrapper first), keeping the request columns.

    Adds ``pos``, ``row_event_type``, ``row_time_text``, ``event_data`` (the
    row's redacted payload text) and ``raw_event_data`` (the stored document).
    """
    c = F.col
    wrapper = F.struct(
        c("event_type").alias("t"), c("event_time_text").alias("tt"),
        F.element_at(c("_red"), 1).alias("d"), _wrapper_document().alias("raw"))
    children = F.transform(c("_events"), lambda ch, i: F.struct(
        _child_fields(ch)[0].alias("t"),
        _child_time(ch).alias("tt"),
        F.element_at(c("_red"), i + 3).alias("d"),
        _child_document(ch, i).alias("raw")))
    rows = F.when(c("_is_batch"), F.concat(F.array(wrapper), children)).otherwise(F.array(wrapper))
    df = prepared.select("*", F.posexplode(rows).alias("pos", "_row"))
    return (df.withColumn("pos", c("pos").cast("int"))
              .withColumn("row_event_type", c("_row.t"))
              .withColumn("row_time_text", c("_row.tt"))
              .withColumn("event_data", c("_row.d"))
              .withColumn("raw_event_data", c("_row.raw"))
              .drop("_row"))


def with_event_time(rows: DataFrame) -> DataFrame:
    """``timestamp``: the row's parsed UTC time, else arrival time; ``parsed`` says which."""
    parsed_ts = parse_iso_timestamp(F.col("row_time_text"))
    return (rows.withColumn("_parsed_ts", parsed_ts)
                .withColumn("parsed", F.col("_parsed_ts").isNotNull())
                .withColumn("timestamp", F.coalesce(F.col("_parsed_ts"), F.col("received_at")))
                .drop("_parsed_ts"))


def _stored_projection(rows: DataFrame):
    c = F.col
    return [
        "request_id", "pos",
        (c("request_id") * ID_STRIDE + c("pos")).alias("id"),
        c("row_event_type").alias("event_type"), "session_id", "visitor_id", "site_id", "timestamp",
        "url", "path", F.coalesce(c("user_agent"), F.lit(UNKNOWN_AGENT)).alias("user_agent"),
        "ip_address", "raw_event_data", c("received_at").alias("created_at"), "client_id",
    ]


def stored_rows(prepared: DataFrame) -> DataFrame:
    """Event-log rows of accepted requests, with the 15 ingest columns."""
    rows = with_event_time(explode_rows(prepared.filter(F.col("reject_reason").isNull())))
    return rows.select(*_stored_projection(rows))


def _uuid_text(seed: Column) -> Column:
    h = F.md5(seed)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def event_log_rows(prepared: DataFrame) -> DataFrame:
    """Accepted rows with every event-log column, plus ``created_date``, ``request_id``, ``pos``.

    ``event_id`` is UUID-shaped text derived from ``id``, so a re-run yields the
    same value; ``batch_id`` is set on every row of a batch request; rows are
    pending export.
    """
    c = F.col
    rows = with_event_time(explode_rows(prepared.filter(c("reject_reason").isNull())))
    rows = rows.select(*_stored_projection(rows), "_is_batch")
    return rows.select(
        "id", _uuid_text(c("id").cast("string")).alias("event_id"), "event_type", "session_id",
        "visitor_id", "site_id", "timestamp", "url", "path", "user_agent", "ip_address",
        "raw_event_data", "created_at", F.lit(None).cast("timestamp").alias("processed_at"),
        "client_id",
        F.when(c("_is_batch"), _uuid_text(F.concat(F.lit("batch:"), c("request_id").cast("string")))).alias("batch_id"),
        F.lit("pending").alias("export_status"),
        F.to_date("created_at").alias("created_date"), "request_id", "pos",
    )


def receipts(prepared: DataFrame) -> DataFrame:
    """The collector's reply per request."""
    c = F.col
    ok = c("reject_reason").isNull()
    n = F.when(c("_is_batch"), F.size("_events") + 1).otherwise(F.lit(1)).cast("long")
    return prepared.select(
        "request_id", "received_at",
        F.when(ok, F.lit("success")).otherwise(F.lit("rejected")).alias("status"),
        "reject_reason",
        F.when(ok, c("client_id")).alias("client_id"),
        F.when(ok, n).otherwise(F.lit(0).cast("long")).alias("events_processed"),
        F.when(ok, n).alias("batch_size"),
    )
