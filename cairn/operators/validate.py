"""Request validation: each check yields the first failure as ``reject_reason``.

Checks run in the collector's order; :func:`first_reject_reason` combines
them.  All are narrow projections over the decoded requests (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import jsonv, payload
from cairn.functions.text import strip_ws

MAX_DECLARED_BYTES = 1_048_576
MAX_CHILDREN = 100
# Envelope limits: characters (Unicode code points).
LIMITS = {"eventType": 100, "sessionId": 200, "visitorId": 200, "siteId": 200,
          "timestamp": 50, "url": 2000, "path": 1000}
CHILD_TYPE_LIMIT = 100
CHILD_TIME_LIMIT = 50
# Widths of the event log's columns.
STORE_WIDTHS = {"event_type": 50, "session_id": 100, "visitor_id": 100, "site_id": 100,
                "path": 500, "client_id": 255}

REASON_ORDER = ["too_large", "bad_content_type", "invalid_json", "invalid_envelope",
                "invalid_child", "payload_too_large", "not_storable"]


def screen_reason(content_length: Column, content_type: Column) -> Column:
    """Header screen: declared size over 1 MiB, then a non-JSON content type."""
    declared = strip_ws(content_length)
    numeric = declared.rlike(r"\A[+-]?[0-9]+\z")
    magnitude = F.regexp_replace(declared, r"\A[+-]?0*", "")
    too_large = numeric & ~declared.startswith("-") & (
        (F.length(magnitude) > 7) | (F.lpad(magnitude, 7, "0") > F.lit(str(MAX_DECLARED_BYTES).zfill(7))))
    bad_type = content_type.isNull() | ~content_type.startswith("application/json")
    return (F.when(F.coalesce(too_large, F.lit(False)), F.lit("too_large"))
            .when(bad_type, F.lit("bad_content_type")))


def _too_long(x: Column, limit: int) -> Column:
    return F.length(F.try_variant_get(x, "$", "string")) > limit


def envelope_reason(df_cols=None) -> Column:
    """``invalid_json`` / ``invalid_envelope`` over decoded columns."""
    c = F.col
    f = {k: c(f"_f_{k}") for k in list(LIMITS) + ["eventData", "batchMetadata", "events"]}
    et = f["eventType"]
    bad = ~(jsonv.is_present(et) & jsonv.is_json_string(et) & ~_too_long(et, LIMITS["eventType"]))
    for key in ("sessionId", "visitorId", "siteId", "timestamp", "path"):
        x = f[key]
        bad = bad | (jsonv.is_present(x) & (~jsonv.is_json_string(x) | _too_long(x, LIMITS[key])))
    url = f["url"]
    url_text = F.try_variant_get(url, "$", "string")
    bad_url = (~jsonv.is_json_string(url) | (F.length(url_text) > LIMITS["url"])
               | ((F.length(url_text) > 0) & ~(url_text.startswith("http://") | url_text.startswith("https://"))))
    bad = bad | (jsonv.is_present(url) & bad_url)
    events = c("_events")
    bad_events = (events.isNull() | ~F.forall(events, jsonv.is_json_object) | (F.size(events) > MAX_CHILDREN))
    bad = bad | (jsonv.is_present(f["events"]) & bad_events)
    for key in ("eventData", "batchMetadata"):
        bad = bad | (jsonv.is_present(f[key]) & ~jsonv.is_json_object(f[key]))
    return (F.when(~c("is_object"), F.lit("invalid_json"))
            .when(F.coalesce(bad, F.lit(False)), F.lit("invalid_envelope")))


def _bad_child(child: Column) -> Column:
    et = jsonv.field(child, "eventType")
    ts = jsonv.field(child, "timestamp")
    data = jsonv.field(child, "eventData")
    et_text = F.try_variant_get(et, "$", "string")
    good_type = (jsonv.is_present(et) & jsonv.is_json_string(et)
                 & (F.length(et_text) <= CHILD_TYPE_LIMIT) & (F.length(strip_ws(et_text)) > 0))
    bad_time = jsonv.is_present(ts) & (~jsonv.is_json_string(ts) | _too_long(ts, CHILD_TIME_LIMIT))
    bad_data = jsonv.is_present(data) & ~jsonv.is_json_object(data)
    return ~jsonv.is_json_object(child) | ~F.coalesce(good_type, F.lit(False)) | bad_time | bad_data


def children_reason() -> Column:
    """``invalid_child`` when ``events`` is an array with any bad item."""
    events = F.col("_events")
    bad = events.isNotNull() & F.exists(events, lambda ch: F.coalesce(_bad_child(ch), F.lit(True)))
    return F.when(F.col("is_object") & F.coalesce(bad, F.lit(False)), F.lit("invalid_child"))


def payload_size_reason() -> Column:
    """``payload_too_large`` when any eventData object exceeds 10,000 bytes as Python JSON.

    Spark's compact text bounds the size from above; only payloads that might
    exceed the limit are measured exactly, by re-reading the body in Python.
    """
    data = F.col("_f_eventData")
    own = F.when(jsonv.is_json_object(data), F.to_json(data))
    children = F.col("_events")
    child_texts = F.transform(children, lambda ch: F.when(
        jsonv.is_json_object(jsonv.field(ch, "eventData")), F.to_json(jsonv.field(ch, "eventData"))))
    candidate = F.col("is_object") & (
        payload.payload_may_exceed(own)
        | F.coalesce(F.exists(child_texts, payload.payload_may_exceed), F.lit(False)))
    size = payload.max_payload_size_udf(F.when(candidate, F.col("body")))
    return F.when(candidate & (size > payload.MAX_PAYLOAD_BYTES), F.lit("payload_too_large"))


def storable_reason() -> Column:
    """``not_storable`` when a stored row would overflow a column width.

    Needs ``client_id`` (from attribution) and ``_is_batch``.
    """
    c = F.col
    w = STORE_WIDTHS
    over = ((F.length(c("event_type")) > w["event_type"])
            | (F.length(c("session_id")) > w["session_id"])
            | (F.length(c("visitor_id")) > w["visitor_id"])
            | (F.length(c("site_id")) > w["site_id"])
            | (F.length(c("path")) > w["path"])
            | (F.length(c("client_id")) > w["client_id"]))
    child_over = c("_is_batch") & F.exists(
        c("_events"),
        lambda ch: F.length(strip_ws(jsonv.string_field(ch, "eventType"))) > w["event_type"])
    bad = F.coalesce(over, F.lit(False)) | F.coalesce(child_over, F.lit(False))
    return F.when(c("is_object") & bad, F.lit("not_storable"))


def first_reject_reason(*reasons: Column) -> Column:
    """The first non-NULL reason, in the given order."""
    return F.coalesce(*reasons)


def validate_tenants(tenants: DataFrame) -> DataFrame:
    """Flag tenant ids outside 3-100 ASCII letters, digits, '_' or '-'."""
    return tenants.select(
        "client_id",
        F.coalesce(F.col("client_id").rlike(r"\A[A-Za-z0-9_-]{3,100}\z"), F.lit(False)).alias("valid"))
