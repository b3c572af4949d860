"""Decoding landed requests: the envelope under a declared schema.

Each body is parsed once into a Variant.  Only the declared envelope fields
are extracted; undeclared ones are dropped.  A field holds its value only when
the JSON type is the declared one, so a number never turns into a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import jsonv

# Declared envelope fields that must be JSON strings, and their output columns.
STRING_FIELDS = {
    "eventType": "event_type",
    "sessionId": "session_id",
    "visitorId": "visitor_id",
    "siteId": "site_id",
    "timestamp": "event_time_text",
    "url": "url",
    "path": "path",
}
OBJECT_FIELDS = ("eventData", "batchMetadata")

HEADER_COLUMNS = [
    "request_id", "received_at", "host", "origin", "content_type", "content_length",
    "x_forwarded_for", "x_real_ip", "peer_ip", "user_agent",
]


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add the decoded envelope to each request (one row per input row).

    Columns added: ``is_object``; the string fields of :data:`STRING_FIELDS`;
    ``bad_fields`` (sorted declared fields of the wrong JSON type);
    ``n_children``; and internal ``_``-prefixed variants used by validation
    and flattening (``_doc``, ``_f_<field>``, ``_events``).
    """
    body = F.col("body")
    df = (requests
          .withColumn("_parsed", F.try_parse_json(body))
          .withColumn("_residue", jsonv.structure_residue(body)))
    df = df.withColumn("is_object", jsonv.single_object_flags(body, F.col("_parsed"), F.col("_residue")))
    df = df.withColumn("_doc", F.when(F.col("is_object"), F.col("_parsed"))).drop("_parsed", "_residue")

    doc = F.col("_doc")
    for key in list(STRING_FIELDS) + list(OBJECT_FIELDS) + ["events"]:
        df = df.withColumn(f"_f_{key}", jsonv.field(doc, key))
    for key, out in STRING_FIELDS.items():
        df = df.withColumn(out, jsonv.typed_value(F.col(f"_f_{key}"), "string"))

    events = F.try_variant_get(doc, "$.events", "array<variant>")
    df = df.withColumn("_events", events)

    wrong = []
    for key in STRING_FIELDS:
        x = F.col(f"_f_{key}")
        wrong.append(F.when(jsonv.is_present(x) & ~jsonv.is_json_string(x), F.lit(key)))
    for key in OBJECT_FIELDS:
        x = F.col(f"_f_{key}")
        wrong.append(F.when(jsonv.is_present(x) & ~jsonv.is_json_object(x), F.lit(key)))
    ev = F.col("_f_events")
    events_ok = F.col("_events").isNotNull() & F.forall(F.col("_events"), jsonv.is_json_object)
    wrong.append(F.when(jsonv.is_present(ev) & ~events_ok, F.lit("events")))
    bad = F.array_sort(F.filter(F.array(*wrong), lambda x: x.isNotNull()))
    df = df.withColumn("bad_fields", F.when(F.col("is_object"), bad))
    df = df.withColumn("n_children", F.when(F.col("_events").isNotNull(), F.size("_events").cast("int")))
    return df


def read_requests(requests: DataFrame) -> DataFrame:
    """Envelope fields with headers, one row per input request."""
    return decode_requests(requests).select(
        *HEADER_COLUMNS, "is_object", *STRING_FIELDS.values(), "bad_fields", "n_children")
