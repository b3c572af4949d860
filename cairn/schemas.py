"""Declared schemas of every table the library reads.  Nothing is inferred."""

from pyspark.sql import types as T

_S, _L, _TS, _B, _D, _I = T.StringType(), T.LongType(), T.TimestampType(), T.BooleanType(), T.DoubleType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REQUESTS = _struct(
    ("request_id", _L), ("received_at", _TS), ("host", _S), ("origin", _S), ("content_type", _S),
    ("content_length", _S), ("x_forwarded_for", _S), ("x_real_ip", _S), ("peer_ip", _S),
    ("user_agent", _S), ("body", _S),
)

EVENTS_LOG = _struct(
    ("id", _L), ("event_id", _S), ("event_type", _S), ("session_id", _S), ("visitor_id", _S),
    ("site_id", _S), ("timestamp", _TS), ("url", _S), ("path", _S), ("user_agent", _S),
    ("ip_address", _S), ("raw_event_data", _S), ("created_at", _TS), ("processed_at", _TS),
    ("client_id", _S), ("batch_id", _S), ("export_status", _S),
)

DOMAINS = _struct(("domain", _S), ("client_id", _S), ("lookup_failed", _B))

TENANTS = _struct(("client_id", _S), ("privacy_level", _S), ("salt", _S), ("active", _B))

ERASURES = _struct(("client_id", _S), ("visitor_id", _S), ("requested_at", _TS))

ACCESS_LOG = _struct(("request_id", _L), ("ts", _TS), ("ip", _S), ("path", _S))

LOAD_RESULTS = _struct(
    ("request_id", _L), ("step", _L), ("target_eps", _L), ("duration_s", _I), ("worker_id", _L),
    ("success", _B), ("response_ms", _D), ("batch_size", _L), ("cpu_percent", _D), ("memory_percent", _D),
)

SNAPSHOTS = _struct(("run_id", _S), ("ts", _TS), ("response_time_ms", _D), ("total_events", _L))

CONTAINER_STATS = _struct(("run_id", _S), ("ts", _TS), ("container", _S), ("cpu_percent", _S))

TABLES = {
    "requests": REQUESTS,
    "events_log": EVENTS_LOG,
    "domains": DOMAINS,
    "tenants": TENANTS,
    "erasures": ERASURES,
    "access_log": ACCESS_LOG,
    "load_results": LOAD_RESULTS,
    "snapshots": SNAPSHOTS,
    "container_stats": CONTAINER_STATS,
}

# Columns of one stored event, in the event log's order, as ingest writes them.
STORED_EVENT_COLUMNS = [
    "request_id", "pos", "id", "event_type", "session_id", "visitor_id", "site_id", "timestamp",
    "url", "path", "user_agent", "ip_address", "raw_event_data", "created_at", "client_id",
]

# The 13 fields of an export record, in export order.
EXPORT_COLUMNS = [
    "id", "event_id", "event_type", "session_id", "visitor_id", "site_id", "timestamp", "url",
    "path", "user_agent", "ip_address", "created_at", "raw_event_data",
]
