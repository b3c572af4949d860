"""Table maintenance: export marking, retention and privacy (erasure, pseudonymisation).

Each operator returns the event log's next state; callers write it to a new
location (plain Parquet has no UPDATE or DELETE).  Deletes keep rows whose
predicate is NULL, so every delete filters on ``~coalesce(pred, false)``.
All are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import payload
from cairn.functions.jsonv import is_single_object
from cairn.functions.timefmt import as_timestamp
from cairn.operators.enrich import SENTINEL_PREFIXES
from cairn.operators.joins import broadcast_if_small

GDPR = "gdpr"
HASHED_IP = r"\A[0-9a-f]{64}\z"


def _interval_days(days: int):
    return F.expr(f"INTERVAL {int(days)} DAYS")


def mark_aged_exported(events: DataFrame, client_id: str, as_of) -> DataFrame:
    """Stamp one tenant's pending rows that arrived over an hour before ``as_of``."""
    t = as_timestamp(as_of)
    due = ((F.col("client_id") == F.lit(client_id)) & F.col("processed_at").isNull()
           & (F.col("created_at") < t - F.expr("INTERVAL 1 HOUR")))
    return events.withColumn("processed_at", F.when(F.coalesce(due, F.lit(False)), t).otherwise(F.col("processed_at")))


def purge_exported(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Drop rows exported more than ``days`` before ``as_of``; pending rows survive."""
    t = as_timestamp(as_of)
    old = F.col("processed_at").isNotNull() & (F.col("processed_at") < t - _interval_days(days))
    return events.filter(~F.coalesce(old, F.lit(False)))


def expire_pending(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Close out rows pending for more than ``days`` (``processed_at = as_of``), without exporting."""
    t = as_timestamp(as_of)
    stale = F.col("processed_at").isNull() & (F.col("created_at") < t - _interval_days(days))
    return events.withColumn("processed_at", F.when(F.coalesce(stale, F.lit(False)), t).otherwise(F.col("processed_at")))


def retention_cycle(events: DataFrame, as_of, expire_days: int = 30, purge_days: int = 7) -> DataFrame:
    """Expire stale pending rows, then purge rows exported long ago, at one ``as_of``."""
    return purge_exported(expire_pending(events, as_of, expire_days), as_of, purge_days)


def retention_report(events: DataFrame, as_of, expire_days: int = 30, purge_days: int = 7) -> DataFrame:
    """Rows the cycle expires and deletes, in one pass over the current state."""
    t = as_timestamp(as_of)
    stale = F.col("processed_at").isNull() & (F.col("created_at") < t - _interval_days(expire_days))
    old = F.col("processed_at").isNotNull() & (F.col("processed_at") < t - _interval_days(purge_days))
    return events.agg(F.count_if(F.coalesce(stale, F.lit(False))).alias("rows_expired"),
                      F.count_if(F.coalesce(old, F.lit(False))).alias("rows_deleted"))


def _gdpr_tenants(tenants: DataFrame) -> DataFrame:
    return broadcast_if_small(
        tenants.filter(F.col("privacy_level") == GDPR).dropDuplicates(["client_id"])
        .select(F.col("client_id").alias("_gdpr_client"), F.col("salt").alias("_gdpr_salt")))


def pseudonymize_ips(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Replace IPs of tenants whose privacy level is exactly 'gdpr' by SHA-256(salt || ip).

    A value that is already 64 lower-case hex characters is left as it is, so
    a second run changes nothing.
    """
    df = events.join(_gdpr_tenants(tenants), F.col("client_id") == F.col("_gdpr_client"), "left")
    ip = F.col("ip_address")
    due = F.col("_gdpr_client").isNotNull() & ip.isNotNull() & ~ip.rlike(HASHED_IP)
    hashed = F.sha2(F.concat(F.coalesce(F.col("_gdpr_salt"), F.lit("")), ip), 256)
    return df.withColumn("ip_address", F.when(due, hashed).otherwise(ip)).drop("_gdpr_client", "_gdpr_salt")


def _erasure_pairs(erasures: DataFrame) -> DataFrame:
    return (erasures.filter(F.col("visitor_id").isNotNull() & F.col("client_id").isNotNull())
            .select(F.col("visitor_id").alias("_er_visitor"), F.col("client_id").alias("_er_client"))
            .dropDuplicates())


def erase_visitors(events: DataFrame, erasures: DataFrame) -> DataFrame:
    """Delete rows whose (visitor_id, client_id) pair is named by an erasure request.

    Pairs match exactly; NULL never matches; the same visitor under another
    tenant survives.  Requests are de-duplicated and, when small, broadcast.
    """
    pairs = broadcast_if_small(_erasure_pairs(erasures))
    cond = (F.col("visitor_id") == F.col("_er_visitor")) & (F.col("client_id") == F.col("_er_client"))
    return events.join(pairs, cond, "left_anti")


def erasure_report(events: DataFrame, erasures: DataFrame) -> DataFrame:
    """Rows deleted per distinct pair named in a request, 0 for pairs that match nothing or have no visitor.

    Only events of named pairs are counted.
    """
    named = broadcast_if_small(_erasure_pairs(erasures))
    cond = (F.col("visitor_id") == F.col("_er_visitor")) & (F.col("client_id") == F.col("_er_client"))
    hits = (events.select("client_id", "visitor_id").join(named, cond, "left_semi")
            .groupBy("client_id", "visitor_id").agg(F.count(F.lit(1)).alias("rows_deleted")))
    return (erasures.select("client_id", "visitor_id").distinct().join(hits, ["client_id", "visitor_id"], "left")
            .select("client_id", "visitor_id", F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted")))


EVENT_IDENTITY = ["client_id", "session_id", "visitor_id", "event_type", "timestamp"]


def remove_retries(events: DataFrame) -> DataFrame:
    """Drop events that repeat an equal one which arrived at least a second earlier.

    Events are equal in :data:`EVENT_IDENTITY` and, character for character,
    in their document; NULL equals NULL.  Documents are compared by SHA-256,
    so only digests are exchanged to find the first arrivals, and only those
    of events that have a retry are joined back.
    """
    keyed = events.withColumn("_document", F.sha2("raw_event_data", 256))
    key = [*EVENT_IDENTITY, "_document"]
    first = (keyed.where("created_at is not null").groupBy(*key).agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
             .where(F.unix_micros("_last") - F.unix_micros("_first") >= 1_000_000))
    first = broadcast_if_small(first.select(*[F.col(k).alias(f"_k_{k}") for k in key], "_first"))
    match = F.unix_micros("created_at") - F.unix_micros("_first") >= 1_000_000
    for k in key:
        match = match & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return keyed.join(first, match, "left_anti").drop("_document")


REMOVE_RETRIES_SQL = """
SELECT id, client_id FROM events_log e WHERE NOT EXISTS (
  SELECT 1 FROM events_log o
  WHERE o.client_id IS NOT DISTINCT FROM e.client_id AND o.session_id IS NOT DISTINCT FROM e.session_id
    AND o.visitor_id IS NOT DISTINCT FROM e.visitor_id AND o.event_type = e.event_type AND o.timestamp = e.timestamp
    AND o.raw_event_data = e.raw_event_data AND o.created_at <= e.created_at - INTERVAL 1 SECOND)"""


def reattribute_events(events: DataFrame, domains: DataFrame) -> DataFrame:
    """Give events without a real tenant the owner of their domain, where the directory now knows it.

    The domain is what follows the sentinel's prefix, or the host of ``url``
    when there is no tenant at all.  Adds ``reattributed``.
    """
    cid = F.col("client_id")
    domain = F.when(cid.isNull(), F.nullif(F.regexp_extract("url", r"^https?://([^/:?#]*)", 1), F.lit("")))
    for prefix in SENTINEL_PREFIXES:
        domain = domain.when(cid.startswith(prefix), F.substr(cid, F.lit(len(prefix) + 1)))
    owners = domains.where("client_id is not null and not lookup_failed").select(F.col("domain").alias("_domain"), F.col("client_id").alias("_owner"))
    joined = events.withColumn("_of", domain).join(broadcast_if_small(owners.dropDuplicates(["_domain"])), F.col("_of") == F.col("_domain"), "left")
    return (joined.withColumn("client_id", F.coalesce("_owner", "client_id")).withColumn("reattributed", F.col("_owner").isNotNull())
            .drop("_of", "_domain", "_owner"))


REATTRIBUTE_EVENTS_SQL = """
WITH e AS (SELECT id, client_id, CASE WHEN client_id IS NULL THEN nullif(regexp_extract(url, '^https?://([^/:?#]*)', 1), '')
                                      WHEN starts_with(client_id, 'unknown_') THEN substr(client_id, 9)
                                      WHEN starts_with(client_id, 'unauthorized_') THEN substr(client_id, 14)
                                      WHEN starts_with(client_id, 'error_') THEN substr(client_id, 7) END AS domain FROM events_log)
SELECT id, coalesce(d.client_id, e.client_id) AS client_id, d.client_id IS NOT NULL AS reattributed
FROM e LEFT JOIN domains d ON e.domain = d.domain AND d.client_id IS NOT NULL AND NOT d.lookup_failed"""


def redact_stored_events(events: DataFrame) -> DataFrame:
    """Redact the documents already stored, embedded children and batch metadata included; adds ``status``.

    ``status`` is ``redacted``, ``unchanged``, or ``unreadable`` for text that
    is not one JSON object, which is kept.  Only documents that may need a
    change are sent to Python.
    """
    text, ok = F.col("raw_event_data"), F.col("_ok")
    rows = events.withColumn("_ok", is_single_object(text))
    rows = rows.withColumn("_redacted", payload.redact_documents_udf(F.when(ok & payload.needs_redaction(text), text)))
    status = F.when(~ok, F.lit("unreadable")).when(F.col("_redacted").isNotNull(), F.lit("redacted")).otherwise(F.lit("unchanged"))
    return rows.withColumn("status", status).withColumn("raw_event_data", F.coalesce("_redacted", text)).drop("_ok", "_redacted")


def privacy_maintenance(events: DataFrame, erasures: DataFrame, tenants: DataFrame) -> DataFrame:
    """Apply erasures, then pseudonymise the surviving IPs of GDPR tenants."""
    return pseudonymize_ips(erase_visitors(events, erasures), tenants)


def attach_tenant_config(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each row's tenant privacy settings and whether the tenant is missing or inactive."""
    dim = broadcast_if_small(tenants.dropDuplicates(["client_id"]).select(
        F.col("client_id").alias("_t_client"), "privacy_level", "salt", "active", F.lit(True).alias("_t_hit")))
    df = events.select("id", "client_id").join(dim, F.col("client_id") == F.col("_t_client"), "left")
    status = (F.when(F.col("_t_hit").isNull(), F.lit("missing"))
              .when(F.col("active"), F.lit("active"))
              .when(~F.col("active"), F.lit("inactive"))
              .otherwise(F.lit("unknown")))
    return df.select("id", "client_id", "privacy_level", "salt", "active", status.alias("tenant_status"))


# Reference SQL of the next states at as_of 2026-03-31 23:30:00 UTC.
_AS_OF_SQL = "TIMESTAMPTZ '2026-03-31 23:30:00+00'"

MARK_AGED_EXPORTED_SQL = f"""
SELECT id, CASE WHEN client_id = 'tn_q7hotk' AND processed_at IS NULL
                 AND created_at < {_AS_OF_SQL} - INTERVAL 1 HOUR THEN {_AS_OF_SQL} ELSE processed_at END AS processed_at
FROM events_log"""

PURGE_EXPORTED_SQL = f"""
SELECT id, processed_at FROM events_log
WHERE NOT coalesce(processed_at < {_AS_OF_SQL} - INTERVAL 7 DAY, false)"""

EXPIRE_PENDING_SQL = f"""
SELECT id, CASE WHEN processed_at IS NULL AND created_at < {_AS_OF_SQL} - INTERVAL 30 DAY
                THEN {_AS_OF_SQL} ELSE processed_at END AS processed_at
FROM events_log"""

RETENTION_CYCLE_SQL = f"""
WITH expired AS ({EXPIRE_PENDING_SQL})
SELECT id, processed_at FROM expired
WHERE NOT coalesce(processed_at < {_AS_OF_SQL} - INTERVAL 7 DAY, false)"""

ERASURE_REPORT_SQL = """
SELECT r.client_id, r.visitor_id, count(e.id) AS rows_deleted
FROM (SELECT DISTINCT client_id, visitor_id FROM erasures) r
LEFT JOIN events_log e ON e.client_id = r.client_id AND e.visitor_id = r.visitor_id GROUP BY 1, 2"""

RETENTION_REPORT_SQL = f"""
SELECT count(*) FILTER (WHERE processed_at IS NULL AND created_at < {_AS_OF_SQL} - INTERVAL 30 DAY) AS rows_expired,
       count(*) FILTER (WHERE processed_at < {_AS_OF_SQL} - INTERVAL 7 DAY) AS rows_deleted
FROM events_log"""

ERASE_VISITORS_SQL = """
SELECT id, visitor_id, client_id FROM events_log e
WHERE NOT EXISTS (SELECT 1 FROM erasures r WHERE r.visitor_id = e.visitor_id AND r.client_id = e.client_id)"""

PSEUDONYMIZE_IPS_SQL = """
SELECT e.id,
       CASE WHEN g.client_id IS NOT NULL AND e.ip_address IS NOT NULL
                 AND NOT regexp_full_match(e.ip_address, '[0-9a-f]{64}')
            THEN sha256(coalesce(g.salt, '') || e.ip_address) ELSE e.ip_address END AS ip_address
FROM events_log e LEFT JOIN (SELECT client_id, salt FROM tenants WHERE privacy_level = 'gdpr') g
  ON e.client_id = g.client_id"""

PRIVACY_MAINTENANCE_SQL = """
SELECT e.id,
       CASE WHEN g.client_id IS NOT NULL AND e.ip_address IS NOT NULL
                 AND NOT regexp_full_match(e.ip_address, '[0-9a-f]{64}')
            THEN sha256(coalesce(g.salt, '') || e.ip_address) ELSE e.ip_address END AS ip_address
FROM events_log e LEFT JOIN (SELECT client_id, salt FROM tenants WHERE privacy_level = 'gdpr') g
  ON e.client_id = g.client_id
WHERE NOT EXISTS (SELECT 1 FROM erasures r WHERE r.visitor_id = e.visitor_id AND r.client_id = e.client_id)"""

ATTACH_TENANT_CONFIG_SQL = """
SELECT e.id, e.client_id, t.privacy_level, t.salt, t.active,
       CASE WHEN t.client_id IS NULL THEN 'missing' WHEN t.active THEN 'active'
            WHEN NOT t.active THEN 'inactive' ELSE 'unknown' END AS tenant_status
FROM events_log e LEFT JOIN tenants t ON e.client_id = t.client_id"""

VALIDATE_TENANTS_SQL = """
SELECT client_id, coalesce(regexp_full_match(client_id, '[A-Za-z0-9_-]{3,100}'), false) AS valid FROM tenants"""
