"""Reports over the event log: counts, volumes, billing, health, provenance.

All are partial + final aggregates (map-side combine before the exchange);
time-bounded ones filter on ``created_at`` so the bound reaches the Parquet
scan.  Counts include batch wrapper rows.  ``as_of`` replaces "now".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import jsonv
from cairn.functions.timefmt import as_timestamp
from cairn.operators.enrich import SENTINEL_PREFIXES, is_sentinel

def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _day():
    return F.expr("INTERVAL 24 HOURS")


def arrived(events: DataFrame, since=None, until=None, inclusive: bool = True) -> DataFrame:
    """Rows that arrived from ``since`` on (or after it) and before ``until``.

    The dates are bounded too: a log stored by ``created_date`` is then read
    only where the days match.
    """
    at, day = F.col("created_at"), F.col("created_date")
    dated = "created_date" in events.columns
    if since is not None:
        events = events.filter(at >= since if inclusive else at > since)
        events = events.filter(day >= F.to_date(since)) if dated else events
    if until is not None:
        events = events.filter(at < until)
        events = events.filter(day <= F.to_date(until)) if dated else events
    return events


def count_events(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("total_events"))


COUNT_EVENTS_SQL = "SELECT count(*) AS total_events FROM events_log"


def hourly_client_volume(events: DataFrame, limit: int = 20) -> DataFrame:
    """Events per tenant and arrival hour, newest hours first (NULL hour first)."""
    hour = F.date_trunc("hour", F.col("created_at")).alias("hour")
    agg = events.groupBy("client_id", hour).agg(F.count(F.lit(1)).alias("events"))
    return agg.orderBy(F.col("hour").desc_nulls_first(), F.col("client_id").asc_nulls_last()).limit(limit)


HOURLY_CLIENT_VOLUME_SQL = """
SELECT client_id, date_trunc('hour', created_at) AS hour, count(*) AS events
FROM events_log GROUP BY 1, 2
ORDER BY hour DESC NULLS FIRST, client_id ASC NULLS LAST LIMIT 20"""


def event_type_counts(events: DataFrame, as_of) -> DataFrame:
    """Per tenant and event type, rows that arrived in the 24 hours up to ``as_of``."""
    t = as_timestamp(as_of)
    return (arrived(events, t - _day()).filter(F.col("client_id").isNotNull())
            .groupBy("client_id", "event_type").agg(F.count(F.lit(1)).alias("events")))


EVENT_TYPE_COUNTS_SQL = """
SELECT client_id, event_type, count(*) AS events FROM events_log
WHERE client_id IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-03-31 23:30:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2"""


def client_activity(events: DataFrame, as_of) -> DataFrame:
    t = as_timestamp(as_of)
    return (arrived(events, t - _hour(), inclusive=False).groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("created_at").alias("first_seen"),
                 F.max("created_at").alias("last_seen")))


CLIENT_ACTIVITY_SQL = """
SELECT client_id, count(*) AS events, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM events_log WHERE created_at > TIMESTAMPTZ '2026-03-31 23:30:00+00' - INTERVAL 1 HOUR
GROUP BY 1"""


def export_status(events: DataFrame) -> DataFrame:
    """Total, exported and pending rows and the latest export, in one pass."""
    total = F.count(F.lit(1))
    exported = F.count("processed_at")
    return events.agg(total.alias("total_events"), exported.alias("exported_events"),
                      (total - exported).alias("pending_events"), F.max("processed_at").alias("latest_export"))


EXPORT_STATUS_SQL = """
SELECT count(*) AS total_events, count(processed_at) AS exported_events,
       count(*) - count(processed_at) AS pending_events, max(processed_at) AS latest_export
FROM events_log"""


def billing_export_metrics(events: DataFrame, as_of) -> DataFrame:
    day_start = F.date_trunc("day", as_timestamp(as_of))
    return (arrived(events, day_start).groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count("processed_at").alias("exported_events"),
                 F.max("processed_at").alias("last_export")))


BILLING_EXPORT_METRICS_SQL = """
SELECT client_id, count(*) AS total_events, count(processed_at) AS exported_events,
       max(processed_at) AS last_export
FROM events_log WHERE created_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY 1"""


def attribution_rate(events: DataFrame, as_of) -> DataFrame:
    """Share of last hour's rows with a tenant; ``tenant_rate`` excludes sentinels."""
    t = as_timestamp(as_of)
    w = arrived(events, t - _hour(), inclusive=False)
    cid = F.col("client_id")
    total = F.count(F.lit(1))
    attributed = F.count_if(cid.isNotNull())
    tenant = F.count_if(cid.isNotNull() & ~is_sentinel(cid))
    return w.agg(
        F.try_divide(attributed * 100.0, total).cast("double").alias("attribution_rate"),
        F.try_divide(tenant * 100.0, total).cast("double").alias("tenant_rate"),
        total.alias("total_events"))


ATTRIBUTION_RATE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(client_id) / count(*) END AS attribution_rate,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE client_id IS NOT NULL
            AND NOT starts_with(client_id, 'unknown_') AND NOT starts_with(client_id, 'unauthorized_')
            AND NOT starts_with(client_id, 'error_')) / count(*) END AS tenant_rate,
       count(*) AS total_events
FROM events_log WHERE created_at > TIMESTAMPTZ '2026-03-31 23:30:00+00' - INTERVAL 1 HOUR"""


def export_backlog_health(events: DataFrame, as_of) -> DataFrame:
    t = as_timestamp(as_of)
    status = F.when(F.col("processed_at").isNotNull(), F.lit("exported")).otherwise(F.lit("pending"))
    age_hours = (F.unix_micros(t) - F.unix_micros(F.col("created_at"))) / 3_600_000_000.0
    return (arrived(events, t - _day(), inclusive=False).groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg(age_hours).alias("avg_age_hours")))


EXPORT_BACKLOG_HEALTH_SQL = """
SELECT CASE WHEN processed_at IS NOT NULL THEN 'exported' ELSE 'pending' END AS status,
       count(*) AS events,
       avg(epoch_us(TIMESTAMPTZ '2026-03-31 23:30:00+00') - epoch_us(created_at)) / 3600000000.0 AS avg_age_hours
FROM events_log WHERE created_at > TIMESTAMPTZ '2026-03-31 23:30:00+00' - INTERVAL 24 HOUR
GROUP BY 1"""


def table_growth(events: DataFrame, as_of) -> DataFrame:
    """Rows, rows of the last 24 hours and bytes of the files holding the table, in one scan.

    Sizes come from the scan's ``_metadata``: rows are first reduced to one
    row per file (map-side), so the exchange carries only a row per file.
    """
    t = as_timestamp(as_of)
    per_file = events.select("created_at", "_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("created_at") > t - _day()).alias("recent"),
        F.max("file_size").alias("size"))
    return per_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
                        F.coalesce(F.sum("recent"), F.lit(0)).cast("long").alias("last_24h"),
                        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("stored_bytes"))


TIERS = ((50_000_000, "small"), (200_000_000, "medium"))


def usage_metering(events: DataFrame, price: float = 0.01) -> DataFrame:
    """Monthly events per tenant, the charge per 1,000 events and the volume tier."""
    month = F.date_trunc("month", F.col("created_at")).alias("month")
    agg = (events.filter(F.col("created_at").isNotNull()).groupBy("client_id", month)
           .agg(F.count(F.lit(1)).alias("events")))
    price_lit = F.lit(str(price)).cast("decimal(20,10)")
    charge = (F.col("events").cast("decimal(20,0)") * price_lit / F.lit(1000)).cast("decimal(38,6)")
    tier = (F.when(F.col("events") < TIERS[0][0], F.lit("small"))
            .when(F.col("events") <= TIERS[1][0], F.lit("medium")).otherwise(F.lit("large")))
    return agg.select("client_id", "month", "events", charge.alias("charge"), tier.alias("tier"))


USAGE_METERING_SQL = """
SELECT client_id, date_trunc('month', created_at) AS month, count(*) AS events,
       CAST(count(*) * 0.01 / 1000 AS DECIMAL(38,6)) AS charge,
       CASE WHEN count(*) < 50000000 THEN 'small' WHEN count(*) <= 200000000 THEN 'medium' ELSE 'large' END AS tier
FROM events_log WHERE created_at IS NOT NULL GROUP BY 1, 2"""


def usage_breakdown(events: DataFrame) -> DataFrame:
    """Events by tenant, type and month with every subtotal and the grand total.

    The flags ``all_...`` say which columns a row sums over; a stored NULL
    tenant is a value of its own.  Counts are taken once at the finest level
    and summed from there.
    """
    by = ["client_id", "event_type", "month"]
    finest = (events.filter(F.col("created_at").isNotNull()).withColumn("month", F.date_trunc("month", "created_at"))
              .groupBy(*by).agg(F.count(F.lit(1)).alias("n")))
    flags = [(F.grouping(c) == 1).alias(name) for c, name in zip(by, ("all_clients", "all_types", "all_months"))]
    return finest.cube(*by).agg(*flags, F.sum("n").alias("events"))


USAGE_BREAKDOWN_SQL = """
SELECT client_id, event_type, month, grouping(client_id) = 1 AS all_clients, grouping(event_type) = 1 AS all_types,
       grouping(month) = 1 AS all_months, count(*) AS events
FROM (SELECT client_id, event_type, date_trunc('month', created_at) AS month FROM events_log WHERE created_at IS NOT NULL)
GROUP BY CUBE (client_id, event_type, month) HAVING count(*) > 0"""


def recent_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Newest arrivals first (NULL arrival first), ties by id descending; a top-k."""
    return (events.select("id", "event_type", "site_id", "created_at", "session_id")
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc()).limit(limit))


RECENT_EVENTS_SQL = """
SELECT id, event_type, site_id, created_at, session_id FROM events_log
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10"""

FILTER_KEYS = ("client_id", "site_id", "session_id", "visitor_id", "event_type", "batch_id", "export_status")


def filter_events(events: DataFrame, since=None, until=None, **keys) -> DataFrame:
    """Exact-match slice on indexed keys and an arrival range ``[since, until)``."""
    df = events
    for key, value in keys.items():
        if key not in FILTER_KEYS:
            raise ValueError(f"not a filter key: {key}")
        if value is not None:
            df = df.filter(F.col(key) == F.lit(value))
    df = arrived(df, None if since is None else as_timestamp(since), None if until is None else as_timestamp(until))
    return df.select("id", "client_id", "site_id", "event_type", "created_at")


FILTER_EVENTS_SQL = """
SELECT id, client_id, site_id, event_type, created_at FROM events_log
WHERE client_id = 'tn_q7hotk' AND created_at >= TIMESTAMPTZ '2026-03-24 23:30:00+00'"""


def unattributed_events(events: DataFrame) -> DataFrame:
    """Rows with no tenant, or a sentinel, with the reason and the domain."""
    cid = F.col("client_id")
    reason = F.when(cid.isNull(), F.lit("none"))
    domain = F.lit(None).cast("string")
    for prefix in SENTINEL_PREFIXES:
        reason = reason.when(cid.startswith(prefix), F.lit(prefix[:-1]))
        domain = F.when(cid.startswith(prefix), F.substring(cid, len(prefix) + 1, 1 << 30)).otherwise(domain)
    return (events.filter(cid.isNull() | is_sentinel(cid))
            .select("id", "client_id", reason.alias("reason"), domain.alias("domain")))


UNATTRIBUTED_EVENTS_SQL = """
SELECT id, client_id,
       CASE WHEN client_id IS NULL THEN 'none' WHEN starts_with(client_id, 'unknown_') THEN 'unknown'
            WHEN starts_with(client_id, 'unauthorized_') THEN 'unauthorized' ELSE 'error' END AS reason,
       CASE WHEN client_id IS NULL THEN NULL WHEN starts_with(client_id, 'unknown_') THEN substr(client_id, 9)
            WHEN starts_with(client_id, 'unauthorized_') THEN substr(client_id, 14) ELSE substr(client_id, 7) END AS domain
FROM events_log
WHERE client_id IS NULL OR starts_with(client_id, 'unknown_') OR starts_with(client_id, 'unauthorized_')
   OR starts_with(client_id, 'error_')"""


def search_payload(events: DataFrame, path=("eventData", "order_id"), value=None) -> DataFrame:
    """Rows whose stored document has ``path`` (JSON null allowed), optionally equal to ``value``.

    ``value`` is JSON text; equality is on the canonical JSON of both sides, so
    key order does not matter and ``"5"`` differs from ``5``.
    """
    doc = F.try_parse_json(F.col("raw_event_data"))
    found = doc
    for key in path:  # looked up as map keys, which may hold any text; a key of an array or a scalar is not found
        found = F.try_element_at(F.try_variant_get(found, "$", "map<string,variant>"), F.lit(key))
    df = events.select("id", F.to_json(found).alias("found")).filter(F.col("found").isNotNull())
    if value is not None:
        df = df.filter(F.col("found") == F.to_json(F.parse_json(F.lit(value))))
    return df


PAYLOAD_EVENT_TYPES = ("click", "scroll", "form_focus", "form_submit", "pageview", "purchase",
                       "video_play", "feature_used")
PAYLOAD_STRING_FIELDS = ("element", "field", "title", "referrer", "form_id", "order_id", "currency",
                         "video_id", "quality", "feature", "user_tier")
PAYLOAD_INT_FIELDS = ("depth", "duration", "usage_count")


def extract_payload_fields(events: DataFrame) -> DataFrame:
    """Typed columns from the documented payloads; a field of another JSON type is NULL."""
    data = F.try_variant_get(F.try_parse_json(F.col("raw_event_data")), "$.eventData", "variant")
    df = events.filter(F.col("event_type").isin(*PAYLOAD_EVENT_TYPES)).withColumn("_data", data)
    cols = [jsonv.typed_value(jsonv.field(F.col("_data"), k), "string").alias(k) for k in PAYLOAD_STRING_FIELDS]
    cols += [jsonv.typed_value(jsonv.field(F.col("_data"), k), "bigint").alias(k) for k in PAYLOAD_INT_FIELDS]
    cols.append(jsonv.typed_value(jsonv.field(F.col("_data"), "value"), "double").alias("value"))
    return df.select("id", "event_type", *cols)


def purchase_items(events: DataFrame) -> DataFrame:
    """One row per object in a purchase's ``items`` array, with its 0-based index."""
    data = F.try_variant_get(F.try_parse_json(F.col("raw_event_data")), "$.eventData", "variant")
    df = events.filter(F.col("event_type") == "purchase").select("id", data.alias("_data"))
    df = df.select("id", "_data", F.posexplode(F.try_variant_get(F.col("_data"), "$.items", "array<variant>"))
                   .alias("item_index", "_item"))
    item = F.col("_item")
    return df.filter(jsonv.is_json_object(item)).select(
        "id", F.col("item_index").cast("int"),
        jsonv.typed_value(jsonv.field(F.col("_data"), "order_id"), "string").alias("order_id"),
        jsonv.typed_value(jsonv.field(F.col("_data"), "currency"), "string").alias("currency"),
        jsonv.typed_value(jsonv.field(item, "product_id"), "string").alias("product_id"),
        jsonv.typed_value(jsonv.field(item, "quantity"), "bigint").alias("quantity"),
        jsonv.typed_value(jsonv.field(item, "price"), "double").alias("price"))


def audit_trail(events: DataFrame) -> DataFrame:
    """Each visitor's rows across tenants in arrival order, numbered from 1."""
    from cairn.operators.sequence import numbered_within
    rows = events.filter(F.col("visitor_id").isNotNull()).select(
        "visitor_id", "id", "client_id", "site_id", "event_type", "created_at", "processed_at")
    numbered = numbered_within(rows, "visitor_id", [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return numbered.select("visitor_id", "id", "seq", "client_id", "site_id", "event_type", "created_at",
                           "processed_at")


AUDIT_TRAIL_SQL = """
SELECT visitor_id, id, row_number() OVER (PARTITION BY visitor_id ORDER BY created_at ASC NULLS LAST, id) AS seq,
       client_id, site_id, event_type, created_at, processed_at
FROM events_log WHERE visitor_id IS NOT NULL"""
