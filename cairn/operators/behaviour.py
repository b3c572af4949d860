"""What visitors do: visits, sessions, funnels, return weeks, campaigns, popular pages and unique visitors.

Event time is the sender's ``timestamp``; a visitor is one ``client_id`` with
one ``visitor_id``, both compared exactly.  Batch wrappers are not events of a
visitor.  No visitor, session or tenant is gathered in one task: sums combine
before each exchange, and ordered work is done per time slice and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import jsonv
from cairn.operators.sequence import runs_by_gap

VISIT_GAP_MINUTES = 30
FUNNEL_STEPS = ("pageview", "form_submit", "purchase")


def _visitor_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("client_id").isNotNull() & F.col("visitor_id").isNotNull() & (F.col("event_type") != "batch"))


def visitor_visits(events: DataFrame, gap_minutes: float = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of each visitor: a pause of more than ``gap_minutes`` begins a new one."""
    rows = _visitor_events(events).select("client_id", "visitor_id", "session_id", "timestamp")
    cut = runs_by_gap(rows, ["client_id", "visitor_id"], "timestamp", int(gap_minutes * 60_000_000), out="visit")
    return cut.groupBy("client_id", "visitor_id", "visit").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"))


VISITOR_VISITS_SQL = """
WITH e AS (SELECT client_id, visitor_id, session_id, timestamp,
                  timestamp - lag(timestamp) OVER v > INTERVAL 30 MINUTE AS pause
           FROM events_log WHERE client_id IS NOT NULL AND visitor_id IS NOT NULL AND event_type <> 'batch'
           WINDOW v AS (PARTITION BY client_id, visitor_id ORDER BY timestamp)),
     n AS (SELECT *, 1 + sum(CASE WHEN pause THEN 1 ELSE 0 END)
                         OVER (PARTITION BY client_id, visitor_id ORDER BY timestamp) AS visit FROM e)
SELECT client_id, visitor_id, visit, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(DISTINCT session_id) AS sessions
FROM n GROUP BY 1, 2, 3"""


def funnel_reach(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """How many of ``steps`` each visitor completed in order (``reach``), equal times counting as in order.

    An hour of a visitor is summed up by where it leads from every step they
    may enter it at.  These maps compose in time order, so only one small
    array per visitor and hour is brought together.
    """
    at = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("int").alias("step")
    rows = _visitor_events(events).where(F.col("event_type").isin(*steps)).select("client_id", "visitor_id", "timestamp", at)
    advance = lambda reached, e: F.transform(reached, lambda x: F.when(x == e["step"] - 1, e["step"]).otherwise(x))
    hours = rows.groupBy("client_id", "visitor_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.aggregate(F.array_sort(F.collect_set(F.struct("timestamp", "step"))), F.array(*map(F.lit, range(len(steps)))), advance).alias("leads_to"))
    follow = lambda x, h: F.when(x < len(steps), F.get(h["leads_to"], x)).otherwise(x)
    return hours.groupBy("client_id", "visitor_id").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("hour", "leads_to"))), F.lit(0), follow).alias("reach"))


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per tenant, visitors who viewed a page, then submitted a form, then bought."""
    reach = funnel_reach(events).where("reach > 0")
    return reach.groupBy("client_id").agg(*[F.count_if(F.col("reach") >= n).alias(name)
                                            for n, name in enumerate(("viewed", "submitted", "purchased"), 1)])


CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT client_id, visitor_id, event_type, timestamp AS t FROM events_log
           WHERE client_id IS NOT NULL AND visitor_id IS NOT NULL),
     v AS (SELECT client_id, visitor_id, min(t) AS t FROM e WHERE event_type = 'pageview' GROUP BY 1, 2),
     s AS (SELECT client_id, visitor_id, min(e.t) AS t FROM e JOIN v USING (client_id, visitor_id)
           WHERE event_type = 'form_submit' AND e.t >= v.t GROUP BY 1, 2),
     p AS (SELECT client_id, visitor_id, min(e.t) AS t FROM e JOIN s USING (client_id, visitor_id)
           WHERE event_type = 'purchase' AND e.t >= s.t GROUP BY 1, 2)
SELECT v.client_id, count(*) AS viewed, count(s.t) AS submitted, count(p.t) AS purchased
FROM v LEFT JOIN s USING (client_id, visitor_id) LEFT JOIN p USING (client_id, visitor_id) GROUP BY 1"""


def visitor_retention(events: DataFrame) -> DataFrame:
    """Per tenant and week of first visit, the visitors active so many weeks later."""
    week = F.date_trunc("week", "timestamp").cast("date")
    visitors = _visitor_events(events).groupBy("client_id", "visitor_id").agg(F.collect_set(week).alias("weeks"))
    active = visitors.select("client_id", F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    return active.groupBy("client_id", "first_week", later).agg(F.count(F.lit(1)).alias("visitors"))


VISITOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT client_id, visitor_id, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM events_log
           WHERE client_id IS NOT NULL AND visitor_id IS NOT NULL AND event_type <> 'batch'),
     f AS (SELECT *, min(week) OVER (PARTITION BY client_id, visitor_id) AS first_week FROM w)
SELECT client_id, first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_later, count(*) AS visitors
FROM f GROUP BY 1, 2, 3"""


def _payload(key: str, kind: str) -> Column:
    """A field of the stored event's ``eventData``, NULL when of another JSON type."""
    return jsonv.typed_value(F.try_variant_get(F.try_parse_json(F.col("raw_event_data")), f"$.eventData.{key}", "variant"), kind)


def session_summary(events: DataFrame) -> DataFrame:
    """One row per tenant and session id: span, counts, first page and deepest scroll."""
    is_type = lambda t: F.col("event_type") == t
    entry = F.min(F.when(is_type("pageview"), F.struct("timestamp", "id", "path")))
    rows = events.where(F.col("client_id").isNotNull() & F.col("session_id").isNotNull() & ~is_type("batch"))
    # Only scroll documents are parsed.
    rows = rows.withColumn("raw_event_data", F.when(is_type("scroll"), F.col("raw_event_data"))).withColumn("depth", _payload("depth", "bigint"))
    return rows.groupBy("client_id", "session_id").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("pageview")).alias("pageviews"), F.count_if(is_type("purchase")).alias("purchases"),
        entry["path"].alias("entry_path"), F.max("depth").alias("max_scroll_depth"))


SESSION_SUMMARY_SQL = """
WITH e AS (SELECT *, json_extract(raw_event_data, '$.eventData.depth') AS depth FROM events_log
           WHERE client_id IS NOT NULL AND session_id IS NOT NULL AND event_type <> 'batch')
SELECT client_id, session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'pageview') AS pageviews, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       (min({'t': timestamp, 'i': id, 'p': path}) FILTER (WHERE event_type = 'pageview')).p AS entry_path,
       max(CASE WHEN event_type = 'scroll' AND json_type(depth) IN ('UBIGINT', 'BIGINT') THEN CAST(depth AS BIGINT) END) AS max_scroll_depth
FROM e GROUP BY 1, 2"""


def utm_source(url: Column) -> Column:
    """Value of the query's first ``utm_source`` parameter as written; NULL when absent or empty."""
    params = F.split(F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1), "&")
    first = F.get(F.filter(params, lambda p: F.substring_index(p, "=", 1) == "utm_source"), F.lit(0))
    return F.nullif(F.substr(first, F.lit(len("utm_source=") + 1)), F.lit(""))


def campaign_revenue(events: DataFrame) -> DataFrame:
    """Orders and revenue per tenant, currency and the campaign that brought the buyer's session.

    A session's campaign is the source of its earliest event that names one.
    Events that repeat an order id are one order, that with the lowest id.
    """
    in_session = F.col("client_id").isNotNull() & F.col("session_id").isNotNull()
    campaigns = (events.where(in_session).select("client_id", "session_id", "timestamp", "id", utm_source(F.col("url")).alias("campaign"))
                 .where("campaign is not null").groupBy("client_id", "session_id").agg(F.min(F.struct("timestamp", "id", "campaign"))["campaign"].alias("campaign")))
    orders = events.where("event_type = 'purchase'").select("id", "client_id", "session_id", _payload("order_id", "string").alias("order_id"),
                                                            _payload("currency", "string").alias("currency"), _payload("value", "double").alias("value"))
    once = orders.groupBy("client_id", "order_id", F.when(F.col("order_id").isNull(), F.col("id")).alias("own_id")).agg(
        F.min(F.struct("id", "session_id", "currency", "value")).alias("o")).select("client_id", "o.*")
    return (once.join(campaigns, ["client_id", "session_id"], "left").groupBy("client_id", "campaign", "currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue")))


VISITOR_SKETCH_BITS = 14  # standard error 0.8 %
PAGE_SKETCH_ITEMS = 6144  # counters of a page summary; counts are off by at most 0.05 % of the rows
POPULAR_SHARE = 0.01


def visitor_sketches(events: DataFrame) -> DataFrame:
    """Summary of the visitors of each tenant and arrival hour, with its ``created_date``."""
    rows = events.where(F.col("created_at").isNotNull() & F.col("visitor_id").isNotNull())
    return rows.groupBy("client_id", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.hll_sketch_agg("visitor_id", F.lit(VISITOR_SKETCH_BITS)).alias("visitors")).withColumn("created_date", F.to_date("hour"))


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Approximate visitors per tenant, day and month, from hourly summaries alone.

    Summaries merge: several of one hour, or one added twice, do no harm.
    """
    day = sketches.groupBy("client_id", F.date_trunc("day", "hour").alias("period_start")).agg(F.hll_union_agg("visitors").alias("visitors"))
    month = day.groupBy("client_id", F.date_trunc("month", "period_start").alias("period_start")).agg(F.hll_union_agg("visitors").alias("visitors"))
    rows = lambda df, period: df.select("client_id", F.lit(period).alias("period"), "period_start", F.hll_sketch_estimate("visitors").alias("visitors"))
    return rows(day, "day").union(rows(month, "month"))


def page_sketches(events: DataFrame) -> DataFrame:
    """Bounded summary of the pages viewed per tenant and arrival day, with the number of views."""
    rows = events.where((F.col("event_type") == "pageview") & F.col("path").isNotNull())
    return rows.groupBy("client_id", F.to_date("created_at").alias("created_date")).agg(
        F.expr(f"approx_top_k_accumulate(path, {PAGE_SKETCH_ITEMS})").alias("pages"), F.count(F.lit(1)).alias("n"))


def popular_pages(sketches: DataFrame, share: float = POPULAR_SHARE) -> DataFrame:
    """Pages with at least ``share`` of a tenant's views, from daily summaries.

    Counts are off by at most 0.05 % of the views, so pages down to 95 % of
    the share are listed: none above it is missed.
    """
    merged = sketches.groupBy("client_id").agg(F.expr(f"approx_top_k_combine(pages, {PAGE_SKETCH_ITEMS})").alias("pages"), F.sum("n").alias("n"))
    top = F.expr(f"approx_top_k_estimate(pages, {int(1.2 / share)})")
    return (merged.select("client_id", "n", F.explode(top).alias("page")).where(F.col("page.count") >= F.col("n") * (0.95 * share))
            .select("client_id", F.col("page.item").alias("path"), F.col("page.count").alias("views")))
