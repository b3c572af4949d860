"""Visitor behaviour against reference SQL, exact counts and hand-made rows."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cairn import schemas
from cairn.operators import behaviour
from cairn.plans import behaviour_jobs
from tests.sqlcheck import compare, duck

T0 = datetime(2026, 3, 2, 23, 50)  # a Monday, ten minutes before midnight

CASES = [
    (behaviour_jobs.visitor_visits, behaviour.VISITOR_VISITS_SQL),
    (behaviour_jobs.conversion_funnel, behaviour.CONVERSION_FUNNEL_SQL),
    (behaviour_jobs.visitor_retention, behaviour.VISITOR_RETENTION_SQL),
    (behaviour_jobs.session_summary, behaviour.SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    sf_dir = os.path.join(data_root, folder)
    ok, msg = compare(job(spark, sf_dir), sf_dir, sql)
    assert ok, msg


def made_up(spark, rows):
    """Events from (minutes after T0, fields)."""
    defaults = {"event_type": "pageview", "client_id": "t", "visitor_id": "v", "session_id": "s", "raw_event_data": "{}"}
    full = [{**defaults, "id": i, "timestamp": T0 + timedelta(minutes=m), "created_at": T0 + timedelta(minutes=m), **fields}
            for i, (m, fields) in enumerate(rows)]
    return spark.createDataFrame([[r.get(f.name) for f in schemas.EVENTS_LOG.fields] for r in full], schemas.EVENTS_LOG)


def test_funnel_orders_ties_and_slices(spark):
    step = lambda kind, who: {"event_type": kind, "visitor_id": who}
    rows = [(5, step("purchase", "tie")), (5, step("form_submit", "tie")), (5, step("pageview", "tie")),
            (1, step("form_submit", "early")), (2, step("pageview", "early")), (400, step("purchase", "early")),
            (0, step("pageview", "slow")), (90, step("purchase", "slow")), (900, step("form_submit", "slow")), (9000, step("purchase", "slow")),
            (3, step("purchase", "never"))]
    got = {r["visitor_id"]: r["reach"] for r in behaviour.funnel_reach(made_up(spark, rows)).collect()}
    assert got == {"tie": 3, "early": 1, "slow": 3, "never": 0}
    assert [tuple(r) for r in behaviour.conversion_funnel(made_up(spark, rows)).collect()] == [("t", 3, 2, 2)]


def test_visits_split_after_the_gap(spark):
    rows = [(0, {}), (30, {"session_id": None}), (60.5, {}), (61, {"event_type": "batch"}), (61, {"visitor_id": None})]
    got = behaviour.visitor_visits(made_up(spark, rows)).orderBy("visit").collect()
    assert [(r["visit"], r["events"], r["sessions"]) for r in got] == [(1, 2, 1), (2, 1, 1)]


def test_utm_source(spark):
    urls = {"http://x/?utm_source=a&utm_source=b": "a", "http://x/?a=utm_source&utm_source=%20b=c#utm_source=d": "%20b=c", "http://x/#?utm_source=e": "e",
            "http://x/?utm_source=&utm_source=b": None, "http://x/?utm_source": None, "http://x/?UTM_SOURCE=a": None, "http://x/utm_source=a": None}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", behaviour.utm_source(F.col("url")).alias("s")).collect()
    assert {r["url"]: r["s"] for r in got} == urls


def test_campaign_revenue(spark):
    def buy(order, value, currency='"EUR"', **more):
        return {"event_type": "purchase", "raw_event_data": f'{{"eventData":{{"order_id":{order},"value":{value},"currency":{currency}}}}}', **more}
    rows = [(3, {"url": "http://x/?utm_source=late"}), (1, {"url": "http://x/?utm_source=news"}), (0, {"url": "http://x/"}),
            (5, buy('"o1"', 10)), (6, buy('"o1"', 99)),              # one order sent twice
            (5, buy("null", 1)), (5, buy("7", '"2"')),                # no order id: an order each; a value that is text adds nothing
            (5, buy('"o1"', 4, client_id=None)), (5, buy('"o2"', 2.5, session_id="other", currency='"eur"'))]
    got = {tuple(r) for r in behaviour.campaign_revenue(made_up(spark, rows)).collect()}
    assert got == {("t", "news", "EUR", 3, 11.0), (None, None, "EUR", 1, 4.0), ("t", None, "eur", 1, 2.5)}


def test_unique_visitors_within_bounds(spark, sf001, tmp_path):
    exact = duck(sf001, """
        SELECT client_id, p AS period, date_trunc(p, created_at) AS start, count(DISTINCT visitor_id) AS n
        FROM events_log, (VALUES ('day'), ('month')) t(p) WHERE created_at IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL""")
    want = {(c if isinstance(c, str) else None, p, str(s)[:10]): n for c, p, s, n in exact.itertuples(index=False)}
    got = {(r["client_id"], r["period"], str(r["period_start"])[:10]): r["visitors"] for r in behaviour_jobs.unique_visitors(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())
    # Many visitors, added in two parts of which one arrives twice.
    events = spark.range(60_000).select(F.lit("t").alias("client_id"), F.col("id").cast("string").alias("visitor_id"),
                                        F.timestamp_seconds(F.lit(1772323200) + F.col("id") % 200_000).alias("created_at"))
    for part in ("id % 2 = 0", "id % 2 = 1", "id % 2 = 0"):
        stored = behaviour_jobs.add_sketches(behaviour.visitor_sketches(events.withColumn("id", F.col("visitor_id").cast("long")).where(part)), str(tmp_path / "s"))
    month = behaviour.unique_visitors(stored).where("period = 'month'").first()["visitors"]
    assert abs(month - 60_000) <= 3_000


def test_popular_pages_within_bounds(spark, sf001):
    rows = duck(sf001, """SELECT client_id, path, count(*) AS n, sum(count(*)) OVER (PARTITION BY client_id) AS total FROM events_log
                          WHERE event_type = 'pageview' AND path IS NOT NULL GROUP BY 1, 2""")
    want = {(c if isinstance(c, str) else None, p): (n, total) for c, p, n, total in rows.itertuples(index=False)}
    got = {(r["client_id"], r["path"]): r["views"] for r in behaviour_jobs.popular_pages(spark, sf001).collect()}
    assert all(k in got for k, (n, total) in want.items() if n >= 0.01 * total)
    assert all(want[k][0] >= 0.009 * want[k][1] and abs(views - want[k][0]) <= 0.001 * want[k][1] for k, views in got.items())
    # More paths than counters: 300,000 seen once each, and three near the share.
    shares = {"a": 0.011, "b": 0.0101, "c": 0.0089}
    many = spark.range(300_000).select(F.col("id").cast("string").alias("path"))
    for path, share in shares.items():
        many = many.union(spark.range(int(share * 310_000)).select(F.lit(path)))
    many = many.select("path", F.lit("t").alias("client_id"), F.lit("pageview").alias("event_type"), F.timestamp_seconds(F.hash("path") % 100_000).alias("created_at"))
    assert {r["path"] for r in behaviour.popular_pages(behaviour.page_sketches(many.repartition(6))).collect()} == {"a", "b"}
