"""Small builders for hand-made test rows."""

import json
from datetime import datetime, timedelta

from cairn import schemas

T0 = datetime(2026, 3, 1, 12, 0, 0)


def request(rid, body, host="shop.example.com", origin=None, content_type="application/json",
            content_length=None, xff=None, real_ip=None, peer="10.0.0.1", user_agent="ua", received=None):
    """One landed request row; ``body`` may be a dict (serialised) or raw text."""
    text = body if isinstance(body, str) else json.dumps(body)
    return (rid, received or T0 + timedelta(seconds=rid), host, origin, content_type, content_length,
            xff, real_ip, peer, user_agent, text)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REQUESTS)


def domains_df(spark, rows=(("shop.example.com", "tn_shop", False),)):
    return spark.createDataFrame(list(rows), schemas.DOMAINS)


def event_row(id_, client_id="tn_a", created_at=None, processed_at=None, event_type="click", visitor_id="v1",
              ip="203.0.113.9", raw='{"eventType":"click","eventData":{}}', session_id="s1", site_id="site"):
    return (id_, f"00000000-0000-0000-0000-{id_:012d}", event_type, session_id, visitor_id, site_id,
            created_at, "https://x.test/", "/", "ua", ip, raw, created_at, processed_at, client_id, None, "pending")


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENTS_LOG)
