"""A night on made-up rows, run again, and after a failed export."""

from datetime import timedelta

import pytest

from cairn import schemas
from cairn.operators import export
from cairn.plans import nightly
from cairn.sources import sinks
from tests.helpers import T0, domains_df, event_row, events_df, request, requests_df

DAY = timedelta(days=1)
BATCH = {"eventType": "batch", "visitorId": "gone", "events": [{"eventType": "click"}]}


@pytest.fixture
def tables(spark):
    erasures = spark.createDataFrame([("tn_shop", "gone", T0), ("tn_a", "gone", T0), ("tn_a", "gone", T0)], schemas.ERASURES)
    tenants = spark.createDataFrame([("tn_shop", "gdpr", "salt", True), ("tn_a", "standard", None, True)], schemas.TENANTS)
    requests = requests_df(spark, [request(1, {"eventType": "click"}), request(2, BATCH), request(3, "{")])
    return requests, domains_df(spark), erasures, tenants


def log_rows(spark):
    return events_df(spark, [
        event_row(128, "tn_a", T0 - DAY), event_row(2, "tn_a", T0 - DAY, visitor_id="gone"),            # id 128 is also request 1's
        event_row(3, "tn_a", T0 - 20 * DAY, processed_at=T0 - 8 * DAY), event_row(4, "tn_a", T0 - 20 * DAY, processed_at=T0 - 6 * DAY),
        event_row(5, None, T0 - 40 * DAY), event_row(6, "tn_shop", T0 - DAY, ip="f" * 64)])


def night(spark, tables, tmp_path, name, last=None):
    events = log_rows(spark) if last is None else sinks.read_state(spark, f"{tmp_path}/{last}/state")
    taken_in = spark.createDataFrame([], nightly.RUNS) if last is None else spark.read.parquet(f"{tmp_path}/{last}/taken_in")
    account = nightly.run_night(events, taken_in, *tables, f"{tmp_path}/store", f"{tmp_path}/{name}", str(T0 + DAY))
    return {r["client_id"]: tuple(r)[1:] for r in account.collect()}


def state(spark, tmp_path, name):
    return sorted(map(str, sinks.read_state(spark, f"{tmp_path}/{name}/state").collect()))


def test_account_and_second_run(spark, tables, tmp_path):
    # before, ingested, erased, IPs hashed, exported, purged, after
    assert night(spark, tables, tmp_path, "one") == {"tn_a": (4, 0, 1, 0, 1, 1, 2), None: (1, 0, 0, 0, 1, 0, 1), "tn_shop": (1, 3, 2, 1, 2, 0, 2)}
    assert spark.read.parquet(f"{tmp_path}/store/quarantine").count() == 1
    exported = spark.read.parquet(f"{tmp_path}/one/exports")
    assert sorted((r["tenant"], r["seq"]) for r in exported.collect()) == [("id-tn_a", 1), ("id-tn_shop", 1), ("id-tn_shop", 2), ("none", 1)]
    assert night(spark, tables, tmp_path, "two", "one") == {"tn_a": (2, 0, 0, 0, 0, 0, 2), None: (1, 0, 0, 0, 0, 0, 1), "tn_shop": (2, 0, 0, 0, 0, 0, 2)}
    assert state(spark, tmp_path, "one") == state(spark, tmp_path, "two")


def test_failed_export_marks_nothing_and_loses_nothing(spark, tables, tmp_path, monkeypatch):
    def fail(*args):
        raise OSError("target is down")

    with monkeypatch.context() as broken:
        broken.setattr(export, "write_by_tenant", fail)
        with pytest.raises(OSError):
            night(spark, tables, tmp_path, "failed")
    assert not sinks.path_exists(spark, f"{tmp_path}/failed/state")
    assert night(spark, tables, tmp_path, "again")["tn_shop"] == (1, 3, 2, 1, 2, 0, 2)
