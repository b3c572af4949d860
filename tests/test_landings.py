"""Landings that repeat requests add up to one log, in any order, on reruns and after a failure."""

from datetime import timedelta

import pytest

from cairn.plans import ingest_jobs
from cairn.sources import sinks
from tests.helpers import T0, domains_df, request, requests_df

BATCH = {"eventType": "batch", "events": [{"eventType": "click"}, {"eventType": "scroll"}]}


def landing(spark, ids):
    """Made-up requests: every third is a batch, every fifth is rejected; days differ."""
    rows = [request(i, "[1]" if i % 5 == 0 else BATCH if i % 3 == 0 else {"eventType": "click"}, received=T0 + timedelta(hours=7 * i)) for i in ids]
    return requests_df(spark, rows + rows[:2])  # some lines are delivered twice


def contents(spark, paths):
    """Everything the outputs hold except the name of the run that wrote it."""
    return {name: sorted(map(str, spark.read.parquet(path).drop("ingest_run").collect())) for name, path in paths.items()}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return contents(spark, ingest_jobs.ingest_landings([landing(spark, range(1, 16))], domains_df(spark), str(tmp_path_factory.mktemp("whole"))))


def test_any_order_and_reruns(spark, tmp_path, whole):
    parts = [landing(spark, range(1, 8)), landing(spark, range(1, 16)), landing(spark, range(5, 12))]
    assert len(whole["receipts"]) == 15 and len(whole["quarantine"]) == 3 and len(whole["events"]) == 12 + 2 * 4
    paths = ingest_jobs.ingest_landings([parts[i] for i in (2, 0, 1, 2)], domains_df(spark), str(tmp_path))
    assert contents(spark, paths) == whole


def test_failed_run_is_completed(spark, tmp_path, monkeypatch, whole):
    def fail(*args, **kwargs):
        raise OSError("disk full")

    out, first, everything = str(tmp_path), landing(spark, range(1, 8)), landing(spark, range(1, 16))
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "write_by_run", fail)  # events are stored, quarantine and receipts are not
        with pytest.raises(OSError):
            ingest_jobs.ingest_landings([first], domains_df(spark), out)
    assert contents(spark, ingest_jobs.ingest_landings([everything], domains_df(spark), out)) == whole
    assert contents(spark, ingest_jobs.ingest_landings([first], domains_df(spark), out)) == whole


def test_daily_volume(spark, tmp_path):
    paths = ingest_jobs.ingest_landings([landing(spark, range(1, 5))], domains_df(spark), str(tmp_path))
    got = ingest_jobs.daily_volume(spark.read.parquet(paths["events"])).collect()
    # T0 is noon: request 1 arrives at 19:00, requests 2 to 4 the next day, and 3 is a batch of two.
    assert sorted((r["client_id"], r["created_date"].day, r["events"], r["requests"]) for r in got) == [("tn_shop", 1, 1, 1), ("tn_shop", 2, 5, 3)]
