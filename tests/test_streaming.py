"""Streams equal their batch jobs across several micro-batches and a restart."""

import os

from pyspark.sql import functions as F

from cairn.plans.ingest_jobs import _stored_from, run_ingest
from cairn.sources.tables import read_table
from cairn.streaming import jobs


def _write_parts(df, folder, parts):
    """Write ``df`` as one file per part into ``folder`` (input landing over time)."""
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_restart_equals_batch(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    req = read_table(spark, sf, "requests")
    domains = read_table(spark, sf, "domains")
    landing = str(tmp_path / "requests")
    bucket = F.pmod(F.col("request_id"), F.lit(3))
    _write_parts(req, landing, [bucket == 0, bucket == 1])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.stream_ingest(jobs.read_stream(spark, landing, "requests", 1), domains, out, ckpt)
    # Later arrivals, with redelivered copies of requests already stored.
    _write_parts(req, landing, [bucket == 2, bucket == 0])
    jobs.stream_ingest(jobs.read_stream(spark, landing, "requests", 1), domains, out, ckpt)
    streamed = _stored_from(spark, f"{out}/events_log")
    batch_paths = run_ingest(req.dropDuplicates(["request_id"]), domains, str(tmp_path / "batch"))
    batch = _stored_from(spark, batch_paths["events"])
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    q = spark.read.parquet(f"{out}/quarantine").select("request_id")
    assert q.count() == q.distinct().count()


def test_stream_volume_counts_every_row(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    ev = read_table(spark, sf, "events_log")
    landing = str(tmp_path / "events")
    _write_parts(ev, landing, [F.col("id") % 2 == 0, F.col("id") % 2 == 1])
    out = str(tmp_path / "volume")
    jobs.stream_volume(jobs.read_stream(spark, landing, "events_log", 1), out, str(tmp_path / "ckpt"))
    got = spark.read.parquet(out)
    want = (ev.filter(F.col("created_at").isNotNull())
            .groupBy("client_id", F.date_trunc("hour", "created_at").alias("window_start")).count())
    joined = got.join(want, ["window_start"], "inner").filter(
        got["client_id"].eqNullSafe(want["client_id"]) & (F.col("events") == F.col("count")))
    assert got.count() == want.count() == joined.count()


def test_stream_export_each_pending_once(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    ev = read_table(spark, sf, "events_log")
    landing = str(tmp_path / "events")
    _write_parts(ev, landing, [F.col("id") % 2 == 0, F.col("id") % 2 == 1])
    out = str(tmp_path / "out")
    jobs.stream_export(jobs.read_stream(spark, landing, "events_log", 1), out, str(tmp_path / "ckpt"))
    ids = spark.read.parquet(f"{out}/exported_ids")
    pending = ev.filter(F.col("processed_at").isNull()).select("id")
    assert ids.count() == pending.count() == ids.select("id").distinct().count()
    assert ids.select("id").exceptAll(pending).count() == 0
