"""Streaming forms of the ingest, volume and export jobs.

Sinks are ``foreachBatch`` writers keyed by the micro-batch id: a replayed
micro-batch overwrites exactly the partitions it wrote before, so a restart
from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas
from cairn.operators import export as export_ops
from cairn.sources import sinks


def _run(writer, available_now: bool = True, processing_time: str | None = None, timeout_s: float | None = None,
         drain: bool = False):
    """Start a query; with ``available_now`` it processes what is there and stops.

    ``drain`` processes what is there and stops the query without waiting for
    state timeouts (``availableNow`` keeps running empty batches while a
    processing-time timeout is pending).
    """
    if drain:
        query = writer.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
        return query
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a stream under its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_file(spark, path):
        # A table stored as one file: watch its folder for that name only.
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_ingest(requests: DataFrame, domains: DataFrame, out_dir: str, checkpoint: str, **trigger):
    """Continuous ingest into ``out_dir`` (event log, quarantine, receipts).

    Redelivered copies of a ``request_id`` are dropped by streaming
    de-duplication on the id alone: the state holds one key per request and
    no watermark, so a late request is never dropped.  Each micro-batch is
    stored by the batch ingest under the run id ``batch-<id>``.
    """
    from cairn.plans.ingest_jobs import run_ingest

    deduped = requests.dropDuplicates(["request_id"])

    def store(batch: DataFrame, batch_id: int) -> None:
        run_ingest(batch, domains, out_dir, run_id=f"batch-{batch_id:010d}")

    writer = deduped.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _run(writer, **trigger)


def stream_volume(events: DataFrame, out_path: str, checkpoint: str, width: str = "1 hour", **trigger):
    """Live event counts per tenant and tumbling window of arrival time.

    No watermark: late rows are still counted.  The complete result (one row
    per tenant and window, small next to the log) replaces the output table
    at every trigger.
    """
    counts = (events.filter(F.col("created_at").isNotNull())
              .groupBy("client_id", F.window("created_at", width).alias("w"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select("client_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return _run(writer, **trigger)


def stream_export(events: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet", site_id: str = "default",
                  **trigger):
    """Export each micro-batch's pending rows as one export, then record the exported ids.

    The export id is derived from the batch id, so a replayed batch rewrites
    the same export and the same id partition.  Rows already exported on
    arrival are skipped.  The data is written before its manifest, and the
    id table last, from which the log is marked.
    """
    pending = events.filter(F.col("processed_at").isNull())

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        export_id = f"export_stream_{batch_id:010d}"
        run_dir = f"{out_dir}/exports/{export_id}"
        selection = batch.withColumn("seq", F.monotonically_increasing_id() + 1)
        selection.write.mode("overwrite").parquet(f"{run_dir}/selection")
        selection = batch.sparkSession.read.parquet(f"{run_dir}/selection")
        if selection.isEmpty():
            return
        as_of = batch.sparkSession.range(1).select(F.current_timestamp()).first()[0]
        records = export_ops.export_records(selection)
        manifest = (export_ops.export_manifest(selection, as_of, fmt, site_id)
                    .withColumn("export_id", F.lit(export_id)))
        export_ops.write_export(records, manifest, fmt, f"{run_dir}/data")
        manifest.coalesce(1).write.mode("overwrite").json(f"{run_dir}/manifest")
        sinks.write_by_run(selection.select("id", F.lit(export_id).alias("export_id"), "created_at"),
                           f"{out_dir}/exported_ids", export_id)

    writer = pending.writeStream.foreachBatch(export_batch).option("checkpointLocation", checkpoint)
    return _run(writer, **trigger)
