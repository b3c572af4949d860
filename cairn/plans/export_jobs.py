"""Export jobs: select pending rows, write them in a format to targets, then mark them.

A run materialises its selection once (a Parquet table in the run folder),
writes every target from that copy, writes the manifest after the data, and
only then produces the marked next state of the log.  Target keys are
deterministic (``analytics/YYYY/MM/DD/<export_id>.<format>``) and writes
overwrite, so a retried run replaces rather than duplicates its output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn import session
from cairn.operators import export
from cairn.plans import REPORT_AS_OF
from cairn.plans.report_jobs import events as read_events
from cairn.sources import sinks


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return the written copy (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialised_selection(events: DataFrame, run_dir: str, since=None, limit=export.DEFAULT_LIMIT) -> DataFrame:
    return _materialise(export.select_pending(events, since=since, limit=limit), f"{run_dir}/selection")


def select_pending(spark: SparkSession, data_dir: str, since=None, limit=export.DEFAULT_LIMIT) -> DataFrame:
    return export.select_pending(read_events(spark, data_dir), since=since, limit=limit).select("seq", "id", "created_at")


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_records(read_events(spark, data_dir))


def export_manifest(spark: SparkSession, data_dir: str, fmt: str = "json", site_id: str = "default",
                    as_of=REPORT_AS_OF) -> DataFrame:
    sel = export.select_pending(read_events(spark, data_dir))
    return export.export_manifest(sel, as_of, fmt, site_id)


def _write_format(spark: SparkSession, data_dir: str, fmt: str, as_of=REPORT_AS_OF) -> DataFrame:
    run_dir = session.new_run_dir(spark, f"export-{fmt}")
    sel = materialised_selection(read_events(spark, data_dir), run_dir)
    dest = f"{run_dir}/out/{export.export_key(as_of, fmt)}"
    if sel.isEmpty():
        return spark.createDataFrame([], export.EXPORT_SCHEMA)
    export.write_export(export.export_records(sel), export.export_manifest(sel, as_of, fmt), fmt, dest)
    return export.READERS[fmt](spark, dest)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_format(spark, data_dir, "json")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_format(spark, data_dir, "csv")


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_format(spark, data_dir, "parquet")


@dataclass
class ExportConfig:
    """Where and how a run exports: ``client`` is required, ``backup`` optional."""
    client: str | None
    backup: str | None = None
    fmt: str = "json"
    site_id: str = "default"

    def validate(self) -> None:
        if not self.client:
            raise ValueError("an export needs a client target")
        if self.fmt not in export.FORMATS:
            raise ValueError(f"unknown export format: {self.fmt}")


@dataclass
class ExportResult:
    success: bool
    rows_exported: int
    uploads: list = field(default_factory=list)
    state_path: str | None = None


UPLOAD_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("success", T.BooleanType()),
    T.StructField("key", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("upload_type", T.StringType()), T.StructField("error", T.StringType()),
])


def deliver(selection: DataFrame, config: ExportConfig, as_of) -> list:
    """Write the materialised selection to each configured target; one outcome per target.

    A failed write is reported, never raised, so the caller can decide not to
    mark anything.  The manifest is written next to the data, after it.
    """
    spark = selection.sparkSession
    key = export.export_key(as_of, config.fmt)
    records = export.export_records(selection)
    manifest = export.export_manifest(selection, as_of, config.fmt, config.site_id)
    outcomes = []
    for target, root in (("client", config.client), ("backup", config.backup)):
        if not root:
            continue
        dest = f"{root.rstrip('/')}/{key}"
        try:
            export.write_export(records, manifest, config.fmt, dest)
            manifest.coalesce(1).write.mode("overwrite").json(f"{dest}.manifest")
            outcomes.append((target, True, key, sinks.bytes_under(spark, dest), target, None))
        except Exception as exc:  # reported per target, as the run's result
            outcomes.append((target, False, key, None, target, f"{type(exc).__name__}: {exc}"))
    return outcomes


def run_export(events: DataFrame, config: ExportConfig, as_of, run_dir: str, since=None,
               limit=export.DEFAULT_LIMIT) -> ExportResult:
    """One export run; writes the next state of the log to ``run_dir/state``.

    The state is written in every case (unchanged when nothing was exported
    or a target failed), so the caller can always switch to it.
    """
    config.validate()
    selection = materialised_selection(events, run_dir, since=since, limit=limit)
    n = selection.count()
    state_path = f"{run_dir}/state"
    if n:
        uploads = deliver(selection, config, as_of)
    else:
        uploads = [(target, True, None, None, target, None) for target in ("client", "backup") if getattr(config, target)]
    ok = all(u[1] for u in uploads)
    spark = events.sparkSession
    (spark.createDataFrame(uploads, UPLOAD_SCHEMA).withColumn("rows_exported", F.lit(n if ok else 0).cast("long"))
     .coalesce(1).write.mode("errorifexists").json(f"{run_dir}/report"))
    next_state = export.mark_exported(events, selection.select("id"), as_of) if ok and n else events
    sinks.write_state(next_state, state_path)
    return ExportResult(ok, n if ok else 0, uploads if n else [], state_path)


def read_export_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """What an export run did: each target's outcome and the number of events marked."""
    schema = T.StructType([*UPLOAD_SCHEMA.fields, T.StructField("rows_exported", T.LongType())])
    return spark.read.schema(schema).json(f"{run_dir}/report").select(
        "target", "success", F.col("rows_exported").alias("events_exported"), "key", "size_bytes", "error")


def export_fanout(spark: SparkSession, data_dir: str, fmt: str = "json", as_of=REPORT_AS_OF,
                  with_backup: bool = True) -> DataFrame:
    run_dir = session.new_run_dir(spark, "fanout")
    config = ExportConfig(client=f"{run_dir}/client", backup=f"{run_dir}/backup" if with_backup else None, fmt=fmt)
    config.validate()
    sel = materialised_selection(read_events(spark, data_dir), run_dir)
    if sel.isEmpty():
        return spark.createDataFrame([], UPLOAD_SCHEMA)
    return spark.createDataFrame(deliver(sel, config, as_of), UPLOAD_SCHEMA)


def mark_exported(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    run_dir = session.new_run_dir(spark, "mark")
    events = read_events(spark, data_dir)
    ids = materialised_selection(events, run_dir).select("id")
    sinks.write_state(export.mark_exported(events, ids, as_of), f"{run_dir}/state")
    return sinks.read_state(spark, f"{run_dir}/state").select("id", "processed_at", "export_status")


def run_export_job(spark: SparkSession, data_dir: str, fmt: str = "json", as_of=REPORT_AS_OF) -> DataFrame:
    run_dir = session.new_run_dir(spark, "run-export")
    config = ExportConfig(client=f"{run_dir}/client", backup=f"{run_dir}/backup", fmt=fmt)
    result = run_export(read_events(spark, data_dir), config, as_of, run_dir)
    return sinks.read_state(spark, result.state_path).select("id", "processed_at")


def export_run_report(spark: SparkSession, data_dir: str, fmt: str = "json", as_of=REPORT_AS_OF) -> DataFrame:
    """Run an export to both targets and return its report."""
    run_dir = session.new_run_dir(spark, "run-export")
    config = ExportConfig(client=f"{run_dir}/client", backup=f"{run_dir}/backup", fmt=fmt)
    run_export(read_events(spark, data_dir), config, as_of, run_dir)
    return read_export_report(spark, run_dir)


def export_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows written one folder per tenant in arrival order; returns what was written."""
    run_dir = session.new_run_dir(spark, "by-tenant")
    dest = f"{run_dir}/tenants"
    export.write_by_tenant(export.tenant_export_order(read_events(spark, data_dir)), dest)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("seq", T.LongType()),
                           T.StructField("client_id", T.StringType())])
    return spark.read.schema(schema).option("basePath", dest).parquet(dest).select("client_id", "id", "seq")
