"""One night of the collector: ingest, erase, hash IPs, export and purge one event log.

A night reads the log that the last one left and writes the next one to its
own folder, with an account per tenant.  What was ingested is kept apart in
``store``, which remembers every request, and each log lists the ingest runs
it has taken in.  So a night that is run again, or after a failure at any
point, adds nothing twice and loses nothing.

``store`` also holds the ingested events as they arrived.  Erasure and IP
hashing act on the log, so the store's own retention must be set accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas, session
from cairn.functions.timefmt import as_timestamp
from cairn.operators import export, maintenance
from cairn.plans import REPORT_AS_OF
from cairn.plans.ingest_jobs import ingest_landings
from cairn.plans.report_jobs import events as read_events
from cairn.sources import sinks
from cairn.sources.tables import read_table

RUNS = "ingest_run string"
ACCOUNT = ("rows_before", "ingested", "erased", "ips_hashed", "exported", "purged", "rows_after")


def _account(before: DataFrame, new: DataFrame, cleaned: DataFrame, purged) -> DataFrame:
    """Rows per tenant that each step added, changed or removed; a missing tenant is a group of its own."""
    rows = F.count(F.lit(1))
    steps = [(before, {"rows_before": rows}), (new, {"ingested": rows}),
             (cleaned, {"kept": rows, "ips_hashed": F.count_if("_hashed"), "exported": F.count_if(F.col("processed_at").isNull()), "purged": F.count_if(purged)})]
    names = [name for _, counts in steps for name in counts]
    found = [df.groupBy("client_id").agg(*[counts.get(n, F.first(F.lit(0))).cast("long").alias(n) for n in names]) for df, counts in steps]
    total = found[0].union(found[1]).union(found[2]).groupBy("client_id").agg(*[F.sum(n).alias(n) for n in names])
    return (total.withColumn("erased", F.col("rows_before") + F.col("ingested") - F.col("kept"))
            .withColumn("rows_after", F.col("kept") - F.col("purged")).select("client_id", *ACCOUNT))


def run_night(events: DataFrame, taken_in: DataFrame, requests: DataFrame, domains: DataFrame, erasures: DataFrame, tenants: DataFrame,
              store: str, run_dir: str, as_of, purge_days: int = 7) -> DataFrame:
    """Run one night and return its account.

    ``events`` is the current log and ``taken_in`` the ingest runs it holds.
    The next ones are written to ``run_dir/state`` and ``run_dir/taken_in``,
    beside the tenants' exports in ``run_dir/exports``.  Rows are marked only
    once all exports are written.
    """
    spark = events.sparkSession
    stored = spark.read.parquet(ingest_landings([requests], domains, store)["events"])
    new = stored.join(F.broadcast(taken_in), "ingest_run", "left_anti")  # one row per landing ever taken in
    columns = schemas.EVENTS_LOG.fieldNames()
    log = events.select(*columns).union(new.select(*columns))

    kept = maintenance.erase_visitors(log, erasures).withColumn("_ip", F.col("ip_address"))
    hashed = maintenance.pseudonymize_ips(kept, tenants)
    cleaned_path = f"{run_dir}/cleaned"
    hashed.withColumn("_hashed", ~F.col("ip_address").eqNullSafe(F.col("_ip"))).drop("_ip").write.parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)

    export.write_by_tenant(export.tenant_export_order(cleaned.drop("_hashed")), f"{run_dir}/exports")
    marked = cleaned.drop("_hashed").withColumn("processed_at", F.coalesce("processed_at", as_timestamp(as_of))).withColumn("export_status", F.lit("exported"))
    sinks.write_state(maintenance.purge_exported(marked, as_of, purge_days), f"{run_dir}/state")
    stored.select("ingest_run").union(taken_in).distinct().write.parquet(f"{run_dir}/taken_in")

    purged = F.coalesce(F.col("processed_at") < as_timestamp(as_of) - F.expr(f"INTERVAL {int(purge_days)} DAYS"), F.lit(False))
    _account(events, new, cleaned, purged).write.parquet(f"{run_dir}/account")
    return spark.read.parquet(f"{run_dir}/account")


def nightly_run(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The first night over the tables of ``data_dir``."""
    run_dir = session.new_run_dir(spark, "night")
    tables = [read_table(spark, data_dir, name) for name in ("requests", "domains", "erasures", "tenants")]
    return run_night(read_events(spark, data_dir), spark.createDataFrame([], RUNS), *tables, f"{run_dir}/store", run_dir, as_of)
