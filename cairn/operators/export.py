"""Export: pick pending events, shape export records, write them, then mark them.

Selection is a top-k by arrival (``TakeOrderedAndProject``: a per-partition
top-k, then a merge), so the export limit bounds what reaches the writer.
Writers materialise the selection once and write every target from that copy;
rows are marked exported only after every target succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.jsonv import is_single_value
from cairn.functions.timefmt import as_timestamp, iso_utc
from cairn.operators.joins import broadcast_if_small
from cairn.schemas import EXPORT_COLUMNS

DEFAULT_LIMIT = 10_000
FORMATS = ("json", "csv", "parquet")
DOCUMENT_CHUNK = 10_000  # export records per JSON document

EXPORT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[1:]])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("export_id", T.StringType()), T.StructField("export_time", T.StringType()),
    T.StructField("event_count", T.LongType()), T.StructField("format", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("time_range", T.StructType([T.StructField("start", T.StringType()),
                                              T.StructField("end", T.StringType())])),
])

def _arrival_order():
    """Arrival order: created_at ascending with NULL last, ties by id."""
    return (F.col("created_at").asc_nulls_last(), F.col("id").asc())


def select_pending(events: DataFrame, since=None, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Oldest pending rows first (NULL arrival last, ties by id), numbered ``seq`` from 1.

    Keeps every event-log column.  With ``limit=None`` every candidate is
    returned and numbered by a global sort.
    """
    df = events.filter(F.col("processed_at").isNull())
    if since is not None:
        df = df.filter(F.col("created_at") >= as_timestamp(since))
    if limit is not None:
        df = df.orderBy(*_arrival_order()).limit(limit)
        return df.withColumn("seq", F.row_number().over(Window.orderBy(*_arrival_order())).cast("long"))
    # Every candidate: number them without gathering them in one task.
    from cairn.operators.sequence import numbered_within
    return numbered_within(df.withColumn("_all", F.lit(0)), "_all", list(_arrival_order())).drop("_all")


def export_records(events: DataFrame) -> DataFrame:
    """The 13-field export record; times as ISO text in UTC."""
    cols = []
    for name in EXPORT_COLUMNS:
        if name in ("timestamp", "created_at"):
            cols.append(iso_utc(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    extra = [c for c in ("seq",) if c in events.columns]
    return events.select(*cols, *extra)


def export_id_of(as_of) -> str:
    """'export_YYYYMMDD_HHMMSS' of the run time."""
    from datetime import datetime
    t = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    return "export_" + t.strftime("%Y%m%d_%H%M%S")


def export_manifest(selection: DataFrame, as_of, fmt: str = "json", site_id: str = "default") -> DataFrame:
    """One manifest row for a non-empty selection (``seq`` and ``created_at`` needed)."""
    t = as_timestamp(as_of)
    created = iso_utc(F.col("created_at"))
    agg = selection.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min_by(created, F.col("seq")).alias("_start"), F.max_by(created, F.col("seq")).alias("_end"))
    return agg.filter(F.col("event_count") > 0).select(
        F.concat(F.lit("export_"), F.date_format(t, "yyyyMMdd_HHmmss")).alias("export_id"),
        F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00")).alias("export_time"),
        "event_count", F.lit(fmt).alias("format"), F.lit(site_id).alias("site_id"),
        F.struct(F.col("_start").alias("start"), F.col("_end").alias("end")).alias("time_range"))


def export_key(as_of, fmt: str) -> str:
    """Object key of an export: analytics/YYYY/MM/DD/<export_id>.<format> (run date, UTC)."""
    eid = export_id_of(as_of)
    return f"analytics/{eid[7:11]}/{eid[11:13]}/{eid[13:15]}/{eid}.{fmt}"


def _record_texts(records: DataFrame) -> DataFrame:
    """``seq`` and each record as JSON text, the stored document embedded as a JSON value.

    A stored text that is not exactly one JSON value is kept as a JSON string.
    """
    raw = F.col("raw_event_data")
    document = F.when(is_single_value(raw), F.try_parse_json(raw)).otherwise(raw.cast("variant"))
    cols = [document.alias(c) if c == "raw_event_data" else F.col(c) for c in EXPORT_COLUMNS]
    return records.select("seq", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("text"))


def write_json_document(records: DataFrame, manifest: DataFrame, dest: str) -> None:
    """Write ``{export_metadata, events}`` documents, ``DOCUMENT_CHUNK`` records each.

    Each chunk is one JSON line; a selection within the export limit is one
    document, with its records in ``seq`` order.  Null fields are written as
    null.  The manifest is a single row, inlined into every document.
    """
    meta_row = manifest.select(F.to_json(F.struct(*manifest.columns), {"ignoreNullFields": "false"})).first()
    meta = "null" if meta_row is None else meta_row[0]
    chunked = _record_texts(records).withColumn("_chunk", F.floor((F.col("seq") - 1) / DOCUMENT_CHUNK))
    grouped = chunked.groupBy("_chunk").agg(F.array_sort(F.collect_list(F.struct("seq", "text"))).alias("_items"))
    docs = grouped.select("_chunk", F.concat(
        F.lit('{"export_metadata":' + meta + ',"events":['),
        F.array_join(F.transform("_items", lambda it: it["text"]), ","),
        F.lit("]}")).alias("value"))
    docs.orderBy("_chunk").select("value").write.mode("overwrite").text(dest)


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("export_metadata", MANIFEST_SCHEMA),
                           T.StructField("events", T.ArrayType(EXPORT_SCHEMA))])
    docs = spark.read.schema(schema).json(path)
    return docs.select(F.explode("events").alias("e")).select("e.*")


def write_csv(records: DataFrame, dest: str) -> None:
    """CSV with a header, '"' quoting and escaping, NULL as an empty field, in ``seq`` order."""
    (records.orderBy("seq").select(*EXPORT_COLUMNS).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(dest))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).csv(path))


def write_parquet(records: DataFrame, dest: str) -> None:
    records.orderBy("seq").select(*EXPORT_COLUMNS).write.mode("overwrite").parquet(dest)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


WRITERS = {"json": write_json_document, "csv": write_csv, "parquet": write_parquet}
READERS = {"json": read_json_document, "csv": read_csv, "parquet": read_parquet}


def write_export(records: DataFrame, manifest: DataFrame, fmt: str, dest: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format: {fmt}")
    if fmt == "json":
        write_json_document(records, manifest, dest)
    else:
        WRITERS[fmt](records, dest)


def mark_exported(events: DataFrame, ids: DataFrame, as_of) -> DataFrame:
    """Set ``processed_at = as_of`` on the listed ids; ``export_status`` follows ``processed_at``.

    ``ids`` is a frame with an ``id`` column; it is broadcast after a size check.
    """
    listed = broadcast_if_small(ids.select(F.col("id").alias("_mark_id")).dropDuplicates())
    df = events.join(listed, F.col("id") == F.col("_mark_id"), "left")
    processed = F.when(F.col("_mark_id").isNotNull(), as_timestamp(as_of)).otherwise(F.col("processed_at"))
    df = df.withColumn("processed_at", processed).drop("_mark_id")
    return df.withColumn("export_status",
                         F.when(F.col("processed_at").isNotNull(), F.lit("exported")).otherwise(F.lit("pending")))


def tenant_export_order(events: DataFrame) -> DataFrame:
    """Pending rows with ``seq``: position within their tenant by arrival, ties by id."""
    from cairn.operators.sequence import numbered_within
    return numbered_within(events.filter(F.col("processed_at").isNull()), "client_id", list(_arrival_order()))


def write_by_tenant(ordered: DataFrame, dest: str) -> None:
    """One folder per tenant, rows in ``seq`` order.

    Range partitioning on (client_id, created_at, id) splits a large tenant
    over several tasks and files; file names follow the range order.  Folders
    are named ``tenant=id-<client_id>``, or ``tenant=none`` for rows without
    one; ``client_id`` itself stays in the data, so an empty id is kept.
    """
    folder = F.coalesce(F.concat(F.lit("id-"), F.col("client_id")), F.lit("none"))
    n = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (ordered.repartitionByRange(n, F.col("client_id").asc_nulls_first(), *_arrival_order())
     .withColumn("tenant", folder).sortWithinPartitions("tenant", *_arrival_order())
     .write.mode("overwrite").partitionBy("tenant").parquet(dest))


SELECT_PENDING_SQL = """
SELECT seq, id, created_at FROM (
  SELECT row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS seq, id, created_at
  FROM events_log WHERE processed_at IS NULL) WHERE seq <= 10000"""

MARK_EXPORTED_SQL = """
WITH sel AS (SELECT id FROM (
  SELECT id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS seq
  FROM events_log WHERE processed_at IS NULL) WHERE seq <= 10000)
SELECT e.id, CASE WHEN s.id IS NOT NULL THEN TIMESTAMPTZ '2026-03-31 23:30:00+00' ELSE e.processed_at END AS processed_at,
       CASE WHEN s.id IS NOT NULL OR e.processed_at IS NOT NULL THEN 'exported' ELSE 'pending' END AS export_status
FROM events_log e LEFT JOIN sel s ON e.id = s.id"""

EXPORT_BY_TENANT_SQL = """
SELECT client_id, id,
       row_number() OVER (PARTITION BY client_id ORDER BY created_at ASC NULLS LAST, id) AS seq
FROM events_log WHERE processed_at IS NULL"""
