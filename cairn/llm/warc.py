"""Write web pages to WARC archives and read archives back, segmented records included."""

from __future__ import annotations

import base64
import gzip
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.frames import bound_batches
from cairn.session import new_run_dir

ARCHIVE_BYTES = 4 << 20  # an archive file is closed at the first record beyond this size
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
REVISIT_BYTES = 1000     # shorter payloads are stored each time
END = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, segment int, origin_id string, total_bytes long, block binary")
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "Payload-Length",
          "segment": "WARC-Segment-Number", "origin_id": "WARC-Segment-Origin-ID", "total_bytes": "WARC-Segment-Total-Length"}
NUMBERS = {"payload_bytes", "segment", "total_bytes"}


def record_id(key, digest: str) -> str:
    """Identifier of a page's record, the same wherever it is derived."""
    return f"<tag:cairn,2026:page/{'' if key is None else key}/{digest}>"


def _record(headers: dict, block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END + block + END


def _chunked(payload: bytes) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))]
    return b"".join([*parts, b"0\r\n\r\n"])


def page_records(key, url, payload: bytes, digest: str, keeper, date: str):
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    own = record_id(key, digest)
    headers = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": date,
               "WARC-Target-URI": None if url is None else "".join(url.split()), "Payload-Length": len(payload),
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if keeper is not None and keeper != key:
        yield _record(headers | {"WARC-Type": "revisit", "WARC-Refers-To": record_id(keeper, digest),
                                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = HTTP + _chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}/{n}>", "WARC-Date": date, "WARC-Segment-Number": n,
                       "WARC-Segment-Origin-ID": own, "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to gzipped archives of a few MB in ``path``.

    Of rows with equal payloads of REVISIT_BYTES or more, that with the
    largest id is stored; the others revisit it.  Blocks over SEGMENT_BYTES
    continue in further records.  A null payload is empty.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    keepers = (rows.where(F.length("payload") >= REVISIT_BYTES).groupBy(F.col("digest")).agg(F.max("key").alias("keeper")))
    # Distinct payloads grow with the input, so they are never broadcast.
    rows = rows.join(keepers.hint("merge"), "digest", "left").select("key", "url", "payload", "digest", "keeper")

    def run(batches):
        held, size = [], 0
        pack = lambda: pa.record_batch([pa.array([b"".join(held)[:-1]], pa.binary())], names=["archive"])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for record in page_records(*row, date):
                    held.append(record)
                    size += len(record)
                    if size > ARCHIVE_BYTES:
                        yield pack()
                        held, size = [], 0
        if held:
            yield pack()

    archives = bound_batches(rows).mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
    # One row is one file; the writer's line end completes the last record.
    archives.write.option("maxRecordsPerFile", 1).option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> list[dict]:
    """Every record of an archive; blocks without the WARC headers."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    out, at = [], 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        stop = data.index(END, at)
        lines = (line.partition(": ") for line in data[at:stop].decode("utf-8", "replace").split("\r\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in lines}
        size = int(headers["content-length"])
        row = {k: headers.get(name.lower()) for k, name in FIELDS.items()}
        for k in NUMBERS:
            row[k] = None if row[k] is None else int(row[k])
        out.append(row | {"block": data[stop + 4:stop + 4 + size]})
        at = stop + 4 + size + 4
    return out


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP message, free of chunked transfer framing."""
    head, _, body = block.partition(END)
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2:stop + 2 + size])
        at = stop + 4 + size


def _parsed(batches):
    schema = pa.schema([(k, pa.int32() if k == "segment" else pa.int64() if k in NUMBERS else pa.string()) for k in FIELDS] + [("block", pa.binary())])
    for batch in batches:
        for data in batch["content"]:
            yield pa.RecordBatch.from_pylist(parse_archive(data.as_py()), schema)


def _decoded(batches):
    for batch in batches:
        out = []
        for kind, blocks, total in zip(*(batch[c].to_pylist() for c in ("record_type", "blocks", "total_bytes"))):
            block = b"".join(blocks)
            whole = total is None or total == len(block)
            out.append(http_payload(block) if kind == "response" and whole else None)
        keep = [c for c in batch.schema.names if c not in ("blocks", "total_bytes")]
        yield pa.record_batch([*(batch[c] for c in keep), pa.array(out, pa.binary())], names=[*keep, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record: ids, type, URI, stated digest and length, and the decoded payload.

    Segments are grouped by the record they continue, ordered by number and
    joined; only segmented records move between executors.  The payload is
    null for revisits, and where segments are missing or don't add up to the
    stated length.  Records written twice are read twice.
    """
    records = bound_batches(spark.read.format("binaryFile").load(path).select("content")).mapInArrow(_parsed, RECORD)
    about = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes"]
    single = records.where("segment is null").select(*about, F.array("block").alias("blocks"), F.col("total_bytes"))
    parts = (records.where("segment is not null").withColumn("origin", F.coalesce("origin_id", "record_id"))
             .groupBy("origin", "segment").agg(F.count("*").alias("copies"), F.first("block").alias("block"), F.max("total_bytes").alias("total_bytes"),
                                               *[F.first(c).alias(c) for c in about]))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = (parts.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
                                          F.coalesce(F.max("total_bytes"), F.lit(-1)).alias("total_bytes"), first("copies"), *map(first, about))
              .where("copies is not null").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    whole = single.unionByName(joined.select(*about, F.col("parts.block").alias("blocks"), "total_bytes"))
    return whole.mapInArrow(_decoded, "record_id string, record_type string, target_uri string, refers_to string, "
                                      "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    key = lambda c: F.regexp_extract(c, r"page/(-?\d*)/", 1)
    stated = F.regexp_extract("record_id", r"/([0-9a-f]{40})>", 1)
    response = F.col("record_type") == "response"
    number = lambda c: F.when(key(c) != "", key(c)).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(stated).alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
