"""Spark-side helpers of the corpus operators: row keys, bucketed exchanges, saved tables, components."""

from __future__ import annotations

import pickle
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import new_run_dir

BATCH_BYTES = 16 << 20
PACKED = "bucket int, kind int, data binary"
NO_ID = (1 << 63) - 1
LARGE_ROWS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


class _Squeezed:
    """Bytes that are compressed in a pickle and plain after it is read."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return zlib.decompress, (zlib.compress(self.data, 1),)


class _Tables(dict):
    def __reduce__(self):
        return pickle.loads, (_Squeezed(pickle.dumps(dict(self), 5)),)


def shared_tables(spark: SparkSession, tables: dict):
    """Broadcast a model's arrays compressed: every executor keeps them on disk, at times more than once."""
    return spark.sparkContext.broadcast(_Tables(tables))


def schema_with(df: DataFrame, more: str) -> T.StructType:
    """The schema of ``df`` and the fields of a DDL string."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])


def replaced(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, in any case, to make room for results that are named so."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it differ from every column of ``df``."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = "_" + name
    return name


def bound_batches(df: DataFrame) -> DataFrame:
    """Hand Python at most a few MB of rows at a time, however long the texts are."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def saved(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then restart from files every executor can read.  Parquet looks
    at the size of its pages and row groups only every 100 rows; with
    ``large_rows``, of up to some MB each, it looks at every row, so that
    writers and readers hold a few rows at a time and not a whole file.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``_key`` (equal only for rows equal in id and text) and ``_rank`` (the id; null ids come last)."""
    return df.select("*", F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"),
                     F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_rank"))


def bucket_count(df: DataFrame, size: Column, per_bucket: int) -> int:
    """Buckets needed so that each holds about ``per_bucket`` of the summed ``size``; at least one per shuffle partition."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(total) // per_bucket))


def dealt(packed: DataFrame, buckets: int) -> DataFrame:
    """One partition per bucket, its rows ordered by kind."""
    return packed.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "kind")


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Connected components of (a, b) edges: one row (node, component) per node, component the smallest node.

    Each pass joins every node to the neighbour with the smallest hash and
    contracts the graph to the nodes chosen, so the edges left shrink by a
    constant factor.  Hubs are safe: the minimum combines before the shuffle.
    """
    rest = edges.where("a <> b").select("a", "b").distinct()
    rest = saved(rest.union(rest.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), label)
    moves, turn = [], 0
    while not rest.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("n"))
        to = saved(rest.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["n"].alias("to")), label)
        moves.append(to)
        left = rest.join(to, "a").select(F.col("to").alias("x"), "b")
        rest = saved(left.join(to.withColumnRenamed("a", "b").withColumnRenamed("to", "y"), "b").where("x <> y")
                     .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), label)
    if not moves:
        return edges.sparkSession.createDataFrame([], "node long, component long")
    nodes = moves[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for to in moves[1:]:
        nodes = (nodes.join(to.select(F.col("a").alias("root"), F.col("to").alias("next")), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    nodes = saved(nodes, label)
    least = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(least, "root").select("node", "component")
