"""Numbering within a key equals the plain window, also when one key holds a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.operators.sequence import last_known, numbered_within, runs_by_gap


def test_numbering_with_hot_and_null_keys(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"),
        "id", F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 97).alias("v"))
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = numbered_within(df, "k", order, partitions=6)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    assert got.count() == 30_000
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_numbering_without_hot_keys(spark):
    df = spark.range(1_000).select((F.col("id") % 100).alias("k"), "id")
    got = numbered_within(df, ["k"], [F.col("id").desc()], partitions=4)
    assert got.filter("k = 5").orderBy("seq").select("id").first()[0] == 905


def test_numbering_with_a_column_outside_the_order(spark, tmp_path):
    path = str(tmp_path / "rows")
    (spark.range(600_000, numPartitions=6).select(
        F.when(F.col("id") % 3 < 2, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.xxhash64("id").alias("v"), F.sha1(F.col("id").cast("string")).alias("other")).write.parquet(path))
    df = spark.read.parquet(path)
    got = numbered_within(df, "k", [F.col("v").asc()], partitions=8).select("k", "v", "seq")
    want = df.select("k", "v", F.row_number().over(Window.partitionBy("k").orderBy("v")).cast("long").alias("seq"))
    assert got.exceptAll(want).count() == 0 and got.count() == 600_000


def test_runs_by_gap_with_a_hot_key(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 < 2, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 40).cast("string")).alias("k"),
        F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(40_000)) * 1_000_000).alias("ts"), "id")
    gap = 3_000_000
    seen = {}
    want = {}
    for k, ts, i in sorted(((r.k, r.ts, r.id) for r in rows.collect()), key=lambda r: (r[0] or "", r[1])):
        last, run = seen.get(k, (None, 1))
        run += last is not None and (ts - last).total_seconds() * 1e6 > gap
        seen[k] = ts, run
        want[i] = run
    for partitions in (1, 8):
        got = runs_by_gap(rows, ["k"], "ts", gap, partitions=partitions)
        assert {r["id"]: r["run"] for r in got.collect()} == want
    assert max(want.values()) > 500


def test_last_known_values_with_a_hot_key(spark):
    rows = spark.range(12_000).select(
        F.when(F.col("id") % 3 < 2, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 40).cast("string")).alias("k"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(10**9))).alias("ts"), "id", F.when(F.col("id") % 997 == 1, F.col("id")).alias("v"))
    last, want = {}, {}
    for r in sorted(rows.collect(), key=lambda r: r.ts):
        last[r.k] = last.get(r.k) if r.v is None else r.v
        want[r.id] = last[r.k]
    for partitions in (1, 8):
        assert {r["id"]: r["v"] for r in last_known(rows, ["k"], "ts", ["v"], partitions).collect()} == want
