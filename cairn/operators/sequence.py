"""Row numbering within a key that stays balanced when one key holds a large share of the rows.

``Window.partitionBy(key)`` sends all rows of a key to one task.  Here keys
holding more than 1/n of the rows (at most n of them, so their list is small
and bounded) are numbered apart: their rows are range-partitioned on
``(key, order)`` so one key spans several tasks, each task numbers its
sorted rows by position (``monotonically_increasing_id`` restarts per
partition), and the rows of the same key in earlier partitions are added as
an offset from a table of one row per (partition, hot key), which is
broadcast.  Other keys use the ordinary window.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import broadcast_if_small
from cairn.session import new_run_dir

PARTITION_SHIFT = 33  # monotonically_increasing_id: partition index in the upper bits


def _key_match(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def hot_keys(df: DataFrame, keys, partitions: int) -> DataFrame:
    """Keys holding more than 1/``partitions`` of the rows (at most ``partitions`` keys)."""
    total = df.count()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.filter(F.col("_n") > total / partitions).select(*keys).limit(partitions + 1).collect()
    schema = df.select(*keys).schema
    return df.sparkSession.createDataFrame(rows, schema)


def numbered_within(df: DataFrame, keys, order: list[Column], out: str = "seq", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1-based position of each row within its key, in ``order``.

    ``order`` must make the order total (end it with a unique column).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(df, keys, n)
    window = Window.partitionBy(*keys).orderBy(*order)
    if hot.isEmpty():
        return df.withColumn(out, F.row_number().over(window).cast("long"))
    hot_b = F.broadcast(hot)
    cold_rows = df.join(hot_b, _key_match(df, hot_b, keys), "left_anti")
    hot_rows = df.join(hot_b, _key_match(df, hot_b, keys), "left_semi")
    cold = cold_rows.withColumn(out, F.row_number().over(window).cast("long"))

    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (hot_rows.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), PARTITION_SHIFT)))
    # Range boundaries come from a sample, so a second evaluation could cut elsewhere: both uses read one copy.
    path = new_run_dir(spark, "numbered")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    stats = ranged.groupBy("_part", *keys).agg(F.min("_mid").alias("_start"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per (partition, hot key): at most partitions * (hot keys + 1) rows.
    stats = broadcast_if_small(stats.select(
        F.col("_part").alias("_s_part"), *[F.col(k).alias(f"_s_{k}") for k in keys], "_start", "_before"))
    cond = F.col("_part") == F.col("_s_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    numbered = ranged.join(stats, cond, "inner").withColumn(
        out, (F.col("_mid") - F.col("_start") + 1 + F.col("_before")).cast("long"))
    hot_done = numbered.drop("_mid", "_part", "_s_part", "_start", "_before", *[f"_s_{k}" for k in keys])
    return cold.unionByName(hot_done)


def _split_by_time(df: DataFrame, keys: list, time_col: str, partitions: int | None):
    """The rows of ordinary keys, and those of hot keys (or None), stored with the time range ``_part`` they fall in."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(df, keys, n)
    if hot.isEmpty():
        return df, None
    hot = F.broadcast(hot)
    # Range boundaries come from a sample, so the ranges are stored before they are used twice.
    ranged = df.join(hot, _key_match(df, hot, keys), "left_semi").repartitionByRange(n, *keys, time_col).withColumn("_part", F.spark_partition_id())
    path = new_run_dir(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    return df.join(hot, _key_match(df, hot, keys), "left_anti"), df.sparkSession.read.schema(ranged.schema).parquet(path)


def _with_ranges(ranged: DataFrame, ranges: DataFrame, keys: list, columns: dict) -> DataFrame:
    """Join ``columns`` of ``ranges``, one row per range and hot key, to the rows of ``ranged``."""
    ranges = broadcast_if_small(ranges.select(F.col("_part").alias("_r_part"), *[F.col(k).alias(f"_r_{k}") for k in keys],
                                              *[c.alias(name) for name, c in columns.items()]))
    match = F.col("_part") == F.col("_r_part")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return ranged.join(ranges, match)


def runs_by_gap(df: DataFrame, keys: list, time_col: str, gap_micros: int, out: str = "run", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... for the runs that pauses of more than ``gap_micros`` cut each key's rows into.

    Rows are taken in order of ``time_col``, which must not be null.  Hot keys
    are cut by time into ranges that different tasks handle; the last time of
    a range is carried over to the key's next one.
    """
    us = F.unix_micros(time_col)

    def cut(rows, within):
        window = Window.partitionBy(*within).orderBy(time_col)
        starts = (us - F.lag(us).over(window) > gap_micros).cast("long")
        rows = rows.withColumn("_starts", F.coalesce(starts, F.lit(0)))
        # The default frame counts rows of equal time together, which are of one run.
        return rows.withColumn(out, F.sum("_starts").over(window) + 1).drop("_starts")

    cold, ranged = _split_by_time(df, keys, time_col, partitions)
    cold = cut(cold, keys)
    if ranged is None:
        return cold
    ranged = cut(ranged, ["_part", *keys])
    ranges = ranged.groupBy("_part", *keys).agg(F.min(us).alias("_first"), F.max(us).alias("_last"), F.max(out).alias("_runs"))
    order = Window.partitionBy(*keys).orderBy("_part")
    joined = (F.col("_first") - F.lag("_last").over(order) <= gap_micros).cast("long")
    ranges = ranges.withColumn("_joined", F.coalesce(joined, F.lit(0)))
    before = F.sum(F.col("_runs") - F.col("_joined")).over(order) - F.col("_runs")
    shifted = _with_ranges(ranged, ranges, keys, {"_before": before}).withColumn(out, F.col(out) + F.col("_before"))
    return cold.unionByName(shifted.select(*cold.columns))


def last_known(df: DataFrame, keys: list, time_col: str, columns: list, partitions: int | None = None) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its latest non-null value at or before the row, within the key.

    The as-of join of two tables is their union, filled by this function.  Of
    several values at one time any may be taken.  Hot keys are handled by time
    ranges; what a range ends with is carried over to the next.
    """
    def fill(rows, within):
        window = Window.partitionBy(*within).orderBy(time_col)
        return rows.withColumns({c: F.last(c, ignorenulls=True).over(window) for c in columns})

    cold, ranged = _split_by_time(df, keys, time_col, partitions)
    cold = fill(cold, keys)
    if ranged is None:
        return cold
    ranged = fill(ranged, ["_part", *keys])
    ranges = ranged.groupBy("_part", *keys).agg(*[F.max_by(c, time_col).alias(c) for c in columns])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = _with_ranges(ranged, ranges, keys, {f"_from_{c}": F.last(c, ignorenulls=True).over(before) for c in columns})
    filled = carried.withColumns({c: F.coalesce(c, f"_from_{c}") for c in columns})
    return cold.unionByName(filled.select(*cold.columns))
