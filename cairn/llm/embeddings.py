"""Near-duplicate embeddings: spherical k-means cells, then exact cosines within them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.frames import bound_batches, components, saved

SAMPLE = 20_000     # vectors on which the cells are fitted
CELL = 1000         # vectors wanted in a cell
MOST_CELLS = 2048
STRIP = 256         # rows of a product computed at once
BLOCK = 4096        # vectors of a cell that one product compares with as many others
MARGIN = 0.1        # a vector also visits cells whose centre is this much less similar than its own


def unit(x: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very large and small vectors finite.
    x = x / np.abs(x).max(-1, keepdims=True)
    return x / np.sqrt((x * x).sum(-1, keepdims=True))


def fit_cells(x: np.ndarray, k: int, steps: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of ``k`` cells of unit vectors, by spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(steps):
        own = (x @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        used = np.abs(total).max(1) > 1e-9
        centres[used] = unit(total[used])
    return centres


def _matrix(column) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1)


def _to_cells(centres: np.ndarray):
    """One row for each cell that a vector belongs to or visits."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit(_matrix(batch["v"])) @ centres.T
            home = near.argmax(1)
            row, cell = np.nonzero(near >= near.max(1, keepdims=True) - MARGIN)
            size = np.bincount(row, minlength=batch.num_rows)
            visits = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), pa.array(cell.astype(np.int32)))
            yield pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(home[row].astype(np.int32)), visits.take(pa.array(row)),
                                   *(batch[c].take(pa.array(row)) for c in ("id", "copies", "v"))],
                                  names=["cell", "home", "visits", "id", "copies", "v"])

    return run


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component among edges (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(least: float):
    """Links among the vectors of two blocks of a cell: per vector its number of links and one member of its group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, home, own = (table[c].to_numpy() for c in ("id", "copies", "home", "own"))
        cell, i, j = (table[c][0].as_py() for c in ("cell", "i", "j"))
        x = unit(_matrix(table["v"].combine_chunks()))
        visits = table["visits"].combine_chunks()
        width = int(max(home.max(), np.asarray(visits.flatten()).max())) + 1
        seen = np.zeros((len(ids), width), bool)
        seen[np.repeat(np.arange(len(ids)), np.asarray(visits.value_lengths())), np.asarray(visits.flatten())] = True
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        for lo in range(0, len(left), STRIP):
            a, b = np.nonzero(x[left[lo:lo + STRIP]] @ x[right].T >= least)
            a, b = left[lo + a], right[b]
            # A pair is compared in the home of either vector that the other visits; it counts in the first of them.
            here = (home[a] == cell) | (home[b] == cell)
            other = np.where(home[a] == cell, home[b], home[a])
            stays = np.where(home[a] == cell, a, b)
            once = here & ((other >= cell) | ~seen[stays, other]) & ((a < b) | (i != j))
            a, b = a[once], b[once]
            links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = roots(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, root]))
        linked = links > 0
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "n": links[linked].astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """One row (id, n_links, component_id, kept) per row of ``vectors``.

    Vectors link at a cosine of at least ``cosine``, computed in double
    precision.  Cells are fitted on a sample of SAMPLE vectors; every vector
    enters its own cell and visits those almost as near, and links are found
    by blocked products within cells.  Equal vectors are compared once and
    counted as often as they occur.  The vector with the smallest id of each
    group reached by links is kept.

    A vector that is null, empty, zero or holds null or non-finite components
    links with nothing, nor does a row without an id.  Vectors must share one
    length; those unlike the most common one link with nothing.  Rows that
    share an id share its links.
    """
    spark = bound_batches(vectors).sparkSession
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(sound, F.transform("v", lambda x: x + F.lit(0.0))))
    length = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.col("id").isNotNull().alias("kept"))
    rows = rows.withColumn("v", F.when(F.size("v") == length["n"], F.col("v")))
    distinct = saved(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    centres = fit_cells(unit(_matrix(sample)), int(min(MOST_CELLS, max(1, length["count"] // CELL))))
    members = saved(distinct.mapInArrow(_to_cells(centres), "cell int, home int, visits array<int>, id long, copies long, v array<double>"), "vectors")
    blocks = members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))  # at most MOST_CELLS rows
    pairs = (members.join(F.broadcast(blocks), "cell").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cell", "home", "visits", "id", "copies", "v", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = saved(pairs.groupBy("cell", "i", "j").applyInArrow(_compare(cosine), "a long, b long, n long"), "vectors")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = components(links, "vectors").withColumnRenamed("node", "first")
    named = (distinct.withColumnRenamed("id", "first").join(counts, "first", "left").join(groups, "first", "left")
             .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return (rows.join(named, "v", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor of every embedding at cosine 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
