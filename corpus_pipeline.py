"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and tokenize.

Every stage takes (spark, docs, data_dir) and works on all that the stage
before it kept.  All but the last return the columns of ``documents``; further
columns, whatever their names, pass through them.  Repeated rows are judged
alike, and a null or empty text counts as a text without words.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontaminate, frames, jaccard, quality, repeats, subwords


COLUMNS = ("doc_id", "text", "n_chars")  # that stages read or write


def keeps_columns(stage):
    """Let a stage return exactly the columns it gets, also those named like something it computes."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        own = [c if c in COLUMNS else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*own), data_dir).select(own).toDF(*docs.columns)

    return run


@keeps_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labels, finds poor."""
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, model).where("score >= 0.5")


@keeps_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates: five-word shingles, similarity 0.8."""
    groups = jaccard.near_duplicate_groups(docs, width=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


@keeps_columns
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents of which nothing is left."""
    kept = repeats.remove_repeats(docs).where("n_removed < n_words or n_removed = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumns({"n_chars": size, "text": text})


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited or not."""
    found = decontaminate.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of every text, their number and the text they decode to; columns of these names are replaced."""
    return subwords.round_trip(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = frames.saved(stage(spark, docs, data_dir), name)
    return docs
