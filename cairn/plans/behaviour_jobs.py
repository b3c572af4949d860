"""Visitor behaviour jobs over the stored event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn import session
from cairn.operators import behaviour
from cairn.plans.report_jobs import events


def visitor_visits(spark: SparkSession, data_dir: str, gap_minutes: float = behaviour.VISIT_GAP_MINUTES) -> DataFrame:
    return behaviour.visitor_visits(events(spark, data_dir), gap_minutes)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.conversion_funnel(events(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.visitor_retention(events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.session_summary(events(spark, data_dir))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.campaign_revenue(events(spark, data_dir))


def add_sketches(sketches: DataFrame, path: str) -> DataFrame:
    """Append summaries of new events to a stored table by day, and return the table."""
    sketches.write.mode("append").partitionBy("created_date").parquet(path)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(path)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly visitor summaries, then answer days and months from them."""
    path = f"{session.new_run_dir(spark, 'visitors')}/hourly"
    return behaviour.unique_visitors(add_sketches(behaviour.visitor_sketches(events(spark, data_dir)), path))


def popular_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily page summaries, then answer from them."""
    path = f"{session.new_run_dir(spark, 'pages')}/daily"
    return behaviour.popular_pages(add_sketches(behaviour.page_sketches(events(spark, data_dir)), path))
