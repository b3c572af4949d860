"""Find license phrases in documents by diagonal voting, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that must stand word for word, and their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
# Sentences of which most words suffice, in order and nearly in place.
TEMPLATES = [
    ("licensed under the apache license version 2 0", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under the gnu general public license version", "gpl"),
    ("licensed under cc by nc", "cc-by-nc"),
]
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2     # words hashed together
DRIFT = 2    # added or missing words that a match may have between neighbouring diagonals
ENOUGH = 0.8  # share of a template's grams that must be found


def _words(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.filter(F.split(plain, SEPARATORS), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Hash of every run of GRAM words, in order; none for shorter texts."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def template_grams(spark: SparkSession, phrases, templates) -> DataFrame:
    """(template, label, exact, size, offset, gram): one row for each of a template's ``size`` word pairs."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *templates])]
    if not all(GRAM <= len(r[1].split()) <= 60 for r in rows):
        raise ValueError(f"templates have {GRAM} to 60 words")
    made = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    grams = _grams(F.col("words"))
    return (made.withColumn("words", _words(F.col("text")))
            .select("template", "label", "exact", F.size(grams).alias("size"), F.posexplode(grams).alias("offset", "gram")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES,
                  templates=TEMPLATES) -> DataFrame:
    """One row (id, n_words, spans) per row of ``docs``; spans are (label, exact, first_word, share).

    Every rolling word pair of every text is joined to its places in the
    templates.  A pair at word w of the text and word t of a template votes for
    the diagonal w - t.  A phrase is found where one diagonal has all its
    pairs; for templates, neighbouring diagonals, between which words were
    added or dropped, merge first, and ``share`` of the pairs found is
    reported: callers take 1 for a phrase and ENOUGH for a template as found.

    Templates are a parameter of a few rows, hence broadcast.  A null text is
    empty.  Repeated rows each stay.
    """
    known = F.broadcast(template_grams(docs.sparkSession, phrases, templates))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    # The pair in front is null and matches nothing: it carries texts without any match.
    pairs = F.concat(F.array(F.lit(None).cast("long")), _grams(F.col("words")))
    places = rows.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode(pairs).alias("place", "gram"))
    hits = places.join(known, "gram", "left").where("place = 0 or template is not null")
    by_text = ["row", "id", "n_words", "template", "label", "exact", "size"]
    votes = (hits.groupBy(*by_text, (F.col("place") - 1 - F.col("offset")).cast("long").alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, offset)")).alias("seen")))
    before = F.lag("diagonal").over(Window.partitionBy("row", "template").orderBy("diagonal"))
    fresh = F.col("exact") | before.isNull() | (F.col("diagonal") - before > DRIFT)
    spans = (votes.withColumn("fresh", fresh).withColumn("span", F.sum(F.col("fresh").cast("int")).over(
                 Window.partitionBy("row", "template").orderBy("diagonal")))
             .groupBy(*by_text, "span").agg(F.min("diagonal").alias("first_word"), F.bit_count(F.bit_or("seen")).alias("votes")))
    found = F.struct("label", "exact", "first_word", (F.col("votes") / F.col("size")).alias("share"))
    return (spans.groupBy("row", "id", "n_words").agg(F.collect_list(F.when(F.col("template").isNotNull(), found)).alias("spans"))
            .select(F.col("id").alias(id_col), "n_words", "spans"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases of every document, where they stand, and the labels of all license texts found."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["exact"] & (s["share"] == 1))
    every = F.filter("spans", lambda s: F.when(s["exact"], s["share"] == 1).otherwise(s["share"] >= ENOUGH))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names(every).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
