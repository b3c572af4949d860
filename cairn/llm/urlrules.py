"""Judge URLs by allow and block rules on hosts and path prefixes.

A host is written with its labels reversed (``net.example.www.``), so all
subdomains of a rule's host form one interval of sorted keys.  Keys are cut
into ranges of about equal size, a rule is sent to every range its interval
meets, and each range is swept in order with a stack of the rules around the
current key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.frames import bound_batches

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLES_PER_RANGE = 32

# Rules of the page filter: verdict, host, path.
PAGE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _range_bounds(pages: DataFrame, ranges: int) -> list[str]:
    """Keys that cut ``pages`` into ranges, from an evenly hashed sample of a fixed number of rows a range."""
    sample = pages.orderBy("spread", "key").limit(ranges * SAMPLES_PER_RANGE).select("key").collect()
    keys = sorted(row[0] for row in sample)
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def _dealt(bounds: list[str]):
    """Give each row its range: rules go to all they meet, pages of a key that fills several ranges to one of these."""
    def run(batches):
        for batch in batches:
            rows, ranges = [], []
            for i, (key, is_page, spread) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "is_page", "spread")))):
                first = bisect_left(bounds, key)
                if is_page:
                    found = [first + spread % (bisect_right(bounds, key) - first + 1)]
                else:
                    found = range(first, bisect_left(bounds, key[:-1] + "/") + 1)  # "/" follows "."
                ranges.extend(found)
                rows.extend([i] * len(found))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns, pa.array(ranges, pa.int32())],
                                             names=[*batch.schema.names, "range"])
    return run


def _longest(stack: list, path: str):
    """The longest rule on the stack whose path begins ``path``, as (length, host, rule path, verdict)."""
    best = (-1, "", "", None)
    for host, rules, sizes in (level[1:] for level in stack):
        for size in sizes:
            rule = path[:size]
            if rule in rules and len(rule) == size:
                best = max(best, (len(host) + size, host, rule, rules[rule]))
                break
    return best


def _sweep(default: str):
    def run(batches):
        stack = []  # (key, host, {path: verdict}, path lengths, longest first) of each rule host around the current key
        place = None
        for batch in batches:
            out = []
            for where, key, is_page, row_id, host, path, verdict in zip(
                    *(batch[c].to_pylist() for c in ("range", "key", "is_page", "id", "host", "path", "verdict"))):
                if where != place:
                    place, stack = where, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_page:
                    length, rule_host, rule_path, found = _longest(stack, path)
                    out.append((row_id, host, path, None if length < 0 else rule_host + rule_path, found or default))
                    continue
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}, []))
                _, _, rules, sizes = stack[-1]
                rules[path] = max(verdict, rules.get(path, verdict))  # "block" follows "allow"
                if len(path) not in sizes:
                    sizes.append(len(path))
                    sizes.sort(reverse=True)
            cols = list(zip(*out)) or [()] * 5
            yield pa.record_batch([pa.array(cols[0], batch.schema.field("id").type), *(pa.array(c, pa.string()) for c in cols[1:])],
                                  names=["id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, host, path, the rule that decides and the verdict.

    ``rules`` holds (verdict, host, path), verdict ``allow`` or ``block``.  A
    rule fits its host and all subdomains where the URL's path begins with its
    path; the longest (host and path together) decides, ``default`` where
    none fits.  Of equal rules with both verdicts, block holds.  Rules with a
    null are ignored.  A URL that is null or has no ``://`` has an empty host
    and path.  Repeated rows are judged each; other columns of ``pages`` are
    not read, so their names don't matter.
    """
    host, path = url_parts(F.col(url_col))
    urls = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                         F.shiftrightunsigned(F.xxhash64(id_col, url_col), 1).alias("spread"))
            .select(host_key(F.col("host")).alias("key"), F.lit(True).alias("is_page"), "id", "host", "path",
                    F.lit(None).cast("string").alias("verdict"), "spread"))
    id_type = urls.schema["id"].dataType
    known = (rules.select("verdict", "host", "path").dropna()
             .select(host_key(F.col("host")).alias("key"), F.lit(False).alias("is_page"), F.lit(None).cast(id_type).alias("id"),
                     "host", "path", "verdict", F.lit(0).cast("long").alias("spread")))
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = known.union(urls)
    dealt = bound_batches(both).mapInArrow(_dealt(_range_bounds(urls, ranges)), T.StructType([*both.schema.fields, T.StructField("range", T.IntegerType())]))
    swept = dealt.drop("spread").repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "key", "is_page")
    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict"))])
    return swept.mapInArrow(_sweep(default), schema).withColumnRenamed("id", id_col)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the page filter's rules on every crawled page."""
    rules = spark.createDataFrame(list(PAGE_RULES), "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
