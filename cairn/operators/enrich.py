"""Request enrichment: domains, tenant attribution, client IP, origin allow-list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.netaddr import is_valid_ip
from cairn.functions.text import strip_ws
from cairn.operators.joins import broadcast_if_small

FALLBACK_IP = "127.0.0.1"
SENTINEL_PREFIXES = ("unknown_", "unauthorized_", "error_")


def host_domain(host: Column) -> Column:
    """Host header up to its first ':', case kept; '' when missing."""
    return F.coalesce(F.substring_index(host, ":", 1), F.lit(""))


def origin_domain(origin: Column) -> Column:
    """Origin without 'http://'/'https://', cut before ':', lower-cased; '' when missing."""
    stripped = F.replace(F.replace(origin, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    return F.coalesce(F.lower(F.substring_index(stripped, ":", 1)), F.lit(""))


def normalize_domains(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", host_domain(F.col("host")).alias("host_domain"),
                           origin_domain(F.col("origin")).alias("origin_domain"))


def _directory(domains: DataFrame) -> DataFrame:
    """One row per domain (the directory promises unique domains; this guards joins)."""
    return broadcast_if_small(
        domains.dropDuplicates(["domain"]).select(
            F.col("domain").alias("_dir_domain"), F.col("client_id").alias("_dir_client"),
            F.col("lookup_failed").alias("_dir_failed"), F.lit(True).alias("_dir_hit")))


def with_attribution(requests: DataFrame, domains: DataFrame, key: str = "host") -> DataFrame:
    """Add ``domain`` and ``client_id`` to each request; no request is dropped.

    ``key="host"`` attributes by the Host header, as the collector does;
    ``key="site_id"`` matches the body's site identifier instead (it must be a
    decoded column).  The directory is broadcast after a size check.
    """
    dom = host_domain(F.col("host")) if key == "host" else F.coalesce(F.col("site_id"), F.lit(""))
    df = requests.withColumn("domain", dom)
    df = df.join(_directory(domains), F.col("domain") == F.col("_dir_domain"), "left")
    hit = F.coalesce(F.col("_dir_hit"), F.lit(False))
    client = (F.when(hit & F.coalesce(F.col("_dir_failed"), F.lit(False)), F.concat(F.lit("error_"), F.col("domain")))
              .when(hit & F.col("_dir_client").isNotNull(), F.col("_dir_client"))
              .when(hit, F.concat(F.lit("unknown_"), F.col("domain")))
              .otherwise(F.concat(F.lit("unauthorized_"), F.col("domain"))))
    return df.withColumn("client_id", client).drop("_dir_domain", "_dir_client", "_dir_failed", "_dir_hit")


def attribute_clients(requests: DataFrame, domains: DataFrame, key: str = "host") -> DataFrame:
    return with_attribution(requests, domains, key).select("request_id", "domain", "client_id")


def is_sentinel(client_id: Column) -> Column:
    """True for the attribution sentinels ``unknown_*``, ``unauthorized_*``, ``error_*``."""
    cond = F.lit(False)
    for prefix in SENTINEL_PREFIXES:
        cond = cond | client_id.startswith(prefix)
    return cond


def first_forwarded(xff: Column) -> Column:
    """First X-Forwarded-For entry, stripped; NULL when the header is missing or empty."""
    return F.when(xff.isNotNull() & (xff != ""), strip_ws(F.substring_index(xff, ",", 1)))


def storage_ip(xff: Column, peer: Column) -> Column:
    """Validated client IP for storage; invalid text becomes 127.0.0.1."""
    candidate = F.coalesce(first_forwarded(xff), peer)
    return F.when(F.coalesce(is_valid_ip(candidate), F.lit(False)), candidate).otherwise(F.lit(FALLBACK_IP))


def limiter_ip(xff: Column, real_ip: Column, peer: Column) -> Column:
    """Unvalidated client IP the rate limiter keys on."""
    real = F.when(real_ip.isNotNull() & (real_ip != ""), real_ip)
    return F.coalesce(first_forwarded(xff), real, peer)


def resolve_client_ip(requests: DataFrame) -> DataFrame:
    c = F.col
    return requests.select(
        "request_id",
        storage_ip(c("x_forwarded_for"), c("peer_ip")).alias("storage_ip"),
        limiter_ip(c("x_forwarded_for"), c("x_real_ip"), c("peer_ip")).alias("limiter_ip"))


def split_by_origin(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Decision per request: 'no_origin', 'allowed' (on the allow-list) or 'denied'."""
    allow = broadcast_if_small(domains.select(F.col("domain").alias("_allowed")).dropDuplicates())
    df = requests.select("request_id", origin_domain(F.col("origin")).alias("origin_domain"))
    df = df.join(allow, F.col("origin_domain") == F.col("_allowed"), "left")
    decision = (F.when(F.col("origin_domain") == "", F.lit("no_origin"))
                .when(F.col("_allowed").isNotNull(), F.lit("allowed"))
                .otherwise(F.lit("denied")))
    return df.select("request_id", "origin_domain", decision.alias("decision"))


def allowed_and_denied(requests: DataFrame, domains: DataFrame):
    """The allowed and the denied requests as two frames (semi and anti joins)."""
    allow = broadcast_if_small(domains.select(F.col("domain").alias("_allowed")).dropDuplicates())
    keyed = requests.withColumn("_origin_domain", origin_domain(F.col("origin")))
    cond = F.col("_origin_domain") == F.col("_allowed")
    allowed = keyed.join(allow, cond, "left_semi").drop("_origin_domain")
    denied = keyed.join(allow, cond, "left_anti").drop("_origin_domain")
    return allowed, denied
