"""Timestamp text formats used by exports and manifests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC; the fraction only when non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00")))


def as_timestamp(value) -> Column:
    """A literal timestamp (text like '2026-03-31 23:30:00' is read as UTC)."""
    return F.lit(value).cast("timestamp")
