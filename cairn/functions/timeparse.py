"""ISO-8601 event-time parsing, matching the collector's accepted forms.

Accepted: a date ``YYYY-MM-DD``, ``YYYYMMDD``, ``YYYY-Www-D`` or ``YYYYWwwD``,
alone (midnight) or followed by ``T`` or a space and a time ``HH``, ``HH:MM``,
``HH:MM:SS``, ``HHMM`` or ``HHMMSS`` (a fraction of any length may follow the
seconds and is truncated to microseconds), then optionally ``Z`` or an offset
``+HH:MM``/``-HH:MM``/``+HHMM``/``-HHMM``.  Text without an offset is UTC.
Everything is evaluated with built-in expressions: a regex splits the text,
``try_to_date`` validates calendar dates, arithmetic on microseconds applies
the time and offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = (
    r"\A(\d{4})(?:-(\d{2})-(\d{2})|(\d{2})(\d{2})|-W(\d{2})-(\d)|W(\d{2})(\d))"
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:[.,](\d+))?)?|(\d{2})(?:(\d{2})(?:[.,](\d+))?)?)?"
    r"(Z|([+-])(\d{2}):?(\d{2}))?)?\z"
)


N_GROUPS = 20
# The accepted text rewritten as its capture groups joined by commas (a group
# that did not take part is empty), so one regex pass yields every part.
_GROUP_LIST = ",".join(f"${i}" for i in range(1, N_GROUPS + 1))


def _parts(text: Column) -> Column:
    return F.split(F.when(text.rlike(ISO_PATTERN), F.regexp_replace(text, ISO_PATTERN, _GROUP_LIST)), ",")


def parse_iso_timestamp(text: Column) -> Column:
    """UTC timestamp of an accepted ISO-8601 text, NULL for anything else."""
    parts = _parts(text)

    def _group(_, idx):
        g = F.element_at(parts, idx)
        return F.when(g != "", g)

    def _int(_, idx):
        return _group(None, idx).cast("int")

    ok = parts.isNotNull()
    year = _int(text, 1)
    month = F.coalesce(_int(text, 2), _int(text, 4))
    day = F.coalesce(_int(text, 3), _int(text, 5))
    week = F.coalesce(_int(text, 6), _int(text, 8))
    weekday = F.coalesce(_int(text, 7), _int(text, 9))

    calendar_date = F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    # ISO week dates: week 1 holds January 4th; weeks start on Monday.
    jan4 = F.try_to_date(F.format_string("%04d-01-04", year), "yyyy-MM-dd")
    jan4_iso_weekday = ((F.dayofweek(jan4) + 5) % 7) + 1
    week1_monday = F.date_sub(jan4, jan4_iso_weekday - 1)
    weeks_in_year = F.weekofyear(F.try_to_date(F.format_string("%04d-12-28", year), "yyyy-MM-dd"))
    week_date = F.when(
        (week >= 1) & (week <= weeks_in_year) & (weekday >= 1) & (weekday <= 7),
        F.date_add(week1_monday, (week - 1) * 7 + weekday - 1),
    )
    date = F.when(year >= 1, F.when(week.isNotNull(), week_date).otherwise(calendar_date))

    hour = F.coalesce(_int(text, 10), F.lit(0))
    minute = F.coalesce(_int(text, 11), _int(text, 14), F.lit(0))
    second = F.coalesce(_int(text, 12), _int(text, 15), F.lit(0))
    fraction = F.coalesce(_group(text, 13), _group(text, 16))
    micros = F.coalesce(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("long"), F.lit(0))
    sign = F.when(_group(text, 18) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.coalesce(_int(text, 19), F.lit(0))
    off_m = F.coalesce(_int(text, 20), F.lit(0))
    time_ok = (hour <= 23) & (minute <= 59) & (second <= 59) & (off_h <= 23) & (off_m <= 59)

    day_micros = F.unix_micros(F.to_timestamp(date))
    local_micros = day_micros + ((hour * 60 + minute) * 60 + second).cast("long") * 1_000_000 + micros
    utc_micros = local_micros - (sign * (off_h * 60 + off_m)).cast("long") * 60_000_000
    return F.when(ok & time_ok & date.isNotNull(), F.timestamp_micros(utc_micros))
