"""IP address text validation as regular expressions (IPv4 dotted quad, IPv6 text)."""

from pyspark.sql import Column

# IPv4: four decimal parts 0-255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"

# IPv6 text forms of RFC 4291 section 2.2 (hextets, one "::", optional
# dotted IPv4 tail), with an optional "%scope" zone suffix.
_H = r"[0-9A-Fa-f]{1,4}"
_LS32 = rf"(?:{_H}:{_H}|{IPV4})"
IPV6 = "(?:" + "|".join([
    rf"(?:{_H}:){{6}}{_LS32}",
    rf"::(?:{_H}:){{5}}{_LS32}",
    rf"(?:{_H})?::(?:{_H}:){{4}}{_LS32}",
    rf"(?:(?:{_H}:){{0,1}}{_H})?::(?:{_H}:){{3}}{_LS32}",
    rf"(?:(?:{_H}:){{0,2}}{_H})?::(?:{_H}:){{2}}{_LS32}",
    rf"(?:(?:{_H}:){{0,3}}{_H})?::{_H}:{_LS32}",
    rf"(?:(?:{_H}:){{0,4}}{_H})?::{_LS32}",
    rf"(?:(?:{_H}:){{0,5}}{_H})?::{_H}",
    rf"(?:(?:{_H}:){{0,6}}{_H})?::",
]) + r")(?:%[^%/]+)?"

VALID_IP = rf"\A(?:{IPV4}|{IPV6})\z"


def is_valid_ip(col: Column) -> Column:
    """True when ``col`` is valid IPv4 or IPv6 address text."""
    return col.rlike(VALID_IP)
