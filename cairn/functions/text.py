"""String helpers with the collector's exact text semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes (str.isspace()), as a Java regex class:
# ASCII \t \n \v \f \r, the separators \x1c-\x1f, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
PY_WHITESPACE = (r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def starts_with_any(col: Column, prefixes) -> Column:
    """True when ``col`` starts with one of ``prefixes`` (case-sensitive)."""
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | col.startswith(prefix)
    return cond
