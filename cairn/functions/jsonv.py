"""JSON typing on top of Spark's Variant type.

Request bodies and stored documents are parsed once with ``try_parse_json``
and inspected with ``variant_get`` / ``schema_of_variant``, all JVM-side.  A
value counts as a JSON string only when its variant type is STRING: Spark's
casts would otherwise turn ``5`` into ``"5"``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One JSON string literal, written with possessive quantifiers so that long
# strings never recurse inside the regex engine.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# An object or array holding no nested object or array.
INNERMOST_CONTAINER = r"\{[^{}\[\]]*\}|\[[^{}\[\]]*\]"
# Nesting handled natively; deeper documents are checked by the Python decoder.
NATIVE_DEPTH = 12

# A whole number that no double equals, so that only its own digits spell it.
END = 918273645546372819

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def vtype(v: Column) -> Column:
    """Variant type name of a scalar: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID; NULL for containers.

    Containers never reach ``schema_of_variant``, which walks a value to its
    full depth.
    """
    return F.schema_of_variant(F.when(~is_json_object(v) & ~is_json_array(v), v))


def is_json_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_json_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_json_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_json_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*INTEGER_TYPES), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def is_present(v: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def field(v: Column, key: str) -> Column:
    """The value under ``key`` of an object variant, SQL NULL when absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def string_field(v: Column, key: str) -> Column:
    """The value under ``key`` when it is a JSON string, else NULL."""
    x = field(v, key)
    return F.when(is_json_string(x), F.try_variant_get(x, "$", "string"))


def typed_value(x: Column, kind: str) -> Column:
    """``x`` as a string / bigint / double only when its JSON type matches, else NULL."""
    if kind == "string":
        return F.when(is_json_string(x), F.try_variant_get(x, "$", "string"))
    if kind == "bigint":
        return F.when(is_json_integer(x), F.try_variant_get(x, "$", "bigint"))
    if kind == "double":
        return F.when(is_json_number(x), F.try_variant_get(x, "$", "double"))
    raise ValueError(kind)


def structure_residue(text: Column) -> Column:
    """What is left of JSON text once strings, whitespace and nested containers are folded.

    A text holding exactly one object or array of depth <= NATIVE_DEPTH folds
    to ``"0"``; trailing content survives the folding.
    """
    t = F.regexp_replace(text, STRING_LITERAL, '""')
    t = F.regexp_replace(t, r"[ \t\n\r]+", "")
    for _ in range(NATIVE_DEPTH):
        t = F.regexp_replace(t, INNERMOST_CONTAINER, "0")
    return t


def _holds_object(text):
    if text is None:
        return None
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@F.pandas_udf(T.BooleanType())
def _python_single_object(texts: pd.Series) -> pd.Series:
    return texts.map(_holds_object)


def single_object_flags(text: Column, parsed: Column, residue: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    ``parsed`` is ``try_parse_json(text)`` and ``residue`` is
    ``structure_residue(text)``.  Documents nested deeper than the native
    folding are decided by Python's decoder; only those rows cross to Python.
    """
    deep = parsed.isNotNull() & residue.rlike(r"[{\[]")
    native = parsed.isNotNull() & is_json_object(parsed) & (residue == "0")
    fallback = _python_single_object(F.when(deep, text))
    return F.when(deep, F.coalesce(fallback, F.lit(False))).otherwise(F.coalesce(native, F.lit(False)))


def is_single_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, with nothing after it."""
    parsed, residue = F.try_parse_json(text), structure_residue(text)
    plain = parsed.isNotNull() & residue.rlike(r'^(""|true|false|null|-?[0-9][0-9.eE+-]*)$')
    return F.coalesce(plain, F.lit(False)) | single_object_flags(text, parsed, residue)


@F.pandas_udf(T.BooleanType())
def _settled(unsure: pd.Series, known: pd.Series) -> pd.Series:
    """``known``, but Python's own answer where an unsure text is given."""
    left = unsure.notna()
    return known.mask(left, unsure[left].map(_holds_object)) if left.any() else known


def is_single_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    The text is parsed once, as the first item of an array that ends in
    ``END``.  That number is the second item only if the text holds one value
    and nothing after it.  Texts that contain the number themselves, or parse
    only outside of the array (at the parser's nesting limit), go to Python.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{END}]")))
    second = F.try_variant_get(listed, "$[1]", "variant")
    # A string of these digits, written with escapes, is no number.
    alone = F.coalesce(F.when(F.try_variant_get(listed, "$[1]", "bigint") == END, F.schema_of_variant(second) == "BIGINT"), F.lit(False))
    opens = F.coalesce(text.rlike(r"\A[ \t\n\r]*+\{"), F.lit(False))
    unsure = opens & (text.contains(str(END)) | (~alone & F.try_parse_json(text).isNotNull()))
    return _settled(F.when(unsure, text), opens & alone)
