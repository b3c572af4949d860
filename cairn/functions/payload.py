"""Payload redaction and payload-size measurement.

Both need recursion over arbitrary JSON, which expressions cannot do.  The
operators therefore decide natively which payloads can be passed through
untouched, and send only the remaining ones to these Arrow-batched helpers.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings that mark a key as sensitive; matched against the lower-cased key.
SENSITIVE_KEY_PARTS = (
    "password", "pwd", "pass", "secret", "token", "key", "email", "mail", "phone",
    "tel", "ssn", "social", "credit", "card", "cvv", "cvc", "billing",
)
REDACTED = "[REDACTED]"
MAX_STRING_CHARS = 100
MAX_PAYLOAD_BYTES = 10_000

# Python's default JSON text is at most this many times longer than Spark's
# compact UTF-8 text of the same value (", " and ": " separators, \uXXXX escapes
# of non-ASCII, "1.0" printed where the variant prints "1").
_SIZE_BOUND_FACTOR = 3


_SENSITIVE = re.compile("|".join(SENSITIVE_KEY_PARTS))


def redact_in_place(payload: dict) -> bool:
    """Redact a payload object in place (see :func:`needs_redaction` for the rule); True if that changed it.

    Objects still to visit wait in a list, so nesting costs no call stack.
    """
    waiting, changed = [payload], False
    while waiting:
        level = waiting.pop()
        new = {key: REDACTED for key in level if _SENSITIVE.search(key.lower())}
        new |= {k: v[:MAX_STRING_CHARS] + "..." for k, v in level.items()
                if isinstance(v, str) and len(v) > MAX_STRING_CHARS and k not in new}
        changed = changed or any(level[k] != v for k, v in new.items())
        level.update(new)
        waiting += [v for v in level.values() if isinstance(v, dict)]
    return changed


def redact_object(payload: dict) -> dict:
    """The payload object itself, redacted in place."""
    redact_in_place(payload)
    return payload


def redact_text(text):
    """Redact the JSON text of one payload; non-objects pass unchanged."""
    if text is None:
        return None
    value = json.loads(text)
    if not isinstance(value, dict):
        return text
    return json.dumps(redact_object(value), ensure_ascii=False, separators=(",", ":"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def redact_texts_udf(texts: pd.Series) -> pd.Series:
    """Vectorised redaction of arrays of payload texts."""
    return texts.map(lambda arr: None if arr is None else [redact_text(t) for t in arr])


def redact_document(text):
    """The JSON text of a stored event with its payloads redacted, or None when nothing changes."""
    if text is None:
        return None
    doc = json.loads(text)
    children = doc.get("events")
    holders = [doc, *(c for c in children if isinstance(c, dict))] if isinstance(children, list) else [doc]
    parts = [doc.get("batchMetadata"), *(h.get("eventData") for h in holders)]
    changed = [redact_in_place(part) for part in parts if isinstance(part, dict)]
    return json.dumps(doc, ensure_ascii=False, separators=(",", ":")) if any(changed) else None


@F.pandas_udf(T.StringType())
def redact_documents_udf(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`redact_document`."""
    return texts.map(redact_document)


def needs_redaction(text: Column) -> Column:
    """True unless the payload text certainly needs no change.

    A payload is left as it is only when its lower-cased text contains none of
    the sensitive substrings anywhere, carries no escape sequences, and has no
    run of more than 100 characters between quotes.  Anything else goes to
    :func:`redact_texts_udf`, which applies the exact rule.
    """
    lowered = F.lower(text)
    named = reduce(or_, (lowered.contains(part) for part in SENSITIVE_KEY_PARTS))
    return text.isNotNull() & (
        named | text.contains("\\") | text.rlike(f'"[^"]{{{MAX_STRING_CHARS + 1},}}')
    )


def python_json_size(value) -> int:
    """Bytes of Python's default ``json.dumps`` text of ``value``."""
    return len(json.dumps(value).encode("utf-8"))


def max_payload_size(body):
    """Largest Python-JSON size among the envelope's and children's eventData objects."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    sizes = [0]
    data = doc.get("eventData")
    if isinstance(data, dict):
        sizes.append(python_json_size(data))
    children = doc.get("events")
    if isinstance(children, list):
        for child in children:
            if isinstance(child, dict) and isinstance(child.get("eventData"), dict):
                sizes.append(python_json_size(child["eventData"]))
    return max(sizes)


@F.pandas_udf(T.LongType())
def max_payload_size_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(max_payload_size).astype("Int64")


def payload_may_exceed(compact_json: Column) -> Column:
    """False when the payload certainly serialises within the byte limit."""
    return F.coalesce(F.octet_length(compact_json) * _SIZE_BOUND_FACTOR > MAX_PAYLOAD_BYTES, F.lit(False))
