"""Stored documents are sent to Python and rewritten only where redaction changes them."""

import json

from pyspark.sql import functions as F

from cairn.functions import payload


def test_documents_change_only_where_redaction_does():
    # Payloads made up for the test.
    done = {"eventData": {"password": "[REDACTED]", "note": "x" * 100 + "...", "in": {"apiKey": "[REDACTED]"}}, "token": "kept"}
    assert payload.redact_document(json.dumps(done)) is None
    later = {"batchMetadata": {"a": 1}, "events": [{"eventData": {"a": 2}}, 5, {"eventData": {"b": {"Email": ["x"]}}}]}
    assert json.loads(payload.redact_document(json.dumps(later)))["events"][2] == {"eventData": {"b": {"Email": "[REDACTED]"}}}
    assert payload.redact_in_place({"a": {"note": "y" * 101}}) and not payload.redact_in_place({"a": {"note": "y" * 100}})


def test_keys_are_searched_as_plain_text(spark):
    texts = ['{"a":1}', '{"PassPhrase":1}', '{"xCVVx":1}', '{"a":"\\n"}', '{"a":"' + "z" * 101 + '"}', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    need = rows.select("id", payload.needs_redaction(F.col("text")).alias("need"))
    assert {r.id: r.need for r in need.collect()} == {0: False, 1: True, 2: True, 3: True, 4: True, 5: False}
    assert "password|" not in need._jdf.queryExecution().optimizedPlan().toString()
