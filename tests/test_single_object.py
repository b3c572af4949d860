"""Which stored texts count as exactly one JSON object."""

from pyspark.sql import functions as F

from cairn.functions import jsonv

END = str(jsonv.END)
ESCAPED = "\\u0039" + END[1:]
# Texts made up for the test, some of them malformed on purpose.
TEXTS = {
    '{}': True, ' {"a": [1, {"b": "}"}]}\n': True, '{"a":1,"a":2}': True, '{"a":' * 40 + '1' + '}' * 40: True,
    '{"a":' * 990 + '1' + '}' * 990: True, '{"a":"' + END + '"}': True, '{"a":' + END + '}': True,
    '': False, '[]': False, '5': False, 'null': False, '{': False, '{}}': False, '{}]': False, '{} {}': False, '{},{}': False,
    '{} x': False, '{},': False, '{"a":"': False, '{"a":1,}': False, '{},' + END + '] ': False, '{},"' + ESCAPED + '"] ': False,
    '{},' + END + '.0]': False, '{},9.18273645546372819e17]': False, "{'a':1}": False,
}


def test_exactly_one_object(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    got = {r.text: r.ok for r in rows.withColumn("ok", jsonv.is_single_object(F.col("text"))).collect()}
    assert got == TEXTS | {None: False}


def test_the_check_parses_without_rewriting_the_text(spark):
    rows = spark.range(1).select(jsonv.is_single_object(F.col("id").cast("string")).alias("ok"))
    assert "regexp_replace" not in rows._jdf.queryExecution().optimizedPlan().toString()
