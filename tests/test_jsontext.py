"""Original text of records, and the density of equal delays."""

import json

from pyspark.sql import functions as F

from skyway.functions.jsontext import element_text, json_value_key, original_text


def test_element_text_keeps_spelling_and_white_space():
    page = ' {"x": [1, {"B": 2}], "A" : {"é": null, "B":\n[ {"k" : 1.0},{"k":"]\\"}"} ] }}'
    assert [element_text(page, ["A", "B"], i) for i in range(3)] == ['{"k" : 1.0}', '{"k":"]\\"}"}', None]
    assert element_text('{"A": {"B": { "k": 1 }}}', ["A", "B"], 0) == '{ "k": 1 }'
    assert element_text('{"A": 1}', ["B"], 0) is None and element_text("", ["B"], 0) is None


def test_numbers_are_equal_however_they_are_written(spark):
    groups = [["1", "1.0", "1e0", "10E-1", "0.1e+1"], ["[100, \"1e2\"]", "[1e2,\"1e2\"]"], ["[100,\"100\"]"], ["10000000000", "1e10"],
              ["-0.0015", "-1.5e-3"], ["0", "0e5", "-0.0"], ["1e-30"], ["1e300"], ["2e300"], ["\"1.0\""], ["\"a\\\"1e0\""], ["\"a\\\"1\""],
              ["{\"a\":-2.50e1,\"b\":\"x\"}", "{\"b\": \"x\", \"a\": -25}"]]
    rows = spark.createDataFrame([(i, t) for i, group in enumerate(groups) for t in group], "value int, text string")
    keys = rows.select("value", json_value_key(F.col("text")).alias("key")).distinct().collect()
    assert len(keys) == len({r["key"] for r in keys}) == len(groups)


def test_parsed_text_changes_no_key(spark):
    texts = ['{"b":"x","a":{"c":"1"}}', '{"a":{"c":"1"},"b":"x"}', '{"a":{"c":1},"b":"x"}', '{"a":{"c":1},"b":"x","d":5}', '{"b":{"k":"v"},"e":5}',
             '{"b":["x","y","z"],"ab":"c"}', '{"b":[5],"":""}', '{ "b":"x"}', '{"b":"x","b":"y"}', '{"b":"\\"","a":{}}', '{"b":null}', "no JSON", None]
    text = F.col("value")
    parsed = F.from_json(text, "a struct<c: string>, b string")
    rows = spark.createDataFrame(texts, "string").select(text, parsed.alias("parsed"))
    found = rows.select(json_value_key(text).alias("slow"), json_value_key(text, F.col("parsed")).alias("fast")).collect()
    assert [r["fast"] for r in found] == [r["slow"] for r in found] and found[0]["fast"] == found[1]["fast"] != found[2]["fast"]


def test_letters_of_several_bytes_change_no_key(spark):
    texts = ['{"a":"Köln","b":"東京"}', '{"b":"東京","a":"Köln"}', '{"a":"Köln","b":"東京","c":null}', '{"a":"Köln","b":12}']
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("parsed", F.from_json("text", "a string, b string"))
    found = rows.select(json_value_key(F.col("text")).alias("slow"), json_value_key(F.col("text"), F.col("parsed")).alias("fast")).collect()
    assert [r["slow"] for r in found] == [r["fast"] for r in found]
    assert found[0] == found[1] and len({r["fast"] for r in found}) == 3


def test_documents_are_read_in_small_batches(spark):
    pages = spark.createDataFrame([('{"A": [{"k" : 1}]}', 0)], "body string, position int")
    found = pages.select(original_text(F.col("body"), "$.A", F.col("position")).alias("text"))
    assert found.first()["text"] == '{"k" : 1}' and "Arrow" not in found._jdf.queryExecution().executedPlan().toString()
