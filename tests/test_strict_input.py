"""Text that is nearly right: parsers must reject it, or read it in linear time. All values are made up."""

import time

import pytest
from pyspark.sql import functions as F

from eventide.functions.behavior_json import decode_behavior
from eventide.functions.parsing import split_drop_trailing, strict_int, strict_long
from eventide.sinks.jdbc import upsert_statement
from eventide.sources.jdbc import behavior_query

GOOD = '{"user_id":1,"item_id":2,"category_id":3,"behavior":"pv","ts":4}'


def test_a_message_is_exactly_one_json_object(spark):
    cases = {
        GOOD: True,
        f" {GOOD}\n": True,
        GOOD.replace("}", ',"extra":1,"more":[1,2]}'): True,
        GOOD + " trailing": False,
        GOOD + GOOD: False,
        f"{GOOD},{GOOD}": False,
        f"[{GOOD}]": False,
        GOOD.replace(":1,", ':"1",'): True,
        GOOD.replace(":1,", ':"1\\n",'): False,
        "": False,
    }
    rows = [(text.encode(), ok) for text, ok in cases.items()] + [(GOOD.replace("pv", "p?").encode().replace(b"?", b"\xff"), False)]
    decoded = decode_behavior(spark.createDataFrame(rows, "value binary, expected boolean")).select("value", "expected", "_ok").collect()
    assert len(decoded) == len(rows)
    assert [bytes(r.value) for r in decoded if bool(r._ok) != r.expected] == []


@pytest.mark.parametrize("parse", [strict_long, strict_int])
def test_integers_end_where_the_text_ends(spark, parse):
    cases = {"12": 12, "-7": -7, "12\n": None, "12\r": None, " 12": None, "+1": None, "": None, "9" * 30: None}
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select("text", parse("text").alias("n")).collect()
    assert {r.text: r.n for r in rows} == cases


def test_trailing_separators_take_linear_time(spark):
    line = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit(" "), 200_000), F.lit("b"), F.repeat(F.lit(" "), 200_000)).alias("t"))
    parts = line.select(split_drop_trailing("t", r"\s+").alias("parts"))
    parts.collect()
    began = time.perf_counter()
    assert parts.first().parts == ["a", "b"]
    assert time.perf_counter() - began < 5


def test_statements_fit_the_database():
    mysql, other = "jdbc:mysql://host/db", "jdbc:postgresql://host/db"
    assert "`timestamp`" in behavior_query(mysql, "user_behavior")
    assert '"timestamp"' in behavior_query(other, "user_behavior")
    assert "ON DUPLICATE KEY UPDATE" in upsert_statement(mysql, "t", "s", "k", ["k", "v"]).upper()
    assert "MERGE" in upsert_statement(other, "t", "s", "k", ["k", "v"]).upper()
