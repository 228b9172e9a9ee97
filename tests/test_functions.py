"""Scalar helpers: strict number parsing, JSON field kinds, time arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dryline.functions import json as J
from dryline.functions.numeric import DECIMAL_PATTERN, decimal_text_to_double
from dryline.functions.time import floor_to, utc_weekday
from dryline.operators.eventlog import js_number_text

# made-up payload texts for the test, covering the odd forms seen on feeds
PAYLOADS = ["61.", ".5", "+5", "-0", "1e5", "1E+05", "1.e5", ".e5", "e5", "1e", "+", "-", ".",
            "", "  7 ", "\t8\r\n", "nan", "NaN", "Infinity", "-inf", "0x1A", "0x1p3", "12d",
            "12f", "1,5", "١٢", "1e999", "--1", "1-", "1.2.3", "+.5", "5e-3"]


def test_decimal_parsing_equals_the_pattern(spark):
    df = spark.createDataFrame([(c,) for c in PAYLOADS], "t string")
    got = {r.t: r.v for r in df.select("t", decimal_text_to_double(F.col("t")).alias("v"))
           .collect()}
    for c in PAYLOADS:
        s = c.strip(" \t\r\n")
        exp = None
        if re.fullmatch(DECIMAL_PATTERN.strip("^$"), s):
            v = float(s)
            exp = v if abs(v) != float("inf") else None
        assert got[c] == exp, c


def test_json_kinds_and_truthiness(spark):
    body = '{"n": 1.5, "i": 0, "s": "x", "e": "", "z": null, "b": false, "o": {"k": 1}, "a": [1]}'
    df = spark.createDataFrame([(body,)], "body string").withColumn("_v", J.parse_body())
    fields = ["n", "i", "s", "e", "z", "b", "o", "a", "missing"]
    row = df.select(*[J.json_kind("_v", f).alias("k_" + f) for f in fields],
                    *[J.json_truthy("_v", f).alias("t_" + f) for f in fields]).first()
    assert [row["k_" + f] for f in fields] == ["number", "number", "string", "string", "null",
                                               "boolean", "object", "array", "missing"]
    assert [row["t_" + f] for f in fields] == [True, False, True, False, False, False, True,
                                               True, None]


def test_js_number_text(spark):
    df = spark.createDataFrame([(120.0,), (58.3,), (1e7,), (0.0001,), (-2.5,), (1e25,), (1e300,), (1e-7,),
                                (-0.5,), (-0.0,), (1.5e-7,), (123456789012.5,), (1e20,), (-1.25e-5,),
                                (1.2345e22,)], "v double")
    got = [r.t for r in df.select(js_number_text(F.col("v")).alias("t")).collect()]
    assert got == ["120", "58.3", "10000000", "0.0001", "-2.5", "1e+25", "1e+300", "1e-7",
                   "-0.5", "0", "1.5e-7", "123456789012.5", "100000000000000000000", "-0.0000125",
                   "1.2345e+22"]


def test_time_buckets_are_utc(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-03-02 22:30:00+00:00' AS ts")
    row = df.select(floor_to("ts", 8 * 3600, 6 * 3600).alias("shift"),
                    utc_weekday("ts").alias("wd")).first()
    assert row.shift.hour == 22 and row.wd == 1
