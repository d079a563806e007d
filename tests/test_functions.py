import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from landfall.functions import (
    blank_to_null,
    date_to_timestamp,
    iso_string_to_date,
    normalize_text,
    parse_date,
    parse_double,
    parse_long,
    timestamp_to_date,
    trim_text,
)
from tests import brute


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_trim(spark, ansi):
    assert one_col(spark, [" a ", "\ta\r", "\x01a\x00", " a", " \t", None], trim_text) == [
        "a", "a", "a", " a", "", None,
    ]
    assert one_col(spark, [" \t", " a ", None, ""], blank_to_null) == [None, " a ", None, None]
    assert one_col(spark, [" \t", " a ", None], normalize_text) == [None, "a", None]


def test_parse_long(spark, ansi):
    good = ["+5", "-0", "9223372036854775807", "000014885308"]
    bad = ["1.0", "1e3", "1 000", "1L", "0x1F", "-", "9223372036854775808", "n/a", "5 ", None]
    assert one_col(spark, good + bad, parse_long) == [5, 0, 9223372036854775807, 14885308] + [None] * len(bad)


def test_parse_double(spark, ansi):
    vals = ["4,2", "1,234", "1e3", ".5", "5.", "1d", "0x1p3", "NaN", "-Infinity", "1e400",
            "1,234.5", "1 000", "nan", "inf", "abc", "12.5EUR", "-", None]
    out = one_col(spark, vals, parse_double)
    assert out[:7] == [4.2, 1.234, 1000.0, 0.5, 5.0, 1.0, 8.0]
    assert math.isnan(out[7]) and out[8] == -math.inf and out[9] == math.inf
    assert out[10:] == [None] * 8
    for v, o in zip(vals, out):
        b = brute.parse_double(v)
        assert (o is None and b is None) or (math.isnan(o) and math.isnan(b)) or o == b, v


def test_parse_date(spark, ansi):
    vals = ["2014-1-5", "14-01-01", "2014-02-30", "2014-13-45", "2014-00-00", "2014-01-01 10:20:30",
            "2014-01-01x", "01/02/2014", "20140101", "2014", "2014-01", "0000-00-00", "9999-12-32", None]
    out = one_col(spark, vals, parse_date)
    assert out == [
        dt.date(2014, 1, 5), dt.date(14, 1, 1), dt.date(2014, 3, 2), dt.date(2015, 2, 14), dt.date(2013, 11, 30),
        dt.date(2014, 1, 1), dt.date(2014, 1, 1), None, None, None, None, None, None, None,
    ]
    assert out == [brute.parse_date(v) for v in vals]
    assert one_col(spark, ["2014-01-01"], lambda c: parse_date(c, None)) == [None]


def test_date_conversions(spark, ansi):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "d date")
    rows = df.select(date_to_timestamp(F.col("d")).alias("ts")).collect()
    assert rows[0].ts == dt.datetime(2024, 2, 29) and rows[1].ts is None
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59),)], "t timestamp_ntz")
    assert ts.select(timestamp_to_date(F.col("t")).alias("d")).first().d == dt.date(2024, 3, 1)
    assert one_col(spark, ["2024-01-31", None], iso_string_to_date) == [dt.date(2024, 1, 31), None]


@pytest.mark.parametrize("bad", ["2014-02-30", "2014-1-5", "2014-01-01x"])
def test_iso_date_is_strict(spark, ansi, bad):
    with pytest.raises(Exception, match="ISO"):
        one_col(spark, [bad], iso_string_to_date)
