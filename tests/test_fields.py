import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.operators.filters import filter_named
from landfall.sources.delimited import parse_lines, records
from tests import brute

# Made-up extract lines: quoted separators, escaped quotes, a record split by a quoted newline,
# a header-like comment, trailing separators, a blank and a whitespace-only line.
DIRTY = [
    "1;a;X", '2;"b;c";X', '3;"say ""hi""";Y', "4;short", "5;x;X;extra", "", "6;;X", '7;""; X', '8;"two',
    'lines";X', "#9;h;X", "10;t;", "11;t;X;", "   ", "12;b\\s;X",
]


def lines_frame(spark, lines):
    return spark.createDataFrame([(i + 1, 1, i + 1, l) for i, l in enumerate(lines)],
                                 "line_id bigint, file_id bigint, line_no bigint, line string")


def test_dirty_file_counts(spark):
    parsed = parse_lines(lines_frame(spark, DIRTY))
    kept = records(parsed, ["id", "n", "LINE_TYPE"])
    assert parsed.filter("blank").count() == 2
    assert parsed.filter("not blank and n_fields != 3").count() == 5
    assert sorted(r.id for r in kept.collect()) == sorted(["1", "2", "3", "6", "7", "#9", "10", "12"])
    # The count does not depend on the projection.
    assert kept.count() == 8 and kept.select("id").count() == 8
    r3 = filter_named(kept, "R3")
    assert sorted(r.id for r in r3.collect()) == sorted(["1", "2", "6", "#9", "12"])
    values = {r.id: (r.n, r.LINE_TYPE) for r in kept.collect()}
    assert values["2"] == ("b;c", "X") and values["3"] == ('say "hi"', "Y") and values["7"] == (None, " X")


FIELD_CHARS = st.sampled_from(list('ab ;"|\r\t') + ["é", " "])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(FIELD_CHARS, max_size=12), min_size=1, max_size=25))
def test_tokenizer_matches_scanner(spark, lines):
    for sep in (";", "|"):
        parsed = parse_lines(lines_frame(spark, lines), sep).orderBy("line_id").collect()
        for row, line in zip(parsed, lines):
            text = brute.strip_cr(line)
            if brute.is_blank(text):
                assert row.blank
                continue
            expect = brute.split_fields(text, sep)
            assert list(row.tokens) == expect, (line, sep)


def test_values_match_scanner(spark):
    raw = ['"a"', '"a""b"', '"a"b', '"open', 'x"y', '""', "", '"a"";b', "  ", '"c""']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i int, t string")
    from landfall.functions.fields import field_value

    got = [r.v for r in df.select("i", field_value(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [brute.value(r) for r in raw]


def test_pipe_separator_keeps_semicolons(spark):
    kept = records(parse_lines(lines_frame(spark, ["a;b|c", "x|y|z"]), "|"), ["A", "B"])
    assert [(r.A, r.B) for r in kept.collect()] == [("a;b", "c")]


def test_printable_ascii_roundtrip(spark):
    lines = [string.printable.replace("\n", "")[:40]]
    parsed = parse_lines(lines_frame(spark, lines)).first()
    assert list(parsed.tokens) == brute.split_fields(brute.strip_cr(lines[0]), ";")
