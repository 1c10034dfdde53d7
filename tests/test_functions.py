"""Column expressions: lenient integers, CSV fields, line clean-up and period text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.functions.keys import pad_month, partition_id, row_key, year_month
from portolan.functions.text import csv_fields, csv_tokens, integer_part, joined_text, lenient_int, strip_line

LENIENT_CASES = [
    ("07", 7), (" 5 ", 5), ("+3", 3), ("12.7", 12), ("-12.7", -12), ("12.", 12), (".5", None),
    ("1e3", None), ("1,000", None), ("", None), ("abc", None), ("N/A", None), ("2147483648", 2147483648),
    (None, None), ("-0", 0), ("99999999999999999999", None),
]


def test_lenient_int_bigint(spark):
    df = spark.createDataFrame([(t,) for t, _ in LENIENT_CASES], "t string")
    got = [r[0] for r in df.select(lenient_int("t", "bigint")).collect()]
    assert got == [v for _, v in LENIENT_CASES]


def test_lenient_int_range_of_int(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648",)], "t string")
    assert [r[0] for r in df.select(lenient_int("t", "int")).collect()] == [2147483647, None, -2147483648]


@pytest.mark.parametrize("line, fields", [
    ("a,b,c", ["a", "b", "c"]),
    (",a,", ["", "a", ""]),
    ("a,,b", ["a", "", "b"]),
    ('1,"1,234",x', ["1", "1,234", "x"]),
    ('"say ""hi""",2', ['say "hi"', "2"]),
    ('"",3', ["", "3"]),
    ("", [""]),
])
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_fields("line")).first()[0] == fields


def test_token_count_matches_fields(spark):
    df = spark.createDataFrame([('a,"b,c",d',)], "line string")
    assert df.select(F.size(csv_tokens("line"))).first()[0] == 3


def test_strip_line_removes_one_mark_and_one_return(spark):
    df = spark.createDataFrame([("﻿A,B\r",), ("A\r\r",), ("﻿﻿A",), ("plain",)], "line string")
    assert [r[0] for r in df.select(strip_line("line")).collect()] == ["A,B", "A\r", "﻿A", "plain"]


def test_period_text(spark):
    df = spark.createDataFrame([("2020", "1"), ("2020", "01"), ("2020", None), (None, None), ("2020", "123")],
                               "y string, m string")
    out = df.select(year_month(F.col("y"), F.col("m")), year_month(F.col("y"), F.col("m"), pad=True),
                    pad_month(F.col("m")), partition_id(F.col("y"), F.col("m")),
                    row_key(F.lit(3), F.col("m"), F.col("y"))).collect()
    assert [tuple(r) for r in out] == [
        ("2020-1", "2020-01", "01", "2020_1", "3_1_2020"),
        ("2020-01", "2020-01", "01", "2020_01", "3_01_2020"),
        ("2020", "2020-", "", "2020", "3_2020"),
        ("", "", "", "", "3"),
        ("2020-123", "2020-123", "123", "2020_123", "3_123_2020"),
    ]


def test_plain_lines_and_numbers_skip_regular_expressions(spark):
    lines = spark.createDataFrame([("a,,7,",), ("",), (",",), ('a,"b,c",""',), (None,)], "line string")
    assert [r[0] for r in lines.select(csv_tokens("line")).collect()] == [["a", "", "7", ""], [""], ["", ""], ["a", '"b,c"', '""'], None]
    numbers = spark.createDataFrame([("007",), ("-7.9",), (" 7 ",), ("7x",), ("",), (None,)], "n string")
    assert [r[0] for r in numbers.select(integer_part("n")).collect()] == ["007", "-7", "7", "", "", None]


def test_joined_text_sorts_as_its_parts_do(spark):
    parts = [None, "", "\0", "\0\1", "\1", "a", "a\0", "a\0b", "a\1", "aa", "b", "\u00e9", "\U0001f600"]
    rows = spark.createDataFrame([(a, b) for a in parts for b in parts], "a string, b string")
    got = rows.orderBy(joined_text("a", "b")).collect()
    assert got == rows.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()).collect()
    assert rows.select(joined_text("a", "b")).distinct().count() == len(parts) ** 2
