"""Step-by-step conforming of text DataFrames, named decoders and code sheets read from files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from portolan.operators.conform import (
    add_missing_columns,
    coerce_code_table,
    conform,
    drop_extra_columns,
    normalize_headers,
    order_columns,
    union_conformed,
)
from portolan.plans.enrich import decode_country, decode_port, decode_trade_type
from portolan.schema import RAW_SCHEMA
from portolan.sources.code_sheets import load_code_sheets, read_code_sheet


def test_conform_binds_by_name_and_types_leniently(spark):
    # Columns reversed, one in lower case, one extra, most absent.
    df = spark.createDataFrame([("12.7", "X", "2020", "extra"), ("", " 3", "2020", None)],
                               "value string, TRDTYPE string, YEAR string, USASTATE string")
    out = conform(df)
    assert out.columns == RAW_SCHEMA.names
    rows = out.select("VALUE", "TRDTYPE", "YEAR", "DEPE").collect()
    assert [tuple(r) for r in rows] == [(12, "X", "2020", None), (None, " 3", "2020", None)]


def test_single_steps(spark):
    df = spark.createDataFrame([("1", "a")], "MONTH string, junk string")
    added = add_missing_columns(df)
    assert set(RAW_SCHEMA.names) <= set(added.columns)
    assert "junk" not in drop_extra_columns(added).columns
    assert order_columns(drop_extra_columns(added)).columns == RAW_SCHEMA.names
    stacked = union_conformed([conform(df), conform(df)])
    assert stacked.count() == 2


def test_case_collisions_are_errors(spark):
    df = spark.createDataFrame([("1", "2")], "VALUE string, value string")
    with pytest.raises(ValueError):
        order_columns(add_missing_columns(df))


def test_header_spaces_and_code_tables(spark):
    df = normalize_headers(spark.createDataFrame([("01", "Export "), ("", None)], "`Co de` string, `Trade Type` string"))
    assert df.columns == ["Code", "TradeType"]
    coerced = coerce_code_table(df, "Code", "int", ["TradeType"]).collect()
    assert [tuple(r) for r in coerced] == [(1, "Export "), (None, None)]


def test_named_decoders_and_sheet_files(spark):
    folder = tempfile.mkdtemp(prefix="portolan-sheets-")
    # Made-up sheets in the exported layout: two preamble lines, a header, code rows.
    files = {
        "Trade_type_code_TRDTYPE": "Table: trade types\r\nSource: made up,,\r\nCode,Trade Type\r\n1,Export\r\n2,Import\r\n",
        "Country_Codes": "Table: countries\nSource: made up\nCode,Country\n4100,Canada\n",
        "PORT_Codes": 'Table: ports\nSource: made up\nDistrict code,Port code,Port name,USA state\n'
                      '00,0052,"Port, One",Washington\n00,0052,Port One (old),Washington\n',
    }
    sheets = None
    for name, text in files.items():
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        part = read_code_sheet(spark, path, name)
        sheets = part if sheets is None else sheets.unionByName(part)
    lookups = load_code_sheets(sheets)
    facts = spark.createDataFrame([("01", 4100, "0052"), ("X", None, "9X90")], "TRDTYPE string, COUNTRY int, DEPE string")
    decoded = decode_port(decode_country(decode_trade_type(facts, lookups), lookups), lookups)
    rows = sorted(((r.TRADETYPE, r.COUNTRY, r.PORT, r.USASTATE) for r in decoded.collect()), key=str)
    assert rows == sorted([("Export", "Canada", "Port, One", "Washington"),
                           ("Export", "Canada", "Port One (old)", "Washington"),
                           (None, None, None, None)], key=str)
    assert set(decoded.columns) == {"TRADETYPE", "COUNTRY", "PORT", "USASTATE"}
