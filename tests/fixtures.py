"""Small landing logs and line tables built by the tests, with odd rows on purpose.

All file names, codes and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LANDED_SCHEMA = ("generation bigint, path string, archive string, member string, n_bytes bigint, "
                 "landed_at timestamp")
LINES_SCHEMA = "generation bigint, line_no int, line string"


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


# path -> list of (generation, landed_at, lines)
FILES = {
    # January: header lower-case 'value', an extra column, one quoted value, one repeated line.
    "raw/csv/2020/dot1_0120.csv": [(100, ts(2020, 3, 5), [
        "MONTH,YEAR,TRDTYPE,DEPE,COUNTRY,value,USASTATE",
        '1,2020,1,0052,4100,"1,234",TX',
        "1,2020,1,0052,4100,10,TX",
        "1,2020,1,0052,4100,10,TX",
        "1,2020,01,0100,5200,7.9,CA",
    ])],
    # January, second family: columns reversed, no DEPE, a superseded early version.
    "raw/csv/2020/dot2_0120.csv": [
        (90, ts(2020, 3, 1), ["VALUE,YEAR,MONTH", "999,2020,1"]),
        (110, ts(2020, 6, 1), ["VALUE,COUNTRY,TRDTYPE,YEAR,MONTH", "5,4100, 2,2020,1", "6,,X,2020,1"]),
    ],
    # March: byte-order mark, CR line ends, one short and one long line, a misfiled row.
    "raw/csv/2020/dot1_0320.csv": [(120, ts(2020, 5, 9), [
        "﻿YEAR,MONTH,TRDTYPE,DISAGMOT,VALUE,SHIPWT\r",
        "2020,3,1,4,100,20\r",
        "2020,3,2\r",
        "2020,3,1,5,7,8,extra\r",
        "2020,4,1,4,3000000000,1\r",
    ])],
    # Header only: no rows and no error.
    "raw/csv/2020/dot1_0420.csv": [(130, ts(2020, 6, 9), ["MONTH,YEAR,VALUE"])],
    # Two month tokens: May.
    "raw/csv/2020/dot3_0520_06.csv": [(140, ts(2020, 7, 9), ["MONTH,YEAR,VALUE", "5,2020,1"])],
    # Not consolidated: year to date, notes, annual, out of span.
    "raw/csv/2020/dot1_ytd_0120.csv": [(150, ts(2020, 3, 9), ["MONTH,YEAR,VALUE", "1,2020,5"])],
    "raw/csv/2020/notes.csv": [(160, ts(2020, 3, 9), ["Notes on this release", "prose"])],
    "raw/csv/2020/dot2_2020.csv": [(170, ts(2021, 3, 9), ["MONTH,YEAR,VALUE", "1,2020,5"])],
    "raw/csv/2013/dot1_0113.csv": [(180, ts(2013, 3, 9), ["MONTH,YEAR,VALUE", "1,2013,5"])],
}


def landed_and_lines(spark: SparkSession, files=None) -> tuple[DataFrame, DataFrame]:
    files = FILES if files is None else files
    landed, lines = [], []
    for path, versions in files.items():
        for generation, landed_at, text in versions:
            size = sum(len(t) + 1 for t in text)
            landed.append((generation, path, "made_up.zip", path.rsplit("/", 1)[-1], size, landed_at))
            lines.extend((generation, i + 1, t) for i, t in enumerate(text))
    return (spark.createDataFrame(landed, LANDED_SCHEMA),
            spark.createDataFrame(lines, LINES_SCHEMA) if lines else spark.createDataFrame([], LINES_SCHEMA))
