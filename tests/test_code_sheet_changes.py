"""Changes between issues of the code workbook, against a plain comparison of their listings."""

from __future__ import annotations

import os
from collections import defaultdict

from portolan.sources.code_sheets import code_sheet_changes, code_sheet_labels_by_version, match_key


def test_changes_equal_a_plain_comparison(spark, sf001):
    books, lines = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("code_workbooks", "code_workbook_lines"))
    rows = code_sheet_labels_by_version(books, lines)
    listed = defaultdict(set)
    for r in rows.withColumn("key", match_key(rows)).where("key is not null").collect():
        listed[r.version, r.sheet, r.key].add((r.label, r.label2))
    order = [r.version for r in books.orderBy("in_force_from", "version").collect()]
    keys = {k[1:] for k in listed}
    expected = set()
    for old, new in zip(order, order[1:]):
        for key in keys:
            a, b = listed.get((old, *key), set()), listed.get((new, *key), set())
            if a != b:
                change = "added" if not a else "withdrawn" if not b else "renamed"
                expected.add((new, *key, old, change, *(tuple(sorted({p[0] for p in side if p[0] is not None})) for side in (a, b))))
    found = [(*r[:5], tuple(r.old_labels), tuple(r.new_labels)) for r in code_sheet_changes(books, lines).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {r[4] for r in found} == {"added", "withdrawn", "renamed"}


def test_first_issue_and_moved_lines_are_no_change(spark):
    books = spark.sql("select * from values (2L, timestamp'2020-01-01'), (1L, timestamp'2019-01-01') as t(version, in_force_from)")
    sheet = ["MODES", "", "Code,Description", "1,Sea", "2,Air"]
    text = {1: sheet, 2: [*sheet[:3], *reversed(sheet[3:]), sheet[3]]}
    lines = spark.createDataFrame([(v, "MODES", i + 1, line) for v, ls in text.items() for i, line in enumerate(ls)],
                                  "version long, sheet string, line_no int, line string")
    assert code_sheet_changes(books, lines).isEmpty()


def test_curated_list_has_each_code_once_with_its_latest_label(spark):
    from fixtures import ts
    from portolan.sources.code_sheets import curate_code_list

    # Made-up issues; number 2 comes into force after number 3.
    books = spark.createDataFrame([(1, ts(2020, 1, 1)), (3, ts(2021, 1, 1)), (2, ts(2022, 1, 1))], "version long, in_force_from timestamp")
    header = ["", "", "District code,Port code,Port name,USA state"]
    issues = {1: ["1,01,Old,TX", "1,02,Gone,TX", "1,03,,"], 3: ["1,01,First,", "1,01,Second,CA", "1,04,  ,"], 2: ["1,01,   ,", "1,03,,NY"], 9: ["1,05,Unknown issue,"]}
    lines = [(v, "PORT_Codes", i + 1, line) for v, rows in issues.items() for i, line in enumerate(header + rows)]
    got = curate_code_list(books, spark.createDataFrame(lines, "version long, sheet string, line_no int, line string")).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("01", "First", "CA", 3, 2, False), ("02", "Gone", "TX", 1, 1, True), ("03", None, "NY", None, 2, False), ("04", None, None, None, 3, True)]
