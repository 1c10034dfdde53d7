"""Withdrawn archives, complete months and rerouted trade, on made-up landings and rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fixtures import landed_and_lines, ts
from portolan.operators import rerouting
from portolan.operators.audit import data_line_counts
from portolan.plans import families, selective
from portolan.plans.consolidate import consolidate
from portolan.plans.enrich import enrich_with_batches
from portolan.plans.refresh import refresh_periods
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.tables import write_periods

HEADER = "MONTH,YEAR,VALUE"


def month(family: int, number: int) -> str:
    return f"raw/csv/2020/dot{family}_{number:02d}20.csv"


def sheets(spark):
    return spark.createDataFrame([], "sheet string, line_no int, line string")


def test_withdrawn_archive_gives_way_to_earlier_versions(spark, tmp_path):
    files = {month(1, 1): [(1, ts(2020, 3, 1), [HEADER, "1,2020,10"]), (9, ts(2020, 9, 1), [HEADER, "1,2020,99", "1,2020,98"])],
             month(1, 2): [(2, ts(2020, 4, 1), [HEADER, "2,2020,20"])],
             month(1, 3): [(8, ts(2020, 9, 1), [HEADER, "3,2020,30"])]}
    landed, lines = landed_and_lines(spark, files)
    # Versions 8 and 9 came with the faulty archive; version 2 with none that is known.
    landed = landed.withColumn("archive", F.when(F.col("generation") > 7, "faulty.zip").when(F.col("generation") == 1, "Faulty.zip"))
    canonical, published = str(tmp_path / "canonical"), str(tmp_path / "published")
    facts = consolidate(landed, lines, canonical).table
    write_periods(enrich_with_batches(facts, load_code_sheets(sheets(spark))), published)
    faulty = spark.createDataFrame([("faulty.zip",), ("never-landed.zip",)], "archive string")

    def stored():
        return {os.path.join(folder, f) for root in (canonical, published) for folder, _, names in os.walk(root)
                for f in names if f.endswith(".parquet") and "/_" not in folder}

    before = stored()
    rows = selective.withdraw_archives(landed, lines, sheets(spark), faulty, canonical, published)
    want = {(2020, 1, "1_1_2020", 10), (2020, 2, "1_2_2020", 20)}
    assert {(r.file_year, r.file_month, r.INDEX, r.VALUE) for r in rows.collect()} == want
    after = stored()
    assert {f for f in before & after if "file_month=" in f} == {f for f in before if "file_month=2/" in f}
    again = selective.withdraw_archives(landed, lines, sheets(spark), faulty, canonical, published)
    assert {(r.file_year, r.file_month, r.INDEX, r.VALUE) for r in again.collect()} == want and stored() == after
    refresh_periods(landed, lines, canonical, since=ts(2020, 1, 1))  # later runs leave the archive out
    assert {r.VALUE for r in consolidate(landed, lines, canonical).table.collect()} == {10, 20}


def test_months_show_their_last_complete_state(spark, tmp_path):
    def version(generation, landed_at, *values, number=1):
        return generation, landed_at, [HEADER, *(f"{number},2020,{v}" for v in values)]

    files = {
        # Complete from March 3rd; a revision in May is used, one in July empties the third family.
        month(1, 1): [version(1, ts(2020, 3, 1), 11), version(20, ts(2020, 5, 1), 12)],
        month(2, 1): [version(2, ts(2020, 3, 2), 21)],
        month(3, 1): [version(3, ts(2020, 3, 3), 31), version(30, ts(2020, 7, 1)), version(29, ts(2020, 8, 1), 32)],
        # Never complete: the second family never has a line, and a file of another family doesn't help.
        month(1, 2): [version(4, ts(2020, 4, 1), 1, number=2)], month(2, 2): [version(5, ts(2020, 4, 1), number=2)],
        month(3, 2): [version(6, ts(2020, 4, 1), 1, number=2)], month(4, 2): [version(7, ts(2020, 4, 1), 1, number=2)],
        # Complete to the end, although its last landing changes nothing.
        month(1, 3): [version(40, ts(2020, 5, 1), 1, 1, number=3), version(39, ts(2020, 6, 1), 9, number=3)],
        month(2, 3): [version(41, ts(2020, 5, 1), 2, number=3)], month(3, 3): [version(42, ts(2020, 5, 1), 3, number=3)],
    }
    landed, lines = landed_and_lines(spark, files)
    rows = selective.publish_complete(landed, lines, sheets(spark), str(tmp_path / "canonical"), str(tmp_path / "published"))
    got = sorted((r.file_month, r.VALUE, r.as_of.timestamp()) for r in rows.collect())
    may, june = ts(2020, 5, 1).timestamp(), ts(2020, 6, 1).timestamp()
    assert got == [(1, 12, may), (1, 21, may), (1, 31, may), (3, 1, june), (3, 1, june), (3, 2, june), (3, 3, june)]


def test_complete_months_read_the_lines_three_times(spark, tmp_path):
    files = {month(k, n): [(10 * n + k, ts(2020, 5, k), [HEADER, f"{n},2020,{k}"])] for k in (1, 2, 3) for n in (1, 2)}
    landed, lines = landed_and_lines(spark, files)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = selective.publish_complete(landed, lines.mapInArrow(counted, lines.schema), sheets(spark), str(tmp_path / "canonical"), str(tmp_path / "published"))
    assert rows.count() == 6
    assert read.value == 3 * lines.count()  # to count them, for the headers and for the data


def test_known_line_counts_number_repeated_lines_and_headers_alike(spark, tmp_path):
    files = {month(1, 1): [(1, ts(2020, 3, 1), [HEADER, "1,2020,5", "", "1,2020,"])], month(2, 1): [(2, ts(2020, 3, 1), [HEADER])],
             month(1, 2): [(3, ts(2020, 4, 1), [HEADER, "2,2020,7"])], month(2, 2): [(4, ts(2020, 4, 1), [])]}
    landed, lines = landed_and_lines(spark, files)
    for name, some in (("once", lines), ("twice", lines.unionAll(lines)), ("none", lines.limit(0))):
        counted, known = (consolidate(landed, some, str(tmp_path / f"{name}-{kind}"), line_counts=counts).table
                          for kind, counts in (("counted", None), ("known", data_line_counts(some))))
        assert spark_rows(known) == spark_rows(counted)
        assert known.count() == {"once": 4, "twice": 16, "none": 0}[name]


def test_complete_months_match_reference_sql(spark, sf001, duck001):
    assert_same_rows(selective.publish_complete_months(spark, sf001), duck001, selective.PUBLISH_COMPLETE_MONTHS_SQL)


def test_closed_ports_hand_their_trade_on(spark):
    columns = "file_year int, DEPE string, COMMODITY2 int, COUNTRY int, DISAGMOT int, TRDTYPE string, VALUE long"
    rows = [(2020, "A", 1, None, 5, "1", 60), (2020, "A", 1, None, 5, "1.0", 40), (2020, "B", 1, None, 5, "1", 30), (2020, "C", 1, None, 5, "1", 10),
            (2020, "A", 2, 4100, 5, "1", 7), (2020, "B", 2, 4100, 6, "1", 90),      # nobody else in these flows
            (2021, "A", 1, None, 5, "1", 5), (2020, None, 1, None, 5, "1", 500), (2020, "D", 1, None, 5, "1", 0)]
    got = spark_rows(rerouting.reroute_closed_ports(spark.createDataFrame(rows, columns)))
    assert got == spark_rows(spark.createDataFrame([
        (2020, "A", "B", 75.0, 75 / 120), (2020, "A", "C", 25.0, 2.5), (2020, "A", None, 7.0, None),
        (2020, "B", "A", 30 * 100 / 110, 30 / 1.1 / 107), (2020, "B", "C", 30 * 10 / 110, 30 / 110), (2020, "B", None, 90.0, None),
        (2020, "C", "A", 10 * 100 / 130, 10 / 1.3 / 107), (2020, "C", "B", 10 * 30 / 130, 300 / 130 / 120),
        (2021, "A", None, 5.0, None)], "y int, a string, b string, moved double, load double"))


def test_rerouted_trade_matches_reference_sql(spark, sf001, duck001):
    assert_same_rows(families.reroute_closed_ports(spark, sf001), duck001, rerouting.REROUTE_CLOSED_PORTS_SQL, digits=8)
