"""Conforming landed lines and consolidating them, on small tables with odd rows."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fixtures import FILES, landed_and_lines
from portolan.functions.text import csv_tokens
from portolan.operators.numbering import number_rows
from portolan.plans.consolidate import consolidate, key_rows
from portolan.sources.catalog import current_file_catalog, file_selection_report
from portolan.sources.freight_lines import conformed_freight_rows, raw_fields


def conformed(spark):
    landed, lines = landed_and_lines(spark)
    return conformed_freight_rows(landed, lines)


def test_catalog_selects_by_name_year_and_month(spark):
    landed, _ = landed_and_lines(spark)
    reasons = {r.path: r.reason for r in file_selection_report(landed).collect()}
    assert reasons == {
        "raw/csv/2020/dot1_0120.csv": "selected", "raw/csv/2020/dot2_0120.csv": "selected",
        "raw/csv/2020/dot1_0320.csv": "selected", "raw/csv/2020/dot1_0420.csv": "selected",
        "raw/csv/2020/dot3_0520_06.csv": "selected", "raw/csv/2020/dot1_ytd_0120.csv": "ytd",
        "raw/csv/2020/notes.csv": "name", "raw/csv/2020/dot2_2020.csv": "month",
        "raw/csv/2013/dot1_0113.csv": "year",
    }
    catalog = {r.path: r for r in current_file_catalog(landed).collect()}
    assert catalog["raw/csv/2020/dot2_0120.csv"].generation == 110
    assert catalog["raw/csv/2020/dot2_0120.csv"].versions == 2
    assert catalog["raw/csv/2020/dot3_0520_06.csv"].file_month == 5


def test_fields_bind_by_header_name(spark):
    rows = conformed(spark)
    january = rows.filter(F.col("path").endswith("dot1_0120.csv")).orderBy("VALUE").collect()
    assert [r.VALUE for r in january] == [None, 7, 10, 10]          # '1,234' is not an integer
    assert {r.DEPE for r in january} == {"0052", "0100"}            # leading zeros kept
    assert all(r.COMMODITY2 is None for r in january)               # absent column is NULL
    second = rows.filter(F.col("path").endswith("dot2_0120.csv")).orderBy("VALUE").collect()
    assert [(r.VALUE, r.COUNTRY, r.TRDTYPE, r.DEPE) for r in second] == [(5, 4100, " 2", None),
                                                                       (6, None, "X", None)]


def test_superseded_versions_and_other_files_are_left_out(spark):
    rows = conformed(spark)
    assert rows.filter(F.col("VALUE") == 999).count() == 0
    assert rows.filter(F.col("path").contains("ytd") | F.col("path").contains("2013")).count() == 0
    assert rows.count() == 4 + 2 + 4 + 0 + 1


def test_byte_order_mark_returns_short_and_long_lines(spark):
    march = conformed(spark).filter(F.col("file_month") == 3).orderBy("DISAGMOT", "VALUE").collect()
    assert [(r.YEAR, r.MONTH, r.DISAGMOT, r.VALUE, r.SHIPWT) for r in march] == [
        ("2020", "3", None, None, None), ("2020", "3", 4, 100, 20), ("2020", "4", 4, 3000000000, 1),
        ("2020", "3", 5, 7, 8)]


def test_year_month_keeps_month_as_written(spark):
    periods = {r.YEAR_MONTH for r in conformed(spark).select("YEAR_MONTH").collect()}
    assert periods == {"2020-1", "2020-3", "2020-4", "2020-5"}


def test_row_keys_are_gap_free_per_batch_and_stable(spark):
    keyed = key_rows(conformed(spark), partitions=3)
    again = key_rows(conformed(spark).repartition(5), partitions=7)
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, again.collect()))
    per_batch = keyed.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("INDEX").alias("d")).collect()
    assert all(r.n == r.d for r in per_batch)
    january = sorted(int(r.INDEX.split("_")[0]) for r in keyed.filter(F.col("file_month") == 1).collect())
    assert january == list(range(1, 7))
    # A misfiled row keeps its own month in its key.
    assert keyed.filter(F.col("INDEX").endswith("_4_2020")).count() == 1


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5), st.sampled_from(["a", "b", None])),
                min_size=0, max_size=60),
       st.integers(1, 6))
def test_distributed_numbering_matches_a_window(spark, rows, partitions):
    df = spark.createDataFrame(rows, "batch int, v int, s string")
    order = [F.col("v").asc_nulls_first(), F.col("s").asc_nulls_first()]
    got = number_rows(df, ["batch"], order, name="n", partitions=partitions)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("batch").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_no_monthly_files_gives_an_empty_typed_table(spark):
    landed, lines = landed_and_lines(spark, {"raw/csv/2020/notes.csv": FILES["raw/csv/2020/notes.csv"]})
    root = tempfile.mkdtemp(prefix="portolan-empty-")
    result = consolidate(landed, lines, output_root=root + "/canonical")
    assert result.table.count() == 0
    assert result.table.columns[:3] == ["file_year", "file_month", "INDEX"]


def test_rewriting_one_month_leaves_the_others(spark):
    landed, lines = landed_and_lines(spark)
    root = tempfile.mkdtemp(prefix="portolan-rewrite-") + "/canonical"
    first = consolidate(landed, lines, output_root=root).table
    before = sorted(map(tuple, first.filter(F.col("file_month") != 1).collect()))
    only_january = {p: v for p, v in FILES.items() if p.endswith("0120.csv") and "ytd" not in p}
    landed_jan, lines_jan = landed_and_lines(spark, {
        "raw/csv/2020/dot1_0120.csv": [(200, only_january["raw/csv/2020/dot1_0120.csv"][0][1],
                                        ["MONTH,YEAR,VALUE", "1,2020,42"])]})
    stored = sorted(map(tuple, consolidate(landed_jan, lines_jan, output_root=root).table.collect()))
    assert [r[-3] for r in stored if r[1] == 1] == [42]
    assert [r for r in stored if r[1] != 1] == before
    rerun = consolidate(landed_jan, lines_jan, output_root=root).table
    assert sorted(map(tuple, rerun.collect())) == stored


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.permutations(["MONTH", "YEAR", "TRDTYPE", "DEPE", "VALUE", "EXTRA"]))
def test_column_order_does_not_change_conformed_rows(spark, order):
    # Made-up rows written under a shuffled header: the conformed rows must not move.
    rows = [{"MONTH": "1", "YEAR": "2020", "TRDTYPE": "2", "DEPE": "0052", "VALUE": '"1,234"', "EXTRA": "x"},
            {"MONTH": "1", "YEAR": "2020", "TRDTYPE": " 1", "DEPE": "", "VALUE": "12.7", "EXTRA": ""}]
    natural = ["MONTH", "YEAR", "TRDTYPE", "DEPE", "VALUE", "EXTRA"]

    def files_for(columns):
        text = [",".join(columns)] + [",".join(r[c] for c in columns) for r in rows]
        return {"raw/csv/2020/dot1_0120.csv": [(1, FILES["raw/csv/2020/dot1_0120.csv"][0][1], text)]}

    got = conformed_freight_rows(*landed_and_lines(spark, files_for(list(order))))
    want = conformed_freight_rows(*landed_and_lines(spark, files_for(natural)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_reading_one_stored_month_prunes_partitions(spark):
    import io
    from contextlib import redirect_stdout

    from portolan.plans.consolidate import canonical_schema
    from portolan.plans.refresh import months_filter
    from portolan.sources.tables import read_periods

    landed, lines = landed_and_lines(spark)
    root = tempfile.mkdtemp(prefix="portolan-prune-") + "/canonical"
    consolidate(landed, lines, output_root=root)
    one = read_periods(spark, root, canonical_schema()).filter(months_filter([(2020, 3)]))
    out = io.StringIO()
    with redirect_stdout(out):
        one.explain()
    assert "PartitionFilters: [" in out.getvalue() and "file_month" in out.getvalue().split("PartitionFilters: [")[1]
    assert {r.file_month for r in one.collect()} == {3}


def test_only_lines_with_quotes_are_unquoted(spark):
    # Made-up fields; the second line has no quote, so its fields are taken as they are.
    lines = ['"a ""b""",,"7"', "c,,8", '"",x,9']
    bound = spark.createDataFrame([(t,) for t in lines], "line string").select(
        "line", csv_tokens("line").alias("tokens"), *[F.lit(i + 1).alias(f"pos_{c}") for i, c in enumerate("xyz")])
    got = raw_fields(bound, StructType([StructField(c, StringType()) for c in "xyz"]))
    assert [tuple(r) for r in got.collect()] == [('a "b"', None, "7"), ("c", None, "8"), (None, "x", "9")]
    assert "when contains(line" in got._jdf.queryExecution().analyzed().toString().lower()
