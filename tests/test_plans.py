"""Plan shapes: no shuffle of fact lines to parse or decode them, broadcasts where promised."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from compare import spark_rows
from fixtures import FILES, landed_and_lines, ts
from portolan.plans import enrich, reports
from portolan.plans.consolidate import consolidate, key_rows
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.freight_lines import conformed_freight_rows
from portolan.sources.tables import read_source, store


def plan_text(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_conforming_binds_lines_without_a_shuffle(spark, sf001):
    plan = plan_text(reports.conformed(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 2
    # The only exchanges are the landing log's aggregation by path, for headers and for data lines.
    exchanges = plan.count("Exchange ") - plan.count("BroadcastExchange")
    assert exchanges == plan.count("Exchange hashpartitioning(path")


def test_scan_prunes_columns_and_pushes_line_filters(spark, sf001):
    plan = plan_text(reports.conformed(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in plan
    assert "PushedFilters: [IsNotNull(line_no), GreaterThanOrEqual(line_no,2)" in plan


def test_decoding_is_seven_broadcast_joins(spark, sf001):
    plan = plan_text(enrich.reporting_table(spark, sf001))
    assert "SortMergeJoin" not in plan
    # two joins bind lines to their layouts, seven decode codes, one joins row-number offsets
    assert plan.count("BroadcastHashJoin") >= 2 + 7 + 1


def test_without_broadcasts_the_same_rows_come_through_shuffle_joins(spark, sf001, monkeypatch):
    from compare import spark_rows
    from portolan.operators import joins

    broadcast = spark_rows(reports.conformed(spark, sf001))
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = reports.conformed(spark, sf001)
        plan = plan_text(shuffled)
        assert "BroadcastHashJoin" not in plan
        assert spark_rows(shuffled) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_months_are_sorted_before_labels_are_added(spark, sf001, tmp_path):
    facts = consolidate(*landed_and_lines(spark), str(tmp_path / "canonical")).table
    sheets = load_code_sheets(read_source(spark, sf001, "code_sheet_lines"))
    lookups = store(sheets.unionAll(sheets), "code-sheets")  # every code is listed twice
    decoded = enrich.enrich_with_batches(facts, lookups)
    plan = plan_text(decoded.sortWithinPartitions("file_year", "file_month"))  # a write by month asks for this order
    assert plan.count("Sort [file_year") == 1
    assert plan.count("BroadcastHashJoin") == 7
    assert plan.index("Sort [file_year") > plan.rindex("BroadcastHashJoin")  # what runs first stands last
    assert spark_rows(decoded) == spark_rows(enrich.enrich_with_batches(facts, lookups, by_month=False))
    assert enrich.enrich_with_batches(facts.limit(0), lookups).count() == 0


def test_numbering_sorts_no_columns_that_it_can_do_without(spark):
    again = {path.replace("dot1", "dot3"): [(g + 1000, at, lines) for g, at, lines in versions]
             for path, versions in FILES.items() if "dot1" in path}
    odd = {"raw/csv/2020/dot2_0620.csv": [(2000, ts(2020, 8, 9), ["MONTH,YEAR,VALUE", "", ",2020,1", "6,,1", "6,2020,"])]}
    rows = conformed_freight_rows(*landed_and_lines(spark, FILES | again | odd))  # with equal rows in two files
    keyed = key_rows(rows)
    inputs = re.findall(r"\) Sort\s+Input \[\d+\]: \[(.*_key_MONTH.*)\]", plan_text(keyed, "formatted"))
    assert inputs and not any("path#" in i or "YEAR_MONTH#" in i for i in inputs)
    assert spark_rows(keyed) == spark_rows(key_rows(rows, keep=("path",)).drop("path"))
    assert spark_rows(keyed.drop("INDEX")) == spark_rows(rows.select(keyed.drop("INDEX").columns))
