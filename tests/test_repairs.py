"""Row numbering, streams and models under conditions that once gave wrong results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixtures import FILES, landed_and_lines, ts
from portolan.operators import models, quality
from portolan.operators.numbering import number_batches, number_rows
from portolan.plans.consolidate import consolidate, key_rows
from portolan.plans.refresh import consolidate_resumable, refresh_periods, upsert_published
from portolan.schema import RECORD_COLUMNS
from portolan.sources.freight_lines import conformed_freight_rows
from portolan.sources.tables import names_in, shared_dir
from portolan.streaming import jobs


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_have_no_gaps_whatever_the_plan(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(120_000).select(
            (F.col("id") % 3).alias("batch"), F.rand(5).alias("order"), F.col("id").alias("extra"))
        got = number_rows(rows, ["batch"], [F.col("order").asc()], name="n").groupBy("batch").agg(
            F.count_distinct("n").alias("distinct"), F.min("n").alias("first"), F.max("n").alias("last"),
            F.count_distinct("extra").alias("rows"))
        assert {tuple(r)[1:] for r in got.collect()} == {(40_000, 1, 40_000, 40_000)}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_replayed_batch_builds_on_the_snapshot_before_it(spark, tmp_path):
    root = str(tmp_path / "totals")
    rows = lambda n: spark.createDataFrame([(2020, 1, 5200, n, n)], jobs.TOTALS_SCHEMA)
    jobs.write_snapshot(rows(1), root, 0)
    jobs.write_snapshot(rows(2), root, 1)
    assert jobs.latest_snapshot(spark, root, jobs.TOTALS_SCHEMA, before=1).first()["rows"] == 1
    assert jobs.latest_snapshot(spark, root, jobs.TOTALS_SCHEMA).first()["rows"] == 2


def test_stream_reads_a_table_stored_as_part_files(spark, sf001, tmp_path):
    landed = spark.read.parquet(os.path.join(sf001, "landed_files.parquet"))
    landed.repartition(4).write.parquet(str(tmp_path / "landed_files.parquet"))
    whole, parts = jobs.stream_late_file_alerts(spark, sf001), jobs.stream_late_file_alerts(spark, str(tmp_path))
    assert parts.count() == whole.count() > 0


def monthly_rows(spark, values, **columns):
    """One row a month from January 2018, with made-up values."""
    base = {"COUNTRY": 5200, "DISAGMOT": 1, "DEPE": "0001", "COMMODITY2": 10} | columns
    data = [(2018 + i // 12, i % 12 + 1, v, *base.values()) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "file_year int, file_month int, VALUE long, COUNTRY int, DISAGMOT int, DEPE string, COMMODITY2 int")


def test_clean_step_is_one_break_in_its_month(spark):
    found = models.detect_trend_breaks(monthly_rows(spark, [100] * 18 + [300] * 18)).where("series = 'port'").collect()
    assert [(r.file_year, r.file_month) for r in found] == [(2019, 7)]


def test_series_without_a_mode_keeps_its_season(spark):
    values = [1000 if i % 12 == 0 else 100 for i in range(48)]
    known, unknown = (models.forecast_monthly_value(monthly_rows(spark, values, DISAGMOT=m)).orderBy("horizon").collect() for m in (1, None))
    assert [r.forecast for r in known] == pytest.approx([r.forecast for r in unknown])
    assert known[0].forecast > 5 * known[1].forecast and known[0].history_months == 48


def test_clusters_separate_plainly_different_ports(spark):
    rows = monthly_rows(spark, [10])
    for port in range(1, 12):
        rows = rows.unionByName(monthly_rows(spark, [10], DEPE=f"{port:04}", DISAGMOT=1 + 4 * (port % 2), COMMODITY2=10 if port % 2 else 140))
    found = {r.DEPE: r.cluster for r in models.cluster_ports_by_mode_mix(rows, k=2).collect()}
    assert len({found["0001"], found["0003"], found["0005"]}) == len({found["0002"], found["0004"]}) == len(set(found.values())) - 1 == 1


@pytest.mark.parametrize("model", [models.cluster_ports_by_mode_mix, models.detect_trend_breaks, models.forecast_monthly_value])
def test_models_read_the_rows_once(spark, model):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    values = [100] * 18 + [300] * 18
    rows = monthly_rows(spark, values).unionByName(monthly_rows(spark, values, DEPE="0002", DISAGMOT=5))
    model(rows.mapInPandas(count, rows.schema)).collect()
    assert read.value == 72


def test_month_emptied_by_a_revision_keeps_no_rows(spark, tmp_path):
    """A made-up revision of March's only file holds nothing but a header."""
    path = "raw/csv/2020/dot1_0320.csv"
    revised = FILES | {path: FILES[path] + [(500, ts(2023, 5, 1), ["YEAR,MONTH,VALUE"])]}
    old, new = landed_and_lines(spark, FILES), landed_and_lines(spark, revised)
    sheets = spark.createDataFrame([], "sheet string, line_no int, line string")

    def march(df):
        return df.filter("file_year = 2020 and file_month = 3").count()

    root, published = str(tmp_path / "canonical"), str(tmp_path / "published")
    before = consolidate(*old, root).table
    rows = before.count()
    assert march(before) == 4
    assert march(refresh_periods(*new, root)) == 0
    assert march(upsert_published(*old, sheets, published, since=ts(2020, 1, 1))) == 4
    assert march(upsert_published(*new, sheets, published)) == 0
    assert consolidate(*old, root).table.count() == rows
    assert march(consolidate(*new, root).table) == 0
    assert consolidate(*new, root).table.count() == rows - 4


def test_run_without_rows_stores_a_typed_table(spark, tmp_path):
    root = str(tmp_path / "canonical")
    table = consolidate(*landed_and_lines(spark, {}), root).table
    assert table.count() == 0 and "VALUE" in spark.read.parquet(root).columns


def test_resumed_run_writes_only_missing_months(spark, tmp_path, monkeypatch):
    from portolan.plans import refresh
    root, tables, write = str(tmp_path / "canonical"), landed_and_lines(spark), refresh.write_months
    written = []

    def stop_at_second(df, target, **options):
        written.append(options["periods"])
        if len(written) == 2:
            raise RuntimeError("stopped for the test")
        write(df, target, **options)

    monkeypatch.setattr(refresh, "write_months", stop_at_second)
    with pytest.raises(RuntimeError):
        consolidate_resumable(*tables, root, months_per_job=2)
    resumed = consolidate_resumable(*tables, root, months_per_job=2)
    assert written[0] == [(2020, 1), (2020, 3)] and written[2] == written[1]
    assert resumed.count() == consolidate(*tables, str(tmp_path / "whole")).table.count()


def test_code_sheets_apply_until_the_next_issue(spark, sf001):
    from portolan.sources.code_sheets import code_sheet_labels_by_version, load_code_sheets
    start = {1: ts(2014, 1, 1), 2: ts(2018, 1, 1), 3: ts(2018, 1, 1), 4: ts(2020, 1, 1)}
    books = spark.createDataFrame(list(start.items()), "version long, in_force_from timestamp")
    lines = spark.read.parquet(os.path.join(sf001, "code_workbook_lines.parquet"))
    rows = code_sheet_labels_by_version(books, lines)
    ends = {r.version: r.in_force_to and r.in_force_to.timestamp() for r in rows.select("version", "in_force_to").distinct().collect()}
    assert ends == {1: start[2].timestamp(), 2: start[2].timestamp(), 3: start[4].timestamp(), 4: None}
    one = load_code_sheets(lines.filter("version = 3"))
    assert one.exceptAll(rows.filter("version = 3").select(one.columns)).isEmpty()
    assert rows.filter("version = 3").count() == one.count() > 0


@pytest.mark.parametrize("most", [1000, 60, 7])
def test_batches_of_any_size_are_numbered_alike(spark, most):
    rows = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.least(F.col("id") % 10, F.lit(4))).alias("batch"),
                                   F.xxhash64("id").alias("v"))
    order = [F.col("v").asc_nulls_first()]
    got = number_batches(rows, ["batch"], order, "n", most)
    want = rows.withColumn("n", F.row_number().over(Window.partitionBy("batch").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    blocks = got.withColumn("place", F.spark_partition_id()).groupBy("batch", F.floor((F.col("n") - 1) / most)).agg(
        F.collect_set("place").alias("places"))
    assert all(len(r.places) == 1 for r in blocks.collect())


@pytest.mark.parametrize("most", [1000, 7])
def test_sort_keys_order_batches_of_any_size_and_are_dropped(spark, most):
    rows = spark.range(60).select((F.col("id") % 2).alias("batch"), F.xxhash64("id").alias("v"))
    got = number_batches(rows, ["batch"], [F.col("key").asc()], "n", most, sort_keys={"key": -F.col("v")})
    want = rows.withColumn("n", F.row_number().over(Window.partitionBy("batch").orderBy(F.col("v").desc())))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rows_of_a_month_are_sorted_by_one_key_for_neighbouring_texts(spark):
    keyed = key_rows(conformed_freight_rows(*landed_and_lines(spark)))
    sorts = [line for line in keyed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Sort [" in line]
    assert len(sorts) == 1 and "_key_MONTH" in sorts[0]
    assert not any(f"{name}#" in sorts[0].replace("_key_MONTH#", "") for name in ("YEAR", "TRDTYPE", "DEPE"))


def test_consolidation_writes_no_copy_of_the_rows_beside_the_table(spark, tmp_path):
    work = f"{shared_dir(spark)}/portolan"
    before = names_in(spark, work)
    assert consolidate(*landed_and_lines(spark), str(tmp_path / "canonical")).table.count()
    made = {n.rpartition("-")[0] for n in names_in(spark, work) - before}
    assert made == {"layouts", "consolidation-reports"}


def test_copies_are_grouped_after_a_single_shuffle(spark):
    rows = conformed_freight_rows(*landed_and_lines(spark))
    twice = rows.unionByName(rows.withColumn("path", F.lit("other")))
    found = quality.duplicate_record_report(twice, 3)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(file_year") == 1
    assert found.agg(F.sum("copies")).first()[0] == twice.count()
    assert {r.files for r in found.collect()} >= {2}
    assert found.select(*RECORD_COLUMNS, "file_year", "file_month").distinct().count() == found.count()
