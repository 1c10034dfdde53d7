"""Approximate and sampled queries against exact answers computed by the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from portolan.plans import enrich, reports


def test_distinct_estimates_are_within_ten_percent(spark, sf01):
    got = reports.approx_distinct_commodities_by_port(spark, sf01).collect()
    rows = reports.conformed(spark, sf01).filter(F.col("DEPE").isNotNull())
    exact = {(r.DEPE, r.file_year): r for r in rows.groupBy("DEPE", "file_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("COMMODITY2").alias("chapters"),
        F.size(F.array_distinct(F.flatten(F.array(F.collect_set("CANPROV"), F.collect_set("MEXSTATE")))))
        .alias("regions")).collect()}
    assert {(r.DEPE, r.file_year) for r in got} == set(exact)
    off = 0
    for r in got:
        e = exact[(r.DEPE, r.file_year)]
        assert r.rows == e.rows
        for est, true in ((r.chapters, e.chapters), (r.regions, e.regions)):
            if true == 0:
                assert est == 0
            elif abs(est - true) > 0.1 * true:
                off += 1
    assert off <= 0.01 * len(got)


def test_quantiles_are_within_one_percent_in_rank(spark, sf01):
    got = reports.approx_value_quantiles_by_mode(spark, sf01).collect()
    values = defaultdict(list)
    for r in reports.conformed(spark, sf01).filter(F.col("VALUE").isNotNull()).select(
            "file_year", "DISAGMOT", "VALUE").collect():
        values[(r.file_year, r.DISAGMOT)].append(r.VALUE)
    for r in got:
        group = sorted(values[(r.file_year, r.DISAGMOT)])
        assert r.rows == len(group)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in group
            low = sum(v < est for v in group) / len(group)
            high = sum(v <= est for v in group) / len(group)
            assert low - 0.01 <= q <= high + 0.01


def test_heavy_hitters_meet_their_bounds(spark, sf01):
    got = {(r.file_year, r.DEPE): r for r in reports.approx_heavy_hitter_ports(spark, sf01).collect()}
    rows = reports.conformed(spark, sf01).filter(F.col("DEPE").isNotNull())
    counts = Counter((r.file_year, r.DEPE) for r in rows.select("file_year", "DEPE").collect())
    per_year = Counter()
    for (year, _), n in counts.items():
        per_year[year] += n
    for (year, port), n in counts.items():
        if n >= 0.01 * per_year[year]:
            assert (year, port) in got
        if n < 0.005 * per_year[year]:
            assert (year, port) not in got
    for (year, port), r in got.items():
        assert abs(r.est_rows - counts[(year, port)]) <= 0.001 * per_year[year]


def test_samples_have_the_right_size_and_come_from_the_table(spark, sf001):
    keyed = reports._keyed(spark, sf001)
    table = {tuple(r) for r in keyed.select(*reports_sample_columns()).collect()}
    sizes = Counter((r.file_year, r.file_month) for r in keyed.select("file_year", "file_month").collect())
    sample = reports.sample_rows_per_month(spark, sf001).collect()
    got = Counter((r.file_year, r.file_month) for r in sample)
    assert got == Counter({m: min(100, n) for m, n in sizes.items()})
    assert all(tuple(r) in table for r in sample)
    assert len({(r.file_year, r.file_month, r.INDEX) for r in sample}) == len(sample)


def reports_sample_columns():
    from portolan.operators.keyed import SAMPLE_COLUMNS
    return SAMPLE_COLUMNS


def test_preview_rows_come_from_the_reporting_table(spark, sf001):
    table = Counter(tuple(r) for r in enrich.reporting_table(spark, sf001).collect())
    preview = Counter(tuple(r) for r in enrich.preview_rows(spark, sf001).collect())
    assert sum(preview.values()) == min(20, sum(table.values()))
    assert all(table[row] >= n for row, n in preview.items())
