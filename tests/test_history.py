"""Lineage and history of canonical rows on small made-up landing logs."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from compare import spark_rows
from fixtures import FILES, landed_and_lines, ts
from portolan.plans.consolidate import consolidate
from portolan.plans.history import monthly_value_history, row_lineage
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL, bind_lines, conform_bound

REVISED = FILES | {
    # A revision without rows, a later one with rows again, and an older version that lands late.
    "raw/csv/2021/dot2_0221.csv": [(300, ts(2021, 4, 1), ["MONTH,YEAR,COUNTRY,VALUE", "2,2021,4100,5", "2,2021,,N/A"]),
                                   (310, ts(2021, 5, 1), ["MONTH,YEAR,COUNTRY,VALUE"]),
                                   (320, ts(2021, 6, 1), ["MONTH,YEAR,COUNTRY,VALUE", "2,2021,4100,5"]),
                                   (305, ts(2021, 7, 1), ["MONTH,YEAR,COUNTRY,VALUE", "2,2021,4100,999"])],
    # Two files of a month change places at one instant, which changes nothing.
    "raw/csv/2021/dot2_0321.csv": [(400, ts(2021, 5, 1), ["VALUE", "7"]), (410, ts(2021, 6, 1), ["VALUE", "8"])],
    "raw/csv/2021/dot3_0321.csv": [(401, ts(2021, 5, 1), ["VALUE", "8"]), (411, ts(2021, 6, 1), ["VALUE", "7"])]}


def test_lineage_names_the_line_of_every_row(spark):
    landed, lines = landed_and_lines(spark, REVISED)
    lineage, canonical = row_lineage(landed, lines), consolidate(landed, lines).table
    files = monthly_files(current_file_catalog(landed))
    read = conform_bound(bind_lines(files, lines), keep=("generation", "line_no"))
    named = lineage.select("file_year", "file_month", "INDEX", "generation", "line_no").join(
        read.drop("file_year", "file_month", "path"), ["generation", "line_no"]).select(canonical.columns)
    assert spark_rows(named) == spark_rows(canonical) and lineage.count() == canonical.count()
    repeated = lineage.filter("generation = 100 and line_no in (3, 4)").orderBy("line_no").collect()
    assert [int(r.INDEX.split("_")[0]) for r in repeated] == sorted(int(r.INDEX.split("_")[0]) for r in repeated)
    assert {r.archive for r in repeated} == {"made_up.zip"} and repeated[0].member == "dot1_0120.csv"


def states_by_hand(landed, lines) -> list[tuple]:
    """The totals as of every landing time, each worked out from scratch, then joined to spans."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("all_files", landed.toPandas())
    con.register("freight_lines", lines.toPandas())
    times = [r[0] for r in con.execute("SELECT DISTINCT landed_at FROM all_files ORDER BY 1").fetchall()]
    spans, open_ = [], {}
    for at in times:
        con.execute("CREATE OR REPLACE TEMP TABLE landed_files AS SELECT * FROM all_files WHERE landed_at <= ?", [at])
        now = {r[:3]: r[3:] for r in con.execute(
            f"SELECT file_year, file_month, COUNTRY, count(*), CAST(coalesce(sum(VALUE), 0) AS BIGINT) FROM ({CONFORMED_FREIGHT_ROWS_SQL}) GROUP BY ALL").fetchall()}
        for key in set(open_) | set(now):
            if key not in open_ or open_[key][1] != now.get(key):
                if key in open_:
                    since, state = open_.pop(key)
                    spans.append((*key, since, at, *state))
                if key in now:
                    open_[key] = (at, now[key])
    return spans + [(*key, since, None, *state) for key, (since, state) in open_.items()]


def test_history_holds_every_state(spark):
    landed, lines = landed_and_lines(spark, REVISED)
    got = monthly_value_history(landed, lines).withColumns({c: F.unix_micros(c) for c in ("known_from", "known_to")})
    want = [(*r[:3], *[None if t is None else round(t.timestamp() * 1e6) for t in r[3:5]], *r[5:]) for r in states_by_hand(landed, lines)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_emptied_revision_ends_the_streamed_total(spark, tmp_path):
    from portolan.streaming import jobs
    root = str(tmp_path / "totals")
    totals = spark.createDataFrame([(2021, 2, 4100, 1, 5)], jobs.TOTALS_SCHEMA)
    jobs.write_snapshot(totals, root, 0)
    jobs.write_snapshot(totals.limit(0), root, 1)
    assert jobs.latest_snapshot(spark, root, jobs.TOTALS_SCHEMA).count() == 0
    assert jobs.latest_snapshot(spark, root, jobs.TOTALS_SCHEMA, before=1).count() == 1


