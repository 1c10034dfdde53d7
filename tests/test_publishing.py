"""Publishing as a whole: archives to the reporting table, versions, compaction, quarantine and codes in force.

Archives, lines and code sheets are made up for the tests where they are not read from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fixtures import landed_and_lines, ts
from portolan.plans import archives, release_checks, workbooks
from portolan.plans.consolidate import canonical_schema, consolidate
from portolan.plans.enrich import ENRICH_AND_PUBLISH_SQL, enrich
from portolan.schema import REPORTING_COLUMNS
from portolan.sources import compaction, tables
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.csv_tree import file_lines, landing_log, list_files

DOWNLOADS = "download_id long, archive_name string, fetched_at timestamp, content binary"
SHEETS = "sheet string, line_no int, line string"


def unpacked(data: bytes, chain: str = "", depth: int = 1) -> list[tuple[str, bytes]]:
    """Readable CSV members of a ZIP and of the ZIPs inside, down to the third level."""
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for info in z.infolist():
            try:
                content = z.read(info)
            except Exception:  # a damaged member
                continue
            if info.filename.endswith(".csv"):
                out.append((chain + info.filename, content))
            elif info.filename.endswith(".zip") and depth < 3:
                try:
                    out += unpacked(content, f"{chain}{info.filename}!", depth + 1)
                except zipfile.BadZipFile:
                    pass
    return out


def landed_by_hand(downloads) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The landing log and lines that plain Python makes of the downloads."""
    sound = {}
    for r in sorted(downloads, key=lambda r: r.download_id):
        try:
            zipfile.ZipFile(io.BytesIO(r.content))
            sound[r.archive_name] = bytes(r.content)
        except zipfile.BadZipFile:
            pass
    files = {}
    for name, data in sorted(sound.items()):
        for member, content in sorted(unpacked(data)):
            files[f"raw/csv/{int(name[:4])}/{member.rsplit('/', 1)[-1].rsplit('!', 1)[-1]}"] = content
    log = [(i, path, None, None, len(c), ts(2023, 1, 1)) for i, (path, c) in enumerate(files.items())]
    lines = []
    for i, content in enumerate(files.values()):
        text = content.decode("utf-8", errors="replace").split("\n")
        lines += [(i, n + 1, line) for n, line in enumerate(text[:-1] if text[-1] == "" else text)]
    return (pd.DataFrame(log, columns="generation path archive member n_bytes landed_at".split()),
            pd.DataFrame(lines, columns="generation line_no line".split()))


def test_archives_reach_the_published_table(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    landed_files, freight_lines = landed_by_hand(spark.read.parquet(f"{sf001}/archive_downloads.parquet").collect())
    con.register("landed_files", landed_files)
    con.register("freight_lines", freight_lines)
    con.execute(f"CREATE VIEW code_sheet_lines AS SELECT * FROM read_parquet('{sf001}/code_sheet_lines.parquet')")
    published = archives.publish_release_archives(spark, sf001)
    assert published.columns == REPORTING_COLUMNS
    assert_same_rows(published, con, ENRICH_AND_PUBLISH_SQL)


def test_download_log_without_monthly_files_publishes_an_empty_table(spark, sf001, tmp_path):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("notes.csv", "prose")
    downloads = spark.createDataFrame([(1, "2020_x.zip", ts(2020, 1, 1), data.getvalue()), (2, "2020_x.zip", ts(2020, 1, 2), data.getvalue()[:9]),
                                       (3, "2021_y.zip", ts(2020, 1, 2), None)], DOWNLOADS)
    sheets = spark.read.parquet(f"{sf001}/code_sheet_lines.parquet")
    published = archives.publish_archives(downloads, sheets, *(str(tmp_path / n) for n in ("landing", "canonical", "published")))
    assert published.columns == REPORTING_COLUMNS and published.count() == 0


def test_blank_lines_and_line_ends_of_landed_files(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a b%2.csv").write_bytes(b"X,Y\n\n1,2\r\n\n")
    (tmp_path / "raw/none.csv").write_bytes(b"")
    (tmp_path / "raw/open.csv").write_bytes(b"X\n\xff")
    files = list_files(spark, str(tmp_path))
    got = file_lines(files).join(landing_log(files), "generation").select("path", "line_no", "line").collect()
    assert sorted(map(tuple, got)) == [("raw/a b%2.csv", 1, "X,Y"), ("raw/a b%2.csv", 2, ""), ("raw/a b%2.csv", 3, "1,2\r"),
                                       ("raw/a b%2.csv", 4, ""), ("raw/open.csv", 1, "X"), ("raw/open.csv", 2, "�")]


def test_failed_publish_leaves_the_table_readable(spark, tmp_path):
    target, numbers = str(tmp_path / "published"), spark.range(10)
    with pytest.raises(FileNotFoundError):
        tables.read_published(spark, target)
    tables.publish_table(numbers, target)
    with pytest.raises(Exception):
        tables.publish_table(numbers.repartition(4).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id")).alias("id")), target)
    assert tables.read_published(spark, target).count() == 10
    tables.publish_table(numbers.limit(3), target)
    assert tables.read_published(spark, target).count() == 3


def test_catalog_name_moves_to_the_new_table(spark):
    for n in (5, 2):
        tables.publish_table(spark.range(n), "made_up_reporting")
        assert tables.read_published(spark, "made_up_reporting").count() == n


def test_compaction_keeps_rows_and_bounds_files(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "canonical")
    rows = consolidate(*landed_and_lines(spark)).table.filter("file_month < 5")
    for _ in range(3):  # January in nine files, March in three
        rows.filter("file_month = 1").repartition(3, "INDEX").write.mode("append").partitionBy("file_year", "file_month").parquet(root)
        rows.filter("file_month = 3").coalesce(1).write.mode("append").partitionBy("file_year", "file_month").parquet(root)

    def stored():
        return tables.read_periods(spark, root, canonical_schema())

    before, files = spark_rows(stored()), {p.name for p in (tmp_path / "canonical").rglob("*.parquet")}
    with monkeypatch.context() as stopped:  # after the new files are written, before the record is
        stopped.setattr(compaction, "put_record", lambda *record: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_periods(spark, root, canonical_schema(), most=2)
    assert spark_rows(stored()) == before
    report = {r.file_month: r for r in compaction.compact_table(spark, root, canonical_schema(), most=3).collect()}
    assert spark_rows(stored()) == before and report[1].files_before > 3 >= report[1].files_after
    assert report[3].files_before == report[3].files_after == 3 and report[1].rows == stored().filter("file_month = 1").count()
    assert compaction.compact_periods(spark, root, canonical_schema(), most=3) == []
    assert files <= {p.name for p in (tmp_path / "canonical").rglob("*.parquet")}
    # A month stored anew counts, not its compacted files.
    tables.write_periods(rows.filter("file_month = 1").limit(1), root)
    assert stored().filter("file_month = 1").count() == 1 and stored().filter("file_month = 3").count() == report[3].rows


def sheet_lines(version: int, ports: dict[str, str], countries: dict[str, str] | None) -> list[tuple]:
    found = [(version, "PORT_Codes", ["", "", "District code,Port code,Port name,USA state", *[f"1,{c},{n},TX" for c, n in ports.items()]])]
    if countries is not None:
        found.append((version, "Country_Codes", ["", "", "Code,Country", *[f"{c},{n}" for c, n in countries.items()]]))
    return [(v, sheet, i + 1, line) for v, sheet, lines in found for i, line in enumerate(lines)]


def test_rows_are_decoded_by_the_version_in_force(spark, tmp_path):
    books = spark.createDataFrame([(1, ts(2020, 1, 1)), (2, ts(2020, 2, 1)), (3, ts(2020, 2, 1)), (4, ts(2020, 3, 15))],
                                  "version long, in_force_from timestamp")
    lines = spark.createDataFrame(
        sheet_lines(1, {"0001": "Old", "0002": "Gone"}, {"4100": "North"}) + sheet_lines(2, {"0001": "Never"}, None)
        + sheet_lines(3, {"0001": "New", "0003": "Twice"}, None) + [(3, "PORT_Codes", 9, "1,0003,Again,TX")]
        + sheet_lines(4, {"0001": "Newest"}, {"4100": "Later"}), "version long, sheet string, line_no int, line string")
    header = "MONTH,YEAR,DEPE,COUNTRY,VALUE"
    files = {f"raw/csv/{y}/dot2_{m:02d}{y % 100}.csv": [(y * 100 + m, ts(2021, 1, 1), [header, *[f"{m},{y},{p},4100,1" for p in ports]])]
             for y, m, ports in ((2019, 12, ["0001"]), (2020, 1, ["0001", "0002", "0003"]), (2020, 2, ["0001", "0002"]), (2020, 3, ["0003"]), (2020, 4, ["0001"]))}
    facts = consolidate(*landed_and_lines(spark, files)).table
    got = workbooks.publish_with_codes_in_force(facts, books, lines, str(tmp_path / "published"))
    assert got.columns == ["file_year", "file_month", "version", *REPORTING_COLUMNS]
    assert sorted(((r.file_year, r.file_month, r.version, r.PORT, r.COUNTRY) for r in got.collect()), key=str) == [
        (2019, 12, None, None, None), (2020, 1, 1, "Gone", "North"), (2020, 1, 1, "Old", "North"), (2020, 1, 1, None, "North"),
        (2020, 2, 3, "New", None), (2020, 2, 3, None, None), (2020, 3, 3, "Again", None), (2020, 3, 3, "Twice", None), (2020, 4, 4, "Newest", "Later")]


def test_bad_rows_are_set_aside_with_reasons(spark, tmp_path):
    files = {"raw/csv/2020/dot2_0120.csv": [(1, ts(2020, 3, 1), [
        "MONTH,YEAR,TRDTYPE,DEPE,VALUE", "1,2020,1,0001,5", "1,2020,1,0001,5", "01,2020.0,,,6", "1,2020,1,0001,N/A", "2,,X,0009,7", "1,2020,3,0002,8"])]}
    sheets = spark.createDataFrame([
        *[("Trade_type_code_TRDTYPE", i + 1, line) for i, line in enumerate(["", "", "Code,Trade Type", "1,Export"])],
        *[("PORT_Codes", i + 1, line) for i, line in enumerate(["", "", "District code,Port code,Port name,USA state", "1,0001,A,TX", "1,0001,B,TX", "1,0002,C,TX"])]], SHEETS)
    facts, lookups = consolidate(*landed_and_lines(spark, files)).table, load_code_sheets(sheets)
    checked = release_checks.quarantine(facts, lookups, str(tmp_path / "checked"))
    assert spark_rows(checked.drop("reasons")) == spark_rows(facts)
    assert sorted((r.VALUE or 0, r.reasons) for r in checked.collect()) == [
        (0, ["VALUE"]), (5, []), (5, []), (6, []), (7, ["PERIOD", "TRDTYPE", "DEPE"]), (8, ["TRDTYPE"])]
    good = spark.read.parquet(str(tmp_path / "checked/quarantined=false"))
    assert good.count() == 3 and enrich(good, lookups).count() == 5  # port 0001 is listed twice


def test_run_report_names_what_the_operator_needs(spark, sf001):
    found = {(r.kind, r.subject): r.detail for r in release_checks.refresh_run_report(spark, sf001).collect()}
    assert found["schema", "VALUE"] == "BIGINT" and ("empty_month", "2023-12") in found and ("empty_month", "2020-01") not in found
    assert 0 < int(found["row_count", "canonical"]) <= int(found["row_count", "published"])
    assert any(kind == "missing_column" for kind, _ in found) and any(kind == "extra_column" for kind, _ in found)
