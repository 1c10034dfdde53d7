"""Release archives built by the tests: nesting, collisions, escapes and broken downloads.

Every archive, member name and content here is made up for the tests; two
archives are deliberately corrupted.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest

from portolan.plans.archives import land_archives
from portolan.sources.archives import (
    archive_member_collisions,
    archive_member_inventory,
    corrupt_archive_report,
    land_release_archives,
)

SCHEMA = "archive_name string, fetched_at timestamp, content binary"


def zipped(members: dict[str, bytes | None]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            if data is None:
                z.writestr(zipfile.ZipInfo(name), b"")  # a stored folder entry
            else:
                z.writestr(name, data)
    return buf.getvalue()


CSV_A = b"MONTH,YEAR,VALUE\n1,2020,5\n"
CSV_B = b"MONTH,YEAR,VALUE\n1,2020,6\n"
DEEPEST = zipped({"dot3_0121.csv": b"MONTH,YEAR\n1,2021\n", "level 4.zip": zipped({"hidden.csv": b"x\n"})})
ARCHIVES = {
    "2020_01_release_000.zip": zipped({"dot1_0120.csv": CSV_A, "readme.txt": b"made up"}),
    "2020_01_release_001.zip": zipped({"January 2020/": None, "January 2020/dot1_0120.csv": CSV_B,
                                       "corrected/dot1_0120.csv": CSV_A, "../escape.csv": CSV_B}),
    "2021_01_release_002.zip": zipped({"level 2.zip": zipped({"level 3.zip": DEEPEST, "dot2_0121.csv": CSV_A}),
                                       "inner part.zip": b"not a zip at all", "dot1_0121.csv": CSV_B}),
    "2021_02_release_003.zip": zipped({"dot1_0221.csv": CSV_A})[:-30],
}


@pytest.fixture(scope="module")
def archives(spark):
    at = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(n, at, c) for n, c in ARCHIVES.items()], SCHEMA)


def brute_force_inventory():
    """Every (archive, member chain, depth, size) by walking the archives directly."""
    out, broken = [], []

    def walk(name, data, chain, depth):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                member = "!".join(chain + [info.filename])
                out.append((name, member, depth, info.file_size))
                if info.filename.endswith(".zip") and depth < 3:
                    try:
                        walk(name, z.read(info), chain + [info.filename], depth + 1)
                    except zipfile.BadZipFile:
                        broken.append((name, member))

    for name, data in ARCHIVES.items():
        try:
            walk(name, data, [], 1)
        except zipfile.BadZipFile:
            broken.append((name, None))
    return sorted(out), sorted(broken, key=str)


def test_inventory_matches_a_direct_walk(archives):
    got = sorted((r.archive_name, r.member, r.depth, r.n_bytes)
                 for r in archive_member_inventory(archives).collect())
    expected, _ = brute_force_inventory()
    assert got == expected
    kinds = {r.member: r.kind for r in archive_member_inventory(archives).collect()}
    assert kinds["level 2.zip!level 3.zip!level 4.zip"] == "zip"
    assert not any("hidden.csv" in m for m in kinds)          # depth 4 is not opened
    assert kinds["2020_01_release_000.zip" and "readme.txt"] == "other"


def test_corrupt_archives_are_reported(archives):
    got = sorted(((r.archive_name, r.member) for r in corrupt_archive_report(archives).collect()), key=str)
    _, expected = brute_force_inventory()
    assert got == expected
    outer = [r for r in corrupt_archive_report(archives).collect() if r.member is None][0]
    assert outer.n_bytes == len(ARCHIVES["2021_02_release_003.zip"])


def test_collisions_name_the_greatest_member(archives):
    rows = {r.path: r for r in archive_member_collisions(archives).collect()}
    hit = rows["raw/csv/2020/dot1_0120.csv"]
    assert hit.candidates == 3
    assert (hit.winner_archive, hit.winner_member) == ("2020_01_release_001.zip", "corrected/dot1_0120.csv")
    assert hit.losers == ["2020_01_release_000.zip!dot1_0120.csv", "2020_01_release_001.zip!January 2020/dot1_0120.csv"]


def test_landing_writes_winners_inside_the_landing_folder(spark, archives):
    root = tempfile.mkdtemp(prefix="portolan-landing-")
    landed = {r.path: r for r in land_archives(archives, root).collect()}
    assert set(landed) == {"raw/csv/2020/dot1_0120.csv", "raw/csv/2020/escape.csv", "raw/csv/2021/dot1_0121.csv",
                           "raw/csv/2021/dot2_0121.csv", "raw/csv/2021/dot3_0121.csv"}
    assert landed["raw/csv/2020/dot1_0120.csv"].content == CSV_A.decode()
    for path, row in landed.items():
        with open(os.path.join(root, path), encoding="utf-8") as f:
            assert f.read() == row.content
    assert not os.path.exists(os.path.join(root, "raw", "csv", "escape.csv"))
    assert sorted(os.listdir(os.path.join(root, "raw", "csv"))) == ["2020", "2021"]
    assert land_release_archives(archives).count() == 5


def test_landed_files_consolidate_like_their_lines(spark, archives):
    """Consolidating the landed CSV files equals consolidating the same members as a line table."""
    from pyspark.sql import functions as F

    from compare import spark_rows
    from portolan.plans.archives import consolidate_landed
    from portolan.plans.consolidate import key_rows
    from portolan.sources.freight_lines import conformed_freight_rows

    work = tempfile.mkdtemp(prefix="portolan-landed-")
    landed = land_archives(archives, os.path.join(work, "landing"))
    got = consolidate_landed(spark, os.path.join(work, "landing"), os.path.join(work, "canonical"),
                             first_year=2020, last_year=2021)
    parts = F.split("content", "\n")
    lines = (landed.select("path", F.posexplode(parts).alias("i", "line"), F.size(parts).alias("n"))
             .filter(~((F.col("i") == F.col("n") - 1) & (F.col("line") == "")))
             .select(F.xxhash64("path").alias("generation"), (F.col("i") + 1).cast("int").alias("line_no"), "line"))
    log = landed.select(F.xxhash64("path").alias("generation"), "path", F.lit("").alias("archive"),
                        F.lit("").alias("member"), "n_bytes", F.current_timestamp().alias("landed_at"))
    want = key_rows(conformed_freight_rows(log, lines, first_year=2020, last_year=2021))
    assert spark_rows(got) == spark_rows(want)
    assert got.count() == 4


def test_damaged_members_cost_no_other_member(spark, tmp_path):
    """Made-up archive: one member with a wrong byte in its data, one that is not UTF-8, one with a space in its name."""
    from portolan.plans.archives import consolidate_landed
    data = zipped({"dot1_0120.csv": CSV_A, "later/dot1_0120.csv": CSV_B, "dot2_0220.csv": b"MONTH,YEAR,CANPROV\n2,2020,\xe9\n",
                   "dot1 part_0320.csv": b"MONTH,YEAR,VALUE\n3,2020,7\n"})
    data = data.replace(CSV_B, CSV_B.replace(b"6", b"9"), 1)
    at = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([("2020_release.zip", at, data)], SCHEMA)
    landed = {r.path: r for r in land_archives(table, str(tmp_path / "landing")).collect()}
    assert landed["raw/csv/2020/dot1_0120.csv"].content == CSV_A.decode()
    assert landed["raw/csv/2020/dot2_0220.csv"].content.endswith("\ufffd\n")
    rows = consolidate_landed(spark, str(tmp_path / "landing"), str(tmp_path / "canonical"), 2020, 2020).collect()
    assert sorted((r.MONTH, r.VALUE) for r in rows) == [("1", 5), ("2", None), ("3", 7)]
