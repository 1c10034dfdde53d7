"""Archive jobs over the release archive table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.joins import checked_broadcast
from portolan.plans.consolidate import consolidate
from portolan.plans.enrich import enrich_and_publish_table
from portolan.schema import FIRST_YEAR, LAST_YEAR
from portolan.sources import archives
from portolan.sources.csv_tree import file_lines, landing_log, list_files, monthly_csv_files
from portolan.sources.tables import fresh_dir, read_source, store


def archive_member_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member of every release archive, nested archives opened."""
    return archives.archive_member_inventory(read_source(spark, source_dir, "release_archives"))


def archive_member_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing paths claimed by two or more archive members, and the winner."""
    return archives.archive_member_collisions(read_source(spark, source_dir, "release_archives"))


def corrupt_archive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives and nested archives that cannot be opened."""
    return archives.corrupt_archive_report(read_source(spark, source_dir, "release_archives"))


def land_archives(release_archives: DataFrame, landing_root: str) -> DataFrame:
    """Unpack, choose winners, write every landed member below ``landing_root``; the landed rows.

    Archives that do not open and damaged members land nothing. They are stored
    as a table of their own, whose place is printed with their number.
    """
    spark = release_archives.sparkSession
    listing, unread = fresh_dir(spark, "archive-members"), fresh_dir(spark, "unreadable-members")
    archives.expand_archives(release_archives, verify=True).write.parquet(listing)
    entries = spark.read.parquet(listing)
    entries.filter(F.col("error").isNotNull()).write.parquet(unread)
    print(f"unreadable archives and members: {spark.read.parquet(unread).count()}, listed in {unread}")
    landed = archives.land_release_archives(release_archives, entries=entries).checkpoint()
    archives.write_landed_members(landed, landing_root).count()
    return landed


def land_release_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the CSV members of the release archives under ``source_dir`` into a fresh folder."""
    return land_archives(read_source(spark, source_dir, "release_archives"), fresh_dir(spark, "landing"))


def consolidate_landed(spark: SparkSession, landing_root: str, output_root: str,
                       first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Consolidate the CSV files stored below ``landing_root`` into the keyed canonical table.

    The files' lines become a work table, and from there on the first job runs
    as it does on stored lines, with its reports on months and columns.
    """
    files = list_files(spark, landing_root)
    lines = store(file_lines(monthly_csv_files(files, first_year, last_year)), "landed-lines")
    return consolidate(landing_log(files), lines, output_root, first_year, last_year).table


def consolidate_landed_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release archives under ``source_dir`` landed as CSV files, then consolidated from those files."""
    landing = fresh_dir(spark, "landing")
    land_archives(read_source(spark, source_dir, "release_archives"), landing)
    return consolidate_landed(spark, landing, fresh_dir(spark, "canonical"))


def sound_downloads(archive_downloads: DataFrame) -> DataFrame:
    """Of the downloads of each archive, the latest one that opens: ``archive_name``, ``fetched_at`` and ``content``.

    Downloads that don't open are stored as a table of their own, whose place is printed with their number.
    """
    spark = archive_downloads.sparkSession
    tried = store(archives.opened_downloads(archive_downloads), "downloads")
    broken = store(tried.filter(F.col("error").isNotNull()), "broken-downloads")
    print(f"downloads that do not open: {broken.count()}, listed in {broken.inputFiles()[0].rsplit('/', 1)[0]}")
    latest = tried.filter(F.col("error").isNull()).groupBy("archive_name").agg(F.max("download_id").alias("download_id"))
    return archive_downloads.join(checked_broadcast(latest.select("download_id")), "download_id", "left_semi").select(
        "archive_name", "fetched_at", "content")


def publish_archives(archive_downloads: DataFrame, code_sheet_lines: DataFrame, landing_root: str, canonical_root: str,
                     published: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The whole job, from downloaded archives to the published reporting table, which it returns.

    Each step reads what the one before stored. The published table changes in
    one step at the end, so after a failure readers still find the one before, and the job can run again.
    """
    spark = archive_downloads.sparkSession
    land_archives(sound_downloads(archive_downloads), landing_root)
    canonical = consolidate_landed(spark, landing_root, canonical_root, first_year, last_year)
    return enrich_and_publish_table(canonical, code_sheet_lines, published)


def publish_release_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reporting table of the archives in the download log under ``source_dir``, published in a fresh folder."""
    return publish_archives(read_source(spark, source_dir, "archive_downloads"), read_source(spark, source_dir, "code_sheet_lines"),
                            fresh_dir(spark, "landing"), fresh_dir(spark, "canonical"), fresh_dir(spark, "published"))
