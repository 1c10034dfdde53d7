"""Streaming jobs: landing alerts, live monthly totals, a live canonical table and archive landing.

Each job reads its source table as a stream and keeps its result in tables
below a work folder. Jobs that merge into a result use ``foreachBatch``: every
micro-batch writes a new snapshot under ``batch=<id>``, so a batch replayed
after a failure rewrites the same snapshot, and the streaming checkpoint makes
sure every landed version or archive is processed once across restarts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from portolan.operators.numbering import partitions_for
from portolan.plans.consolidate import canonical_schema, key_rows, write_months
from portolan.schema import CANONICAL_COLUMNS
from portolan.sources import archives
from portolan.sources.freight_lines import bind_lines, conform_bound
from portolan.sources.tables import create_marker, fresh_dir, names_in, read_periods, read_source, write_periods
from portolan.streaming.landing import (
    ALERT_SCHEMA,
    late_file_alerts,
    lines_between,
    read_stream,
    signed_rows,
    version_changes,
)

log = logging.getLogger("portolan")

TOTALS_SCHEMA = StructType([
    StructField("file_year", IntegerType()), StructField("file_month", IntegerType()),
    StructField("COUNTRY", IntegerType()), StructField("rows", LongType()), StructField("value", LongType())])

CURRENT_SCHEMA = StructType([
    StructField("path", StringType()), StructField("generation", LongType()),
    StructField("file_year", IntegerType()), StructField("file_month", IntegerType())])

INDEX_SCHEMA = StructType([
    StructField("path", StringType()), StructField("archive_name", StringType()),
    StructField("member", StringType()), StructField("n_bytes", LongType())])

LANDED_SCHEMA = StructType(INDEX_SCHEMA.fields + [StructField("content", StringType())])


FINISHED = "_finished"


def latest_snapshot(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest finished ``batch=<id>`` snapshot below ``root``; empty when there is none, or when it holds no rows.

    A batch builds on the newest snapshot ``before`` its own id, so that a
    replayed batch does not add to what it wrote the first time.
    """
    with_batch = StructType(schema.fields + [StructField("batch", LongType())])
    finished = [int(n) for n in names_in(spark, f"{root}/{FINISHED}") if before is None or int(n) < before]
    if not finished:
        return spark.createDataFrame([], schema)
    return read_periods(spark, root, with_batch).filter(F.col("batch") == max(finished)).select(*schema.names)


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the snapshot of ``batch_id``, replacing a snapshot of a replayed batch.

    A marker tells that the batch is finished, as a snapshot without rows leaves no files.
    """
    write_periods(df.withColumn("batch", F.lit(batch_id).cast("long")), root, by=("batch",), periods=[(batch_id,)])
    create_marker(df.sparkSession, f"{root}/{FINISHED}/{batch_id}")


def _run(stream_writer, work: str) -> None:
    query = stream_writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def stream_late_file_alerts_run(spark: SparkSession, landed_stream: DataFrame, work: str) -> DataFrame:
    """Run the late-landing alerts over a landing-log stream; returns all alerts raised."""
    alerts = late_file_alerts(landed_stream)
    _run(alerts.writeStream.format("parquet").outputMode("append").option("path", f"{work}/alerts"), work)
    return read_periods(spark, f"{work}/alerts", ALERT_SCHEMA)


def stream_monthly_totals_run(spark: SparkSession, landed_stream: DataFrame, freight_lines: DataFrame,
                              work: str) -> DataFrame:
    """Keep rows and value per file period and country current while versions land.

    Each micro-batch's version changes (+1 new current version, -1 the one it
    replaces) are conformed and aggregated into a small signed delta, which is
    added to the previous totals snapshot.
    """
    totals_root = f"{work}/totals"

    def merge(changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        delta = signed_rows(changes, lines_between(freight_lines, changes)).groupBy("file_year", "file_month", "COUNTRY").agg(
            F.sum("sign").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.col("sign") * F.col("VALUE")), F.lit(0)).cast("bigint").alias("value"))
        previous = latest_snapshot(spark, totals_root, TOTALS_SCHEMA, before=batch_id)
        merged = previous.unionByName(delta).groupBy("file_year", "file_month", "COUNTRY").agg(
            F.sum("rows").cast("bigint").alias("rows"), F.sum("value").cast("bigint").alias("value"))
        write_snapshot(merged.filter(F.col("rows") > 0), totals_root, batch_id)
        changes.unpersist()

    _run(version_changes(landed_stream).writeStream.foreachBatch(merge), work)
    return latest_snapshot(spark, totals_root, TOTALS_SCHEMA)


def stream_landed_files_run(spark: SparkSession, landed_stream: DataFrame, freight_lines: DataFrame,
                            stored_root: str, work: str) -> DataFrame:
    """Keep the stored canonical table current while versions land.

    Each micro-batch updates the map of current versions; every month touched
    by a new or replaced version is renumbered from its current files and
    replaces its stored dataset.
    """
    current_root = f"{work}/current"

    def apply(changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        previous = latest_snapshot(spark, current_root, CURRENT_SCHEMA, before=batch_id)
        retired = changes.filter(F.col("sign") < 0).select("generation")
        added = changes.filter(F.col("sign") > 0).select(*CURRENT_SCHEMA.names)
        current = previous.unionByName(added).join(retired, "generation", "left_anti").select(*CURRENT_SCHEMA.names)
        write_snapshot(current, current_root, batch_id)
        months = sorted({(r.file_year, r.file_month) for r in changes.select("file_year", "file_month").collect()})
        changes.unpersist()
        if not months:
            return
        from portolan.plans.refresh import months_filter
        files = latest_snapshot(spark, current_root, CURRENT_SCHEMA).filter(months_filter(months))
        keyed = key_rows(conform_bound(bind_lines(files, lines_between(freight_lines, files))), max_batches=len(months),
                         partitions=partitions_for(freight_lines))
        write_months(keyed, stored_root, periods=months)

    _run(version_changes(landed_stream).writeStream.foreachBatch(apply), work)
    return read_periods(spark, stored_root, canonical_schema()).select(*CANONICAL_COLUMNS)


def stream_release_archives_run(spark: SparkSession, archive_stream: DataFrame, landing_root: str,
                                work: str) -> DataFrame:
    """Unpack archives as they are downloaded and land their CSV members.

    A path keeps the member with the greatest (archive_name, member) whatever
    the arrival order: each batch merges its winners into the landing index and
    writes only the members that now win. Archives that do not open are
    and damaged members are appended to ``<work>/corrupt`` and land nothing.
    """
    index_root = f"{work}/index"
    landed_root = f"{work}/landed"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        entries = archives.expand_archives(batch, verify=True).persist()
        write_snapshot(entries.filter(F.col("error").isNotNull()).select(
            "archive_name", "member", "n_bytes", "fetched_at"), f"{work}/corrupt", batch_id)
        previous = latest_snapshot(spark, index_root, INDEX_SCHEMA, before=batch_id)
        fresh = archives.winning_members(entries)
        merged = previous.unionByName(fresh.select(*INDEX_SCHEMA.names)).groupBy("path").agg(
            F.max(F.struct("archive_name", "member", "n_bytes")).alias("w")).select(
            "path", "w.archive_name", "w.member", "w.n_bytes").persist()
        write_snapshot(merged, index_root, batch_id)
        winners_now = merged.join(fresh.select("path", "archive_name", "member"),
                                  ["path", "archive_name", "member"])
        extracted = archives.extract_members(batch, winners_now)
        write_snapshot(extracted, landed_root, batch_id)
        archives.write_landed_members(extracted, landing_root).count()
        for df in (merged, entries, batch):
            df.unpersist()

    _run(archive_stream.writeStream.foreachBatch(land), work)
    index = latest_snapshot(spark, index_root, INDEX_SCHEMA)
    landed = read_periods(spark, landed_root, LANDED_SCHEMA)
    return index.join(landed.select("path", "archive_name", "member", "content").dropDuplicates(
        ["path", "archive_name", "member"]), ["path", "archive_name", "member"]).select(*LANDED_SCHEMA.names)


def read_table_stream(spark: SparkSession, source_dir: str, name: str, like: DataFrame) -> DataFrame:
    """A stream of a source table, stored as one file or as a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), like)
    return read_stream(spark, source_dir, like, f"{name}.parquet")


# Entry points over a folder of source tables; work folders are fresh per run.
def stream_late_file_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landing log and alert on versions landing more than 90 days after month end."""
    landed = read_source(spark, source_dir, "landed_files")
    stream = read_table_stream(spark, source_dir, "landed_files", landed)
    return stream_late_file_alerts_run(spark, stream, fresh_dir(spark, "late-alerts"))


def stream_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landing log and keep monthly totals per partner country current."""
    landed = read_source(spark, source_dir, "landed_files")
    stream = read_table_stream(spark, source_dir, "landed_files", landed)
    return stream_monthly_totals_run(spark, stream, read_source(spark, source_dir, "freight_lines"),
                                     fresh_dir(spark, "monthly-totals"))


def stream_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landing log and keep a stored canonical table current."""
    landed = read_source(spark, source_dir, "landed_files")
    stream = read_table_stream(spark, source_dir, "landed_files", landed)
    return stream_landed_files_run(spark, stream, read_source(spark, source_dir, "freight_lines"),
                                   fresh_dir(spark, "canonical"), fresh_dir(spark, "stream-landing"))


def stream_release_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the release archives and land their CSV members."""
    archives_table = read_source(spark, source_dir, "release_archives")
    stream = read_table_stream(spark, source_dir, "release_archives", archives_table)
    return stream_release_archives_run(spark, stream, fresh_dir(spark, "landing"),
                                       fresh_dir(spark, "stream-archives"))
