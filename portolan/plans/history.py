"""Where published figures come from, and what they were at any earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators.joins import checked_broadcast
from portolan.operators.numbering import partitions_for
from portolan.plans.consolidate import key_rows
from portolan.schema import BATCH_COLUMNS
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.freight_lines import bind_lines, conform_bound, file_layouts
from portolan.sources.tables import read_source, store
from portolan.streaming.landing import monthly_versions


def row_lineage(landed_files: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """The archive, file version and line behind every canonical row, named by its month and ``INDEX``.

    The rows are numbered exactly as the consolidation numbers them; of rows that
    agree in every column, the one on the earlier line has the lower number.
    """
    files = monthly_files(current_file_catalog(landed_files))
    layouts = store(file_layouts(files, freight_lines), "layouts")
    rows = conform_bound(bind_lines(files, freight_lines, bound=landed_files, layouts=layouts), keep=("generation", "line_no"))
    origin = ("path", "generation", "line_no")
    keyed = key_rows(rows, partitions=partitions_for(freight_lines), keep=origin, ties=("line_no",))
    versions = landed_files.select("generation", "archive", "member", "landed_at")
    return keyed.select(*BATCH_COLUMNS, "INDEX", *origin).join(checked_broadcast(versions), "generation").select(
        *BATCH_COLUMNS, "INDEX", *origin, "archive", "member", "landed_at")


def version_spans(landed_files: DataFrame) -> DataFrame:
    """Versions of monthly files that were ever current, with the time ``since`` and ``until`` which (NULL: still).

    A version is current from its landing until one with a higher generation
    lands. One that landed after, or together with, a higher one never was.
    """
    higher = Window.partitionBy("path").orderBy(F.desc("generation")).rowsBetween(Window.unboundedPreceding, -1)
    spans = monthly_versions(landed_files).withColumn("until", F.min("landed_at").over(higher))
    return spans.filter(F.col("until").isNull() | (F.col("until") > F.col("landed_at"))).withColumnRenamed("landed_at", "since")


def monthly_value_history(landed_files: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """Every state of the monthly totals per partner country, with the span of time in which it was current.

    Each version is read once and reduced to its totals, which it adds when it
    becomes current and takes back when it is replaced. Running sums of these
    few changes give the states; equal neighbouring ones are one span.
    """
    spans = store(version_spans(landed_files), "version-spans")
    rows = conform_bound(bind_lines(spans.drop("since", "until"), freight_lines, bound=landed_files), keep=("generation",))
    totals = rows.groupBy("generation", *BATCH_COLUMNS, "COUNTRY").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("VALUE"), F.lit(0)).alias("value"))
    moves = totals.join(checked_broadcast(spans.select("generation", "since", "until"), bound=landed_files), "generation").select(
        *BATCH_COLUMNS, "COUNTRY", F.explode(F.array(
            F.struct(F.col("since").alias("at"), F.col("rows").alias("rows"), F.col("value").alias("value")),
            F.struct(F.col("until").alias("at"), (-F.col("rows")).alias("rows"), (-F.col("value")).alias("value")))).alias("m"))
    group = [*BATCH_COLUMNS, "COUNTRY"]
    changes = moves.filter(F.col("m.at").isNotNull()).groupBy(*group, F.col("m.at").alias("known_from")).agg(
        F.sum("m.rows").alias("rows"), F.sum("m.value").alias("value")).filter("rows <> 0 or value <> 0")
    in_time = Window.partitionBy(*group).orderBy("known_from")
    states = changes.select(*group, "known_from", F.lead("known_from").over(in_time).alias("known_to"),
                            F.sum("rows").over(in_time).cast("bigint").alias("rows"), F.sum("value").over(in_time).cast("bigint").alias("value"))
    return states.filter("rows > 0")


def row_lineage_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The origin of every canonical row of the lines under ``source_dir``."""
    return row_lineage(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"))


def monthly_value_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All states of the monthly totals of the lines under ``source_dir``."""
    return monthly_value_history(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"))
