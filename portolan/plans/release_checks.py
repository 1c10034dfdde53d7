"""Checks around a release: rows to set aside before publishing, and what a run has to tell its operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.text import lenient_int
from portolan.operators import quality
from portolan.operators.decode import decode
from portolan.operators.joins import fits_broadcast
from portolan.plans.consolidate import Consolidation, consolidate
from portolan.plans.enrich import CODED_COLUMNS, DECODINGS, enrich_and_publish_table
from portolan.schema import CANONICAL_COLUMNS
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.tables import fresh_dir, read_source, store


def with_reasons(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``reasons``, the checks that a canonical row fails; an empty list for a good row.

    ``VALUE``: the value is missing or unreadable. ``PERIOD``: year or month
    disagree with the file's month. The name of a coded column: its code is in no
    row of the code sheet. Codes that are missing pass, as many layouts lack the column.
    """
    small, checked = fits_broadcast(lookups), facts
    for (sheet, key, lookup_key, _), column in zip(DECODINGS, CODED_COLUMNS):
        known = lookups.filter(F.col("sheet") == sheet).select(lookup_key).distinct().withColumn("known", F.lit(True))
        checked = decode(checked, known, key(), lookup_key, {"known": f"_known_{column}"}, broadcast=small)

    def differs(written: str, of_file: str):
        return ~lenient_int(written, "int").eqNullSafe(F.col(of_file))

    failed = [F.when(F.col("VALUE").isNull(), "VALUE"),
              F.when(differs("YEAR", "file_year") | differs("MONTH", "file_month"), "PERIOD"),
              *[F.when(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), c) for c in CODED_COLUMNS]]
    return checked.select(*facts.columns, F.array_compact(F.array(*failed)).alias("reasons"))


def quarantine(facts: DataFrame, lookups: DataFrame, root: str) -> DataFrame:
    """Store good rows in ``<root>/quarantined=false``, ready for decoding, and the others with their reasons in
    ``<root>/quarantined=true``; returns both. One pass writes the two tables. The rows per reason are printed."""
    checked = with_reasons(facts, lookups).withColumn("quarantined", F.size("reasons") > 0)
    checked.write.partitionBy("quarantined", "file_year", "file_month").parquet(root)
    stored = facts.sparkSession.read.schema(checked.schema).parquet(root)
    found = stored.filter("quarantined").select(F.explode("reasons").alias("reason")).groupBy("reason").count().orderBy("reason").collect()
    print(f"quarantined rows by reason, listed in {root}: {', '.join(f'{r[0]} {r[1]}' for r in found) or 'none'}")
    return stored.select(*facts.columns, "reasons")


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The canonical rows of the lines under ``source_dir``, sorted into good and quarantined ones."""
    facts = consolidate(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"),
                        fresh_dir(spark, "canonical")).table
    return quarantine(facts.select(*CANONICAL_COLUMNS), load_code_sheets(read_source(spark, source_dir, "code_sheet_lines")),
                      fresh_dir(spark, "checked"))


def implausible_unit_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical rows of the lines under ``source_dir`` whose value doesn't fit their weight."""
    facts = consolidate(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"),
                        fresh_dir(spark, "canonical")).table
    return quality.implausible_unit_values(facts)


def run_findings(run: Consolidation, published: DataFrame) -> DataFrame:
    """One row per finding of a run: months without files, columns that headers lack or add, the final schema, row counts."""
    spark = published.sparkSession
    nothing = F.lit(None).cast("string")

    def finding(df: DataFrame, kind: str, subject, detail) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), subject.alias("subject"), detail.alias("detail"))

    parts = [finding(run.coverage.filter(~F.col("has_input")), "empty_month", F.format_string("%04d-%02d", "file_year", "file_month"), nothing)]
    for kind in ("missing", "extra"):
        parts.append(finding(run.drift.select("path", F.explode(F.array_distinct(kind)).alias("name")), f"{kind}_column", F.col("path"), F.col("name")))
    types = [(f.name, f.dataType.simpleString().upper()) for f in run.table.schema.fields]
    parts.append(finding(spark.createDataFrame(types, "name string, type string"), "schema", F.col("name"), F.col("type")))
    for name, table in (("canonical", run.table), ("published", published)):
        parts.append(finding(table.agg(F.count(F.lit(1)).alias("n")), "row_count", F.lit(name), F.col("n").cast("string")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate, decode and publish the tables under ``source_dir``; the findings of the run, stored beside its tables."""
    run = consolidate(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"),
                      fresh_dir(spark, "canonical"))
    published = enrich_and_publish_table(run.table, read_source(spark, source_dir, "code_sheet_lines"), fresh_dir(spark, "published"))
    return store(run_findings(run, published), "run-report")
