"""Decoding with the code workbook that was in force in each row's own month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.joins import checked_broadcast
from portolan.plans.consolidate import consolidate
from portolan.plans.enrich import enrich_with_batches, preview
from portolan.schema import BATCH_COLUMNS
from portolan.sources.code_sheets import load_code_sheets, lookup_key_audit, workbook_spans
from portolan.sources.tables import fresh_dir, publish_table, read_published, read_source, store

log = logging.getLogger("portolan")


def versions_in_force(months: DataFrame, code_workbooks: DataFrame) -> DataFrame:
    """``months`` with ``version``, the workbook in force at a month's first instant (UTC); NULL before the first workbook."""
    start = F.make_timestamp(F.col("file_year"), F.col("file_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    spans = workbook_spans(code_workbooks)  # one row per issue
    applies = (F.col("in_force_from") <= start) & (F.col("in_force_to").isNull() | (start < F.col("in_force_to")))
    return months.join(F.broadcast(spans), applies, "left").select(*months.columns, "version")


def decode_in_force(facts: DataFrame, code_workbooks: DataFrame, code_workbook_lines: DataFrame) -> DataFrame:
    """The reporting table with ``file_year``, ``file_month`` and the ``version`` each row was decoded with.

    A row sees only the sheets of its own version: a code or sheet that is
    missing there gives a NULL label, whatever other versions say. Months get
    their version first, so facts meet two small tables by equal keys and no range.
    """
    months = versions_in_force(facts.select(*BATCH_COLUMNS).distinct(), code_workbooks)
    lookups = load_code_sheets(code_workbook_lines, by=("version",))
    dated = facts.join(checked_broadcast(store(months, "months-in-force")), BATCH_COLUMNS)
    return enrich_with_batches(dated, store(lookups, "code-sheets"), within=("version",), by_month=False)


def publish_with_codes_in_force(facts: DataFrame, code_workbooks: DataFrame, code_workbook_lines: DataFrame, target: str) -> DataFrame:
    """Report codes listed more than once in a version, decode, and replace the published table ``target`` as a whole."""
    for r in lookup_key_audit(load_code_sheets(code_workbook_lines, by=("version",)), by=("version",)).collect():
        log.warning("version %d of code sheet %s lists %s %d times: %s", r.version, r.sheet, r.key, r.listings, r.labels)
    publish_table(decode_in_force(facts, code_workbooks, code_workbook_lines), target)
    published = read_published(facts.sparkSession, target)
    preview(published).show(truncate=False)
    return published


def decode_with_codes_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines under ``source_dir`` consolidated, decoded month by month and published, in fresh folders."""
    facts = consolidate(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"),
                        fresh_dir(spark, "canonical")).table
    return publish_with_codes_in_force(facts, read_source(spark, source_dir, "code_workbooks"),
                                       read_source(spark, source_dir, "code_workbook_lines"), fresh_dir(spark, "published"))
