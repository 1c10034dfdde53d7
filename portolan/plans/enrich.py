"""The second job: decode seven codes of the canonical table and publish the reporting table.

Plan: stored canonical months -> seven broadcast left joins to the parsed code
sheets (fact rows are never shuffled) -> the 17 reporting columns -> one
overwrite of the published table. The fact row count is observed during the
publish instead of costing its own scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portolan.functions.text import lenient_int
from portolan.operators.decode import decode
from portolan.operators.joins import fits_broadcast
from portolan.schema import BATCH_COLUMNS, REPORTING_COLUMNS
from portolan.sources.code_sheets import load_code_sheets, lookup_key_audit
from portolan.sources.tables import fresh_dir, publish_table, read_published, read_source

log = logging.getLogger("portolan")

# How each coded fact column is decoded: sheet, fact key expression, lookup key
# column, and lookup label columns with their output names.
# The fact columns holding codes, in the order of DECODINGS.
CODED_COLUMNS = ["TRDTYPE", "DISAGMOT", "COUNTRY", "DF", "CONTCODE", "DEPE", "COMMODITY2"]

DECODINGS = [
    ("Trade_type_code_TRDTYPE", lambda: lenient_int("TRDTYPE", "int"), "code_int", {"label": "TRADETYPE"}),
    ("MODES", lambda: F.col("DISAGMOT"), "code_int", {"label": "TRANSPORT_MODE"}),
    ("Country_Codes", lambda: F.col("COUNTRY"), "code_int", {"label": "_COUNTRY_LABEL"}),
    ("Domestic_Foreign_Code_DF", lambda: F.col("DF"), "code_int", {"label": "DOMESTIC_FOREIGN"}),
    ("Container_Code_CONTCODE", lambda: F.col("CONTCODE"), "code_text", {"label": "CONTAINERIZED"}),
    ("PORT_Codes", lambda: F.col("DEPE"), "code_text", {"label": "PORT", "label2": "USASTATE"}),
    ("COMM_Codes", lambda: F.col("COMMODITY2"), "code_int", {"label": "COMMODITY"}),
]


def decode_all(facts: DataFrame, lookups: DataFrame, only: tuple[str, ...] | None = None,
               within: tuple[str, ...] = ()) -> DataFrame:
    """Facts with the labels of every coded column (or of the ``only`` columns) appended, codes kept.

    Columns named in ``within`` have to agree as well, such as the version of the code sheets.
    """
    small = fits_broadcast(lookups)
    out = facts
    for (sheet, key_expr, lookup_key, labels), column in zip(DECODINGS, CODED_COLUMNS):
        if only is not None and column not in only:
            continue
        out = decode(out, lookups.filter(F.col("sheet") == sheet), key_expr(), lookup_key, labels,
                     broadcast=small, within=within)
    return out


def enrich(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """The reporting table: fact columns that are not codes, then the decoded labels."""
    decoded = decode_all(facts, lookups)
    return decoded.select(
        *[F.col("_COUNTRY_LABEL").alias("COUNTRY") if c == "COUNTRY" else F.col(c)
          for c in REPORTING_COLUMNS])


def enrich_with_batches(facts: DataFrame, lookups: DataFrame, within: tuple[str, ...] = (), by_month: bool = True) -> DataFrame:
    """The reporting table with each row's file_year and file_month in front, and the ``within`` columns.

    With ``by_month`` the rows of a task are in order of their months, as a write partitioned by month needs them.
    They are sorted while they still hold short codes; Spark would sort them with all labels just before writing.
    """
    if by_month:
        # The optimizer drops a sort right below a join; it leaves one below a row count, which query listeners can read.
        facts = facts.sortWithinPartitions(*BATCH_COLUMNS).observe(Observation(), F.count(F.lit(1)).alias("rows"))
    decoded = decode_all(facts, lookups, within=within)
    return decoded.select(
        "file_year", "file_month", *within,
        *[F.col("_COUNTRY_LABEL").alias("COUNTRY") if c == "COUNTRY" else F.col(c)
          for c in REPORTING_COLUMNS])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """``n`` rows of ``df`` for inspection (any ``n`` rows)."""
    return df.limit(n)


def enrich_and_publish_table(facts: DataFrame, code_sheet_lines: DataFrame, target: str,
                             fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Run the second job: validate lookups, decode, publish ``target`` as a whole, preview.

    Returns the published table. Until it is complete, readers of ``target`` see the one before.
    """
    spark = facts.sparkSession
    lookups = load_code_sheets(code_sheet_lines)
    repeats = lookup_key_audit(lookups)
    for r in repeats.collect():
        log.warning("code sheet %s lists %s %d times: %s", r.sheet, r.key, r.listings, r.labels)
    counted = Observation("fact_rows")
    observed = facts.observe(counted, F.count(F.lit(1)).alias("rows"))
    published = enrich(observed, lookups)
    publish_table(published, target, fmt, options)
    print(f"fact rows before decoding: {counted.get.get('rows')}")
    result = read_published(spark, target, fmt)
    preview(result).show(truncate=False)
    return result


def enrich_and_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate the landed lines, then decode and publish into fresh work folders."""
    from portolan.plans.consolidate import consolidate
    stored = consolidate(read_source(spark, source_dir, "landed_files"),
                         read_source(spark, source_dir, "freight_lines"),
                         output_root=fresh_dir(spark, "canonical")).table
    return enrich_and_publish_table(stored, read_source(spark, source_dir, "code_sheet_lines"),
                                    fresh_dir(spark, "published"))


def _enrich_sql(with_batches: bool = False) -> str:
    from portolan.functions.reference_sql import lenient_sql
    from portolan.plans.consolidate import CONSOLIDATE_MONTHLY_FILES_SQL
    from portolan.sources.code_sheets import LOAD_CODE_SHEETS_SQL
    batches = "f.file_year, f.file_month, " if with_batches else ""
    return f"""
WITH facts AS ({CONSOLIDATE_MONTHLY_FILES_SQL}),
lookups AS ({LOAD_CODE_SHEETS_SQL})
SELECT {batches}f.INDEX, f.MONTH, f.YEAR, f.YEAR_MONTH, f.CANPROV, f.MEXSTATE, f.VALUE, f.SHIPWT,
       f.FREIGHT_CHARGES, tt.label AS TRADETYPE, md.label AS TRANSPORT_MODE, co.label AS COUNTRY,
       df.label AS DOMESTIC_FOREIGN, cc.label AS CONTAINERIZED, pt.label AS PORT, pt.label2 AS USASTATE,
       cm.label AS COMMODITY
FROM facts f
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'Trade_type_code_TRDTYPE') tt
       ON {lenient_sql('f.TRDTYPE', 'INTEGER')} = tt.code_int
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'MODES') md ON f.DISAGMOT = md.code_int
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'Country_Codes') co ON f.COUNTRY = co.code_int
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'Domestic_Foreign_Code_DF') df ON f.DF = df.code_int
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'Container_Code_CONTCODE') cc ON f.CONTCODE = cc.code_text
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'PORT_Codes') pt ON f.DEPE = pt.code_text
LEFT JOIN (SELECT * FROM lookups WHERE sheet = 'COMM_Codes') cm ON f.COMMODITY2 = cm.code_int
"""


# Reference SQL (DuckDB dialect) over ``landed_files``, ``freight_lines`` and ``code_sheet_lines``.
ENRICH_AND_PUBLISH_SQL = _enrich_sql()
ENRICH_WITH_BATCHES_SQL = _enrich_sql(with_batches=True)

VALUE_BY_YEAR_COUNTRY_TRADE_TYPE_SQL = f"""
WITH published AS ({ENRICH_AND_PUBLISH_SQL})
SELECT YEAR, COUNTRY, TRADETYPE, count(*) AS rows, CAST(sum(VALUE) AS BIGINT) AS value
FROM published GROUP BY YEAR, COUNTRY, TRADETYPE
"""


def value_by_year_country_trade_type_from(published: DataFrame) -> DataFrame:
    """Total value by year, partner country label and trade type label; every row counted."""
    return published.groupBy("YEAR", "COUNTRY", "TRADETYPE").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("VALUE").alias("value"))


def reporting_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reporting table computed in one lazy plan (no intermediate writes)."""
    from portolan.operators.numbering import partitions_for
    from portolan.plans.consolidate import key_rows
    from portolan.sources.freight_lines import conformed_freight_rows
    lines = read_source(spark, source_dir, "freight_lines")
    facts = key_rows(conformed_freight_rows(read_source(spark, source_dir, "landed_files"), lines),
                     partitions=partitions_for(lines))
    return enrich(facts, load_code_sheets(read_source(spark, source_dir, "code_sheet_lines")))


def value_by_year_country_trade_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total trade value by year, partner country and trade type, with labels.

    Row keys do not change the totals, so the decoded rows are aggregated
    without numbering them first (one shuffle less than the keyed table).
    """
    from portolan.sources.freight_lines import conformed_freight_rows
    facts = conformed_freight_rows(read_source(spark, source_dir, "landed_files"),
                                   read_source(spark, source_dir, "freight_lines"))
    lookups = load_code_sheets(read_source(spark, source_dir, "code_sheet_lines"))
    # Every sheet is joined: a code listed twice multiplies the published rows, and they all count.
    decoded = decode_all(facts.select("YEAR", *CODED_COLUMNS, "VALUE"), lookups)
    return value_by_year_country_trade_type_from(
        decoded.select("YEAR", F.col("_COUNTRY_LABEL").alias("COUNTRY"), "TRADETYPE", "VALUE"))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty rows of the reporting table for inspection."""
    return preview(reporting_table(spark, source_dir), 20)


def unmatched_codes_of(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per coded column and code value: fact rows whose non-NULL code matches no code-sheet row.

    The facts are first reduced to one row per (column, code) with map-side
    partial aggregation; only that small table meets the lookup keys.
    """
    codes = F.array(*[
        F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("code"),
                 key_expr().cast("string").alias("key"), F.lit(sheet).alias("sheet"))
        for (sheet, key_expr, _, _), column in zip(DECODINGS, CODED_COLUMNS)])
    per_code = (facts.select(F.explode(codes).alias("c"), "VALUE")
                .filter(F.col("c.code").isNotNull())
                .groupBy("c.column", "c.code", "c.key", "c.sheet")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("VALUE").alias("value")))
    keys = lookups.select(
        "sheet",
        F.when(F.col("sheet").isin(*_TEXT_SHEETS), F.col("code_text"))
        .otherwise(F.col("code_int").cast("string")).alias("key")).filter(F.col("key").isNotNull()).distinct()
    unmatched = per_code.join(F.broadcast(keys), ["sheet", "key"], "left_anti")
    return unmatched.groupBy("column", "code").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("value").cast("bigint").alias("value"))


_TEXT_SHEETS = ["Container_Code_CONTCODE", "PORT_Codes"]


def decode_reconciliation_of(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per file period: fact rows and value before decoding against the published rows and value."""
    before = facts.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("VALUE"), F.lit(0)).cast("bigint").alias("fact_value"))
    decoded = decode_all(facts.select("file_year", "file_month", *CODED_COLUMNS, "VALUE"), lookups)
    after = decoded.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("published_rows"),
        F.coalesce(F.sum("VALUE"), F.lit(0)).cast("bigint").alias("published_value"))
    both = before.join(after, ["file_year", "file_month"], "left")
    surplus = F.col("published_rows") - F.col("fact_rows")
    return both.select(
        "file_year", "file_month", "fact_rows", "fact_value", "published_rows", "published_value",
        surplus.alias("surplus_rows"),
        ((surplus == 0) & (F.col("published_value") == F.col("fact_value"))).alias("balanced"))


def _facts_and_lookups(spark: SparkSession, source_dir: str):
    from portolan.sources.freight_lines import conformed_freight_rows
    facts = conformed_freight_rows(read_source(spark, source_dir, "landed_files"),
                                   read_source(spark, source_dir, "freight_lines"))
    return facts, load_code_sheets(read_source(spark, source_dir, "code_sheet_lines"))


def unmatched_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose code has no code-sheet row, per coded column and code."""
    return unmatched_codes_of(*_facts_and_lookups(spark, source_dir))


def decode_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and value before and after decoding, per file period."""
    return decode_reconciliation_of(*_facts_and_lookups(spark, source_dir))


def _audit_sql():
    from portolan.functions.reference_sql import lenient_sql
    from portolan.plans.consolidate import CONSOLIDATE_MONTHLY_FILES_SQL
    from portolan.sources.code_sheets import LOAD_CODE_SHEETS_SQL
    tt = lenient_sql("TRDTYPE", "INTEGER")
    checks = [
        ("TRDTYPE", "TRDTYPE", tt, "Trade_type_code_TRDTYPE", "code_int"),
        ("DISAGMOT", "CAST(DISAGMOT AS VARCHAR)", "DISAGMOT", "MODES", "code_int"),
        ("COUNTRY", "CAST(COUNTRY AS VARCHAR)", "COUNTRY", "Country_Codes", "code_int"),
        ("DF", "CAST(DF AS VARCHAR)", "DF", "Domestic_Foreign_Code_DF", "code_int"),
        ("CONTCODE", "CONTCODE", "CONTCODE", "Container_Code_CONTCODE", "code_text"),
        ("DEPE", "DEPE", "DEPE", "PORT_Codes", "code_text"),
        ("COMMODITY2", "CAST(COMMODITY2 AS VARCHAR)", "COMMODITY2", "COMM_Codes", "code_int"),
    ]
    parts = "\nUNION ALL\n".join(
        f"SELECT '{col}' AS \"column\", {code} AS code, VALUE FROM facts f WHERE {col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM lookups l WHERE l.sheet = '{sheet}' AND l.{lk} = {key})"
        for col, code, key, sheet, lk in checks)
    unmatched = f"""
WITH facts AS ({CONSOLIDATE_MONTHLY_FILES_SQL}),
lookups AS ({LOAD_CODE_SHEETS_SQL})
SELECT "column", code, count(*) AS rows, CAST(sum(VALUE) AS BIGINT) AS value
FROM ({parts}) GROUP BY ALL
"""
    reconciliation = f"""
WITH facts AS ({CONSOLIDATE_MONTHLY_FILES_SQL}),
published AS ({ENRICH_WITH_BATCHES_SQL}),
b AS (SELECT file_year, file_month, count(*) AS fact_rows, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS fact_value
      FROM facts GROUP BY ALL),
a AS (SELECT file_year, file_month, count(*) AS published_rows,
             CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS published_value FROM published GROUP BY ALL)
SELECT b.file_year, b.file_month, fact_rows, fact_value, published_rows, published_value,
       published_rows - fact_rows AS surplus_rows,
       published_rows = fact_rows AND published_value = fact_value AS balanced
FROM b LEFT JOIN a USING (file_year, file_month)
"""
    return unmatched, reconciliation


# Reference SQL (DuckDB dialect) over the three source tables.
UNMATCHED_CODES_SQL, DECODE_RECONCILIATION_SQL = _audit_sql()


def _decode_one(facts: DataFrame, lookups: DataFrame, column: str, output: dict[str, str]) -> DataFrame:
    """Decode one coded column with its sheet, replacing the code by its labels."""
    sheet, key_expr, lookup_key, labels = DECODINGS[CODED_COLUMNS.index(column)]
    decoded = decode(facts, lookups.filter(F.col("sheet") == sheet), key_expr(), lookup_key, labels,
                     broadcast=fits_broadcast(lookups))
    renamed = decoded.drop(column)
    for old, new in output.items():
        renamed = renamed.withColumnRenamed(old, new)
    return renamed


def decode_trade_type(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """TRDTYPE (its lenient integer part) to the trade-type label TRADETYPE."""
    return _decode_one(facts, lookups, "TRDTYPE", {})


def decode_transport_mode(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """DISAGMOT to the mode label TRANSPORT_MODE."""
    return _decode_one(facts, lookups, "DISAGMOT", {})


def decode_country(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """COUNTRY code to the country label, which takes the name COUNTRY."""
    return _decode_one(facts, lookups, "COUNTRY", {"_COUNTRY_LABEL": "COUNTRY"})


def decode_domestic_foreign(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """DF to the origin label DOMESTIC_FOREIGN."""
    return _decode_one(facts, lookups, "DF", {})


def decode_container(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """CONTCODE (exact text) to the label CONTAINERIZED."""
    return _decode_one(facts, lookups, "CONTCODE", {})


def decode_port(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """DEPE (exact text) to the port name PORT and the port's US state USASTATE."""
    return _decode_one(facts, lookups, "DEPE", {})


def decode_commodity(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    """COMMODITY2 to the chapter description COMMODITY."""
    return _decode_one(facts, lookups, "COMMODITY2", {})
