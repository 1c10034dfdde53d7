"""The code workbook, exported as CSV lines, parsed into typed lookup rows.

Every sheet has two preamble lines, a header on line 3 and code rows below it.
Header names lose their spaces; the key and label fields are then found by
name, so a sheet may order or add columns freely. The sheets are small and of
fixed size, so the parsed lookups are broadcast to the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portolan.functions.text import csv_tokens, lenient_int, token_at, unquote
from portolan.operators.joins import checked_broadcast

HEADER_LINE = 3

# Which field of each sheet is the code and which are its labels, by header
# name after space removal, and how a fact code is matched to it: 'int' on the
# lenient integer part, 'text' on the exact text.
FREIGHT_SHEETS = [
    # sheet,                      key field,  label field,            second label, match
    ("Trade_type_code_TRDTYPE",  "Code",     "TradeType",            None,         "int"),
    ("MODES",                    "Code",     "Description",          None,         "int"),
    ("Country_Codes",            "Code",     "Country",              None,         "int"),
    ("Domestic_Foreign_Code_DF", "Code",     "DomesticorForeign",    None,         "int"),
    ("Container_Code_CONTCODE",  "Code",     "Containerized",        None,         "text"),
    ("PORT_Codes",               "Portcode", "Portname",             "USAstate",   "text"),
    ("COMM_Codes",               "Code",     "Commoditydescription", None,         "int"),
]

SHEET_SPEC_SCHEMA = StructType([
    StructField("sheet", StringType(), False),
    StructField("key_field", StringType(), False),
    StructField("label_field", StringType(), False),
    StructField("label2_field", StringType(), True),
    StructField("match", StringType(), False),
])


def sheet_spec(spark, sheets=FREIGHT_SHEETS) -> DataFrame:
    """The sheet description as a small DataFrame."""
    return spark.createDataFrame(sheets, SHEET_SPEC_SCHEMA)


def load_code_sheets(code_sheet_lines: DataFrame, sheets=FREIGHT_SHEETS, by: tuple[str, ...] = ()) -> DataFrame:
    """One typed lookup row per code row of every described sheet, repeated codes included.

    ``code_text`` is the key field as written, ``code_int`` its lenient integer
    part; ``label`` and ``label2`` keep their text as written; empty fields are
    NULL. Line breaks inside quoted cells are not supported (one line per row).
    ``by`` names columns that tell several workbooks apart; they come first.
    """
    spark = code_sheet_lines.sparkSession
    spec = sheet_spec(spark, sheets)
    header_names = F.transform(csv_tokens("line"), lambda t: F.replace(unquote(t), F.lit(" "), F.lit("")))
    headers = (code_sheet_lines.filter(F.col("line_no") == HEADER_LINE)
               .select(*by, "sheet", header_names.alias("names"))
               .join(F.broadcast(spec), "sheet")
               .select(
                   *by, "sheet",
                   F.array_position("names", F.col("key_field")).cast("int").alias("key_pos"),
                   F.array_position("names", F.col("label_field")).cast("int").alias("label_pos"),
                   F.coalesce(F.array_position("names", F.col("label2_field")), F.lit(0))
                   .cast("int").alias("label2_pos"),
               ))
    rows = (code_sheet_lines.filter(F.col("line_no") > HEADER_LINE)
            .join(F.broadcast(headers), [*by, "sheet"])
            .withColumn("tokens", csv_tokens("line")))
    code_text = token_at(F.col("tokens"), F.col("key_pos"))
    return rows.select(
        *by, "sheet", "line_no",
        code_text.alias("code_text"),
        lenient_int(code_text, "int").alias("code_int"),
        token_at(F.col("tokens"), F.col("label_pos")).alias("label"),
        token_at(F.col("tokens"), F.col("label2_pos")).alias("label2"),
    )


def workbook_spans(code_workbooks: DataFrame) -> DataFrame:
    """The workbooks with ``in_force_to``, the instant at which the next issue replaces each (NULL: still in force).

    Of issues that start together only the highest version is ever in force; the
    others end when they start. One row per issue, so one task orders them.
    """
    later = Window.orderBy("_start").rangeBetween(1, Window.unboundedFollowing)
    highest = F.max("version").over(Window.partitionBy("in_force_from"))
    return code_workbooks.select("version", "in_force_from", F.unix_micros("in_force_from").alias("_start")).select(
        "version", "in_force_from",
        F.when(F.col("version") == highest, F.min("in_force_from").over(later)).otherwise(F.col("in_force_from"))
        .alias("in_force_to"))


def code_sheet_labels_by_version(code_workbooks: DataFrame, code_workbook_lines: DataFrame) -> DataFrame:
    """Code rows of every issue of the workbook, with the time span in which they apply."""
    rows = load_code_sheets(code_workbook_lines, by=("version",))
    return rows.join(checked_broadcast(workbook_spans(code_workbooks)), "version").select(
        "version", "in_force_from", "in_force_to", "sheet", "line_no", "code_text", "code_int", "label", "label2")


def match_key(lookups: DataFrame, sheets=FREIGHT_SHEETS) -> F.Column:
    """The key a fact code is matched on, as text: the integer for integer sheets, else the text."""
    int_sheets = [s[0] for s in sheets if s[4] == "int"]
    return F.when(F.col("sheet").isin(int_sheets), F.col("code_int").cast("string")).otherwise(
        F.col("code_text"))


def lookup_key_audit(lookups: DataFrame, sheets=FREIGHT_SHEETS, by: tuple[str, ...] = ()) -> DataFrame:
    """Codes listed more than once in a sheet, which would multiply fact rows when decoding.

    ``labels`` lists the distinct non-NULL labels in sheet line order. Sheets are told apart by the ``by`` columns too.
    """
    keyed = lookups.withColumn("key", match_key(lookups, sheets)).filter(F.col("key").isNotNull())
    grouped = keyed.groupBy(*by, "sheet", "key").agg(
        F.count(F.lit(1)).cast("int").alias("listings"),
        F.array_sort(F.collect_list(F.struct("line_no", "label"))).alias("_entries"),
    ).filter(F.col("listings") > 1)
    labels = F.array_distinct(F.transform(
        F.filter("_entries", lambda e: e["label"].isNotNull()), lambda e: e["label"]))
    return grouped.select(*by, "sheet", "key", "listings", labels.alias("labels"))


def code_sheet_changes(code_workbooks: DataFrame, code_workbook_lines: DataFrame) -> DataFrame:
    """Codes that an issue of the workbook added, withdrew or renamed against the issue before it.

    A code is renamed when its set of label pairs differs; moved lines and repeated
    listings are no change. The first issue has nothing to differ from.
    """
    in_order = Window.orderBy("in_force_from", "version")  # a handful of issues
    issues = code_workbooks.select("version", F.lag("version").over(in_order).alias("before"),
                                   F.lead("version").over(in_order).alias("after"))
    rows = load_code_sheets(code_workbook_lines, by=("version",))
    listed = rows.withColumn("key", match_key(rows)).where(F.col("key").isNotNull()).groupBy("version", "sheet", "key").agg(
        F.array_sort(F.collect_set(F.struct("label", "label2"))).alias("pairs"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    listing = F.struct("pairs", "labels")
    absent = F.lit(None).cast(listed.select(listing).schema[0].dataType)
    # Every listing counts as new in its own issue and as old in the next one.
    sides = listed.join(checked_broadcast(issues), "version").select("sheet", "key", F.explode(F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("version")).alias("version"), listing.alias("new"), absent.alias("old")),
        F.struct(F.col("after").alias("version"), absent.alias("new"), listing.alias("old")))).alias("side")).select(
        "sheet", "key", "side.*")
    met = sides.where(F.col("version").isNotNull()).groupBy("version", "sheet", "key").agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn")
              .when(F.col("old.pairs") != F.col("new.pairs"), "renamed"))
    none = F.array().cast("array<string>")
    return met.withColumn("change", change).where(F.col("change").isNotNull()).join(
        checked_broadcast(issues), "version").select(
        "version", "sheet", "key", F.col("before").alias("prev_version"), "change",
        F.coalesce("old.labels", none).alias("old_labels"), F.coalesce("new.labels", none).alias("new_labels"))


def curate_code_list(code_workbooks: DataFrame, code_workbook_lines: DataFrame) -> DataFrame:
    """All issues of the workbook merged into one list with each code once, so that decoding with it never multiplies a row.

    A label comes from the latest issue that has one for the code, and there from
    the first line that does; a second label is chosen in the same way by itself. Text without anything but spaces is no label.
    ``withdrawn`` tells codes that the latest issue no longer lists.
    """
    in_order = Window.orderBy("in_force_from", "version")  # a handful of issues
    issues = code_workbooks.select("version", F.row_number().over(in_order).alias("place"))
    rows = load_code_sheets(code_workbook_lines, by=("version",))
    listed = rows.withColumn("key", match_key(rows)).filter(F.col("key").isNotNull()).join(checked_broadcast(issues), "version")

    def latest(label: str) -> F.Column:
        found = F.struct("place", (-F.col("line_no")).alias("line"), F.col(label).alias("label"), "version")
        return F.max(F.when(F.trim(label) != "", found))

    merged = listed.groupBy("sheet", "key").agg(latest("label").alias("one"), latest("label2").alias("two"), F.max(F.struct("place", "version")).alias("last"))
    newest = issues.agg(F.max("place").alias("newest"))  # one row
    return merged.join(F.broadcast(newest)).select(
        "sheet", "key", F.col("one.label").alias("label"), F.col("two.label").alias("label2"), F.col("one.version").alias("label_version"),
        F.col("last.version").alias("last_version"), (F.col("last.place") < F.col("newest")).alias("withdrawn"))


def curate_code_list_query(spark, source_dir: str) -> DataFrame:
    """The curated code list of the workbooks stored under ``source_dir``."""
    from portolan.sources.tables import read_source
    return curate_code_list(read_source(spark, source_dir, "code_workbooks"), read_source(spark, source_dir, "code_workbook_lines"))


def _code_sheets_sql(sheets=FREIGHT_SHEETS) -> str:
    from portolan.functions.reference_sql import lenient_sql, token_sql, tokens_sql, unquote_sql
    spec = ", ".join(
        f"('{s}', '{k}', '{l1}', {repr(l2) if l2 else 'NULL'})" for s, k, l1, l2, _ in sheets)
    code = token_sql("tokens", "key_pos")
    return f"""
WITH spec AS (SELECT * FROM (VALUES {spec}) AS s(sheet, key_field, label_field, label2_field)),
headers AS (
    SELECT sheet, list_transform({tokens_sql('line')}, lambda t: replace({unquote_sql('t')}, ' ', '')) AS names
    FROM code_sheet_lines WHERE line_no = {HEADER_LINE}
),
positions AS (
    SELECT h.sheet, list_position(h.names, s.key_field) AS key_pos,
           list_position(h.names, s.label_field) AS label_pos,
           list_position(h.names, s.label2_field) AS label2_pos
    FROM headers h JOIN spec s ON s.sheet = h.sheet
),
code_rows AS (
    SELECT l.sheet, l.line_no, {tokens_sql('l.line')} AS tokens, p.key_pos, p.label_pos, p.label2_pos
    FROM code_sheet_lines l JOIN positions p ON p.sheet = l.sheet
    WHERE l.line_no > {HEADER_LINE}
)
SELECT sheet, line_no, {code} AS code_text, {lenient_sql(code, 'INTEGER')} AS code_int,
       {token_sql('tokens', 'label_pos')} AS label, {token_sql('tokens', 'label2_pos')} AS label2
FROM code_rows
"""


# Reference SQL (DuckDB dialect) over ``code_sheet_lines``.
LOAD_CODE_SHEETS_SQL = _code_sheets_sql()

LOOKUP_KEY_AUDIT_SQL = f"""
WITH lookups AS ({LOAD_CODE_SHEETS_SQL}),
keyed AS (
    SELECT *, CASE WHEN sheet IN ({", ".join(repr(s[0]) for s in FREIGHT_SHEETS if s[4] == "int")})
                   THEN CAST(code_int AS VARCHAR) ELSE code_text END AS key
    FROM lookups
)
SELECT sheet, key, CAST(count(*) AS INTEGER) AS listings,
       (SELECT list(label ORDER BY first_line) FROM (
            SELECT label, min(line_no) AS first_line FROM keyed k2
            WHERE k2.sheet = k.sheet AND k2.key = k.key AND label IS NOT NULL GROUP BY label)) AS labels
FROM keyed k
WHERE key IS NOT NULL
GROUP BY sheet, key
HAVING count(*) > 1
"""


def load_code_sheets_query(spark, source_dir: str) -> DataFrame:
    """Typed lookup rows of the code sheet lines stored under ``source_dir``; codes listed more
    than once in a sheet are reported to the log."""
    import logging

    from portolan.sources.tables import read_source
    lookups = load_code_sheets(read_source(spark, source_dir, "code_sheet_lines"))
    for r in lookup_key_audit(lookups).collect():
        logging.getLogger("portolan").warning("code sheet %s lists %s %d times: %s",
                                              r.sheet, r.key, r.listings, r.labels)
    return lookups


def code_sheet_labels_by_version_query(spark, source_dir: str) -> DataFrame:
    """Code rows by workbook issue of the tables stored under ``source_dir``."""
    from portolan.sources.tables import read_source
    return code_sheet_labels_by_version(read_source(spark, source_dir, "code_workbooks"),
                                        read_source(spark, source_dir, "code_workbook_lines"))


def code_sheet_changes_query(spark, source_dir: str) -> DataFrame:
    """Changed codes by workbook issue of the tables stored under ``source_dir``."""
    from portolan.sources.tables import read_source
    return code_sheet_changes(read_source(spark, source_dir, "code_workbooks"),
                              read_source(spark, source_dir, "code_workbook_lines"))


def lookup_key_audit_query(spark, source_dir: str) -> DataFrame:
    """Repeated codes of the code sheets stored under ``source_dir``."""
    return lookup_key_audit(load_code_sheets_query(spark, source_dir))


def read_code_sheet(spark, path: str, sheet: str) -> DataFrame:
    """One code sheet exported as a CSV file, as code-sheet lines (sheet, line_no, line).

    The file is read whole (a sheet is a few hundred lines) and split into
    numbered lines; ``load_code_sheets`` then skips the preamble and parses it.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("i", "line"))
    cleaned = lines.select(F.lit(sheet).alias("sheet"), (F.col("i") + 1).cast("int").alias("line_no"),
                           F.regexp_replace("line", "\r$", "").alias("line"))
    return cleaned.filter(F.col("line") != "")
