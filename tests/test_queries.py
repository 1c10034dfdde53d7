"""Every query with reference SQL, run by Spark and by DuckDB over the same small tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from portolan.operators import audit, breakdowns, keyed, landing, quality, rankings, similarity, trends
from portolan.plans import consolidate, enrich, feed, refresh, reports
from portolan.sources import catalog, code_sheets, freight_lines
from portolan.streaming import landing as stream_landing

CASES = {
    "current_file_catalog": (catalog.current_file_catalog_query, catalog.CURRENT_FILE_CATALOG_SQL),
    "file_selection_report": (catalog.file_selection_report_query, catalog.FILE_SELECTION_REPORT_SQL),
    "conformed_freight_rows": (freight_lines.conformed_freight_rows_query, freight_lines.CONFORMED_FREIGHT_ROWS_SQL),
    "consolidate_monthly_files": (consolidate.consolidate_monthly_files, consolidate.CONSOLIDATE_MONTHLY_FILES_SQL),
    "consolidated_row_count": (consolidate.consolidated_row_count, consolidate.CONSOLIDATED_ROW_COUNT_SQL),
    "load_code_sheets": (code_sheets.load_code_sheets_query, code_sheets.LOAD_CODE_SHEETS_SQL),
    "lookup_key_audit": (code_sheets.lookup_key_audit_query, code_sheets.LOOKUP_KEY_AUDIT_SQL),
    "enrich_and_publish": (enrich.enrich_and_publish, enrich.ENRICH_AND_PUBLISH_SQL),
    "value_by_year_country_trade_type": (enrich.value_by_year_country_trade_type,
                                         enrich.VALUE_BY_YEAR_COUNTRY_TRADE_TYPE_SQL),
    "canonical_change_feed": (feed.canonical_change_feed, feed.CANONICAL_CHANGE_FEED_SQL),
    "unmatched_codes": (enrich.unmatched_codes, enrich.UNMATCHED_CODES_SQL),
    "decode_reconciliation": (enrich.decode_reconciliation, enrich.DECODE_RECONCILIATION_SQL),
    "monthly_refresh": (refresh.monthly_refresh, enrich.ENRICH_AND_PUBLISH_SQL),
    "stream_late_file_alerts": (None, stream_landing.STREAM_LATE_FILE_ALERTS_SQL),
    "stream_monthly_totals": (None, stream_landing.STREAM_MONTHLY_TOTALS_SQL),
    "stream_landed_files": (None, stream_landing.STREAM_LANDED_FILES_SQL),
    "port_similarity": (reports.port_similarity, similarity.PORT_SIMILARITY_SQL),
}
for module in (trends, rankings, breakdowns, quality, audit, keyed, landing):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            query = name[:-4].lower()
            if hasattr(reports, query):
                CASES[query] = (getattr(reports, query), getattr(module, name))


def _streaming(name):
    from portolan.streaming import jobs
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, duck001, name):
    fn, sql = CASES[name]
    fn = fn or _streaming(name)
    assert_same_rows(fn(spark, sf001), duck001, sql, digits=8)


@pytest.mark.parametrize("name", ["conformed_freight_rows", "consolidate_monthly_files", "enrich_and_publish",
                                  "cast_failures", "duplicate_record_report", "file_revision_diff",
                                  "median_value_by_mode", "lookup_key_audit"])
def test_query_matches_reference_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), duck_odd, sql, digits=8)
