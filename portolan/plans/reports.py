"""Named reports over a folder of source tables.

Each function takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` (``<name>.parquet``) and returns the report as a lazy
DataFrame; the operators that compute them live in ``portolan.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import breakdowns, quality, rankings, trends
from portolan.operators.audit import header_layouts as header_layouts_of
from portolan.operators.audit import period_coverage_report as coverage_of
from portolan.operators.audit import schema_drift_report as drift_of
from portolan.operators.joins import fits_broadcast
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.freight_lines import bound_data_lines, conformed_freight_rows, file_layouts
from portolan.sources.tables import read_source, store


def conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed freight rows of the landed lines under ``source_dir``."""
    return conformed_freight_rows(read_source(spark, source_dir, "landed_files"),
                                  read_source(spark, source_dir, "freight_lines"))


def bound_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of current monthly files bound to their headers."""
    return bound_data_lines(read_source(spark, source_dir, "landed_files"),
                            read_source(spark, source_dir, "freight_lines"))


def _layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = read_source(spark, source_dir, "landed_files")
    files = monthly_files(current_file_catalog(landed))
    return file_layouts(files, read_source(spark, source_dir, "freight_lines"),
                        broadcast_files=fits_broadcast(landed))


# Series and shares.
def trade_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rows and measure totals by trade type and transport mode."""
    return trends.trade_trend(conformed(spark, source_dir))


def compare_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value per country and mode in the year before and after March 2020."""
    return trends.compare_periods(conformed(spark, source_dir))


def mode_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transport mode's share of monthly value per partner country."""
    return trends.mode_share_by_month(conformed(spark, source_dir))


def year_to_date_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly value per trade type with its running total within the year."""
    return trends.year_to_date_totals(conformed(spark, source_dir))


def trade_balance_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly exports, imports and balance per partner country."""
    return trends.trade_balance_by_country(conformed(spark, source_dir))


def mode_pivot_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per month with each mode's value in its own column."""
    return trends.mode_pivot_by_month(conformed(spark, source_dir))


def containerized_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of value shipped in containers, per month and mode."""
    return trends.containerized_share_by_month(conformed(spark, source_dir))


def seasonality_index_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal index of each calendar month per mode over 2014 to 2022."""
    return trends.seasonality_index_by_mode(conformed(spark, source_dir))


def rolling_twelve_month_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly value per port with its trailing twelve-month total."""
    return trends.rolling_twelve_month_by_port(conformed(spark, source_dir))


def year_over_year_by_commodity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly value per chapter with the change from the previous year."""
    return trends.year_over_year_by_commodity(conformed(spark, source_dir))


# Rankings and life spans.
def top_ports_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ports with the highest value in each year."""
    return rankings.top_ports_by_year(conformed(spark, source_dir))


def top_commodities_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five chapters with the highest value per partner country and year."""
    return rankings.top_commodities_by_country_year(conformed(spark, source_dir))


def port_rank_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port's yearly rank and its move from the previous year."""
    return rankings.port_rank_change(conformed(spark, source_dir))


def commodity_concentration_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herfindahl concentration of each port's yearly value over chapters."""
    return rankings.commodity_concentration_by_port(conformed(spark, source_dir))


def port_mode_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each mode's share of every port's value over the whole span."""
    return rankings.port_mode_mix(conformed(spark, source_dir))


def new_port_commodity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port and chapter combinations in their first year, from 2015 on."""
    return rankings.new_port_commodity_pairs(conformed(spark, source_dir))


def port_first_last_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Life span, active months and value of every port."""
    return rankings.port_first_last_month(conformed(spark, source_dir))


def port_activity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of silent months inside each port's active span."""
    return rankings.port_activity_gaps(conformed(spark, source_dir))


# Breakdowns.
def freight_cost_ratio_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight charges over goods value for imports, per mode and year."""
    return breakdowns.freight_cost_ratio_by_mode(conformed(spark, source_dir))


def value_per_weight_by_commodity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value per unit of shipping weight per chapter and year."""
    return breakdowns.value_per_weight_by_commodity(conformed(spark, source_dir))


def domestic_foreign_export_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export value by origin (domestic, foreign, unknown) per country and year."""
    return breakdowns.domestic_foreign_export_split(conformed(spark, source_dir))


def province_state_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly value by Canadian province or Mexican state."""
    return breakdowns.province_state_breakdown(conformed(spark, source_dir))


def country_mode_trade_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly value over all subsets of country, mode and trade type."""
    return breakdowns.country_mode_trade_cube(conformed(spark, source_dir))


def state_port_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly value by port, state subtotal and grand total."""
    return breakdowns.state_port_rollup(
        conformed(spark, source_dir), load_code_sheets(read_source(spark, source_dir, "code_sheet_lines")))


def export_import_mode_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each mode's value share between 2014 and 2022."""
    return breakdowns.export_import_mode_shift(conformed(spark, source_dir))


# Data quality.
def column_profile_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per record column and month."""
    return quality.column_profile_by_month(conformed(spark, source_dir))


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that occur more than once in a month."""
    from portolan.operators.numbering import partitions_for
    partitions = partitions_for(read_source(spark, source_dir, "freight_lines"), rows_per_partition=500_000)
    return quality.duplicate_record_report(conformed(spark, source_dir), partitions)


def misfiled_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose own period differs from their file's period."""
    return quality.misfiled_row_report(conformed(spark, source_dir))


def measure_overflow_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures beyond the 32-bit range, per year."""
    return quality.measure_overflow_report(conformed(spark, source_dir))


def cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty integer fields lost to NULL by the lenient rule, written to a quarantine table
    of their own (a fresh folder below the shared folder) and read back from it."""
    from portolan.sources.tables import fresh_dir
    failures = quality.cast_failures(bound_lines(spark, source_dir))
    target = fresh_dir(spark, "quarantine")
    failures.write.mode("overwrite").parquet(target)
    return spark.read.schema(failures.schema).parquet(target)


def malformed_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines with more or fewer fields than their header."""
    return quality.malformed_line_report(bound_lines(spark, source_dir))


def family_overlap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rows and value of each file family, with its share."""
    return quality.family_overlap_check(conformed(spark, source_dir))


def median_value_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and upper quartiles of value per mode and year."""
    return quality.median_value_by_mode(conformed(spark, source_dir))


def value_anomalies_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port-months more than three standard deviations from their last twelve months."""
    return quality.value_anomalies_by_port(conformed(spark, source_dir))


# File audits.
def header_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current monthly files grouped by header line."""
    return header_layouts_of(_layouts(spark, source_dir), read_source(spark, source_dir, "freight_lines"))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and extra columns of each current monthly file."""
    return drift_of(_layouts(spark, source_dir))


def period_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and rows of each month of 2014 to 2023."""
    landed = read_source(spark, source_dir, "landed_files")
    return coverage_of(monthly_files(current_file_catalog(landed)), conformed(spark, source_dir))


# Keyed canonical table.
def _keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    from portolan.operators.numbering import partitions_for
    from portolan.plans.consolidate import key_rows
    return key_rows(conformed(spark, source_dir),
                    partitions=partitions_for(read_source(spark, source_dir, "freight_lines")))


def padded_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-padded month and period text of every canonical row."""
    from portolan.operators.keyed import padded_year_month as padded
    return padded(_keyed(spark, source_dir))


def partition_row_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row numbers within each row's own year and month, ordered by INDEX as text."""
    from portolan.operators.keyed import partition_row_numbers as numbered
    return numbered(store(_keyed(spark, source_dir).select("file_year", "file_month", "INDEX", "YEAR", "MONTH"), "keyed"))


def sample_rows_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """A uniform random sample of 100 canonical rows per file period."""
    from portolan.operators.keyed import sample_rows_per_month as sample
    return sample(_keyed(spark, source_dir), k=100)


# Sketches.
def approx_distinct_commodities_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct chapters and partner regions per port and year."""
    from portolan.operators.sketches import approx_distinct_commodities_by_port as sketch
    return sketch(conformed(spark, source_dir))


def approx_value_quantiles_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of value per mode and year in one pass."""
    from portolan.operators.sketches import approx_value_quantiles_by_mode as sketch
    return sketch(conformed(spark, source_dir))


def approx_heavy_hitter_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports with at least one percent of a year's rows."""
    from portolan.operators.sketches import approx_heavy_hitter_ports as sketch
    return sketch(conformed(spark, source_dir))


# Landing log.
def file_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines added and removed and value change of every revised file."""
    from portolan.operators.landing import file_revision_diff as diff
    return diff(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"))


def landing_delay_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long after month end each month's files landed, and how often they were revised."""
    from portolan.operators.landing import landing_delay_report as delays
    return delays(read_source(spark, source_dir, "landed_files"))


def family_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of 2014-01 to 2023-05 lacking a current file of a family, or with an empty one."""
    from portolan.operators.landing import family_completeness as completeness
    return completeness(read_source(spark, source_dir, "landed_files"),
                        read_source(spark, source_dir, "freight_lines"))


# Similarity and models.
def port_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five ports with the most similar commodity mix of each port."""
    from portolan.operators.similarity import port_similarity as similar
    return similar(conformed(spark, source_dir))


def cluster_ports_by_mode_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of ports with similar mode and commodity mix."""
    from portolan.operators.models import cluster_ports_by_mode_mix as clusters
    return clusters(conformed(spark, source_dir))


def forecast_monthly_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month value forecast per partner country and mode."""
    from portolan.operators.models import forecast_monthly_value as forecast
    return forecast(conformed(spark, source_dir))


def detect_trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months where a port's or a mode's value series shifts level."""
    from portolan.operators.models import detect_trend_breaks as breaks
    return breaks(conformed(spark, source_dir))


def revision_impact_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: revised files, lines added and removed, and the value change the revisions made."""
    from portolan.operators.landing import revision_impact_by_month as impact
    return impact(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"))
