"""Tornado jobs over a folder of landed tables (``storm_details.parquet``).

Each function takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prairie.plans import outbreaks, storm_events
from prairie.plans import storms as plan
from prairie.sources import tables
from prairie.sources.sinks import publish_table
from prairie.sources.storms import short_line_counts


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.storm_details(spark, folder)


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.state_year_counts(_lines(spark, folder))


def storm_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Readable storm lines as year, state and event type."""
    return plan.storm_events(_lines(spark, folder))


def tornado_state_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tornado lines per state and year, zeros included."""
    return _counts(spark, folder)


def tornado_top_states_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the five states with most tornado lines."""
    return plan.top_states_by_year(_counts(spark, folder))


def tornado_histogram_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, states per 20-wide band of tornado counts."""
    return plan.histogram_by_year(_counts(spark, folder))


def tornado_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, summary and box statistics of the 50 state counts."""
    return plan.yearly_summary(_counts(spark, folder))


def tornado_year_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """State counts beyond their year's box-plot fences."""
    return plan.year_box_outliers(_counts(spark, folder))


def tornado_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, summary statistics of its yearly counts."""
    return plan.state_summary(_counts(spark, folder))


def tornado_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tornado lines per state over all years, all 50 states listed."""
    return plan.state_totals(_lines(spark, folder))


def tornado_event_counts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and year, tornado lines and distinct event ids."""
    return plan.event_counts_distinct(_lines(spark, folder))


def tornado_late_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, tornado lines that arrived after the year's first file."""
    return plan.late_additions(_lines(spark, folder))


def storm_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per storm file, blank, short and unmatched-state lines."""
    return plan.line_quality(_lines(spark, folder))


def tornado_unmatched_states(spark: SparkSession, folder: str) -> DataFrame:
    """Tornado lines left out of the state counts, by state as written."""
    return plan.unmatched_states(_lines(spark, folder))


def tornado_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, top five states and the count histogram as one long table."""
    return plan.tornado_report(_counts(spark, folder))


def tornado_year_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and box statistics of the state counts for 2000 and 1980."""
    return plan.compare_years(_counts(spark, folder), (2000, 1980))


def tornado_state_year_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the change in tornado count from one year to the next."""
    return plan.state_year_changes(_counts(spark, folder))


def storm_short_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Storm lines per file that are too short for the line scan."""
    return short_line_counts(_lines(spark, folder)).select("source_file", "n_short")


def storm_events_current(spark: SparkSession, folder: str) -> DataFrame:
    """Save every event in its latest version, and apart from them the lines that do not read.

    The tables are ``storm_events_current`` and ``storm_lines_unreadable``.
    """
    lines = _lines(spark, folder)
    publish_table(storm_events.unreadable_lines(lines), "storm_lines_unreadable")
    return publish_table(storm_events.current_events(lines), "storm_events_current")


def tornado_impact_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and state, tornadoes with their injuries, deaths and damage."""
    return storm_events.impact_by_state(storm_events.current_events(_lines(spark, folder)))


def tornado_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Outbreaks of tornadoes close in time and place, and what each of them did."""
    return outbreaks.tornado_outbreaks(storm_events.placed_tornadoes(_lines(spark, folder)))
