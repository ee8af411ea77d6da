"""Tornado analyses over raw storm detail lines.

A *tornado line* is a readable line (13 fields or more) whose event type
contains 'Tornado' (case-sensitive, so 'TORNADO' is not one). It *counts* for
a state when its state field, without surrounding quotes, is exactly one of
the 50 upper-case state names. Repeated lines count every time.

The counting step is one hash aggregation on (year, state) that combines
map-side, so the raw lines are shuffled as a handful of partial counts per
task. Every later step (filling in zero states, ranks, histograms, box
plots) works on at most 50 rows per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prairie.functions.lookups import STATE_NAMES
from prairie.operators.aggregates import box_outliers, describe, histogram, summary_stats
from prairie.operators.joins import fill_domain, union_all
from prairie.operators.ranking import top_k
from prairie.sources.storms import scan_storm_events, with_storm_fields

HIST_LO, HIST_HI, HIST_WIDTH = 0, 160, 20


def _is_tornado() -> F.Column:
    return F.coalesce(F.col("event_type").contains("Tornado"), F.lit(False))


def _counts_for_state() -> F.Column:
    return F.coalesce(F.col("state").isin(*STATE_NAMES), F.lit(False))


def storm_events(lines: DataFrame) -> DataFrame:
    """Readable lines as ``year, state, event_type``; shorter lines are skipped."""
    return scan_storm_events(lines, on_short="drop").select("year", "state", "event_type")


def flagged_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and ``tornado`` / ``counted`` flags.

    ``tornado``: readable and of a tornado type. ``counted``: a tornado line
    whose state is one of the 50 names.
    """
    parsed = with_storm_fields(lines)
    tornado = F.col("readable") & _is_tornado()
    return (parsed.withColumn("tornado", tornado)
            .withColumn("counted", tornado & _counts_for_state()))


def _year_counts(lines: DataFrame) -> DataFrame:
    """Counted tornado lines per (year, state), plus one row per year (state NULL).

    Grouping on a state that is NULL for every other line yields the year
    domain from the same aggregation as the counts.
    """
    flagged = flagged_lines(lines.select("year", "line"))
    key = F.when(F.col("counted"), F.col("state"))
    return flagged.groupBy("year", key.alias("state")).agg(
        F.count_if(F.col("counted")).alias("tornado_count"))


def state_year_counts(lines: DataFrame) -> DataFrame:
    """Tornado lines per year and state: every year present times the 50 names, 0 if none."""
    known = F.when(F.col("state").isNotNull(), F.struct("state", "tornado_count"))
    by_year = _year_counts(lines).groupBy("year").agg(
        F.map_from_entries(F.collect_list(known)).alias("counts"))
    listed = by_year.withColumn("state", F.explode(F.array(*map(F.lit, STATE_NAMES))))
    count = F.coalesce(F.try_element_at("counts", F.col("state")), F.lit(0))
    return listed.select("year", "state", count.cast("bigint").alias("tornado_count"))


def top_states_by_year(counts: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the ``k`` states with most tornado lines: ``year, rank, state, tornado_count``."""
    ranked = top_k(counts, "tornado_count", k, by=["year"], ties=["state"])
    return ranked.select("year", "rank", "state", "tornado_count")


def histogram_by_year(counts: DataFrame) -> DataFrame:
    """Per year, states in each 20-wide band of counts from 0 to 160."""
    return histogram(counts, "tornado_count", HIST_LO, HIST_HI, HIST_WIDTH, by=["year"])


def yearly_summary(counts: DataFrame) -> DataFrame:
    """Per year, summary and box-plot statistics of the 50 state counts."""
    return describe(counts, "tornado_count", ["year"])


def year_box_outliers(counts: DataFrame) -> DataFrame:
    """(year, state) counts beyond that year's box-plot fences, with ``side``."""
    return box_outliers(counts, "tornado_count", ["year"]).select(
        "year", "state", "tornado_count", "side")


def state_summary(counts: DataFrame) -> DataFrame:
    """Per state, summary statistics of its yearly counts over all years."""
    return summary_stats(counts, "tornado_count", ["state"])


def state_totals(lines: DataFrame) -> DataFrame:
    """Counted tornado lines per state over all years and files; all 50 listed."""
    counted = flagged_lines(lines.select("line")).where(F.col("counted"))
    per_state = counted.groupBy("state").agg(F.count(F.lit(1)).alias("tornado_count"))
    filled = fill_domain(per_state, "state", list(STATE_NAMES), fill={"tornado_count": 0})
    return filled.select("state", F.col("tornado_count").cast("bigint"))


def event_counts_distinct(lines: DataFrame) -> DataFrame:
    """Per year and state: counted lines and distinct event ids among them."""
    flagged = flagged_lines(lines.select("year", "line"))
    counted = flagged.where(F.col("counted")).groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("event_id").alias("n_events"),
    )
    years = lines.select("year").distinct()
    filled = fill_domain(counted, "state", list(STATE_NAMES), groups=years,
                         fill={"n_lines": 0, "n_events": 0})
    return filled.select("year", "state", F.col("n_lines").cast("bigint"),
                         F.col("n_events").cast("bigint"))


def late_additions(lines: DataFrame) -> DataFrame:
    """Per year: first arrival, counted tornado lines, and those that arrived later.

    Lines are first counted per (year, landed_at), one row per arrival, and
    only those few rows are compared with the year's first arrival.
    """
    flagged = flagged_lines(lines.select("year", "landed_at", "line"))
    per_arrival = flagged.groupBy("year", "landed_at").agg(
        F.count_if(F.col("counted")).alias("n"))
    first = F.min("landed_at").over(Window.partitionBy("year"))
    marked = per_arrival.withColumn("first_landed", first)
    return marked.groupBy("year").agg(
        F.min("first_landed").alias("first_landed"),
        F.sum("n").cast("bigint").alias("tornado_lines"),
        F.sum(F.when(F.col("landed_at") > F.col("first_landed"), F.col("n")).otherwise(0))
        .cast("bigint").alias("late_tornado_lines"),
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Per source file: lines, blank lines, short lines and readable lines naming no state."""
    flagged = flagged_lines(lines.select("source_file", "line"))
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line") == F.lit("")).alias("n_blank"),
        F.count_if(~F.col("readable")).alias("n_short"),
        F.count_if(F.col("readable") & ~_counts_for_state()).alias("n_unmatched_state"),
    )


def unmatched_states(lines: DataFrame) -> DataFrame:
    """Tornado lines whose state is not one of the 50 names, per year and state as written."""
    flagged = flagged_lines(lines.select("year", "line"))
    left_out = flagged.where(F.col("tornado") & ~_counts_for_state())
    return left_out.groupBy("year", F.col("state").alias("state_value")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def tornado_report(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top states and histogram per year as one long table.

    ``year, section, position, label, n``: section 'top' holds positions
    1..k (label = state), section 'histogram' positions 1..8 (label
    '0-20' .. '140-160'). Nothing is cached, so lines that arrive later count
    in the next report.
    """
    top = top_states_by_year(counts, k).select(
        "year", F.lit("top").alias("section"), F.col("rank").alias("position"),
        F.col("state").alias("label"), F.col("tornado_count").alias("n"))
    hist = histogram_by_year(counts).select(
        "year", F.lit("histogram").alias("section"),
        ((F.col("bin_lo") - F.lit(HIST_LO)) / F.lit(HIST_WIDTH) + 1).cast("int").alias("position"),
        F.concat_ws("-", F.col("bin_lo").cast("string"), F.col("bin_hi").cast("string"))
        .alias("label"),
        "n")
    return union_all([top, hist])


def compare_years(counts: DataFrame, years: Sequence[int] = (2000, 1980)) -> DataFrame:
    """Summary and box statistics of the 50 state counts for the chosen years."""
    return yearly_summary(counts.where(F.col("year").isin(*years)))


def state_year_changes(counts: DataFrame) -> DataFrame:
    """Per state, the change in tornado count from the calendar year before.

    Years whose preceding year has no lines at all give no rows.
    """
    before = counts.select("state", (F.col("year") + 1).alias("year"),
                           F.col("tornado_count").alias("previous_count"))
    return counts.join(before, ["state", "year"]).select(
        "state", "year", "tornado_count", "previous_count",
        (F.col("tornado_count") - F.col("previous_count")).alias("change"))
