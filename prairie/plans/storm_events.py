"""Storm events: lines read with their quoting, one typed row per event.

Files are published again and again, so an event may have many lines. The latest one
counts. It is found by one aggregate over (arrival, line), which combines before the
shuffle: however often an event is republished, each task passes on one line of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prairie.functions.fields import field, quoted_fields
from prairie.functions.lookups import STORM_EVENT_FIELDS, STORM_FIELD_COUNT
from prairie.operators.filters import filter_event_type, filter_known_states

DAMAGE_PATTERN = r"\A([0-9]+(?:\.[0-9]+)?)([KM]?)\z"

#: Hours that the standard time of each zone is behind UTC.
HOURS_BEHIND_UTC = {"EST": 5, "CST": 6, "MST": 7, "PST": 8}


def _event_id(fields: Column) -> Column:
    """The event id as a number; a quoted id may hold thousands commas."""
    return _whole_number(F.translate(field(fields, STORM_EVENT_FIELDS["event_id"]), ",", ""))


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text).try_cast("bigint")


def _begin_date(month: Column, day: Column) -> Column:
    written = F.concat_ws("-", F.left(month, F.lit(4)), F.right(month, F.lit(2)), day)
    return F.when(month.rlike(r"\A[0-9]{6}\z") & day.rlike(r"\A[0-9]{1,2}\z"), written).try_cast("date")


def dollars(damage: Column) -> Column:
    """Damage such as '25K' or '1.00M' in dollars; NULL if it does not read so."""
    amount = F.regexp_extract(damage, DAMAGE_PATTERN, 1).try_cast("double")
    suffix = F.regexp_extract(damage, DAMAGE_PATTERN, 2)
    return amount * F.when(suffix == "K", 1e3).when(suffix == "M", 1e6).otherwise(1.0)


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not 26 well-quoted fields with an event id: ``source_file, line``."""
    event_id = _event_id(quoted_fields(F.col("line"), STORM_FIELD_COUNT))
    return lines.select("source_file", "line").where(event_id.isNull())


def _latest_texts(lines: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """One row per event with the fields of its latest line, and the text of each field by name."""
    fields = quoted_fields(F.col("line"), STORM_FIELD_COUNT)
    read = lines.select("landed_at", "line", _event_id(fields).alias("event_id")).where("event_id is not null")
    latest = read.groupBy("event_id").agg(
        F.max(F.struct("landed_at", "line")).alias("latest"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    cut = latest.withColumn("fields", quoted_fields(F.col("latest.line"), STORM_FIELD_COUNT))
    return cut, {name: field(F.col("fields"), at) for name, at in STORM_EVENT_FIELDS.items()}


def current_events(lines: DataFrame) -> DataFrame:
    """One row per event, as its latest line has it.

    ``lines`` has ``line`` and ``landed_at``. Of lines that arrived together, the last in
    code-point order counts. ``first_landed`` and ``last_landed`` span all lines of the event.
    Dates and numbers that do not read are NULL; text stays as written, without its quotes.
    """
    latest, text = _latest_texts(lines)
    return latest.select(
        "event_id",
        _begin_date(text["begin_month"], text["begin_day"]).alias("begin_date"),
        text["state"].alias("state"),
        text["event_type"].alias("event_type"),
        _whole_number(text["injuries"]).alias("injuries"),
        _whole_number(text["deaths"]).alias("deaths"),
        dollars(text["damage"]).alias("damage"),
        text["tor_scale"].alias("tor_scale"),
        text["narrative"].alias("narrative"),
        "first_landed", "last_landed",
    )


def _begin(date: Column, clock: Column, zone: Column) -> Column:
    """The moment an event began, from a clock such as '905' and a zone such as 'CST-6'."""
    digits = F.when(clock.rlike(r"\A[0-9]{1,4}\z"), F.lpad(clock, 4, "0"))
    hour, minute = F.left(digits, F.lit(2)).try_cast("int"), F.right(digits, F.lit(2)).try_cast("int")
    behind = F.create_map(*(F.lit(x) for pair in HOURS_BEHIND_UTC.items() for x in pair))[F.left(zone, F.lit(3))]
    seconds = F.unix_date(date).cast("long") * 86_400 + (hour + behind) * 3_600 + minute * 60
    return F.when((hour < 24) & (minute < 60), F.timestamp_seconds(seconds))


def _degrees(text: Column, most: int) -> Column:
    value = F.when(text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]*)?\z"), text).try_cast("double")
    return F.when(F.abs(value) <= most, value)


def placed_tornadoes(lines: DataFrame) -> DataFrame:
    """The tornadoes among the current events, with the moment (UTC) and place they began.

    ``begin``, ``latitude`` and ``longitude`` are NULL where they do not read.
    """
    latest, text = _latest_texts(lines)
    date = _begin_date(text["begin_month"], text["begin_day"])
    events = latest.select(
        "event_id",
        text["event_type"].alias("event_type"),
        text["state"].alias("state"),
        _begin(date, text["begin_clock"], text["time_zone"]).alias("begin"),
        _degrees(text["latitude"], 90).alias("latitude"),
        _degrees(text["longitude"], 180).alias("longitude"),
        _whole_number(text["injuries"]).alias("injuries"),
        _whole_number(text["deaths"]).alias("deaths"),
        dollars(text["damage"]).alias("damage"),
    )
    return filter_event_type(events, "Tornado").drop("event_type")


def impact_by_state(events: DataFrame) -> DataFrame:
    """Tornadoes, injuries, deaths and damage per year and state, each event counted once.

    States are those of the 50 upper-case names. An event without a damage figure adds
    nothing to ``damage`` and is counted in ``n_no_damage_figure``.
    """
    tornadoes = filter_known_states(filter_event_type(events, "Tornado"))
    return tornadoes.groupBy(F.year("begin_date").alias("year"), "state").agg(
        F.count("*").alias("n_events"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("injuries", "deaths", "damage")),
        F.count_if(F.col("damage").isNull()).alias("n_no_damage_figure"),
    )
