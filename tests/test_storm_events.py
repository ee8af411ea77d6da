"""Storm events on lines written for the test: quoting, versions, money and what does not read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prairie.functions.fields import quoted_fields
from prairie.plans.storm_events import current_events, dollars, impact_by_state, unreadable_lines

FIRST, LATER = dt.datetime(2000, 3, 1), dt.datetime(2001, 3, 1)


def _line(event_id="7", **changes) -> str:
    fields = ["200005", "3", *["0"] * 5, event_id, '"TEXAS"', "48", "2000", "May", '"Tornado"', *["z"] * 4,
              "1", "0", "25K", "", '"F1"', "", "", "", '"wind"']
    at = {"month": 0, "day": 1, "state": 8, "kind": 12, "injuries": 17, "damage": 19, "narrative": 25}
    for name, value in changes.items():
        fields[at[name]] = value
    return ",".join(fields)


def _frame(spark, *rows):
    return spark.createDataFrame([("a.csv", *row) for row in rows], "source_file string, landed_at timestamp, line string")


@pytest.mark.parametrize("line,fields", [
    ('a,"b,c",', ["a", "b,c", ""]),
    (',,', ["", "", ""]),
    ('"","x""y","""', None),
    ('"","x""y",""""', ["", 'x"y', '"']),
    ("a\\,b, c ", ["a\\", "b", " c "]),
    ('a,b"c",d', None),
    ('a,"b"c,d', None),
    ("a,b", None),
    ("a,b,c,d", None),
    ('a,b,"c\n"', ["a", "b", "c\n"]),
    ("a,b,c\n", ["a", "b", "c\n"]),
    ("", None),
    (None, None),
])
def test_quotes_are_honoured(spark, line, fields):
    found = spark.createDataFrame([(line,)], "line string").select(quoted_fields(F.col("line"), 3)).first()[0]
    assert found == fields


def test_a_very_long_narrative_reads(spark):
    narrative = '""' * 300_000 + ", " * 300_000
    events = current_events(_frame(spark, (FIRST, _line(narrative=f'"{narrative}"'))))
    assert events.first().narrative == '"' * 300_000 + ", " * 300_000


def test_latest_version_of_an_event_counts(spark):
    rows = [(FIRST, _line('"1,234"', damage="9K")),
            (LATER, _line("1234", damage="5K")), (LATER, _line("1234", damage="7K")), (FIRST, _line("1234"))]
    [event] = current_events(_frame(spark, *rows)).collect()
    assert (event.event_id, event.damage, event.first_landed, event.last_landed) == (1234, 7000.0, FIRST, LATER)
    assert (event.begin_date, event.state, event.tor_scale) == (dt.date(2000, 5, 3), "TEXAS", "F1")


def test_unreadable_values_are_null_and_unreadable_lines_set_apart(spark):
    bad = ["", "event_id", _line("x"), _line("1" * 19), _line() + ",", _line(narrative='"open'), None]
    lines = _frame(spark, (FIRST, _line(month="200013", injuries="-1", damage="?")), *((FIRST, line) for line in bad))
    [event] = current_events(lines).collect()
    assert (event.begin_date, event.injuries, event.damage) == (None, None, None)
    assert sorted((r.line for r in unreadable_lines(lines).collect()), key=str) == sorted(bad, key=str)


def test_money_suffixes(spark):
    words = {"25K": 25e3, "1.50M": 1.5e6, "12": 12.0, "0": 0.0, "": None, "K": None, "5k": None, "1.M": None, "5K ": None, "٣K": None}
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    assert {r[0]: r[1] for r in frame.select("word", dollars(F.col("word"))).collect()} == words


def test_impact_counts_each_event_once(spark):
    lines = _frame(
        spark, (FIRST, _line("1")), (FIRST, _line("1")), (LATER, _line("1", damage="30K")),
        (FIRST, _line("2", damage="", injuries="4")), (FIRST, _line("3", kind="TORNADO")),
        (FIRST, _line("4", state="Texas")), (FIRST, _line("5", day="40", kind='"Tornado/Waterspout"')))
    found = {tuple(r) for r in impact_by_state(current_events(lines)).collect()}
    assert found == {(2000, "TEXAS", 2, 5, 0, 30000.0, 1), (None, "TEXAS", 1, 1, 0, 25000.0, 0)}
