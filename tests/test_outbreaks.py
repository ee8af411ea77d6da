"""Tornado outbreaks against every pair compared, and on lines written for the test."""

from __future__ import annotations

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from prairie.plans import outbreaks
from prairie.plans.outbreaks import tornado_outbreaks
from prairie.plans.storm_events import placed_tornadoes
from prairie.sources.tables import storm_details

SCHEMA = ("event_id long, state string, begin timestamp, latitude double, longitude double, "
          "injuries long, deaths long, damage double")
START = dt.datetime(2000, 5, 3)


def _linked(one, two) -> bool:
    if None in (one.begin, two.begin, one.latitude, two.latitude, one.longitude, two.longitude):
        return False
    a, b = radians(one.latitude), radians(two.latitude)
    across = sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(radians(two.longitude - one.longitude) / 2) ** 2
    return abs(one.begin - two.begin) <= dt.timedelta(hours=6) and 2 * 6371 * asin(sqrt(across)) <= 500


def _by_all_pairs(rows) -> dict[int, int]:
    """The number of tornadoes of each outbreak, by its lowest event id."""
    rows = sorted(rows, key=lambda r: (r.begin is None, r.begin or START))
    root = {r.event_id: r.event_id for r in rows}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(rows):
        for two in rows[i + 1:]:
            if two.begin is None or two.begin - one.begin > dt.timedelta(hours=6):
                break
            if _linked(one, two):
                low, high = sorted((top(one.event_id), top(two.event_id)))
                root[high] = low
    sizes: dict[int, int] = {}
    for i in root:
        sizes[top(i)] = sizes.get(top(i), 0) + 1
    return sizes


@pytest.mark.parametrize("spread,days", [(5, 4), (25, 6), (60, 2)])
def test_outbreaks_equal_those_of_all_pairs(spark, spread, days):
    pick = random.Random(spread)
    rows = [
        (i, "TEXAS", START + dt.timedelta(minutes=pick.randrange(days * 1440)), 36 + pick.uniform(-spread, spread) / 2,
         (180 + pick.uniform(-spread, spread)) % 360 - 180, 1, 0, 1.0)
        for i in range(150)
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.outbreak_id: r.n_tornadoes for r in tornado_outbreaks(frame).collect()}
    assert found == _by_all_pairs(frame.collect())


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_outbreaks_of_the_landed_lines(spark, request, table):
    tornadoes = placed_tornadoes(storm_details(spark, request.getfixturevalue(table)))
    found = {r.outbreak_id: r.n_tornadoes for r in tornado_outbreaks(tornadoes).collect()}
    assert found == _by_all_pairs(tornadoes.collect())


def test_totals_and_what_stands_alone(spark):
    rows = [
        (5, "TEXAS", START, 32.0, -97.0, 2, None, 1000.0),
        (3, "OKLAHOMA", START + dt.timedelta(hours=6), 35.0, -97.0, None, 1, None),
        (9, "OKLAHOMA", START + dt.timedelta(hours=12, minutes=1), 35.0, -97.0, 1, 1, 5.0),
        (1, "TEXAS", START, None, -97.0, 0, 0, 0.0),
        (2, None, None, 32.0, -97.0, None, None, None),
    ]
    found = {tuple(r) for r in tornado_outbreaks(spark.createDataFrame(rows, SCHEMA)).collect()}
    later = rows[2][2]
    assert found == {
        (3, START, rows[1][2], 2, 2, 2, 1, 1000.0), (9, later, later, 1, 1, 1, 1, 5.0),
        (1, START, START, 1, 1, 0, 0, 0.0), (2, None, None, 1, 0, 0, 0, 0.0),
    }
    assert tornado_outbreaks(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("clock,zone,begin", [
    ("905", "CST-6", dt.datetime(2000, 5, 3, 15, 5)), ("5", "EST", dt.datetime(2000, 5, 3, 5, 5)),
    ("2359", "PST-8", dt.datetime(2000, 5, 4, 7, 59)), ("2400", "CST", None), ("960", "CST", None),
    ("905", "XYZ", None), ("", "CST", None),
])
def test_clock_and_zone_give_the_moment(spark, clock, zone, begin):
    fields = ["200005", "3", clock, *["0"] * 4, "7", "TEXAS", "48", "2000", "May", "Tornado", *["z"] * 3, zone,
              "1", "0", "25K", "", "F1", "", "35.2", "-97.4", "wind"]
    lines = spark.createDataFrame([(START, ",".join(fields))], "landed_at timestamp, line string")
    [row] = placed_tornadoes(lines).collect()
    assert (row.begin, row.latitude, row.longitude) == (begin, 35.2, -97.4)


def test_cells_are_sent_to_few_blocks(spark):
    cells = spark.range(4096).selectExpr("array(5L, id div 256 - 8, id div 16 % 16, id % 16) AS cell_a")
    sent = outbreaks._neighbours(cells)
    assert sent.count() <= 8 * cells.count()
    pairs = sent.alias("a").join(cells.alias("b"), outbreaks._block(F.col("b.cell_a")) == F.col("a.block"))
    near = " AND ".join(f"abs(a.cell_a[{i}] - b.cell_a[{i}]) <= 2" for i in range(4))
    along_an_axis = sum(abs(one - two) <= 2 for one in range(16) for two in range(16))
    assert pairs.where(near).count() == along_an_axis**3
