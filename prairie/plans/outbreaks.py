"""Tornado outbreaks: tornadoes linked by time and place, directly or through others.

Pairs of tornadoes are never listed. Space and time are cut into cells so small that all
tornadoes of a cell are linked. Two cells are linked if any of their tornadoes are: that is
read off the boxes around them where these are near or far as a whole. Otherwise both boxes
are halved along every axis and looked at again. The number of cells depends on the years
and the area covered, not on the number of tornadoes.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import sin, sqrt
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prairie.operators.components import components
from prairie.sources.storage import written

EARTH_KM = 6371.0
REACH_KM = 500.0
REACH_SECONDS = 6 * 3600.0

#: The straight line through the earth between two places that are ``REACH_KM`` apart.
CHORD_KM = 2 * EARTH_KM * sin(REACH_KM / (2 * EARTH_KM))
#: Edges of a cell: no two points in it are further apart than the reach.
EDGES = {"t": REACH_SECONDS, "x": CHORD_KM / sqrt(3), "y": CHORD_KM / sqrt(3), "z": CHORD_KM / sqrt(3)}
#: Cells in space that the reach may span: one in time, two along each other axis.
SPAN = 2
#: Edge of a block, in cells. Cells are sought among those of the same time and block.
BLOCK = 8


def _points(tornadoes: DataFrame) -> DataFrame:
    """``event_id`` and the point in time (seconds) and space (km from the earth's centre)."""
    north, east = F.radians("latitude"), F.radians("longitude")
    placed = tornadoes.where("begin is not null and latitude is not null and longitude is not null")
    return placed.select(
        "event_id",
        F.unix_seconds("begin").cast("double").alias("t"),
        (EARTH_KM * F.cos(north) * F.cos(east)).alias("x"),
        (EARTH_KM * F.cos(north) * F.sin(east)).alias("y"),
        (EARTH_KM * F.sin(north)).alias("z"),
    )


def _cell(level: int) -> Column:
    """The cell of a point after ``level`` halvings."""
    return F.array(*(F.floor(F.col(axis) / edge * 2.0**level) for axis, edge in EDGES.items()))


def _boxes(points: DataFrame, level: int, side: str) -> DataFrame:
    """The boxes around the points of each node and cell; ``side`` ends the columns' names."""
    bounds = [f(axis).alias(name + axis) for axis in EDGES for f, name in ((F.min, "low_"), (F.max, "high_"))]
    boxes = points.groupBy("node", _cell(level - 1).alias("outer"), _cell(level).alias("cell")).agg(*bounds)
    return boxes.select(*(F.col(name).alias(name + side) for name in boxes.columns))


def _block(cell: Column, later: int = 0, *sides: int) -> Column:
    """The time and block of a cell, or of the one ``later`` and to the ``sides`` of it."""
    return F.array(cell[0] + later, *(F.floor((cell[i] + side) / BLOCK) for i, side in enumerate(sides or (0, 0, 0), 1)))


def _neighbours(boxes: DataFrame) -> DataFrame:
    """Each cell's box, once for every block that may hold a later cell within its reach.

    These are few, as most cells lie well inside a block. Listing every place within reach
    instead would make hundreds of rows a cell.
    """
    corners = product((0, 1), *[(-SPAN, SPAN)] * 3)
    return boxes.withColumn("block", F.explode(F.array_distinct(F.array(*(_block(F.col("cell_a"), *c) for c in corners)))))


def _within_reach(distance: dict[str, Column]) -> Column:
    return (distance["t"] <= REACH_SECONDS) & (reduce(add, (distance[a] ** 2 for a in "xyz")) <= CHORD_KM**2)


def _judge(pairs: DataFrame) -> DataFrame:
    """Pairs of boxes that may hold linked points, and whether all their points are linked."""
    least, most = {}, {}
    for axis in EDGES:
        one, two = F.col(f"low_{axis}_b") - F.col(f"high_{axis}_a"), F.col(f"low_{axis}_a") - F.col(f"high_{axis}_b")
        least[axis], most[axis] = F.greatest(one, two, F.lit(0.0)), F.greatest(-one, -two)
    near = pairs.where(_within_reach(least))
    return near.select("node_a", "node_b", "cell_a", "cell_b", _within_reach(most).alias("linked"))


def _linked_cells(points: DataFrame) -> DataFrame:
    """Pairs of nodes with points within reach of each other, as ``node_a`` and ``node_b``."""
    others = _boxes(points, 0, "_b").withColumn("block", _block(F.col("cell_b")))
    pairs, level, found = _neighbours(_boxes(points, 0, "_a")).join(others, "block").where("cell_a < cell_b"), 0, []
    while True:
        judged = written(_judge(pairs), "box-pairs")
        found.append(judged.where("linked").select("node_a", "node_b").distinct())
        unsure = judged.where("not linked").join(found[-1], ["node_a", "node_b"], "left_anti")
        if unsure.isEmpty():
            return reduce(DataFrame.union, found)
        level += 1
        unsure = unsure.select("node_a", "node_b", F.col("cell_a").alias("outer_a"), F.col("cell_b").alias("outer_b"))
        pairs = unsure.join(_boxes(points, level, "_a"), ["node_a", "outer_a"]).join(
            _boxes(points, level, "_b"), ["node_b", "outer_b"])


def tornado_outbreaks(tornadoes: DataFrame) -> DataFrame:
    """One row per outbreak, named by its lowest event id, with what its tornadoes did.

    Tornadoes are linked if they begin at most 6 hours and 500 km apart. One whose begin or
    place is NULL stands alone. NULL injuries, deaths and damage add nothing.
    """
    tornadoes = written(tornadoes, "tornadoes")
    points = _points(tornadoes).withColumn("cell", _cell(0))
    nodes = points.groupBy("cell").agg(F.min("event_id").alias("node"))
    points = written(points.join(nodes, "cell").drop("cell"), "points")

    links = written(_linked_cells(points), "links")
    members = links.select(F.col("node_a").alias("node"), F.col("node_a").alias("key")).union(
        links.select(F.col("node_b").alias("node"), F.col("node_a").alias("key")))
    labels = components(members.distinct())
    placed = points.select("event_id", "node").join(labels, "node", "left")
    placed = placed.select("event_id", F.coalesce("label", "node").alias("outbreak"))
    return (
        tornadoes.join(placed, "event_id", "left")
        .groupBy(F.coalesce("outbreak", "event_id").alias("outbreak_id"))
        .agg(
            F.min("begin").alias("first_begin"),
            F.max("begin").alias("last_begin"),
            F.count("*").alias("n_tornadoes"),
            F.countDistinct("state").alias("n_states"),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("injuries", "deaths", "damage")),
        )
    )
