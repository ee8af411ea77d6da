"""Connected components of things that share groups, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written


def components(members: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to, directly or through others.

    ``members`` has one row per ``node`` (long) and ``key`` of a group that it belongs to.
    Each round, nodes hear the smallest label in their groups and pass it on to the node that
    their own label names; labels that have moved on are then followed one step. Distances
    shrink by a factor each round, so a long chain takes few rounds. A group of any size is
    only ever a minimum, taken before rows are moved.
    """
    labels = written(members.select("node").distinct().withColumn("label", F.col("node")), "labels")
    while True:
        smallest = members.join(labels, "node").groupBy("key").agg(F.min("label").alias("least"))
        near = members.join(smallest, "key").groupBy("node").agg(F.min("least").alias("least")).join(labels, "node")
        told = near.where("least < label").groupBy(F.col("label").alias("node")).agg(F.min("least").alias("told"))
        heard = near.join(told, "node", "left").select("node", F.col("label").alias("old"), F.least("least", "told", "label").alias("label"))
        heard = written(heard, "heard")
        if heard.where("label < old").isEmpty():
            return labels
        moved = heard.where("label < node").select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = written(heard.join(moved, "label", "left").select("node", F.coalesce("further", "label").alias("label")), "labels")
