"""Members linked through shared plates, directly or through chains.

Members and plate keys form a bipartite graph: a member is joined to every
plate key of their cars, and to the key of a car request they sent when some
member holds a car with that key (two requesters alone are not linked). The
connected components of that graph group members who share cars or ask for
each other's plates: shared or duplicate accounts.

Each plate links its members to the smallest of them, so members are never
paired with each other, and the components are found in a number of rounds that
grows with the logarithm of the longest chain of plates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.functions.text import nullif_empty, plate_key
from pitstop.plans.components import connected_components


def plate_edges(members: DataFrame, cars: DataFrame, car_requests: DataFrame) -> DataFrame:
    """Distinct (member_id, plate) links of present members."""
    present = members.select("member_id")
    held = (
        cars.select("member_id", nullif_empty(plate_key("car_plate")).alias("plate"))
        .where(F.col("plate").isNotNull())
        .join(present, "member_id", "left_semi")
    )
    asked = (
        car_requests.select("member_id", nullif_empty(plate_key("car_plate")).alias("plate"))
        .where(F.col("plate").isNotNull())
        .join(present, "member_id", "left_semi")
        .join(held.select("plate").distinct(), "plate", "left_semi")
    )
    return held.unionByName(asked.select("member_id", "plate")).distinct()


def shared_plate_groups(members: DataFrame, cars: DataFrame, car_requests: DataFrame) -> DataFrame:
    """One row per member in a linked group of two or more: group_id (smallest member id) and size."""
    edges = plate_edges(members, cars, car_requests).checkpoint(eager=True)
    first = edges.groupBy("plate").agg(F.min("member_id").alias("v"))
    stars = edges.join(first, "plate").select(F.col("member_id").alias("u"), "v")
    labels = connected_components(stars).select(F.col("node").alias("member_id"), F.col("component").alias("label"))
    # The smallest member of a group is its label and has no row of its own.
    labels = labels.unionByName(labels.select(F.col("label").alias("member_id"), "label").distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return labels.join(sizes, "label").select("member_id", F.col("label").alias("group_id"), "group_size")
