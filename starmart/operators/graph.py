"""Connected components over group memberships, without pairing group members.

Links are given as (node, hub) memberships: nodes sharing a hub are linked.
Every hub is first reduced to a star around its smallest node, so the number of
links stays linear in the memberships. Alternating star steps then hang each
node on the smallest node it can see; a chain of n nodes settles in a number of
rounds that grows with the logarithm of n, not with n. Each round is written to
the shared checkpoint folder, so lineage stays short and a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.workspace import shared_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node next to it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("_m"))
    return both.join(least, "node").where(F.col("low") > F.col("node")).select(
        F.col("low").alias("node"), F.least("_m", "node").alias("low")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("_m"))
    moved = links.join(least, "node").where(F.col("low") > F.col("_m")).select(
        F.col("low").alias("node"), F.col("_m").alias("low"))
    return moved.unionByName(least.select("node", F.col("_m").alias("low"))).distinct()


def star_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not itself the smallest of its component.

    ``links`` is (node, low) with low < node; nodes may be of any orderable type.
    """
    shared_dir(links.sparkSession)
    links = links.distinct().checkpoint(eager=True)
    state = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == state:
            return links.select("node", F.col("low").alias("root"))
        state = mark
        links = _hang_smaller(_hang_larger(links)).checkpoint(eager=True)


def connected_components(labels: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest reachable label per node.

    ``labels`` is (node, label) with an orderable label per node;
    ``memberships`` is (node, hub). Returns (node, component) where
    component is the smallest label in the node's component.
    """
    stars = memberships.groupBy("hub").agg(F.min("node").alias("low"))
    links = memberships.join(stars, "hub").where(F.col("node") > F.col("low")).select("node", "low")
    rooted = labels.join(star_roots(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("label").alias("component"))
    return rooted.select("node", "root").join(least, "root").select("node", "component")
