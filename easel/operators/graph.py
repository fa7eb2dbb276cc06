"""Connected components over edge lists, and of keys linked through shared values.

Components come from alternating star contraction. In the large-star step every node links its
larger neighbours to the smallest node it sees; in the small-star step it links its smaller
neighbours, and itself, to that node. Both keep components intact and replace edges one for
one, so the edge list never grows, and every component shrinks to a star around its smallest
node in a number of rounds that grows with the logarithm of the longest path. There is no limit
on rounds: the loop ends when the edges stop changing.

Keys that share a value are linked to the value's smallest key, one edge per key, so a value
held by many keys costs no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.session import cut_lineage, release


def _smallest(links: DataFrame) -> DataFrame:
    """For each u of ``links`` (u, v): m, the smallest of u and all its v.

    Written before anything joins it, so that adaptive execution can split the rows of a node
    with very many links.
    """
    return cut_lineage(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "stars")


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u, v) with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    seen = _smallest(both)
    large = both.join(seen, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = cut_lineage(large.distinct(), "links")
    held = _smallest(large)
    joined = large.join(held, "u")
    small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(held.select("u", F.col("m").alias("v")))
    after = cut_lineage(small.filter("u <> v").distinct(), "links")
    release(seen, large, held)
    return after


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node reachable) of every node that ``edges`` names.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction, repeats and
    self-loops make no difference, and edges with a NULL end are ignored. Returns ``node``,
    ``label``; without edges, an empty table.
    """
    given = cut_lineage(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL"), "edges")
    links = given.filter("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = cut_lineage(links.distinct(), "links")
    before, now = None, _state(links)
    while now[0] and now != before:
        after = _round(links)
        release(links)
        links, before, now = after, now, _state(after)
    nodes = given.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("label"))
    found = nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    found = cut_lineage(found, "components")
    release(given, links)
    return found


def _state(links: DataFrame) -> tuple:
    """Count and hash sum of a list of distinct links: equal for equal lists."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def linked_by_value(edges: DataFrame) -> DataFrame:
    """Component label (smallest node) of every node, linked by the values that nodes share.

    ``edges`` has columns ``node`` and ``value``; a NULL value links nothing but still lists its
    node. Returns ``node``, ``label``.
    """
    held = cut_lineage(edges.select("node", "value").distinct(), "values")
    # The NULL test runs on the written list, so it is never pushed below the work that makes the values.
    first = cut_lineage(held.filter("value IS NOT NULL").groupBy("value").agg(F.min("node").alias("first")), "values")
    links = held.join(first, "value", "left").select(
        F.col("node").alias("src"), F.coalesce("first", "node").alias("dst")
    )
    found = connected_components(links)
    release(held, first)
    return found
