"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Alternates two steps until no edge changes: every node points its larger
    neighbours to its smallest one, then points its smaller neighbours and itself
    there.  Whole groups merge at once, so a line of n nodes in any order takes about
    log n rounds.  Minima are pre-aggregated and joined back, so a node with very many
    neighbours is an ordinary skewed join, which adaptive execution splits.  Edges with
    a null end are ignored; an edge from a node to itself makes it a component.
    """
    given = cut_lineage(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna().distinct())
    current = given.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = current.union(current.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u")
        current = cut_lineage(
            moved.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).distinct())
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.col("u").alias("node")).union(given.select("v")).distinct()
    return nodes.join(current.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def directed_cycles(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, cycle)`` for every node on a directed cycle of two nodes or more; a cycle is named by its smallest node.

    Cycles that share a node count as one.  Nodes without a way in or a way out are trimmed
    until none is left.  Then every node takes the smallest node that leads to it, and those
    that lead back to this one lie on its cycles.  What remains goes through the same again.
    Work grows with the edges, never with the number of paths; rounds grow with the length
    of the longest chain.
    """
    left = cut_lineage(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna().filter("u != v").distinct())
    found = left.select(F.col("u").alias("node"), F.col("u").alias("label")).limit(0)
    while size := left.count():
        ends, starts = left.select(F.col("v").alias("u")).distinct(), left.select(F.col("u").alias("v")).distinct()
        inner = cut_lineage(left.join(ends, "u", "left_semi").join(starts, "v", "left_semi").select("u", "v"))
        if inner.count() < size:
            left = inner
            continue
        nodes = ends.select(F.col("u").alias("node"))
        label = _smallest_leading_to(left, nodes.withColumn("label", F.col("node")))
        inside = cut_lineage(left.join(label.select(F.col("node").alias("u"), "label"), "u")
                             .join(label.select(F.col("node").alias("v"), F.col("label").alias("other")), "v")
                             .filter("label = other").select("u", "v"))
        back = _smallest_leading_to(inside.select(F.col("v").alias("u"), F.col("u").alias("v")), label.filter("node = label"))
        found = found.union(back)
        left = cut_lineage(inside.join(back.select(F.col("node").alias("u")), "u", "left_anti")
                           .join(back.select(F.col("node").alias("v")), "v", "left_anti").select("u", "v"))
    several = found.groupBy("label").count().filter("count > 1").select("label")
    return found.join(several, "label", "left_semi").select("node", F.col("label").alias("cycle"))


def _smallest_leading_to(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Pass labels along the edges until every node reached has the smallest that leads to it."""
    before = None
    while True:
        passed = edges.join(labels.select(F.col("node").alias("u"), "label"), "u").select(F.col("v").alias("node"), "label")
        labels = cut_lineage(labels.select("node", "label").union(passed).groupBy("node").agg(F.min("label").alias("label")))
        state = labels.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if state == before:
            return labels
        before = state
