"""A Merkle tree over the rows of a dataset: one digest for all of it, and a short proof for each row.

Each group of rows (a language, say) has a tree of its own, and their roots form another,
so a group can be handed on and checked alone.  Eight digests at a time become one.

The rows of a group are cut into blocks of some thousand in order, whose tops are computed side by
side and cut into blocks again, until one digest is left.  On the way back each block meets
the digests beside its way to the root, so one task completes the proofs of its rows and
checks them.  No task ever holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.session import cut_lineage

#: Digests that become one.
RUN = 8


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, or a dash when null."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def block_levels(rows: pd.DataFrame, depth: int) -> list[list[str]]:
    """All levels of a block of nodes, up to its top: ``depth`` more, or fewer when the whole tree is one block."""
    levels, whole = [rows["node"].tolist()], rows["size"].iloc[0] <= RUN**depth
    while len(levels[-1]) > 1 or not whole and len(levels) <= depth:
        last = levels[-1]
        levels.append([digest(last[i:i + RUN]) for i in range(0, len(last), RUN)])
    return levels


def way_up(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """For each level from node ``i`` to the top: the digests left of the way in its run, and those right of it."""
    left, right = [], []
    for level in levels[:-1]:
        first = i - i % RUN
        left.append("".join(level[first:i]))
        right.append("".join(level[i + 1:first + RUN]))
        i //= RUN
    return left, right


def fold(node: str, left: Iterable[str], right: Iterable[str]) -> str:
    """The root that a node leads to."""
    for before, after in zip(left, right):
        node = digest([before, node, after])
    return node


def merkle_manifest(df: DataFrame, fields: list[str], group: str, order: str, received: dict[str, str] | None = None,
                    depth: int = 4) -> DataFrame:
    """``(order, leaf, subroot, root, proof, folded_root, verified)`` for every row of ``df``.

    ``leaf`` is the digest of the row's ``fields``.  Rows of one ``group`` ascend by
    ``order``; ``subroot`` is their digest and ``root`` that of all groups, in order of
    their names in UTF-8.  ``proof`` is the digest of all digests beside the way from the
    leaf to the root.

    ``received`` names, for some fields, the column that holds what arrived of them
    elsewhere.  ``folded_root`` is the root that the row as received leads to, and
    ``verified`` says whether that is ``root``.

    Nulls are values of their own and come first, in groups too.  Rows with the same order
    value are ordered by their digests; repeated rows each have a leaf.  A tree of one row
    has that row's leaf as its root.  An empty table has no rows.  Texts of any length are
    digested whole.

    A task works on blocks of ``8**depth`` rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaf, arrived = (row_digest([F.col(f) for f in names]) for names in (fields, [(received or {}).get(f, f) for f in fields]))
    leaves = _numbered(df.select(name.alias("tree"), F.col(order).alias("id"), leaf.alias("node"), arrived.alias("arrived")), "id", "node")

    levels = _up_to_roots(leaves, depth)
    # All groups have one digest each now; these are the nodes of the last tree.
    subroots = _numbered(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node"), "id")
    upper = _up_to_roots(subroots, depth)
    nothing = F.array().cast("array<string>")
    above = upper[-1].select("tree", F.col("place").alias("block"), F.lit("").alias("subroot"), F.col("node").alias("root"), nothing.alias("left"), nothing.alias("right"))
    for level in upper[-2::-1]:
        above = _with_block(level, above, _ways, _WAYS, depth)
    above = subroots.select("id", "place", "node").join(above.withColumnRenamed("block", "place"), "place").select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("node").alias("subroot"), "root", "left", "right")
    for level in levels[-2:0:-1]:
        above = _with_block(level, above, _ways, _WAYS, depth)
    kept = leaves.schema["id"].dataType.simpleString()
    found = _with_block(leaves, above, _proofs, f"id {kept}, leaf string, subroot string, root string, proof string, folded_root string", depth)
    return found.select(F.col("id").alias(order), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


_WAYS = "tree string, block long, subroot string, root string, left array<string>, right array<string>"


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``; large trees are spread over many tasks."""
    # Equal rows are dealt out too, and any order of theirs gives the same digests.
    nodes = cut_lineage(nodes)
    dealt = cut_lineage(nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "row")
                        .sortWithinPartitions("tree", *order, "row").drop("row").withColumn("serial", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("serial", 33)))
    parts = (dealt.groupBy("tree", "part").agg(F.min("serial").alias("first"), F.count("*").alias("rows"))
             .selectExpr("tree", "part", "sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows - first AS shift", "sum(rows) OVER (PARTITION BY tree) AS size"))
    return cut_lineage(dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("serial") + F.col("shift")).drop("serial", "part", "shift"))


def _up_to_roots(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of blocks of these, and so on, until each tree has one."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        size, place = int(rows["size"].iloc[0]), int(rows["place"].iloc[0])
        node = block_levels(rows, depth)[-1][0]
        return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "place": [place // block], "size": [-(-size // block)], "node": [node]})

    levels, block = [nodes], RUN**depth
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        blocks = levels[-1].select("tree", "place", "size", "node", F.expr(f"place div {block}").alias("block")).groupBy("tree", "block")
        levels.append(cut_lineage(blocks.applyInPandas(top, "tree string, place long, size long, node string")))
    return levels


def _with_block(nodes: DataFrame, above: DataFrame, finish: Callable[[pd.DataFrame, pd.DataFrame, int], pd.DataFrame], schema: str, depth: int) -> DataFrame:
    """Bring each block of nodes together with the way from its top to the root."""
    blocks = nodes.withColumn("block", F.expr(f"place div {RUN**depth}")).groupBy("tree", "block")
    return cut_lineage(blocks.cogroup(above.groupBy("tree", "block")).applyInPandas(lambda rows, top: finish(rows, top, depth), schema))


def _ways(rows: pd.DataFrame, above: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The way to the root from each node of a block."""
    rows, top = rows.sort_values("place"), above.iloc[0]
    levels = block_levels(rows, depth)
    ways = [way_up(levels, i) for i in range(len(rows))]
    return pd.DataFrame({"tree": rows["tree"], "block": rows["place"], "subroot": top["subroot"], "root": top["root"],
                         "left": [[*left, *top["left"]] for left, _ in ways], "right": [[*right, *top["right"]] for _, right in ways]})


def _proofs(rows: pd.DataFrame, above: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Proof of each row of a block, and the root that the row as received leads to."""
    rows, top = rows.sort_values("place"), above.iloc[0]
    levels = block_levels(rows, depth)
    proofs, folded = [], []
    for i, arrived in enumerate(rows["arrived"]):
        left, right = way_up(levels, i)
        left, right = [*left, *top["left"]], [*right, *top["right"]]
        proofs.append(digest(part for pair in zip(left, right) for part in pair))
        folded.append(fold(arrived, left, right))
    return pd.DataFrame({"id": rows["id"], "leaf": rows["node"], "subroot": top["subroot"], "root": top["root"], "proof": proofs, "folded_root": folded})
