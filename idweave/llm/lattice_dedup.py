"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected to eight random dimensions and rounded to the nearest point
of the E8 lattice, whose cells are rounder than cubes: close vectors share a cell more
often, and distant ones less.  Several projections make several tables; each vector is
stored in its own cell of each and also looked up in the nearest neighbouring cells.
Vectors of one cell whose signs along random directions nearly agree are candidates.

A group of near copies has far more pairs than vectors, so pairs are never rows.  Candidates
are joined into clusters, each vector is sent to its cluster once, and all pairs there are
verified by their cosine in double precision.  Large clusters are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.graph import connected_components
from idweave.llm.word_hashes import mixed
from idweave.session import cut_lineage

#: The 240 steps from a lattice point to its nearest neighbours.
STEPS = np.array(
    [[a if k == i else b if k == j else 0 for k in range(8)] for i in range(8) for j in range(i) for a, b in product((1, -1), repeat=2)]
    + [s for s in product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0])

#: Sign bits, of 64, that may differ between candidates.  Vectors with a cosine of 0.98 differ in 4 on average.
DIFFERENT_SIGNS = 18
#: Vectors of a cluster that are compared at once.
BLOCK = 1024


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: integers with an even sum, or those shifted by one half."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.round(x)
        odd = near.sum(1) % 2 != 0
        worst = np.abs(x - near).argmax(1)
        rows = np.flatnonzero(odd)
        off = x[rows, worst[rows]] - near[rows, worst[rows]]
        near[rows, worst[rows]] += np.where(off >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(1) < ((points - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int, scale: float, seed: int = 7) -> np.ndarray:
    """Cell hashes, ``(vectors, tables, 1 + probes)``: the own cell first, then the nearest neighbours."""
    random = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    weights = random.integers(1, 2**62, 9, dtype=np.uint64)
    out = np.empty((len(unit), tables, 1 + probes), np.uint64)
    for t in range(tables):
        axes = np.linalg.qr(random.normal(size=(max(unit.shape[1], 8), 8)))[0][:unit.shape[1]]
        points = unit @ axes * scale * np.sqrt(unit.shape[1] / 8) + random.uniform(0, 1, 8)
        own = nearest_e8(points)
        next_to = np.argsort(-((points - own) @ STEPS.T), axis=1)[:, :probes]
        cells = np.concatenate([own[:, None], own[:, None] + STEPS[next_to]], 1)
        out[:, t] = mixed(((2 * cells).astype(np.int64).view(np.uint64) * weights[:8]).sum(2, dtype=np.uint64) + weights[8:] * np.uint64(t + 1))
    return out


def sign_bits(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """On which side of 64 random planes each vector lies, as one integer."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], 64))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.uint64)[:, 0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut sorted rows anew, so that rows with equal integer ``keys`` come together; also where each group starts."""
    def starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(np.any([np.diff(batch.column(k).to_numpy(), prepend=batch.column(k)[0].as_py() - 1) != 0 for k in keys], axis=0))

    def joined(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        return batch, starts(batch)

    held = []
    for batch in batches:
        if not len(batch):
            continue
        last = int(starts(batch)[-1])
        if last:
            yield joined([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield joined(held)


def first_linked(count: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first of ``count`` members that links lead to from each; ``near`` tells which of some link with which others."""
    first, left = np.arange(count), np.arange(count)
    while len(left):
        start, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            hit = near(front[:256], left).any(0)
            first[left[hit]] = start
            front, left = np.concatenate([front[256:], left[hit]]), left[~hit]
    return first


def alike(signs: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that are candidates with others of their group, and the first row of each one's cluster."""
    ends = np.append(starts[1:], len(signs))
    room = np.repeat(ends, ends - starts) - np.arange(len(signs))
    found = np.repeat(ends - starts > BLOCK, ends - starts)
    rows = np.flatnonzero(~found)
    for step in range(1, BLOCK):
        rows = rows[room[rows] > step]
        if not len(rows):
            break
        hit = rows[np.bitwise_count(signs[rows] ^ signs[rows + step]) <= DIFFERENT_SIGNS]
        found[hit] = found[hit + step] = True
    rows = np.flatnonzero(found)
    for own in np.split(rows, np.flatnonzero(np.diff(np.searchsorted(starts, rows, side="right"))) + 1):
        bits = signs[own]
        yield own, own[first_linked(len(own), lambda a, b: np.bitwise_count(bits[a][:, None] ^ bits[b]) <= DIFFERENT_SIGNS)]


def duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                      least: float = 0.98, tables: int = 10, probes: int = 6, scale: float = 2.2) -> DataFrame:
    """``(id, n_links, component_id)`` for every row.

    Rows link when their labels are equal and their cosine is at least ``least``; no pair
    below it is linked, and tests measure how many above it are found.  ``component_id``
    is the smallest id that links lead to.  A null label and a vector that is null, empty,
    zero or not finite link with nothing; vectors of different lengths don't link.
    Equal vectors are one node with a count, so copies never meet each other.
    """
    numbers = F.col(vector) if dict(df.dtypes)[vector] == "array<float>" else F.col(vector).cast("array<double>")
    rows = df.select(F.col(id_col).alias("id"), numbers.alias("v"), F.col(label).alias("label"))
    fit = (F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
           & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = cut_lineage(rows.withColumn("v", F.when(fit, F.col("v"))))
    # Ids may be null or repeated, so each distinct vector gets a number, which storing it makes final.
    nodes = cut_lineage(rows.filter("v IS NOT NULL").groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                        .withColumn("node", F.monotonically_increasing_id()))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("v")).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = part.column("v").flatten().to_numpy().reshape(-1, size).astype(float)
                found = lattice_cells(vectors, tables, probes, scale).reshape(len(part), -1)
                found = mixed(found ^ part.column("kind").to_numpy().view(np.uint64)[:, None]).view(np.int64)
                each = found.shape[1]
                yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1)), pa.array(np.repeat(part.column("node").to_numpy(), each)),
                                                  pa.array(np.repeat(sign_bits(vectors).view(np.int64), each))], ["cell", "node", "signs"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, ["cell"]):
            node = batch.column("node").to_numpy()
            for own, first in alike(batch.column("signs").to_numpy().view(np.uint64), starts):
                yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array(node[own])], ["a", "b"])

    placed = nodes.select(F.xxhash64("label", F.size("v")).alias("kind"), "node", "v").mapInArrow(cells, "cell long, node long, signs long")
    clusters = cut_lineage(connected_components(
        placed.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(candidates, "a long, b long").filter("a != b")))
    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    # A vector meets every part of its cluster, its own included, in one block each.
    blocks = (nodes.join(clusters, "node").join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "copies", "v"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, ["component", "low", "high"]):
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                block = batch.slice(start, end - start)
                node, part, copies = (block.column(c).to_numpy() for c in ("node", "part", "copies"))
                x = block.column("v").flatten().to_numpy().reshape(len(block), -1).astype(float)
                length = np.linalg.norm(x, axis=1)
                linked = x @ x.T >= least * length[:, None] * length
                if block.column("low")[0] != block.column("high")[0]:
                    linked &= part[:, None] != part
                np.fill_diagonal(linked, False)
                first = first_linked(len(block), lambda a, b: linked[np.ix_(a, b)])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[first]), pa.array(linked @ copies)], ["node", "first", "others"])

    links = cut_lineage(blocks.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
                        .mapInArrow(verify, "node long, first long, others long").filter("others > 0"))
    partners = links.groupBy("node").agg(F.sum("others").alias("others"))
    groups = cut_lineage(connected_components(links, "node", "first"))
    smallest = groups.join(nodes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("smallest"))
    known = nodes.join(partners, "node", "left").join(groups.join(smallest, "component"), "node", "left").select(
        "label", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(known, ["label", "v"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
