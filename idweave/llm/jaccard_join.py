"""Similarity join on word n-grams: which texts share enough of their shingles, and which groups they form.

An exact T-occurrence search in the manner of DivideSkip.  The space of shingle hashes is cut
into so many ranges that two linked sets hold the same shingles in a certain number of them,
their *overlap*, which grows with their size.  The hash of a range's shingles is a *run*, and
each run has an inverted list of the texts that hold it.  A text that is found in fewer lists
with others than that links with nothing.  Of the others' lists, the longest never make
candidates, one less than the overlap: texts that reach it also meet in a shorter one.  So
lines or passages that many texts share make long lists but hardly any pairs.  Shuffles sort
and merge the short lists; candidates are then probed by binary search in their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.graph import connected_components
from idweave.llm.arrow_text import limit_batches, map_text, text_bytes
from idweave.llm.word_hashes import BETWEEN_SPACES, HASHED_BYTES, Words, mixed
from idweave.session import cut_lineage, scratch_tables


def overlap(differences: int) -> int:
    """Runs that two linked sets with at most so many differences have in common at least: 4 to 66, always even."""
    return 4 + 2 * min(differences // 40, 31)


def shingle_sets(block: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of each text; fewer words than that make one shingle."""
    found = Words(*text_bytes(block.column("text")), BETWEEN_SPACES)
    hashes, _ = found.ngrams(words)
    sets = []
    for i, (first, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        if end - first >= words:
            sets.append(np.unique(hashes[first:end - words + 1]))
        else:
            sets.append(np.array([found.whole(i)] if end > first else [], np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    once = mixed(shingles + np.uint64(len(shingles)))
    return np.array([once.sum(dtype=np.uint64), mixed(once).sum(dtype=np.uint64)], ">u8").tobytes()


def size_classes(percent: int) -> Iterator[tuple[int, int]]:
    """``(largest size, most differences)`` of each class of set sizes, smallest first.

    Sizes in one class, or in neighbouring ones, are all that can reach the threshold.
    The differences are those of a linked pair whose smaller set is in the class.
    """
    least = 1
    while True:
        largest = 100 * least // percent
        yield largest, (100 - percent) * (largest + 100 * largest // percent) // (100 + percent)
        least = largest + 1


#: The overlap that a run's family asks for, in SQL.
RUN_OVERLAP = "4 + 2 * ((run & 255) >> 3)"


def run_hashes(shingles: np.ndarray, percent: int, classes: list[tuple[int, int]]) -> np.ndarray:
    """Hashes of runs of shingles such that linked sets have at least their overlap of one family in common.

    Hash space is cut into more ranges than a linked pair has differences, so some ranges
    hold the same shingles in both sets.  Ranges without shingles say nothing; spare
    ranges make up for a few of them, and a set with more adds the runs of another cut.
    The last three bits of a run name its family: the class of sizes and the cut.  The five
    before them hold the family's overlap, see :data:`RUN_OVERLAP`.
    """
    own = next(i for i, (largest, _) in enumerate(classes) if largest >= len(shingles))
    found = []
    for number in range(max(0, own - 1), own + 1):
        differences = classes[number][1]
        if not differences:
            continue  # only equal sets link, and these are one node already
        spare = 1 + differences // 12
        ranges = differences + overlap(differences) + spare
        for cut in range(4):
            ordered = np.sort(mixed(shingles + np.uint64(cut))) if cut else shingles
            place = ((ordered >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            runs, kept = np.add.reduceat(mixed(ordered), first), place[first]
            enough = len(first) >= ranges - spare
            if not enough and cut == 3:
                empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), kept)
                runs, kept = np.concatenate([runs, np.zeros(len(empty), np.uint64)]), np.concatenate([kept, empty])
            hashes = mixed(runs + mixed(kept + np.uint64((4 * number + cut) << 32)))
            found.append(hashes & ~np.uint64(255) | np.uint64(4 * (overlap(differences) - 4) + 4 * (number % 2) + cut))
            if enough:
                break
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 256 parts of hash space holds an odd number of the shingles, as bits of four integers.

    Two sets differ in at least as many shingles as these bits differ, which rules out most
    pairs that merely share a passage before their sets are read.
    """
    return np.packbits((np.bincount(shingles & np.uint64(255), minlength=256) & 1).astype(bool)).view(np.int64)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space; their sets hold the
    distinct runs of ``words`` words, or all words when there are fewer.  Two texts link
    when ``100 * intersection >= percent * union``.  ``component_id`` is the smallest id
    that links lead to, the row's own included.  A null or blank text has an empty set
    and links with nothing.  Repeated rows each get a row.  A null id stays null, and its
    text still links others.

    Equal sets are one node from the start, so copies never meet each other.  Near copies
    are linked in two rounds: each text is first compared with the one that leads most of
    its short lists, which joins nearly all of each group; then the pairs still in different
    groups are compared, so no link between groups is missed and copies don't multiply.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        more, classes, seen = size_classes(percent), [], set()

        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            sizes, keys, runs, odd = [], [], [], []
            for s in shingle_sets(block, words):
                while not classes or classes[-1][0] < len(s):
                    classes.append(next(more))
                key = set_key(s) if len(s) else None
                first = key is not None and key not in seen
                sizes.append(len(s))
                keys.append(key)
                # Copies that a task meets again need no runs of their own.
                runs.append(run_hashes(s, percent, classes).view(np.int64) if first else None)
                odd.append(parities(s) if first else None)
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(key)
            return {"n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                    "runs": pa.array(runs, pa.list_(pa.int64())), "odd": pa.array(odd, pa.list_(pa.int64()))}
        return columns

    with scratch_tables(docs.sparkSession) as store:
        rows = store(map_text(docs, ["id"], "text", "n_shingles long, set_key binary, runs array<long>, odd array<long>", make, HASHED_BYTES))
        lists = store(_short_lists(rows, store))
        first = _links(docs, words, percent, _leaders(_candidates(lists, percent, "place_a = 1")), store)
        groups = cut_lineage(connected_components(first))
        named = groups.select(_node("node").alias("node"), _node("component").alias("component"))
        rest = (lists.join(named, "node", "left").withColumn("component", F.coalesce("component", "node"))
                .selectExpr("*", "min(component) OVER (PARTITION BY run) AS lowest", "max(component) OVER (PARTITION BY run) AS highest")
                .filter("lowest != highest").drop("lowest", "highest"))
        others = _links(docs, words, percent, _candidates(store(rest), percent, "component != component_a").dropDuplicates(["a", "b"]), store)
        if not others.isEmpty():
            groups = cut_lineage(connected_components(first.union(others)))
        result = rows.select("id", "n_shingles", "set_key").join(groups, F.col("set_key") == F.col("node"), "left").withColumn(
            "group", F.coalesce("component", "set_key"))
        smallest = result.filter("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"))
        return cut_lineage(result.join(smallest, "group", "left").select(
            F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")))


def _node(key: str) -> Column:
    """The number that stands for a set in lists: half of its key.  Links are named by whole keys."""
    return F.conv(F.hex(F.substring(key, 1, 8)), 16, -10).cast("long")


def _short_lists(rows: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(run, node, n, odd, any_id, place)``: the lists that make candidates, each text's longest left out."""
    held = rows.filter("runs IS NOT NULL").withColumn("node", _node("set_key"))
    listed = (held.select(F.explode("runs").alias("run"), "node").repartition("run").dropDuplicates(["run", "node"])
              .selectExpr("*", "count(*) OVER (PARTITION BY run) AS length").filter("length > 1"))
    short = store(listed.selectExpr("*", "row_number() OVER (PARTITION BY node, run & 255 ORDER BY length DESC, run) AS longest")
                  .filter(f"longest >= {RUN_OVERLAP}"))
    about = held.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("odd").alias("odd"), F.min("id").alias("any_id"))
    # The text that others were copied from shares most with them, so it comes first in each list.
    common = short.groupBy("node").agg(F.sum("length").alias("common")).join(about, "node")
    return short.select("run", "node").join(common, "node").selectExpr(
        "run", "node", "n", "odd", "any_id", "row_number() OVER (PARTITION BY run ORDER BY common DESC, node) AS place")


def _candidates(lists: DataFrame, percent: int, which: str) -> DataFrame:
    """Pairs of one list whose sizes and parities allow a link, the first of them chosen by ``which``."""
    first = lists.select("run", *[F.col(c).alias(f"{c}_a") for c in lists.columns if c != "run"])
    differ = " + ".join(f"bit_count(odd[{i}] ^ odd_a[{i}])" for i in range(4))
    return (lists.join(first, "run").filter("place > place_a").filter(which)
            .filter(f"100 * least(n, n_a) >= {percent} * greatest(n, n_a)")
            .filter(f"{100 + percent} * ({differ}) <= {100 - percent} * (n + n_a)")
            .select(F.col("node_a").alias("a"), F.col("node").alias("b"), F.col("any_id_a").alias("id_a"), F.col("any_id").alias("id_b")))


def _leaders(pairs: DataFrame) -> DataFrame:
    """Of each text's pairs, the one found in most lists."""
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("lists"), F.first("id_a").alias("id_a"), F.first("id_b").alias("id_b"))
    return shared.groupBy("b").agg(F.max_by(F.struct("a", "id_a", "id_b"), F.struct("lists", "a")).alias("best")).select("best.a", "b", "best.id_a", "best.id_b")


def _links(docs: DataFrame, words: int, percent: int, pairs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keys of those pairs whose sets reach the threshold."""
    likely = store(pairs)
    ids = store(likely.select(F.col("id_a").alias("wanted")).union(likely.select("id_b")).distinct())
    wanted = docs.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")

    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            found = shingle_sets(block, words)
            return {"set_key": pa.array([set_key(s) if len(s) else None for s in found], pa.binary()),
                    "shingles": pa.array([s.tobytes() for s in found], pa.binary())}
        return columns

    whole = store(map_text(wanted, [], "text", "set_key binary, shingles binary", make, HASHED_BYTES).dropDuplicates(["set_key"]))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("key_a"), batch.column("key_b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    limit_batches(docs.sparkSession)
    side = lambda name, shingles: whole.select(_node("set_key").alias(name), F.col("set_key").alias(f"key_{name}"), F.col("shingles").alias(shingles))
    return cut_lineage(likely.select("a", "b").join(side("a", "x"), "a").join(side("b", "y"), "b")
                       .select("key_a", "key_b", "x", "y").mapInArrow(probe, "a binary, b binary"))
