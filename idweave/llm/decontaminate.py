"""Find passages of test sets in training texts, by n-grams of normalised words.

The windows of the test items are small enough to broadcast as a hash set; training
texts stream past it once, without a shuffle.  When there are more windows than one set
may hold, the texts are searched once for each of several sets.  What a set finds is stored before
the next one is built, so only one is in memory at a time and no window is left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.arrow_text import map_text, text_bytes
from idweave.llm.word_hashes import ALPHANUMERIC, HASHED_BYTES, Words
from idweave.session import cut_lineage

#: Windows in one broadcast set (about 300 bytes each).
MAX_WINDOWS = 300_000
_BITS = 1 << 22


class WindowSet:
    """Test windows by length, with the items that hold them."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.items = windows
        lengths = np.array([w.count(b" ") + 1 for w in windows], np.int64)
        self.filters = {}
        for n in np.unique(lengths):
            own = [w for w, k in zip(windows, lengths) if k == n]
            joined = np.frombuffer(b" ".join(own), np.uint8)
            hashes = Words(joined, np.array([0, len(joined)]), ALPHANUMERIC).ngrams(int(n))[0][::n]
            table = np.zeros(_BITS, bool)
            table[hashes & np.uint64(_BITS - 1)] = True
            self.filters[int(n)] = np.packbits(table), np.sort(hashes)

    def search(self, words: Words) -> list[tuple[int, int, list[str]]]:
        """``(first word, length, items)`` of each window found; hash hits are checked word by word."""
        found = []
        for n, (bits, hashes) in self.filters.items():
            seen, whole = words.ngrams(n)
            table = np.unpackbits(bits).view(bool)
            at = np.flatnonzero(table[seen & np.uint64(_BITS - 1)] & whole)
            for i in at[np.isin(seen[at], hashes)]:
                if items := self.items.get(words.normalized(int(i), n)):
                    found.append((int(i), n, items))
        return found


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", words: int = 10) -> DataFrame:
    """``(window binary, item string)``: every run of ``words`` words of each item, or all its words when there are fewer."""
    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            found, out = Words(*text_bytes(block.column(text)), ALPHANUMERIC), []
            for first, end in zip(found.bounds[:-1], found.bounds[1:]):
                n = min(words, end - first)
                out.append([found.normalized(i, n) for i in range(first, end - n + 1)] if n else [])
            return {"windows": pa.array(out, pa.list_(pa.binary()))}
        return columns

    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias(text))
    return map_text(items, ["item"], text, "windows array<binary>", make).select(
        F.explode("windows").alias("window"), "item").distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", words: int = 10, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``keep`` and, for each row of ``docs``: ``n_words``, ``hits`` and ``items``.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII, A-Z in
    lower case.  ``hits`` lists the spans of words (first, end) that lie inside
    occurrences of benchmark windows, ``items`` the sorted ids of the items found.  Null
    and empty texts have no words; an empty benchmark finds nothing.  Items without an id
    still hit, but are not listed.  Any number of items gives whole results; each ``max_windows``
    windows take one more search of the texts.
    """
    windows = item_windows(benchmark, item_id, item_text, words)
    parts = max(1, -(-windows.count() // max_windows))
    sc = docs.sparkSession.sparkContext

    def broadcast_set(part: int):
        own = defaultdict(list)
        for row in windows.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toLocalIterator():
            own[bytes(row.window)].append(row.item)
        return sc.broadcast(WindowSet(dict(own)))

    texts = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    if parts == 1:
        found = _scan(texts, ["row"], broadcast_set(0))
    else:
        # Hits depend on the text alone, so few rows are stored: one for each text with hits, named by its digest.
        texts, stored = texts.withColumn("digest", F.sha2("text", 256)), []
        for part in range(parts - 1):
            tests = broadcast_set(part)
            stored.append(cut_lineage(_scan(texts.select("text", "digest"), ["digest"], tests).filter(F.size("spans") > 0)
                                      .select("digest", "spans", "items").dropDuplicates(["digest"])))
            tests.destroy()
        before = reduce(DataFrame.union, stored).groupBy("digest").agg(
            F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
        last = _scan(texts, ["row", "digest"], broadcast_set(parts - 1)).join(before, "digest", "left")
        none = F.array()
        found = last.select("row", "n_words", F.concat("spans", F.coalesce("more_spans", none.cast("array<long>"))).alias("spans"),
                            F.array_distinct(F.concat("items", F.coalesce("more_items", none.cast("array<string>")))).alias("items"))
    merged = F.expr("""
        aggregate(array_sort(transform(sequence(0, size(spans) div 2 - 1), i -> named_struct('first', spans[2 * i], 'end', spans[2 * i + 1]))),
            cast(array() as array<struct<first: bigint, end: bigint>>),
            (done, s) -> if(size(done) > 0 AND s.first <= element_at(done, -1).end,
                concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                    'end', greatest(s.end, element_at(done, -1).end)))),
                concat(done, array(s))))""")
    return found.select("row.*", "n_words", F.when(F.size("spans") > 0, merged).otherwise(
        F.array().cast("array<struct<first: bigint, end: bigint>>")).alias("hits"), F.array_sort("items").alias("items"))


def _scan(texts: DataFrame, keep: list[str], windows) -> DataFrame:
    """``keep``, ``n_words``, ``spans`` (first and end word of each hit, flat) and ``items`` by one broadcast set."""
    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        tests = windows.value

        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            words = Words(*text_bytes(block.column("text")), ALPHANUMERIC)
            spans, items = [[] for _ in range(block.num_rows)], [set() for _ in range(block.num_rows)]
            for first, n, ids in sorted(tests.search(words), key=lambda hit: hit[:2]):
                i = int(np.searchsorted(words.bounds, first, side="right")) - 1
                start, end = first - int(words.bounds[i]), first + n - int(words.bounds[i])
                if spans[i] and start <= spans[i][-1]:
                    spans[i][-1] = max(spans[i][-1], end)
                else:
                    spans[i] += [start, end]
                items[i].update(x for x in ids if x is not None)
            return {"n_words": pa.array(np.diff(words.bounds), pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64())),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
        return columns

    return map_text(texts, keep, "text", "n_words long, spans array<long>, items array<string>", make, HASHED_BYTES)
