"""Ranked search of many stated queries by one scan of the documents, without an index.

All terms of the search items form one automaton, each term guarded by a separator at
both ends so that it matches whole terms only.  Documents stream past it twice: first to
count in how many documents each term occurs, then to score.  What an automaton reports
leads straight to the items that hold the term, so a document is read once for all items.
Documents are never shuffled; each task hands on its best rows for each item only.

Items are searched in blocks of a bounded size, each a scan of its own, so the broadcast
automaton stays small however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from idweave.llm.arrow_text import blocks, limit_batches
from idweave.session import cut_lineage

#: Bytes of item texts searched for at a time: an automaton of at most about 130 MB.
ITEM_BYTES = 2_000_000
#: Scores held at a time in a task.
HELD_SCORES = 2_000_000

# Terms are runs of ASCII letters and digits and anything beyond ASCII; every other byte is a separator.
_TERM_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))


def guarded(texts: list[str | None]) -> tuple[bytes, np.ndarray]:
    """Lower-cased terms of all texts with one separator or more around each, and where each text starts."""
    coded = [t.encode() if t else b"" for t in texts]
    starts = np.cumsum([1] + [len(t) + 1 for t in coded])
    return b" ".join([b"", *coded, b""]).translate(_TERM_BYTES), starts


class ItemTerms:
    """Terms of a block of items, and for each term the items that hold it."""

    def __init__(self, ids: pa.Array, texts: list[str]):
        self.ids = ids
        self.terms: dict[bytes, int] = {}
        held = [Counter(self.terms.setdefault(t, len(self.terms)) for t in guarded([text])[0].split()) for text in texts]
        term = np.array([t for own in held for t in own], np.int64)
        order = np.argsort(term, kind="stable")
        #: Items (and how often each repeats the term) of term t are those from bounds[t] to bounds[t + 1].
        self.items = np.repeat(np.arange(len(held)), np.array([len(own) for own in held], np.int64))[order]
        self.repeats = np.array([n for own in held for n in own.values()], np.int64)[order]
        self.bounds = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.words = 0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built once in each Python worker."""
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, number in self.terms.items():
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def weigh(self, documents: int, words: int, frequency: dict[int, int]) -> None:
        """Take in the statistics of all documents: how many have terms, their terms, and documents by item term."""
        self.documents, self.words = documents, words
        for t in range(len(self.terms)):
            self.weights[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(t, 0) + 1)))

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text; then text, item term and occurrences of each term found, in order of texts."""
        data, starts = guarded(texts)
        inside = np.frombuffer(data, np.uint8) != 32
        words = np.diff(np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, starts))
        if not self.terms:
            return words, *[np.zeros(0, np.int64)] * 3
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        text = np.searchsorted(starts, hits[:, 0] - 1, side="right") - 1
        pairs, times = np.unique(text * len(self.terms) + hits[:, 1], return_counts=True)
        return words, *np.divmod(pairs, len(self.terms)), times

    def scores(self, words: np.ndarray, text: np.ndarray, term: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(first text, scores by text and item)`` for some texts at a time."""
        length = 75 + 25 * words * self.documents // max(self.words, 1)
        worth = self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[text]))
        step = max(1, HELD_SCORES // max(len(self.items), 1))
        for first in range(0, len(words), step):
            a, b = np.searchsorted(text, [first, first + step])
            many = self.bounds[term[a:b] + 1] - self.bounds[term[a:b]]
            place = np.arange(many.sum()) + np.repeat(self.bounds[term[a:b]] - np.cumsum(many) + many, many)
            found = np.zeros((min(step, len(words) - first), len(self.ids)), np.int64)
            np.add.at(found.reshape(-1), np.repeat((text[a:b] - first) * len(self.ids), many) + self.items[place],
                      np.repeat(worth[a:b], many) * self.repeats[place])
            yield first, found


def item_blocks(items: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Distinct rows of ``items`` (``id``, ``text``) in parts whose texts have ``max_bytes`` at most, or one row."""
    parts, place = 1, F.xxhash64("id", "text")
    items = cut_lineage(items.filter("text IS NOT NULL").distinct())
    while True:
        sizes = items.groupBy(F.pmod(place, F.lit(parts)).alias("part")).agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("rows"))
        if sizes.filter((F.col("size") > max_bytes) & (F.col("rows") > 1)).isEmpty():
            break
        parts *= 2
    for part in range(parts):
        yield items.filter(F.pmod(place, F.lit(parts)) == part)


def search_items(docs: DataFrame, items: DataFrame, best: int = 20, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", max_item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` highest-scoring documents of each item, in all of ``docs``.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII, A-Z in
    lower case.  Rare terms weigh more, repeats of a term count less and less, and long
    documents need more of them (the BM25 formula, in whole numbers: equal on every run
    and cluster).  Equal scores rank by ascending document id, a null id last.

    Null and blank documents have no terms and are never found; such items find nothing.
    Repeated documents each get a rank.  Equal rows of ``items`` are one item; an id with
    several texts gets a ranking for each.  Very long texts are read whole.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    limit_batches(docs.sparkSession)
    result = None
    for block in item_blocks(items, max_item_bytes):
        found = _search(docs, block, best)
        result = found if result is None else result.union(found)
    return result.select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")


def _search(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    spark, rows = docs.sparkSession, items.toArrow()
    terms = ItemTerms(rows.column("id").combine_chunks(), rows.column("text").to_pylist())
    shared = spark.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, total = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for part in blocks(batch, "text"):
                words, _, term, _ = shared.value.count(part.column("text").to_pylist())
                found += np.bincount(term, minlength=len(found))
                documents, total = documents + int((words > 0).sum()), total + int(words.sum())
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen.tolist()], pa.int64()), pa.array([documents, total, *found[seen].tolist()], pa.int64())], ["term", "found"])

    # Terms -2 and -1 stand for the documents with terms and for all their terms.
    counts = docs.select("text").mapInArrow(frequencies, "term long, found long").groupBy("term").agg(F.sum("found").alias("found"))
    counts = {r.term: r.found for r in counts.collect()}
    terms.weigh(counts.pop(-2, 0), counts.pop(-1, 0), counts)
    shared.unpersist()
    scored = spark.sparkContext.broadcast(terms)
    schema = StructType([StructField("number", LongType()), StructField("item", items.schema["id"].dataType), docs.schema["id"], StructField("score", LongType())])

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = scored.value
        least, held, size = np.ones(len(known.ids), np.int64), [], 0

        def leading() -> pa.Table:
            rows = pa.concat_tables(held).sort_by([("number", "ascending"), ("score", "descending"), ("id", "ascending")])
            number = rows.column("number").to_numpy()
            place = np.arange(len(number)) - np.searchsorted(number, number)
            last = place == best - 1
            least[number[last]] = rows.column("score").to_numpy()[last]
            return rows.filter(pa.array(place < best))

        for batch in batches:
            for part in blocks(batch, "text"):
                for first, scores in known.scores(*known.count(part.column("text").to_pylist())):
                    text, item = np.nonzero(scores >= least)
                    held.append(pa.table([pa.array(item), part.column("id").take(pa.array(first + text)), pa.array(scores[text, item])], ["number", "id", "score"]))
                    size += len(text)
                    if size > HELD_SCORES // 2:
                        held = [leading()]
                        size = len(held[0])
        if held:
            rows = leading()
            yield from rows.add_column(1, "item", known.ids.take(rows.column("number"))).to_batches(max_chunksize=100_000)

    # Leaders of single tasks meet in two steps, so that no task gets all those of an item.
    ranked = "row_number() OVER (PARTITION BY {} ORDER BY score DESC, id ASC NULLS LAST) AS rank"
    some = (docs.mapInArrow(leaders, schema).withColumn("share", F.pmod(F.spark_partition_id(), F.lit(64)))
            .selectExpr("*", ranked.format("number, share")).filter(F.col("rank") <= best).drop("rank", "share"))
    result = cut_lineage(some.selectExpr("*", ranked.format("number")).filter(F.col("rank") <= best).drop("number"))
    scored.unpersist()
    return result
