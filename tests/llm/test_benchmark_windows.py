"""Benchmark passages against a search of every window in every text.  All texts are made up for the tests."""

import random
import re

import pytest

from idweave.llm import queries
from idweave.llm.decontaminate import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, n):
    """Words hit and items found, by comparing each window with each place."""
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        tests = split(passage)
        k = min(n, len(tests))
        for w in range(len(tests) - k + 1) if k else ():
            for i in range(len(words) - k + 1):
                if words[i:i + k] == tests[w:w + k]:
                    hit.update(range(i, i + k))
                    found |= {str(item)} - {"None"}
    return len(words), hit, sorted(found)


@pytest.fixture
def tables(spark):
    draw = random.Random(3)
    vocabulary = ["Über", "Zoë", "x1", "東京", "the", "The", "of", "a", "b", "c½"]
    def text(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    docs = [(i, text(draw.randrange(60))) for i in range(60)] + [(60, None), (61, ""), (None, text(30)), (62, text(4000))]
    docs += [(70 + i, docs[i][1]) for i in range(5)]
    items = [(i, text(draw.randrange(9))) for i in range(25)] + [(3, docs[7][1]), (None, docs[9][1]), (26, None), (27, " - ")]
    return docs, items


@pytest.mark.parametrize("max_windows", [300_000, 40])
def test_hits_equal_a_search_of_every_window(spark, tables, max_windows):
    docs, items = tables
    # A column named like one of the results does no harm.
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, spans string")
    got = benchmark_hits(rows, spark.createDataFrame(items, "item_id int, text string"), ["doc_id", "text", "spans"], words=4, max_windows=max_windows)
    found = sorted((str(r.doc_id), r.n_words, sorted(i for first, end in r.hits for i in range(first, end)), list(r["items"])) for r in got.collect())
    want = [(str(doc_id), *by_hand(text, items, 4)) for doc_id, text in docs]
    assert found == sorted((d, n, sorted(hit), ids) for d, n, hit, ids in want)


def test_query_counts_words_and_items(spark, tables, tmp_path):
    import hashlib
    docs, items = tables
    spark.createDataFrame(docs, "doc_id int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    want = []
    for doc_id, text in docs:
        n, hit, found = by_hand(text, items, 10)
        want.append((str(doc_id), n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)))
    assert sorted((str(r[0]), *r[1:]) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect()) == sorted(want)
