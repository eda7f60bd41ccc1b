import datetime
import random

from idweave.functions.graph import connected_components, directed_cycles


def test_long_line_in_random_order_is_one_component(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(2000, 2001), (3000, 3000), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(ids, 0), 2000: 2000, 2001: 2000, 3000: 3000}


def test_directed_cycles_are_grouped_without_chains_between_them(spark):
    ring = [(i, (i + 1) % 5) for i in range(5)]
    dense = [(a, b) for a in range(20, 32) for b in range(20, 32)]
    links = [(4, 9), (9, 20), (31, 40), (40, 41), (50, 50), (None, 1), (12, 0)]
    edges = spark.createDataFrame(ring + dense + links, "a long, b long")
    got = {r.node: r.cycle for r in directed_cycles(edges).collect()}
    assert got == {**dict.fromkeys(range(5), 0), **dict.fromkeys(range(20, 32), 20)}
