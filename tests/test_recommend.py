"""Recommended products against a plain count of all pairs.  All purchases are made up for the tests."""

import random
from itertools import combinations

import pytest

from idweave.operators import recommend
from idweave.operators.recommend import product_recommendations
from tests.compare import rows_of_spark


def by_hand(purchases, top):
    baskets = {}
    for customer, product in purchases:
        if customer is not None and product is not None:
            baskets.setdefault(customer, set()).add(product)
    buyers, both = {}, {}
    for basket in baskets.values():
        for product in basket:
            buyers[product] = buyers.get(product, 0) + 1
        for a, b in combinations(basket, 2):
            both[a, b] = both.get((a, b), 0) + 1
            both[b, a] = both.get((b, a), 0) + 1
    out = []
    for product in buyers:
        partners = [(-n / (buyers[a] + buyers[b] - n), -n, b) for (a, b), n in both.items() if a == product]
        out += [(product, rank, b, -n, round(-similarity, 9)) for rank, (similarity, n, b) in enumerate(sorted(partners)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("large_basket", [0, 3, 12, 1000])
def test_large_baskets_give_the_same_partners_as_all_pairs(spark, large_basket):
    draw = random.Random(5)
    products = [f"p{i:02}" for i in range(40)]
    purchases = [("kiosk", p) for p in products] + [("reseller", p) for p in products[5:30]] + [("agency", p) for p in products[20:]]
    purchases += [(f"c{draw.randrange(30)}", draw.choice(products[:35])) for _ in range(90)]
    purchases += purchases[:9] + [(None, "p01"), ("c1", None), ("alone", "single")]
    rows = spark.createDataFrame(purchases, "unified_customer_id string, product_id string")
    got = product_recommendations(rows, top=4, large_basket=large_basket)
    assert sorted(rows_of_spark(got)) == by_hand(purchases, 4)


def test_no_purchases_give_no_recommendations(spark):
    assert product_recommendations(spark.createDataFrame([], "unified_customer_id string, product_id string")).count() == 0


def test_many_large_baskets_leave_few_sets_of_accounts(spark):
    draw = random.Random(7)
    products = [f"p{i:02}" for i in range(30)]
    purchases = [(f"kiosk{k:02}", p) for k in range(25) for p in draw.sample(products, 12 + k % 5)]
    rows = spark.createDataFrame(purchases, "unified_customer_id string, product_id string")
    apart = [r[0] for r in recommend.largest_baskets(rows, 10).collect()]
    assert apart == ["kiosk04", "kiosk09", "kiosk14", "kiosk19"]
    assert sorted(rows_of_spark(product_recommendations(rows, top=3, large_basket=10))) == by_hand(purchases, 3)
