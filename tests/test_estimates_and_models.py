"""Jobs without an exact answer: sketch error bounds against exact counts, models on held-out data."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from idweave.plans import jobs
from idweave.plans.layers import Layers


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def _close(est, exact, rel=0.05):
    if exact <= 100:
        return abs(est - exact) <= 1
    return abs(est - exact) <= rel * exact


def test_approx_daily_active_users_within_bounds(spark, root):
    exact = {r.event_date: (r.dau_unique, r.dau) for r in jobs.daily_active_users(spark, root).collect()}
    est = {r.event_date: (r.dau_unique_est, r.dau_est) for r in jobs.approx_daily_active_users(spark, root).collect()}
    assert set(est) == set(exact)
    for day, (u, d) in exact.items():
        assert _close(est[day][0], u) and _close(est[day][1], d), (day, est[day], (u, d))


def test_approx_monthly_active_users_within_bounds(spark, root):
    exact = {r.activity_month: (r.mau_unique, r.mau) for r in jobs.monthly_active_users(spark, root).collect()}
    est = {r.activity_month: (r.mau_unique_est, r.mau_est)
           for r in jobs.approx_monthly_active_users(spark, root).collect()}
    assert set(est) == set(exact)
    for m, (u, d) in exact.items():
        assert abs(est[m][0] - u) <= max(1, 0.05 * u) and abs(est[m][1] - d) <= max(1, 0.05 * d)


def test_approx_quantiles_have_bounded_rank_error(spark, root):
    lay = Layers(spark, root)
    seg = lay.customer_value_metrics.select(F.col("unified_customer_id").alias("_c"), "value_segment")
    ol = lay.orders_latest.filter(F.col("order_amount").isNotNull())
    tagged = ol.join(seg, ol["unified_customer_id"].eqNullSafe(seg["_c"]), "left").collect()
    amounts = defaultdict(list)
    for r in tagged:
        amounts[r.value_segment].append(r.order_amount)
    for r in jobs.approx_order_value_quantiles(spark, root).collect():
        vals = sorted(amounts[r.value_segment])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r.value_segment, q)


def test_approx_top_products_meet_the_heavy_hitter_contract(spark, root):
    ev = Layers(spark, root).bronze_events.filter(F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull())
    counts = ev.groupBy(F.trunc(F.to_date("event_timestamp"), "month").alias("m"), "product_id").count().collect()
    per_month = defaultdict(dict)
    for r in counts:
        per_month[r.m][r.product_id] = r["count"]
    got = defaultdict(dict)
    for r in jobs.approx_top_products(spark, root).collect():
        got[r.month.date()][r.product_id] = r.est_events
    for m, prods in per_month.items():
        n = sum(prods.values())
        listed = got.get(m, {})
        assert len(listed) <= 100
        for p, c in prods.items():
            if c >= 0.02 * n:
                assert p in listed
            if c < 0.01 * n:
                assert p not in listed
        for p, est in listed.items():
            assert abs(est - prods[p]) <= 0.005 * n


def test_kmeans_segments_cover_every_scored_customer(spark, root):
    seg = jobs.customer_kmeans_segments(spark, root)
    metrics = jobs.customer_metrics(spark, root).filter(
        F.col("unified_customer_id").isNotNull() & F.col("total_revenue").isNotNull()
        & F.col("days_since_last_order").isNotNull())
    assert seg.count() == metrics.count() == seg.select("unified_customer_id").distinct().count()
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert sorted(means) == list(range(1, len(means) + 1))
    assert means[1] == max(means.values())
