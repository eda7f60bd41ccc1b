"""The feed of customer changes and the purge of inactive customers, with expected values written by hand.  All rows are made up."""

import datetime as dt

import pytest

from idweave.plans import jobs
from idweave.plans.change_feed import ChangeFeed
from idweave.plans.purge import USER_IDS
from tests.test_customer_reports import event, rows, run, swap, t


def order(key, user, amount, loaded, at=None):
    return (key, user, amount, "F", at or t(1), "1-URGENT", loaded, "o.csv")


def test_each_refresh_publishes_the_customers_that_changed(spark, write_raw, tmp_path):
    root = write_raw(
        raw_orders=[order("o1", "A", "600", t(2)), order("o2", "B", "500", t(2)), order("o3", "C", None, t(2)), order("o4", "nobody", "9", t(2)),
                    order("o3", "C", "0", t(4)), order("o1", "A", "600", t(4))],
        raw_identity_map=[swap("A", "B", t(1), t(6))], customer_base=[("A",), ("B",), ("C",)],
        refresh_runs=[run(7, 3), run(5, 5), run(6, 7), run(8, 8), run(9, 9, "failed")])
    want = [(7, "A", "insert", 1, 600, "Mid Value", "One Timer"), (7, "B", "insert", 1, 500, "Mid Value", "One Timer"), (7, "C", "insert", 1, None, "Low Value", "One Timer"),
            (5, "C", "update", 1, 0, "Low Value", "One Timer"),  # A's order was only delivered again
            (6, "A", "delete", None, None, None, None), (6, "B", "update", 2, 1100, "High Value", "Repeat")]
    feed = str(tmp_path / "feed")
    assert rows(jobs.customer_change_feed(spark, root, feed)) == sorted(want, key=repr)
    # Published again, nothing is added; a refresh without changes is out as well.
    assert rows(jobs.customer_change_feed(spark, root, feed)) == sorted(want, key=repr)
    assert ChangeFeed(spark, feed).publish(ChangeFeed(spark, feed).read(), [7, 5, 6, 8]) == []


def test_publishing_goes_on_where_it_stopped(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path / "feed"))
    assert feed.read().count() == 0
    changes = spark.createDataFrame([(n, "A", "update", n, 1, "Low Value", "Repeat") for n in (1, 2, 3)], ChangeFeed.COLUMNS)
    assert feed.publish(changes, [1, 2]) == [1, 2]
    assert feed.publish(changes, [1, 2, 3]) == [3]
    assert sorted(r.run_id for r in feed.read().collect()) == [1, 2, 3]


@pytest.fixture
def shop(write_raw):
    """On January 20th, with 10 days: A is active through C, at the other end of its swaps; Gone and its new ID are not."""
    return write_raw(
        raw_user_events=[event("e1", "A", t(2)), event("e1", "A", t(2)), event("e2", " Gone", t(9)), event("e3", None, t(2)), event("e4", "Late", t(21)), event("e5", "Edge", t(10))],
        raw_orders=[order("o1", "C ", "5", t(20), t(12)), order("o2", "Gone2", "5", t(20), t(3)), order("o3", "End", "5", t(20), t(20))],
        raw_identity_map=[swap("A", "B", t(1), t(2)), swap("C", " B", t(1), t(2)), swap("Gone", "Gone2", None, t(2)), swap(None, "Gone2", t(1), t(2)), swap(None, None, t(1), t(2))],
        customer_base=[("A",), ("Gone",), ("a",), (None,), ("End",)])


def test_a_second_purge_removes_nothing(spark, shop, write_raw, tmp_path):
    target, again = tmp_path / "purged", tmp_path / "again"
    jobs.purge_inactive_customers(spark, shop, str(target), "2024-01-20", 10)
    again.mkdir()
    for name in USER_IDS:
        (again / f"{name}.parquet").symlink_to(target / name / "v000001")
    assert {r.rows_removed for r in jobs.purge_inactive_customers(spark, str(again), str(tmp_path / "twice"), "2024-01-20", 10).collect()} == {0}
