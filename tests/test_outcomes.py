"""Data-test results over the refreshes, and why identities changed.  All rows are made up for the tests."""

from idweave.plans import jobs
from idweave.operators import bronze as B
from tests.test_customer_reports import order, run, rows, swap, t


def test_no_refresh_has_no_outcome(spark, write_raw):
    assert jobs.refresh_test_history(spark, write_raw(customer_base=[("A",)])).count() == 0


def test_reasons_for_changed_identities(spark, write_raw):
    root = write_raw(
        raw_identity_map=[
            swap("A", "B", t(1), t(2)), swap("B", "C", t(2), t(3)),    # B moves by a new swap, A because its chain grew
            swap("P", "Q", t(2), t(2)), swap("P", "R", t(1), t(2)), swap("P", "R", t(3), t(4)),    # a redelivery moves P to R
            # Both paths from S to Z tie, and only one begins with a new swap.
            swap("S", "X", t(1), t(2)), swap("X", "Z", t(3), t(4)), swap("S", "Y", t(1), t(4)), swap("Y", "Z", t(3), t(4))],
        customer_base=[("A",), ("P",), ("S",), ("Alone",)], refresh_runs=[run(4, 2), run(3, 3), run(1, 4)])
    assert rows(jobs.identity_merge_audit(spark, root)) == sorted([
        (3, "A", "B", "C", "chain_extension"), (3, "B", "B", "C", "new_swap"), (1, "P", "Q", "R", "redelivered_swap"),
        (1, "S", "X", "Z", "new_swap"), (1, "X", "X", "Z", "new_swap")], key=repr)


def test_segments_move_up_and_down(spark, write_raw):
    root = write_raw(
        raw_orders=[("o1", "A", "400", "F", t(5), "1", t(20), "o"), ("o2", "A", "100", "F", t(5).replace(month=2), "1", t(20), "o"),
                    ("o3", "A", "-1", "F", t(1).replace(month=3), "1", t(20), "o"), ("o4", "B", None, "F", t(1).replace(year=2023), "1", t(20), "o"),
                    ("o5", "B", "2000", "F", t(1).replace(month=7), "1", t(20), "o"), ("o6", "A", "5000", "F", None, "1", t(20), "o")],
        customer_base=[("A",), ("B",)])
    low, mid = "Low Value", "Mid Value"
    moves = {(1, "New", low, 1), (1, low, low, 1), (2, low, mid, 1), (2, low, low, 1), (3, mid, low, 1), (3, low, low, 1)}
    moves |= {(month, low, low, 2) for month in (4, 5, 6)}
    assert {(r.month.month, r.from_segment, r.to_segment, r.customers) for r in jobs.segment_migrations(spark, root).collect()} == moves


def test_revenue_adds_up_from_deliveries(spark, write_raw):
    root = write_raw(
        raw_orders=[("o1", "A", "10.50", "F", t(1), "1", t(2), "o"), ("o1", "A", "20.40", "F", t(2), "1", t(3), "o"), ("o1", "A", "20.40", "F", t(2), "1", t(3), "o"),
                    (None, "A", "7.25", "F", t(1), "1", t(2), "o"), ("o2", None, "3.60", "F", t(1), "1", t(2), "o"), ("o3", "A", None, "F", None, "1", t(2), "o")],
        customer_base=[("A",)])
    got = {r.order_date and r.order_date.day: tuple(map(float, r[1:])) for r in jobs.revenue_reconciliation(spark, root).collect()}
    assert got == {1: (21.35, 7.25, 10.5, 0.4, 4, 0), 2: (40.8, 0, 20.4, -0.4, 0, 20), None: (0, 0, 0, 0, 0, 0)}
