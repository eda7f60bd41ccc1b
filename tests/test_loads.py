"""Stored tables in parts, and landed loads that reach them exactly once.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from idweave.operators import bronze as B
from idweave.plans import jobs
from idweave.plans.loads import FEEDS, LEDGER, BronzeLoader, replay_loads, replay_merges
from idweave.plans.reference_sql import reference_sql
from idweave.plans.refresh import Run, scheduled_runs
from idweave.sources.parts import Merged, PartStore
from idweave.sources.tables import RAW_ORDERS, RawTables
from tests.compare import diff, duck, rows_of_spark


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def order(key, amount, loaded, file="a.csv"):
    return (key, "U1", amount, "F", t(1), "1-URGENT", loaded, file)


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    return PartStore(spark, str(tmp_path / "store"), parts=6)


def merge(store, *orders):
    new = B.clean_orders(store.spark.createDataFrame(list(orders), RAW_ORDERS))
    return store.merge("orders", new, ["order_id"], B.dedupe_orders)


def test_a_batch_of_one_row_rewrites_one_part(spark, store):
    assert merge(store, *[order(f"o{i}", "10", t(2)) for i in range(60)]) == Merged(60, 0)
    assert store.read("orders") is None  # nothing shows before the commit
    store.commit(batch=1)
    before = store.files("orders")
    assert len(before) == 6
    assert merge(store, order("o7", "12", t(3))) == Merged(0, 1)
    store.commit(batch=2)
    after = store.files("orders")
    assert sum(before[n] != after[n] for n in before) == 1
    amounts = {r.order_id: r.order_amount for r in store.read("orders").collect()}
    assert len(amounts) == store.row_count("orders") == 60 and amounts.pop("o7") == 12 and set(amounts.values()) == {10}
    again = PartStore(spark, store.root, parts=6)
    assert again.note == {"batch": 2} and rows(again.read("orders")) == rows(store.read("orders"))


def test_changes_without_a_commit_are_lost_whole(spark, store):
    merge(store, order("o1", "10", t(2)))
    store.commit()
    merge(store, order("o2", "11", t(3)))
    assert PartStore(spark, store.root).row_count("orders") == 1


def test_of_two_writers_the_second_fails(spark, store):
    other = PartStore(spark, store.root, parts=6)
    merge(store, order("o1", "10", t(2)))
    merge(other, order("o2", "11", t(2)))
    store.commit()
    with pytest.raises(Exception, match="exists"):
        other.commit()
    other.refresh()
    merge(other, order("o2", "11", t(2)))
    other.commit()
    assert {r.order_id for r in other.read("orders").collect()} == {"o1", "o2"}


ORDERS = [order("o1", "10", t(2)), order("o1", "10", t(2)), order(None, "9", t(2)), order("o1", "12", t(4)), order("o2", "7", t(4), "b.csv"), order("o3", "1", t(9))]
SWAPS = [("A", "B", t(1), t(2), "s.csv"), ("A", None, t(1), t(3), "s.csv")]
RUNS = [(2, dt.date(2024, 1, 2), 1, t(3), t(3, 1), "failed"), (1, dt.date(2024, 1, 2), 2, t(3, 2), t(3, 3), "success"), (3, dt.date(2024, 1, 5), 1, t(5), t(5, 1), "success")]
EXPECTED = [("raw_identity_map", "s.csv", t(2), 2, 1), ("raw_identity_map", "s.csv", t(3), 2, 1), ("raw_orders", "a.csv", t(2), 2, 3),
            ("raw_orders", "a.csv", t(4), 3, 1), ("raw_orders", "a.csv", t(9), None, 1), ("raw_orders", "b.csv", t(4), 3, 1)]


@pytest.mark.parametrize("together", [1, 16])
def test_every_load_is_applied_by_the_first_attempt_that_sees_it(spark, write_raw, together):
    root = write_raw(raw_orders=ORDERS, raw_identity_map=SWAPS, refresh_runs=RUNS)
    loader = replay_loads(spark, root, together=together)
    assert rows(loader.ledger()) == sorted(EXPECTED, key=repr)
    # Repeating any attempt adds neither a ledger row nor a bronze row.
    version = loader.store.version
    for run in (Run(2, t(3)), Run(3, t(5))):
        assert set(loader.apply(run).values()) == {Merged()}
    assert loader.store.version == version and loader.store.row_count(LEDGER) == 5
    assert {r.order_id: r.order_amount for r in loader.store.read("bronze_orders").collect()} == {"o1": 12, "o2": 7}


def test_a_replay_publishes_every_attempt_and_writes_each_table_once(spark, write_raw):
    root = write_raw(raw_orders=ORDERS, raw_identity_map=SWAPS, refresh_runs=RUNS + [(4, dt.date(2024, 1, 6), 1, t(6), t(6, 1), "failed")])
    loader = replay_loads(spark, root)
    assert rows(loader.ledger()) == sorted(EXPECTED, key=repr)
    assert loader.store.version == 4 and loader.store.row_count(LEDGER) == 5
    folders = {f.split("/_part=")[0] for n in range(2, 5) for f in (loader.store.refresh(n), *loader.store.files("bronze_orders").values())[1:]}
    # The first attempt stores what had landed by then; one pass writes what all others bring.
    assert len(folders) <= 2
    assert {r.order_id: r.order_amount for r in loader.store.read("bronze_orders").collect()} == {"o1": 12, "o2": 7}


def test_a_load_stamped_before_the_last_attempt_is_not_missed(spark, write_raw, tmp_path):
    root = write_raw(raw_orders=ORDERS[:4])
    loader = BronzeLoader(spark, RawTables(spark, root), str(tmp_path / "store"))
    loader.apply(Run(1, t(5)))
    late = spark.createDataFrame([order("o1", "11", t(3), "late.csv"), order("o4", "5", t(3), "late.csv")], RAW_ORDERS)
    loader.raw["raw_orders"] = loader.raw["raw_orders"].union(late)
    loader.look()
    # The older delivery of o1 is entered, and doesn't take the place of the newer one.
    assert loader.apply(Run(2, t(6)))["bronze_orders"] == Merged(1, 0)
    assert {r.order_id: r.order_amount for r in loader.store.read("bronze_orders").collect()} == {"o1": 12, "o4": 5}
    assert loader.store.read(LEDGER).filter(F.col("run_id") == 2).count() == 1


def test_bronze_tables_equal_a_full_build(spark, data_dir):
    root = str(data_dir / "sf0.001")
    loader, raw = replay_loads(spark, root, together=60), RawTables(spark, root)
    last = raw.runs.agg(F.max("started_at")).first()[0]
    for table, feed in FEEDS.items():
        full = feed.latest(feed.clean(loader.raw[table].filter(F.col("ingestion_timestamp") <= F.lit(last))).dropna(subset=list(feed.key)))
        assert rows(loader.store.read(feed.bronze)) == rows(full)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_merge_log_over_some_of_the_refreshes(spark, data_dir, tmp_path, dataset):
    given, root = data_dir / dataset, tmp_path / "raw"
    root.mkdir()
    for name in ("raw_user_events", "raw_orders", "raw_identity_map", "customer_base"):
        (root / f"{name}.parquet").symlink_to(given / f"{name}.parquet")
    RawTables(spark, str(given)).runs.filter("run_id % 20 = 3").write.parquet(str(root / "refresh_runs.parquet"))
    con = duck(str(given))
    con.execute(f"CREATE OR REPLACE VIEW refresh_runs AS SELECT * FROM read_parquet('{root}/refresh_runs.parquet/*.parquet')")
    loader = replay_merges(spark, str(root))
    assert diff(loader.merge_log(), con, reference_sql()["bronze_merge_log"]) is None
    version, runs = loader.store.version, scheduled_runs(RawTables(spark, str(root)).runs)
    assert version == len(runs) > 3
    loader.apply_each(runs)
    assert loader.store.version == version
    # The tables hold what a full build of the rows merged so far gives.
    for table, job in (("raw_user_events", B.bronze_user_events), ("raw_orders", B.bronze_orders)):
        seen = loader.raw[table].filter(F.col("ingestion_timestamp") <= F.lit(runs[-1].started_at))
        assert rows(loader.store.read(FEEDS[table].bronze).select(*job(seen).columns)) == rows(job(seen))


def test_a_backlog_is_written_once_and_published_refresh_by_refresh(spark, write_raw):
    more = [(4, dt.date(2024, 1, 9), 1, t(9, 1), t(9, 2), "success"), (5, dt.date(2024, 1, 10), 1, t(10), t(10, 1), "success")]
    again = [order("o1", "13", t(9, 5)), order("o4", "2", t(9, 5)), order("o2", "7", t(9), "c.csv")]
    root = write_raw(raw_orders=ORDERS + again, refresh_runs=RUNS + more)
    loader = replay_merges(spark, root)
    store, folders = loader.store, set()
    for version, run in enumerate(scheduled_runs(RawTables(spark, root).runs)[1:], 2):
        store.refresh(version)
        full = B.bronze_orders(loader.raw["raw_orders"].filter(F.col("ingestion_timestamp") <= F.lit(run.started_at)))
        assert rows(store.read("bronze_orders").select(*full.columns)) == rows(full) and store.row_count("bronze_orders") == full.count()
        folders |= {folder.split("/_part=")[0] for folder in store.files("bronze_orders").values()}
    assert version == 4 and len(folders) == 1


def test_a_refresh_without_new_rows_is_logged(spark, write_raw):
    more = [(4, dt.date(2024, 1, 6), 1, t(6), t(6, 1), "success")]
    root = write_raw(raw_orders=ORDERS, refresh_runs=RUNS + more)
    assert rows(jobs.bronze_merge_log(spark, root)) == sorted(
        [(run, "bronze_user_events", 0, 0) for run in (1, 3, 4)] + [(1, "bronze_orders", 1, 0), (3, "bronze_orders", 1, 1), (4, "bronze_orders", 0, 0)], key=repr)
