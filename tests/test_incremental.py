"""Incremental bronze runs, one per load, equal a full rebuild; a rerun changes nothing."""

from pyspark.sql import functions as F

from idweave.operators import bronze as B
from idweave.sources.tables import read_raw
from tests.compare import rows_of_spark


def _replay(spark, raw, step, loads):
    state = None
    for cut in loads:
        state = step(state, raw.filter(F.col("ingestion_timestamp") <= F.lit(cut)))
        state = spark.createDataFrame(state.collect(), state.schema)
    return state


def test_incremental_equals_full(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for name, step, full in (("raw_user_events", B.incremental_events, B.bronze_user_events),
                             ("raw_orders", B.incremental_orders, B.bronze_orders),
                             ("raw_identity_map", B.incremental_identity_map, B.bronze_identity_map)):
        raw = read_raw(spark, root, name)
        loads = sorted({r[0] for r in raw.select("ingestion_timestamp").distinct().collect()})
        cuts = loads[:: max(1, len(loads) // 6)] + [loads[-1]]
        state = _replay(spark, raw, step, cuts)
        assert sorted(rows_of_spark(state), key=repr) == sorted(rows_of_spark(full(raw)), key=repr), name
        again = step(state, raw)
        assert sorted(rows_of_spark(again), key=repr) == sorted(rows_of_spark(state), key=repr), name


def test_rows_at_the_watermark_are_skipped(spark, data_dir):
    raw = read_raw(spark, str(data_dir / "sf0.001"), "raw_orders")
    first = B.incremental_orders(None, raw)
    mark = B.high_watermark(first)
    assert B.after_high_watermark(raw, mark).count() == 0


def test_events_are_not_sorted_before_they_are_dealt_by_key(spark, data_dir):
    raw = read_raw(spark, str(data_dir / "sf0.001"), "raw_user_events")
    before_exchange = B.bronze_user_events(raw)._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "FileScan" in before_exchange and "Sort" not in before_exchange
