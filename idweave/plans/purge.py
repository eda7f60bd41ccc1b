"""Remove customers who have been inactive for long, under all IDs they ever had."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import ts_lit, trim_spaces
from idweave.functions.graph import connected_components
from idweave.session import cut_lineage
from idweave.sources.store import TableStore
from idweave.sources.tables import RawTables

#: Columns that name a user, by stored table.  IDs of one swap belong to one person.
USER_IDS = {"raw_user_events": ("user_id",), "raw_orders": ("user_id",), "raw_identity_map": ("old_user_id", "new_user_id"),
            "customer_base": ("user_id",)}


def active_ids(raw: RawTables, as_of: str | _dt.datetime, days: int) -> DataFrame:
    """``_id``: every ID, without outer spaces, of the persons with an event or order in the last ``days`` days.

    A person is all IDs linked by swaps, in any direction and at any time.
    """
    end, start = ts_lit(as_of), ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    seen = reduce(DataFrame.union, [
        rows.filter((F.col(at) > start) & (F.col(at) <= end)).select(trim_spaces("user_id").alias("_id"))
        for rows, at in ((raw.events, "event_timestamp"), (raw.orders, "order_timestamp"))]).dropna().distinct()
    seen = cut_lineage(seen)
    linked = cut_lineage(connected_components(raw.identity_map.select(trim_spaces("old_user_id").alias("a"), trim_spaces("new_user_id").alias("b"))))
    persons = linked.join(seen, F.col("node") == F.col("_id"), "left_semi").select("component").distinct()
    return cut_lineage(seen.union(linked.join(persons, "component", "left_semi").select("node")).distinct())


def purge_inactive(spark: SparkSession, raw_root: str, target_root: str, as_of: str | _dt.datetime, days: int = 90) -> DataFrame:
    """Store the raw tables anew below ``target_root``, without the rows that name an inactive person.

    Returns ``(table_name, rows_before, rows_removed, rows_left)``.  Rows without any ID stay, and so does
    everything below ``raw_root``: delete that once the new tables are in use.
    """
    raw, store = RawTables(spark, raw_root), TableStore(spark, target_root)
    tables = {"raw_user_events": raw.events, "raw_orders": raw.orders, "raw_identity_map": raw.identity_map, "customer_base": raw.customers}
    active, counts = active_ids(raw, as_of, days), []
    for name, rows in tables.items():
        # One ID of a row is enough, as the others belong to the same person.
        person = F.coalesce(*[trim_spaces(c) for c in USER_IDS[name]])
        named = rows.withColumn("_person", person)
        kept = named.filter("_person IS NOT NULL").join(active, F.col("_person") == F.col("_id"), "left_semi")
        left = store.write(name, kept.union(named.filter("_person IS NULL")).drop("_person")).count()
        before = rows.count()
        counts.append((name, before, before - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")
