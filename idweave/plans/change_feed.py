"""What each refresh changed in the customers' order value, for systems that follow without full reloads."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idweave.operators import bronze as B
from idweave.operators.customers import frequency_segment, value_segment
from idweave.plans.outcomes import held_rows


def customer_changes(raw_orders: DataFrame, segments: DataFrame, cutoffs: Sequence[_dt.datetime]) -> DataFrame:
    """Customers whose orders, revenue or segments differ from those at the refresh before.

    Refreshes started at ``cutoffs`` and are numbered from 1 in ``run``; ``segments`` is the
    identity mapping over them.  An order counts for a customer from one refresh to another, so it adds to
    the totals at the first and takes away at the second.  A customer's totals are the running
    sums of these steps, and no refresh is computed on its own.
    """
    orders = held_rows(B.clean_orders(raw_orders), ["order_id"], B.ORDER_COLUMNS, cutoffs)
    mapping = segments.select(F.col("user_id").alias("_user"), "unified_customer_id", "seg_from", "seg_to")
    counted = orders.join(mapping, (F.col("user_id") == F.col("_user")) & (F.col("lo") < F.col("seg_to")) & (F.col("seg_from") < F.col("hi")))

    def step(run: F.Column, sign: int) -> F.Column:
        amount = F.col("order_amount")
        return F.struct(run.alias("run"), F.lit(sign).alias("orders"), (sign * F.coalesce(amount, F.lit(0))).alias("revenue"),
                        F.when(amount.isNull(), 0).otherwise(sign).alias("priced"))

    steps = counted.select("unified_customer_id", F.inline(F.array(step(F.greatest("lo", "seg_from"), 1), step(F.least("hi", "seg_to"), -1))))
    net = steps.filter(F.col("run") <= len(cutoffs)).groupBy("unified_customer_id", "run").agg(
        *[F.sum(c).alias(c) for c in ("orders", "revenue", "priced")])
    runs = Window.partitionBy("unified_customer_id").orderBy("run")
    totals = net.select("unified_customer_id", "run", F.sum("orders").over(runs).alias("total_orders"),
                        F.when(F.sum("priced").over(runs) > 0, F.sum("revenue").over(runs)).cast("bigint").alias("total_revenue"))
    before, now = F.coalesce(F.lag("total_orders").over(runs), F.lit(0)), F.col("total_orders")
    same = (before == now) & F.lag("total_revenue").over(runs).eqNullSafe(F.col("total_revenue"))
    operation = F.when((before == 0) & (now > 0), "insert").when((before > 0) & (now == 0), "delete").when(~same, "update")
    there = now > 0
    return totals.withColumn("operation", operation).filter("operation IS NOT NULL").select(
        "run", "unified_customer_id", "operation", F.when(there, now).alias("total_orders"), F.when(there, F.col("total_revenue")).alias("total_revenue"),
        F.when(there, value_segment(F.col("total_revenue"))).alias("value_segment"), F.when(there, frequency_segment(now)).alias("frequency_segment"))


class ChangeFeed:
    """Published changes, one folder for each refresh; a refresh's changes appear whole or not at all."""

    COLUMNS = ("run_id bigint, unified_customer_id string, operation string, total_orders bigint, total_revenue bigint,"
               " value_segment string, frequency_segment string")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _folder(self, run_id: int, root: str | None = None):
        return self._path(f"{root or self.root}/run_id={run_id}")

    def publish(self, changes: DataFrame, run_ids: Sequence[int]) -> list[int]:
        """Publish the refreshes ``run_ids`` in their order; returns those that were not out yet.

        ``changes`` has a ``run_id`` and is written once, beside the feed.  Then one folder after the other is moved
        into it, so a job stopped on the way leaves the first refreshes published, and the next one goes on from there.
        """
        waiting = [run_id for run_id in run_ids if not self._fs.exists(self._folder(run_id))]
        if waiting:
            draft = f"{self.root}/.{uuid.uuid4().hex}"
            changes.filter(F.col("run_id").isin(waiting)).hint("rebalance", "run_id").write.partitionBy("run_id").parquet(draft)
            for run_id in waiting:
                written = self._folder(run_id, draft)
                # A refresh without changes gets an empty folder.
                done = self._fs.rename(written, self._folder(run_id)) if self._fs.exists(written) else self._fs.mkdirs(self._folder(run_id))
                if not done:
                    raise RuntimeError(f"the changes of refresh {run_id} could not be published")
            self._fs.delete(self._path(draft), True)
        return waiting

    def read(self) -> DataFrame:
        """All published changes."""
        if not self._fs.exists(self._path(self.root)):
            return self.spark.createDataFrame([], self.COLUMNS)
        names = [c.split()[0] for c in self.COLUMNS.split(",")]
        return self.spark.read.schema(self.COLUMNS).parquet(self.root).select(*names)
