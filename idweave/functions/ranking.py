"""Distributed ranking without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task.  To
count, for each row, the rows with a strictly smaller value, the values are
first reduced to their distinct counts (a combinable aggregate), then
range-partitioned; each partition ranks its own slice and adds the total of
all earlier partitions, of which there are only as many as partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.session import cut_lineage


def count_strictly_below(df: DataFrame, value_col: str, out_col: str, descending: bool = False) -> DataFrame:
    """Add ``out_col``: rows of ``df`` whose value is strictly below (above, if descending) this row's.

    NULL values are not counted and get NULL.
    """
    key = F.col(value_col)
    dist = df.filter(key.isNotNull()).groupBy(key.alias("_v")).agg(F.count("*").alias("_c"))
    ordered = F.col("_v").desc() if descending else F.col("_v").asc()
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = cut_lineage(dist.repartitionByRange(parts, ordered).withColumn("_p", F.spark_partition_id()))
    w = Window.partitionBy("_p").orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    totals = ranged.groupBy("_p").agg(F.sum("_c").alias("_t"))
    wp = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_p", F.coalesce(F.sum("_t").over(wp), F.lit(0)).alias("_off"))
    ranks = (local.join(F.broadcast(offsets), "_p")
             .select(F.col("_v"), (F.col("_local") + F.col("_off")).cast("bigint").alias(out_col)))
    return df.join(ranks, key.eqNullSafe(ranks["_v"]), "left").drop("_v")
