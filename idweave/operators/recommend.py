"""Products bought by the same customers.

Pairs are formed inside all baskets but the very largest.  A shared account may have bought nearly the
whole catalogue, and its pairs would grow with the square of that.  A handful of customers with such
baskets are kept as a set per product instead, and common members are counted from the sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.session import cut_lineage

#: Baskets kept as sets at most.  They form up to 2 ** APART different sets, each of which offers partners to every product.
APART = 4


def largest_baskets(bought: DataFrame, large_basket: int) -> DataFrame:
    """``(unified_customer_id)`` of the customers with most products, if these are more than ``large_basket``."""
    sizes = bought.groupBy("unified_customer_id").agg(F.count("*").alias("products")).filter(F.col("products") > large_basket)
    return sizes.orderBy(F.desc("products"), "unified_customer_id").limit(APART).select("unified_customer_id")


def product_recommendations(purchases: DataFrame, top: int = 10, large_basket: int = 200) -> DataFrame:
    """``(product_id, rank, recommended_product_id, customers, similarity)``: each product's ``top`` partners.

    ``purchases`` has a ``unified_customer_id`` and a ``product_id``; rows with a null in either are
    ignored and repeated ones count once.  Similarity is the number of customers who bought both
    products by those who bought at least one.  Ties go to more customers, then to the smaller ID.

    Up to :data:`APART` baskets of more than ``large_basket`` products are kept apart, the largest first.
    Products that share only these with a product are compared by their own number of
    customers: of those in the same large baskets, the rarest are the most similar.
    So the first ``top`` + 1 of each such set are enough, and the result is exact for any ``large_basket``.
    """
    bought = cut_lineage(purchases.select("unified_customer_id", "product_id").dropna().distinct())
    apart = cut_lineage(largest_baskets(bought, large_basket))
    small = bought.join(apart, "unified_customer_id", "left_anti")
    large = bought.join(apart, "unified_customer_id", "left_semi")
    buyers = F.array_sort(F.collect_set("unified_customer_id")).alias("accounts")
    products = cut_lineage(bought.groupBy("product_id").agg(F.count("*").alias("buyers")).join(
        large.groupBy("product_id").agg(buyers), "product_id", "left").withColumn("accounts", F.coalesce("accounts", F.array().cast("array<string>"))))

    # Each pair once, with the smaller ID first.
    baskets = small.groupBy("unified_customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    first = baskets.select("basket", F.posexplode("basket").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("b")).groupBy("a", "b").agg(F.count("*").alias("together"))
    ways = [F.struct(F.col(one).alias("product_id"), F.col(other).alias("other")) for one, other in ("ab", "ba")]
    found = pairs.select(F.inline(F.array(*ways)), "together")

    # Partners through large baskets: the rarest products of every set of accounts that has a member in common.
    rarest = Window.partitionBy("accounts").orderBy("buyers", "product_id")
    leading = products.filter("size(accounts) > 0").withColumn("n", F.row_number().over(rarest)).filter(F.col("n") <= top + 1)
    sets = products.select("accounts").distinct().select("accounts", F.explode("accounts").alias("account"))
    meeting = sets.join(sets.withColumnRenamed("accounts", "others"), "account").select("accounts", "others").distinct()
    offered = meeting.join(leading.select(F.col("accounts").alias("others"), F.col("product_id").alias("other")), "others").select("accounts", "other")
    through = products.select("product_id", "accounts").join(offered, "accounts").filter("product_id <> other").select("product_id", "other", F.lit(0).alias("together"))

    candidates = found.union(through).groupBy("product_id", "other").agg(F.sum("together").alias("together"))
    partner = products.select(F.col("product_id").alias("other"), F.col("buyers").alias("other_buyers"), F.col("accounts").alias("other_accounts"))
    customers = F.col("together") + F.size(F.array_intersect("accounts", "other_accounts"))
    scored = candidates.join(products, "product_id").join(partner, "other").withColumn("customers", customers).withColumn(
        "similarity", F.col("customers").cast("double") / (F.col("buyers") + F.col("other_buyers") - F.col("customers")))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("customers"), "other")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "product_id", "rank", F.col("other").alias("recommended_product_id"), "customers", "similarity")
