"""Counting orders per unordered pair of products bought together.

Pairs are never emitted per order. Orders are first grouped by their set of
distinct products (a handful of sets, since baskets draw from the catalog), and
pairs are expanded once per distinct set, weighted by how many orders hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pair_counts(items: DataFrame, basket: str = "order_id", product: str = "product_id"
                       ) -> DataFrame:
    """Columns: product_id_1 < product_id_2, orders (baskets holding both)."""
    per_basket = (items.select(basket, product).where(F.col(product).isNotNull())
                  .groupBy(basket).agg(F.array_sort(F.collect_set(product)).alias("basket_set")))
    sets = (per_basket.where(F.size("basket_set") > 1)
            .groupBy("basket_set").agg(F.count(F.lit(1)).alias("baskets")))
    pairs = F.flatten(F.transform(
        "basket_set",
        lambda x, i: F.transform(F.slice("basket_set", i + 2, F.size("basket_set")),
                                 lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return (sets.select(F.explode(pairs).alias("p"), "baskets")
            .groupBy(F.col("p.a").alias("product_id_1"), F.col("p.b").alias("product_id_2"))
            .agg(F.sum("baskets").cast("bigint").alias("orders")))
