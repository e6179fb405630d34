"""Rebuild the session, order, product and customer tables together and publish them at once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.customers import customer360
from shoplens.plans.features import product360
from shoplens.sources.files import write_text
from shoplens.sources.sinks import current_version, new_version
from shoplens.sources.tables import ShopTables

#: Per table its key, and the column that counts orders; the order table has a row for each.
TABLES = {"session360": ("website_session_id", "orders_in_session"), "orders360": ("order_id", None),
          "product360": ("product_id", "primary_product_orders"), "customer360": ("user_id", "total_orders")}


def _one_state(t: ShopTables, folder: str) -> ShopTables:
    """The raw tables as they are now. Pageviews are kept as what the tables need of each session."""
    def kept(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    return t.replace(
        **{name: kept(name, getattr(t, name).distinct()) for name in ("sessions", "orders", "items", "refunds", "products")},
        pageview_rollup_override=kept("pageview_rollup", t.pageview_rollup(counts=True)))


def refresh_tables(t: ShopTables, path: str) -> DataFrame:
    """Rebuild the four tables below ``path`` from one state of the raw tables; one report row per table.

    All four are written to a new version folder. It counts as published when its
    success mark is written, which comes last and only if keys are unique. So
    readers (``read_refreshed``) see four old tables or four new ones, and a run
    that fails changes nothing for them.
    """
    spark, version = t.spark, new_version(path)
    state = _one_state(t, os.path.join(version, "input"))
    built = {"session360": state.session360(), "orders360": state.orders360(),
             "product360": product360(state.products, state.items, state.refunds, state.orders),
             "customer360": customer360(state)}
    all_orders = state.orders.agg(F.countDistinct("order_id")).first()[0]
    report = []
    for name, (key, orders) in TABLES.items():
        built[name].write.parquet(os.path.join(version, name))
        written = spark.read.parquet(os.path.join(version, name))
        counted = F.count(F.lit(1)) if orders is None else F.coalesce(F.sum(orders), F.lit(0))
        rows, keys, covered = written.agg(F.count(F.lit(1)), F.countDistinct(key), counted).first()
        if rows != keys:
            raise ValueError(f"{name} has {rows} rows for {keys} keys; nothing was published")
        report.append((name, rows, int(covered), all_orders - int(covered)))
    write_text(spark, os.path.join(version, "_SUCCESS"), "")
    return spark.createDataFrame(report, "table_name string, rows_written bigint, orders_covered bigint, orders_missing bigint")


def read_refreshed(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four tables of the version published last."""
    version = current_version(spark, path)
    return {name: spark.read.parquet(os.path.join(version, name)) for name in TABLES}
