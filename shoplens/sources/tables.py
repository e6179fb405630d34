"""The bundle of shop tables every query reads.

``ShopTables`` holds lazy DataFrames. Queries take a bundle, so a report can
filter the bundle once and run many queries over it. Derived per-entity tables
(``orders360``, ``session360``) are built on demand from the raw tables unless a
caller supplies its own, e.g. a filtered copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.partitions import spread
from shoplens.sources import schemas
from shoplens.sources.files import path_exists


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root/name.parquet`` (or a folder of that name)."""
    schema = schemas.RAW_TABLES[name][0] if name in schemas.RAW_TABLES else None
    if name == "csv_export_lines":
        schema = schemas.CSV_EXPORT_LINES
    path = os.path.join(root, f"{name}.parquet")
    if not path_exists(spark, path) and path_exists(spark, os.path.join(root, name)):
        path = os.path.join(root, name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# Bundle field -> raw table name.
TABLE_OF_FIELD = {
    "sessions": "website_sessions",
    "pageviews": "website_pageviews",
    "orders": "shop_orders",
    "items": "order_items",
    "refunds": "order_item_refunds",
    "products": "products",
    "product_pages": "product_pages",
}


class ShopTables:
    """The raw shop tables, plus optional supplied per-order and per-session tables.

    Tables given to the constructor are used as they are; the others are opened
    from ``root`` on first use, so a query lists and opens only the files of the
    tables it reads. Instances are not changed in place: ``replace`` returns a
    new bundle.
    """

    FIELDS = tuple(TABLE_OF_FIELD) + ("orders360_override", "session360_override",
                                      "pageview_rollup_override")

    def __init__(self, spark: SparkSession | None = None, root: str | None = None,
                 **frames: DataFrame | None):
        unknown = set(frames) - set(self.FIELDS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._spark, self._root = spark, root
        self._frames = {k: v for k, v in frames.items() if v is not None}

    def _table(self, field: str) -> DataFrame:
        if field not in self._frames:
            if self._spark is None or self._root is None:
                raise ValueError(f"table {field!r} was not given and there is no folder to read")
            self._frames[field] = read_table(self._spark, self._root, TABLE_OF_FIELD[field])
        return self._frames[field]

    sessions = property(lambda self: self._table("sessions"))
    pageviews = property(lambda self: self._table("pageviews"))
    orders = property(lambda self: self._table("orders"))
    items = property(lambda self: self._table("items"))
    refunds = property(lambda self: self._table("refunds"))
    products = property(lambda self: self._table("products"))
    product_pages = property(lambda self: self._table("product_pages"))

    @property
    def orders360_override(self) -> DataFrame | None:
        return self._frames.get("orders360_override")

    @property
    def session360_override(self) -> DataFrame | None:
        return self._frames.get("session360_override")

    @property
    def pageview_rollup_override(self) -> DataFrame | None:
        return self._frames.get("pageview_rollup_override")

    def replace(self, **changes: DataFrame | None) -> "ShopTables":
        """A new bundle with some tables swapped; ``None`` drops a supplied table.

        Swapping the pageviews drops a supplied pageview rollup unless a new one
        is given, since the rollup is derived from them.
        """
        frames = {**self._frames, **changes}
        if "pageviews" in changes and "pageview_rollup_override" not in changes:
            frames.pop("pageview_rollup_override", None)
        return ShopTables(self._spark, self._root, **frames)

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession

    def orders360(self, traffic: bool = True, refunds: bool = True,
                  product: bool = True) -> DataFrame:
        """One row per order with refund total, product name and session attributes.

        The flags say which of the three joins the caller reads; the others are
        left out of the plan (their columns are null). A supplied order table,
        e.g. a filtered one, is returned whole.
        """
        if self.orders360_override is not None:
            return self.orders360_override
        from shoplens.plans.features import orders360
        return orders360(self.orders, self.refunds, self.products, self.sessions,
                         with_traffic=traffic, with_refunds=refunds, with_product=product)

    def orders_traffic(self) -> DataFrame:
        """Orders with their session's traffic attributes only (no refund or product join)."""
        return self.orders360(refunds=False, product=False)

    def pageview_rollup(self, counts: bool = False) -> DataFrame:
        """Per session id seen in pageviews: distinct pageviews, first and last view, page flags.

        Sessions missing from the session table are included. A report writes
        this once and its sections share it, so the largest table is aggregated
        once per report. ``counts`` says that the caller reads the number of
        pageviews; they are then dealt out first, so that no task lists many of them.
        """
        if self.pageview_rollup_override is not None:
            return self.pageview_rollup_override
        from shoplens.operators.rollups import pageview_rollup
        return pageview_rollup(spread(self.pageviews, "website_session_id", "website_pageview_id") if counts
                               else self.pageviews)

    def bounced_sessions(self) -> DataFrame:
        """Session ids with exactly one distinct pageview (bounces recounted from pageviews)."""
        if self.pageview_rollup_override is not None:
            return self.pageview_rollup_override.where("total_pageviews = 1").select("website_session_id")
        from shoplens.operators.rollups import bounced_sessions
        return bounced_sessions(self.pageviews)

    def session360(self, counts: bool = False) -> DataFrame:
        """One row per stored session with pageview, duration, order and funnel facts.

        ``counts`` says that the caller reads the number of pageviews, see ``pageview_rollup``.
        """
        if self.session360_override is not None:
            return self.session360_override
        from shoplens.plans.features import session360
        return session360(self.sessions, self.pageviews, self.orders, self.pageview_rollup(counts))


def load_tables(spark: SparkSession, root: str) -> ShopTables:
    """The shop tables under ``root``, each opened with its declared schema on first use."""
    return ShopTables(spark, root)
