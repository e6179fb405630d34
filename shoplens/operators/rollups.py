"""Per-session and per-order rollups that many queries share.

Each is one aggregation keyed by the entity id. Distinct counts are planned by
Spark with a first shuffle on (key, counted id), so a session that holds a large
share of pageviews is spread over many tasks before its rows are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKOUT_PAGES = ("/shipping", "/billing")
CART_PAGE = "/cart"


def page_in(url, pages: tuple[str, ...]):
    """URL equal to one of ``pages`` ignoring letter case and one trailing slash.

    Written as a plain IN over the lower-cased URL (each page with and without
    its slash), which is cheaper per row than a regular expression.
    """
    variants = [v for p in pages for v in (p, p + "/")]
    return F.lower(url).isin(*variants)


def page_flag(pages: tuple[str, ...], name: str):
    """1 where a pageview's URL is one of ``pages``, else 0."""
    return F.when(page_in(F.col("pageview_url"), pages), 1).otherwise(0).alias(name)


def pageview_rollup(pageviews: DataFrame, checkout_pages: tuple[str, ...] = CHECKOUT_PAGES,
                    cart_pages: tuple[str, ...] = (CART_PAGE,)) -> DataFrame:
    """Per session id in pageviews: distinct pageviews, first and last view, checkout/cart visits.

    ``one_view`` tells whether a session has one distinct pageview. It needs no
    distinct count: queries that read only it keep one entry per session in
    memory, not one per pageview. The page sets that mark a checkout or a cart
    visit are parameters, so a shop with other page names can keep the funnel rule.
    """
    ids = F.col("website_pageview_id")
    return (pageviews.groupBy("website_session_id").agg(
        F.countDistinct(ids).alias("total_pageviews"),
        (F.min(ids) == F.max(ids)).alias("one_view"),
        F.min("created_at").alias("first_view_at"),
        F.max("created_at").alias("last_view_at"),
        F.max(page_flag(checkout_pages, "flag")).alias("saw_checkout"),
        F.max(page_flag(cart_pages, "flag")).alias("saw_cart")))


def bounced_sessions(pageviews: DataFrame) -> DataFrame:
    """Session ids with exactly one distinct pageview (a bounce recounted from pageviews).

    That is where the smallest and the largest pageview id are the same, which
    every task can tell in part before anything is shuffled.
    """
    ids = F.col("website_pageview_id")
    return (pageviews.groupBy("website_session_id").agg(F.min(ids).alias("least"), F.max(ids).alias("most"))
            .where("least = most").select("website_session_id"))


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Per non-null session id of orders: number of distinct order ids."""
    return (orders.where(F.col("website_session_id").isNotNull())
            .groupBy("website_session_id")
            .agg(F.countDistinct("order_id").alias("orders_in_session")))


def distinct_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """One row per session id with the given columns (rows equal in the id are copies)."""
    return sessions.select("website_session_id", *columns).dropDuplicates(["website_session_id"])


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id with the given columns (rows equal in the id are copies)."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])
