"""Small hand-made shop tables whose results are worked out by hand in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources import schemas
from shoplens.sources.tables import ShopTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def tables(spark, sessions, pageviews, orders, items=(), refunds=(), products=()) -> ShopTables:
    return ShopTables(
        sessions=spark.createDataFrame(list(sessions), schemas.WEBSITE_SESSIONS),
        pageviews=spark.createDataFrame(list(pageviews), schemas.WEBSITE_PAGEVIEWS),
        orders=spark.createDataFrame(list(orders), schemas.SHOP_ORDERS),
        items=spark.createDataFrame(list(items), schemas.ORDER_ITEMS),
        refunds=spark.createDataFrame(list(refunds), schemas.ORDER_ITEM_REFUNDS),
        products=spark.createDataFrame(list(products), schemas.PRODUCTS),
    )


def five_sessions(spark) -> ShopTables:
    """Five sessions of four visitors in 2014, three orders; one refund of 30 on order 101."""
    sessions = [
        # id, created_at, user, repeat, source, campaign, content, device, referer
        (1, ts("2014-01-05 10:00"), 10, 0, "gsearch", "nonbrand", "g_ad_1", "desktop", None),
        (2, ts("2014-02-01 09:00"), 10, 1, "gsearch", "nonbrand", "g_ad_1", "desktop", None),
        (3, ts("2014-01-31 23:58"), 20, 0, "bsearch", "brand", "b_ad_1", "mobile", None),
        (4, ts("2014-02-10 12:00"), 30, 0, None, None, None, "desktop", None),
        (5, ts("2014-03-01 08:00"), 40, 0, "gsearch", "brand", "g_ad_2", "mobile", None),
    ]
    pageviews = [
        (11, ts("2014-01-05 10:00"), 1, "/home"), (12, ts("2014-01-05 10:03"), 1, "/cart"),
        (21, ts("2014-02-01 09:00"), 2, "/home"), (22, ts("2014-02-01 09:00"), 2, "/cart"),
        (31, ts("2014-01-31 23:58"), 3, "/lander"),
        (41, ts("2014-02-10 12:00"), 4, "/home"), (42, ts("2014-02-10 12:06"), 4, "/cart"),
        (51, ts("2014-03-01 08:00"), 5, "/home"),
    ]
    orders = [
        # order, created_at (last pageview), session, user, primary product, items, price, cogs
        (100, ts("2014-01-05 10:03"), 1, 10, 1, 1, money(50), money(20)),
        (101, ts("2014-02-01 09:00"), 2, 10, 1, 2, money(80), money(30)),
        (102, ts("2014-02-10 12:06"), 4, 30, 2, 1, money(20), money(10)),
    ]
    items = [
        (1000, ts("2014-01-05 10:03"), 100, 1, 1, money(50), money(20)),
        (1010, ts("2014-02-01 09:00"), 101, 1, 1, money(50), money(20)),
        (1011, ts("2014-02-01 09:00"), 101, 2, 0, money(30), money(10)),
        (1020, ts("2014-02-10 12:06"), 102, 2, 1, money(20), money(10)),
    ]
    refunds = [
        (9001, ts("2014-02-03 09:00"), 101, 1011, money(30)),
        (9002, ts("2014-02-12 12:00"), 102, 1020, None),
    ]
    products = [(1, ts("2013-01-01 00:00"), "Plush Otter Classic"),
                (2, ts("2013-06-01 00:00"), "Sleepy Sloth Mini")]
    return tables(spark, sessions, pageviews, orders, items, refunds, products)
