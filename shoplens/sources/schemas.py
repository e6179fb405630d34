"""Declared schemas of the raw shop tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", T.LongType()), ("created_at", TS), ("product_name", T.StringType()))

WEBSITE_SESSIONS = _schema(
    ("website_session_id", T.LongType()), ("created_at", TS), ("user_id", T.LongType()),
    ("is_repeat_session", T.IntegerType()), ("utm_source", T.StringType()),
    ("utm_campaign", T.StringType()), ("utm_content", T.StringType()),
    ("device_type", T.StringType()), ("http_referer", T.StringType()))

WEBSITE_PAGEVIEWS = _schema(
    ("website_pageview_id", T.LongType()), ("created_at", TS),
    ("website_session_id", T.LongType()), ("pageview_url", T.StringType()))

SHOP_ORDERS = _schema(
    ("order_id", T.LongType()), ("created_at", TS), ("website_session_id", T.LongType()),
    ("user_id", T.LongType()), ("primary_product_id", T.LongType()),
    ("items_purchased", T.LongType()), ("price_usd", MONEY), ("cogs_usd", MONEY))

ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()), ("created_at", TS), ("order_id", T.LongType()),
    ("product_id", T.LongType()), ("is_primary_item", T.IntegerType()),
    ("price_usd", MONEY), ("cogs_usd", MONEY))

ORDER_ITEM_REFUNDS = _schema(
    ("order_item_refund_id", T.LongType()), ("created_at", TS), ("order_id", T.LongType()),
    ("order_item_id", T.LongType()), ("refund_amount_usd", MONEY))

CSV_EXPORT_LINES = _schema(
    ("export_file", T.StringType()), ("line_number", T.LongType()), ("line_text", T.StringType()))

# The order table of the older shop system, as its CSV exports lay it out.
ORDERS360 = _schema(
    ("order_id", T.LongType()), ("user_id", T.LongType()), ("website_session_id", T.LongType()),
    ("order_date", TS), ("price_usd", MONEY), ("cogs_usd", MONEY),
    ("items_purchased", T.LongType()), ("refund_amount_usd", MONEY),
    ("product_name", T.StringType()), ("utm_source", T.StringType()),
    ("utm_campaign", T.StringType()), ("utm_content", T.StringType()),
    ("device_type", T.StringType()), ("is_repeat_session", T.IntegerType()))

# Table name -> (schema, key column). Rows equal in the key are identical copies.
RAW_TABLES: dict[str, tuple[T.StructType, str]] = {
    "website_sessions": (WEBSITE_SESSIONS, "website_session_id"),
    "website_pageviews": (WEBSITE_PAGEVIEWS, "website_pageview_id"),
    "shop_orders": (SHOP_ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
    "order_item_refunds": (ORDER_ITEM_REFUNDS, "order_item_refund_id"),
    "products": (PRODUCTS, "product_id"),
}
