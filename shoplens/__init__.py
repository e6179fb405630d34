"""Spark jobs for online-shop analytics: clickstream, orders, refunds and products.

Start with ``shoplens.sources.tables.load_tables`` (the table bundle every query
takes), the query modules in ``shoplens.plans``, and the ``(spark, folder)`` job
functions in ``shoplens.jobs``. Streaming jobs and upserts are in
``shoplens.streaming``.
"""

__version__ = "0.1.0"
