"""shoplens: clickstream analytics for an online store, built on Spark DataFrames.

Raw view, cart and purchase events become a month-partitioned fact table; brand,
category, product, user and session tables are derived from it; five summary marts
(sales funnel, product conversion, abandoned carts, session segments and daily brand
trends) and the reports served from them are plain ``DataFrame -> DataFrame``
functions that Catalyst plans and the cluster executes.
"""

__version__ = "0.1.0"
