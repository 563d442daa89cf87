"""storeloom: multi-channel retail analytics on Spark.

Raw channel exports (storefront order lines, marketplace orders and their
settlement ledger, social-shop orders and adjustments) are cleaned into a
star schema (product and customer dimensions, an order-line fact and a
financial fact) and aggregated into reporting marts, KPIs and data-quality
audits.  Every building block is a ``DataFrame -> DataFrame`` function, so
Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
