"""Erasing customers' personal data from the published tables on their request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.customers import without_personal_data
from ..sources.published import Tables
from .model import Model

REBUILT = ("dim_customers", "fact_orders")


def erase_customers(raw: dict[str, DataFrame], catalog: DataFrame, requests: DataFrame, tables: Tables) -> DataFrame:
    """Publish the storefront orders without the data of everyone in ``requests``, and the tables built from them.

    ``raw`` holds the channel exports, stored tables included: new versions are written beside those they
    replace.  No name leads to the erased values any more, but files of versions from earlier runs may still hold them.
    Those are listed in the table ``files_to_expire``, for whoever runs the warehouse to delete.  Running the
    job again on its own result changes nothing.
    """
    kept = tables.publish({"storefront_orders": without_personal_data(raw["storefront_orders"], requests)})
    m = Model(catalog.sparkSession, None, product_catalog=catalog, **raw | kept)
    tables.publish({name: getattr(m, name) for name in REBUILT})
    tables.publish({"files_to_expire": tables.superseded("storefront_orders", *REBUILT)})
    return kept["storefront_orders"]
