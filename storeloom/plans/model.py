"""Wiring of the exports into cleaned tables and the star schema for one job.

``Model`` reads each export at most once per job and builds every derived
table lazily, so a job that needs only the marketplace side never touches
the storefront export, and Catalyst prunes the columns a job does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import MARKETPLACE, SOCIAL, STOREFRONT
from ..operators import catalog as cat
from ..operators import channels, facts, settlement
from ..operators.common import fits_broadcast
from ..session import use_utc
from ..sources.exports import read_export


class Model:
    """Lazily derived tables over one folder of exports (or given DataFrames)."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None, **frames: DataFrame):
        self.spark = use_utc(spark)
        self.base_dir = base_dir
        self._frames = dict(frames)

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"no input named {name}")
            self._frames[name] = read_export(self.spark, self.base_dir, name)
        return self._frames[name]

    # dimensions and lookups
    @cached_property
    def catalog_small(self) -> bool:
        return fits_broadcast(self.raw("product_catalog"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return cat.dim_products(self.raw("product_catalog"))

    @cached_property
    def crosswalk(self) -> DataFrame:
        catalog = self.raw("product_catalog")
        if self.catalog_small:
            # A checked-small catalog fits one task: its dedup then needs no shuffle.
            catalog = catalog.coalesce(1)
        return cat.sku_crosswalk(catalog)

    def skus(self, platform: str) -> DataFrame:
        return cat.platform_skus(self.crosswalk, platform, self.catalog_small)

    # cleaned channels
    @cached_property
    def storefront(self) -> DataFrame:
        return channels.clean_storefront(self.raw("storefront_orders"), self.skus(STOREFRONT))

    @cached_property
    def marketplace(self) -> DataFrame:
        return channels.clean_marketplace(self.raw("marketplace_orders"), self.skus(MARKETPLACE))

    @cached_property
    def social(self) -> DataFrame:
        return channels.clean_social(self.raw("social_orders"), self.skus(SOCIAL))

    @cached_property
    def settlement_wide(self) -> DataFrame:
        return settlement.settlement_wide(self.raw("settlement_ledger"))

    # star schema
    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.storefront, self.marketplace, self.social)

    @cached_property
    def marketplace_dates(self) -> DataFrame:
        return facts.marketplace_order_dates(channels.marketplace_typed(self.raw("marketplace_orders")))

    @cached_property
    def fact_financials(self) -> DataFrame:
        return facts.fact_financials(self.storefront, self.settlement_wide, self.marketplace_dates,
                                     self.social, self.skus(MARKETPLACE))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return facts.dim_customers(self.storefront)

    @cached_property
    def combined_facts(self) -> DataFrame:
        return facts.combined_facts(self.storefront, self.marketplace, self.settlement_wide, self.marketplace_dates,
                                    self.social, self.skus(MARKETPLACE))
