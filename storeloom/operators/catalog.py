"""Product catalog: the product dimension and the channel SKU crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, STOREFRONT
from ..functions import money, money_sum, percent
from .common import bounded_broadcast

# Catalog column holding each platform's SKU.
SKU_COLUMNS = ((STOREFRONT, "storefront_sku"), (MARKETPLACE, "marketplace_sku"), (SOCIAL, "social_sku"))


def dim_products(catalog: DataFrame) -> DataFrame:
    """The catalog's eight columns, list price as exact cents."""
    return catalog.select(
        "product_id", "product_name", "category", "storefront_sku", "marketplace_sku",
        "social_sku", money("base_price_usd").alias("base_price_usd"), "weight_oz",
    )


def sku_crosswalk(catalog: DataFrame) -> DataFrame:
    """One row per (platform, sku) pointing at its product.

    The catalog is unpivoted; a NULL SKU gives no row.  Should a SKU be listed
    twice for one platform the smallest product id wins, so a lookup through
    the crosswalk can never multiply rows.
    """
    stacked = catalog.select(
        "product_id",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("platform"), F.col(c).alias("sku")) for p, c in SKU_COLUMNS
        ])).alias("s"),
    ).select("s.platform", "s.sku", "product_id").filter(F.col("sku").isNotNull())
    return stacked.groupBy("platform", "sku").agg(F.min("product_id").alias("product_id"))


def platform_skus(crosswalk: DataFrame, platform: str, small: bool | None = None) -> DataFrame:
    """The (sku, product_id) pairs of one platform, broadcast when checked small."""
    return bounded_broadcast(
        crosswalk.filter(F.col("platform") == platform).select("sku", "product_id"), small)


def map_sku(df: DataFrame, skus: DataFrame, sku_col: str) -> DataFrame:
    """Left-join a channel SKU to its product id; unmatched rows keep a NULL id.

    Matching is exact (no trimming or case folding).  ``skus`` is the
    platform's slice of the crosswalk, unique per SKU, so row counts are kept.
    """
    lookup = skus.withColumnRenamed("sku", "_sku").withColumnRenamed("product_id", "_product_id")
    return (df.join(lookup, F.col(sku_col) == F.col("_sku"), "left")
              .drop("_sku").withColumnRenamed("_product_id", "product_id"))


def products_named_in(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """``product_name, proposed_product_id``: the catalog product whose name stands within each of ``names``.

    Case doesn't count; the longest catalog name wins, then the smallest product id.  Names that hold no
    product are left out.  As many characters as the shortest catalog name has are looked up at every place of a
    name, and what is found there is then compared in full, so a large catalog needs no comparison with every name.
    """
    products = catalog.select("product_id", F.lower("product_name").alias("wanted")).filter("wanted != ''")
    shortest = products.agg(F.min(F.char_length("wanted"))).first()[0] or 1
    places = F.sequence(F.lit(1), F.char_length("name") - shortest + 1)
    starts = names.select("product_name").distinct().withColumn("name", F.lower("product_name")).filter(
        F.char_length("name") >= shortest).withColumn("place", F.explode(places)).withColumn(
        "start", F.col("name").substr(F.col("place"), F.lit(shortest)))
    found = starts.join(products.withColumn("start", F.substring("wanted", 1, shortest)), "start").filter(
        F.col("name").substr(F.col("place"), F.char_length("wanted")) == F.col("wanted"))
    best = F.min(F.struct(-F.char_length("wanted"), "product_id")).alias("best")
    return found.groupBy("product_name").agg(best).select("product_name", F.col("best.product_id").alias("proposed_product_id"))


def sku_mapping_proposals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products proposed for SKUs that map to none, from the names they were sold under.

    ``lines`` come from :func:`storeloom.operators.reports.unmapped_lines`.  One row per SKU and proposal, with the share of
    the SKU's lines that speak for it; lines whose name holds no product count for a proposal of NULL.
    """
    sold = lines.groupBy("platform", "raw_sku", "product_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_sales").alias("sales"))
    proposals = sold.join(products_named_in(sold, catalog), "product_name", "left").groupBy(
        "platform", "raw_sku", "proposed_product_id").agg(
        F.sum("lines").alias("line_count"), money_sum("sales").alias("gross_sales"))
    of_sku = F.sum("line_count").over(Window.partitionBy("platform", "raw_sku"))
    return proposals.withColumn("_all", of_sku).withColumn("share_pct", percent("line_count", "_all")).drop("_all")
