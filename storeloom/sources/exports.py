"""Declared schemas of the seven channel exports and their readers.

Exports are read with a declared schema, never inferred: inference costs a
pass over the data and turns text codes such as ZIPs into numbers.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


SCHEMAS: dict[str, T.StructType] = {
    "product_catalog": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("storefront_sku", S),
        ("marketplace_sku", S), ("social_sku", S), ("base_price_usd", D), ("weight_oz", I),
    ),
    "fx_rates": _schema(("currency_code", S), ("rate_date", T.DateType()), ("usd_per_unit", D)),
    "storefront_orders": _schema(
        ("order_name", S), ("email", S), ("financial_status", S), ("paid_at", S), ("currency", S),
        ("subtotal", D), ("shipping", D), ("taxes", D), ("total", D), ("discount_code", S),
        ("discount_amount", D), ("lineitem_quantity", I), ("lineitem_name", S), ("lineitem_price", D),
        ("lineitem_sku", S), ("billing_name", S), ("billing_city", S), ("billing_province", S),
        ("billing_zip", S), ("billing_country", S), ("shipping_name", S), ("shipping_city", S),
        ("shipping_province", S), ("shipping_zip", S), ("shipping_country", S),
    ),
    "marketplace_orders": _schema(
        ("order_id", S), ("purchase_date", S), ("order_status", S), ("fulfillment_channel", S),
        ("sku", S), ("asin", S), ("product_name", S), ("quantity", I), ("currency", S),
        ("item_price", D), ("item_tax", D), ("shipping_price", D), ("ship_city", S),
        ("ship_state", S), ("ship_postal_code", S), ("ship_country", S),
    ),
    "settlement_ledger": _schema(
        ("settlement_id", L), ("order_id", S), ("sku", S), ("amount_type", S),
        ("amount_description", S), ("amount", D),
    ),
    "social_orders": _schema(
        ("order_id", S), ("order_date", S), ("sku_id", S), ("product_name", S), ("quantity", I),
        ("currency", S), ("gross_sales", D), ("seller_discount", D), ("net_sales", D),
        ("transaction_fee", D), ("referral_fee", D), ("affiliate_creator", S),
        ("affiliate_commission", D), ("settlement_amount", D),
    ),
    "social_adjustments": _schema(
        ("adjustment_id", S), ("adjustment_date", S), ("related_order_id", S),
        ("adjustment_type", S), ("adjustment_amount", D), ("currency", S),
    ),
}

# The five raw channel exports landed by the raw layer.
RAW_EXPORTS = (
    "storefront_orders", "marketplace_orders", "settlement_ledger",
    "social_orders", "social_adjustments",
)


def catalog_from_rows(spark: SparkSession, rows) -> DataFrame:
    """A product catalog given inline (tuples in catalog column order) as a typed DataFrame."""
    return spark.createDataFrame(list(rows), SCHEMAS["product_catalog"])


def export_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet export ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(export_path(base_dir, name))


def header_key(text: str) -> str:
    """Snake_case form of an export header: lower case, runs of other characters become '_'."""
    return re.sub(r"[^0-9a-z]+", "_", str(text).strip().lower()).strip("_")


# Export headers whose snake_case form differs from the column name.
HEADER_ALIASES = {
    "storefront_orders": {"name": "order_name"},
    "marketplace_orders": {"amazon_order_id": "order_id"},
}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             aliases: dict[str, str] | None = None) -> DataFrame:
    """Read a delimited export with a header row.

    With a schema, every field is read as text, headers are matched to the
    schema by their snake_case form (``Lineitem quantity`` ->
    ``lineitem_quantity``), and values are cast with ``try_cast``, so an
    unreadable number becomes NULL instead of failing the job; a column the
    file lacks is NULL.  Without a schema, types are inferred (an extra pass
    over the data, kept for ad-hoc files).  The ``comment`` option stays
    unset because storefront order names start with ``#``.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    text = reader.option("inferSchema", False).csv(path)
    aliases = aliases or {}
    by_key = {aliases.get(header_key(c), header_key(c)): c for c in text.columns}
    return text.select(*[
        (F.col(f"`{by_key[f.name]}`").try_cast(f.dataType) if f.name in by_key
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             aliases: dict[str, str] | None = None) -> DataFrame:
    """Tab-separated variant of :func:`scan_csv` (marketplace orders and settlement)."""
    return scan_csv(spark, path, schema, sep="\t", aliases=aliases)


def scan_text_export(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """A delimited export file or folder read into the declared schema of export ``name``."""
    return scan_csv(spark, path, SCHEMAS[name], sep=sep, aliases=HEADER_ALIASES.get(name))
