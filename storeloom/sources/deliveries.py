"""Original export files delivered as rows of a table: comma- and tab-separated text, and workbooks.

Each row holds one file in ``content``.  Text is split by SQL functions, workbooks by a small decoder, both where the
file's row lies, one at a time, so neither the driver nor a task holds a whole delivery.
Columns are matched by header and typed as declared; a number that can't be
read and an empty field are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .exports import HEADER_ALIASES, SCHEMAS, export_path
from .workbooks import decode_workbooks

# Table of delivered text files and separator of each export.
TEXT_FILES = {
    "storefront_orders": ("storefront_files", ","),
    "marketplace_orders": ("marketplace_files", "\t"),
    "settlement_ledger": ("settlement_files", "\t"),
}
SHEETS = {"social_orders": "Orders", "social_adjustments": "Adjustments"}

# Name of each raw table and the headers of the original files, in column order.
RAW_TABLES = {
    "storefront_orders": ("shopify_orders_raw", [
        "Name", "Email", "Financial Status", "Paid at", "Currency", "Subtotal", "Shipping", "Taxes", "Total",
        "Discount Code", "Discount Amount", "Lineitem quantity", "Lineitem name", "Lineitem price", "Lineitem sku",
        "Billing Name", "Billing City", "Billing Province", "Billing Zip", "Billing Country", "Shipping Name",
        "Shipping City", "Shipping Province", "Shipping Zip", "Shipping Country"]),
    "marketplace_orders": ("amazon_orders_raw", [
        "amazon-order-id", "purchase-date", "order-status", "fulfillment-channel", "sku", "asin", "product-name",
        "quantity", "currency", "item-price", "item-tax", "shipping-price", "ship-city", "ship-state",
        "ship-postal-code", "ship-country"]),
    "settlement_ledger": ("amazon_settlement_raw", [
        "settlement-id", "order-id", "sku", "amount-type", "amount-description", "amount"]),
    "social_orders": ("tiktok_orders_raw", [
        "Order ID", "Order Date", "SKU ID", "Product Name", "Quantity", "Currency", "Gross Sales", "Seller Discount",
        "Net Sales", "Transaction Fee", "Referral Fee", "Affiliate Creator", "Affiliate Commission",
        "Settlement Amount"]),
    "social_adjustments": ("tiktok_adjustments_raw", [
        "Adjustment ID", "Adjustment Date", "Related Order ID", "Adjustment Type", "Adjustment Amount", "Currency"]),
}


def decode_text(files: DataFrame, schema: T.StructType, sep: str = ",", aliases: dict[str, str] | None = None) -> DataFrame:
    """Data rows of delimited files with a header row, typed by ``schema``.

    Separators, line breaks and doubled quotation marks may stand within quotation marks.
    """
    whole = r'(?:[^"{0}]++|"[^"]*+")'
    lines = F.regexp_extract_all("content", F.lit(whole.format(r"\r\n") + "++"), F.lit(0))
    fields = lambda line: F.transform(
        F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{sep}({whole.format(sep)}*+)"), F.lit(1)),
        lambda x: F.nullif(F.when(x.startswith('"'), F.replace(
            F.substring(x, F.lit(2), F.char_length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x), F.lit("")))
    read = files.select(F.regexp_replace("content", "^\ufeff", "").alias("content")).select(lines.alias("lines")).filter("size(lines) > 1")
    names = F.transform(fields(F.col("lines")[0]), lambda h: F.call_function(
        "btrim", F.regexp_replace(F.lower(F.btrim(h)), "[^0-9a-z]+", "_"), F.lit("_")))
    if aliases:
        known = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
        names = F.transform(names, lambda name: F.coalesce(known[name], name))
    read = read.select("lines", names.alias("names")).select("lines", F.struct(*[
        (F.array_position("names", f.name) - 1).cast("int").alias(f.name) for f in schema.fields]).alias("at"))
    rows = read.select("at", F.explode(F.expr("slice(lines, 2, size(lines) - 1)")).alias("line")).select("at", fields(F.col("line")).alias("found"))
    return rows.select(*[F.get("found", F.col(f"at.{f.name}")).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def delivered_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five exports as found in the delivered files below ``folder``, in the columns of the export tables."""
    read = lambda name: spark.read.parquet(export_path(folder, name))
    text = {name: decode_text(read(table), SCHEMAS[name], sep, HEADER_ALIASES.get(name))
            for name, (table, sep) in TEXT_FILES.items()}
    books = read("social_workbooks")
    return text | {name: decode_workbooks(books, sheet, SCHEMAS[name]) for name, sheet in SHEETS.items()}
