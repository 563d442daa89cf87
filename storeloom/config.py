"""Business constants shared by the cleaning, fact and mart builders."""

from __future__ import annotations

from decimal import Decimal

# Platform labels written into the facts, one per sales channel.
STOREFRONT = "Shopify"
MARKETPLACE = "Amazon"
SOCIAL = "TikTok"
PLATFORMS = (STOREFRONT, MARKETPLACE, SOCIAL)

# Storefront financial status that marks a cancelled-before-payment line.
VOIDED_STATUS = "voided"
# Statuses the storefront export is documented to use.
STOREFRONT_STATUSES = ("paid", "refunded", "partially_refunded", "voided")

# Order statuses that count as refunded lines in the product mart and KPIs
# (storefront 'refunded', marketplace 'Cancelled'; exact, case-sensitive).
REFUND_STATUSES = ("refunded", "Cancelled")

# Marketplace status of an order that ships and is settled.
SHIPPED_STATUS = "Shipped"

# Order status given to every social-shop order.
SOCIAL_STATUS = "completed"

# Value used for missing customer emails and addresses.
UNKNOWN = "unknown"

# Fixed Canadian-dollar conversion rate used by the social cleaning step.
CAD_TO_USD = Decimal("0.74")
# Currencies the fixed-rate conversion understands: kept as is, or converted.
BASE_CURRENCY = "USD"
FIXED_RATE_CURRENCY = "CAD"

# Settlement ledger descriptions and the wide column each one feeds.
LEDGER_COLUMNS = (
    ("Principal", "item_revenue"),
    ("Tax", "item_tax"),
    ("Shipping", "shipping_revenue"),
    ("Commission", "referral_fee"),
    ("FBAPerUnitFulfillmentFee", "fba_fee"),
)
# Wide columns that make up settlement net revenue (tax and others excluded).
LEDGER_NET_COLUMNS = ("item_revenue", "shipping_revenue", "referral_fee", "fba_fee")

# Payment processing fee the storefront export omits: 2.9% plus 30 cents.
PROCESSING_FEE_RATE = Decimal("0.029")
PROCESSING_FEE_FIXED = Decimal("0.30")

# Largest dimension that lookups will broadcast; larger ones are shuffled.
# A broadcast lookup row is a SKU and a product id (two short strings, about
# 64 bytes in the hashed relation), so 250,000 rows stay near 16 MB per
# executor; beyond it adaptive execution decides from the measured size.
BROADCAST_MAX_ROWS = 250_000
