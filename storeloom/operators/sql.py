"""Reference SQL for the jobs, written for DuckDB over the raw export tables.

Each constant states in plain SQL what a job returns, for tests that
compare the Spark job against an independent engine.  Shared steps are
common table expressions composed by :func:`with_steps`; rounding follows
the same half-up integer arithmetic as :mod:`storeloom.functions.money`.
"""

from __future__ import annotations

ISO_LAYOUT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)"
MDY_LAYOUT = r"\d{2}/\d{2}/\d{4}"


def iso_utc(c: str) -> str:
    """ISO text with an offset as a naive UTC timestamp, NULL unless the layout matches."""
    return (
        f"case when regexp_full_match({c}, '{ISO_LAYOUT}') then "
        f"try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') - case when substr({c}, 20) = 'Z' "
        f"then to_minutes(0) else to_minutes((case when substr({c}, 20, 1) = '+' then 1 else -1 end) * "
        f"(cast(substr({c}, 21, 2) as integer) * 60 + cast(substr({c}, 24, 2) as integer))) end end"
    )


def mdy(c: str) -> str:
    """Strict MM/dd/yyyy text as a midnight timestamp."""
    return f"case when regexp_full_match({c}, '{MDY_LAYOUT}') then try_strptime({c}, '%m/%d/%Y') end"


def money(c: str) -> str:
    return f"cast({c} as decimal(18,2))"


def usd(c: str, cur: str = "currency") -> str:
    """Fixed-rate conversion of one amount to USD."""
    return (f"case when {cur} = 'USD' then cast({c} as decimal(18,2)) when {cur} = 'CAD' "
            f"then cast(round(cast({c} as decimal(18,2)) * 0.74, 2) as decimal(18,2)) end")


def half_up(num: str, den: str, scale: int = 2, out: str = "decimal(18,2)") -> str:
    """``num / den`` rounded half-up to ``scale`` places; inputs exact with at most 2 places."""
    f = 100 * 10 ** scale
    n = f"cast(({num}) * {f} as hugeint)"
    d = f"cast(({den}) * 100 as hugeint)"
    units = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(case when (({num}) < 0) <> (({den}) < 0) then -1 else 1 end) * {units}"
    value = f"cast(cast({signed} as decimal(18,0)) * cast({10.0 ** -scale:.{scale}f} as decimal({scale + 1},{scale})) as {out})"
    return f"(case when ({den}) is not null and ({den}) <> 0 then {value} end)"


def pct(num: str, den: str) -> str:
    return half_up(f"100 * ({num})", den, 2, "double")


def mean(c: str) -> str:
    return half_up(f"sum({c})", f"count({c})", 2)


STEPS: dict[str, tuple[tuple[str, ...], str]] = {}


def step(name: str, deps: tuple[str, ...], body: str) -> None:
    STEPS[name] = (deps, body)


def with_steps(final: str, *needed: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in STEPS[n][0]:
            visit(d)
        order.append(n)

    for n in needed:
        visit(n)
    if not order:
        return final
    ctes = ",\n".join(f"{n} as (\n{STEPS[n][1]}\n)" for n in order)
    return f"with {ctes}\n{final}"


step("xw", (), """
select platform, sku, min(product_id) as product_id from (
  select 'Shopify' as platform, storefront_sku as sku, product_id from product_catalog
  union all select 'Amazon', marketplace_sku, product_id from product_catalog
  union all select 'TikTok', social_sku, product_id from product_catalog
) where sku is not null group by platform, sku""")

step("clean_storefront", ("xw",), f"""
select s.order_name as order_id, {iso_utc('s.paid_at')} as order_date_utc, x.product_id,
  case when s.email is null or s.email = '' then 'unknown' else s.email end as customer_email,
  s.financial_status as order_status, s.lineitem_quantity as quantity, s.lineitem_name as product_name,
  s.lineitem_price as unit_price, {money('s.subtotal')} as gross_sales,
  {money('s.discount_amount')} as discount_amount, {money('s.shipping')} as shipping,
  {money('s.taxes')} as tax, {money('s.total')} as total, s.billing_province as state,
  s.billing_name, s.billing_city, s.billing_zip, s.lineitem_sku as raw_sku
from storefront_orders s
left join (select sku, product_id from xw where platform = 'Shopify') x on s.lineitem_sku = x.sku
where s.financial_status is not null and s.financial_status <> 'voided'""")

MARKETPLACE_ORDER = ("order_date_utc asc nulls last, sku asc nulls last, item_price asc nulls last, "
                     "purchase_date asc nulls last, order_status asc nulls last, fulfillment_channel asc nulls last, "
                     "asin asc nulls last, product_name asc nulls last, quantity asc nulls last, currency asc nulls last, "
                     "item_tax asc nulls last, shipping_price asc nulls last, ship_city asc nulls last, "
                     "ship_state asc nulls last, ship_postal_code asc nulls last, ship_country asc nulls last")
MARKETPLACE_ORDER_LATEST = MARKETPLACE_ORDER.replace("order_date_utc asc nulls last", "order_date_utc desc nulls last", 1)

step("mp_typed", (), f"""
select *, {iso_utc('purchase_date')} as order_date_utc from marketplace_orders""")

step("clean_marketplace", ("xw", "mp_typed"), f"""
select m.order_id, m.order_date_utc, m.order_status, m.fulfillment_channel, m.sku, x.product_id,
  m.product_name, m.quantity,
  case when m.quantity is null or m.quantity = 0 then null else m.item_price / m.quantity end as unit_price,
  {money('m.item_price')} as item_price, {money('m.item_tax')} as item_tax,
  {money('m.shipping_price')} as shipping_price, m.ship_state as state
from (select * from mp_typed qualify row_number() over (partition by order_id order by {MARKETPLACE_ORDER}) = 1) m
left join (select sku, product_id from xw where platform = 'Amazon') x on m.sku = x.sku""")

step("clean_social", ("xw",), f"""
select o.order_id, {mdy('o.order_date')} as order_date_utc, x.product_id, o.product_name, o.quantity,
  'USD' as currency, o.currency as original_currency,
  {usd('o.gross_sales', 'o.currency')} as gross_sales, {usd('o.seller_discount', 'o.currency')} as seller_discount,
  {usd('o.net_sales', 'o.currency')} as net_sales, {usd('o.transaction_fee', 'o.currency')} as transaction_fee,
  {usd('o.referral_fee', 'o.currency')} as referral_fee, o.affiliate_creator,
  {usd('o.affiliate_commission', 'o.currency')} as affiliate_commission,
  {usd('o.settlement_amount', 'o.currency')} as settlement_amount, o.sku_id as raw_sku
from social_orders o
left join (select sku, product_id from xw where platform = 'TikTok') x on o.sku_id = x.sku""")

step("settlement_wide", (), """
select settlement_id, order_id, sku,
  cast(coalesce(sum(case when amount_description = 'Principal' then cast(amount as decimal(18,2)) end), 0) as decimal(18,2)) as item_revenue,
  cast(coalesce(sum(case when amount_description = 'Tax' then cast(amount as decimal(18,2)) end), 0) as decimal(18,2)) as item_tax,
  cast(coalesce(sum(case when amount_description = 'Shipping' then cast(amount as decimal(18,2)) end), 0) as decimal(18,2)) as shipping_revenue,
  cast(coalesce(sum(case when amount_description = 'Commission' then cast(amount as decimal(18,2)) end), 0) as decimal(18,2)) as referral_fee,
  cast(coalesce(sum(case when amount_description = 'FBAPerUnitFulfillmentFee' then cast(amount as decimal(18,2)) end), 0) as decimal(18,2)) as fba_fee,
  cast(coalesce(sum(case when amount_description is null or amount_description not in
    ('Principal', 'Tax', 'Shipping', 'Commission', 'FBAPerUnitFulfillmentFee') then cast(amount as decimal(18,2)) end), 0) as decimal(18,2)) as other_amount
from settlement_ledger group by settlement_id, order_id, sku""")

step("fact_orders", ("clean_storefront", "clean_marketplace", "clean_social"), """
select order_id, 'Shopify' as platform, order_date_utc, product_id, product_name, quantity, unit_price,
  gross_sales, discount_amount, shipping, tax, total, order_status, customer_email, state, 'USD' as currency
from clean_storefront
union all
select order_id, 'Amazon', order_date_utc, product_id, product_name, quantity, unit_price,
  item_price, cast(0 as decimal(18,2)), shipping_price, item_tax,
  cast(item_price + shipping_price + item_tax as decimal(18,2)), order_status, 'unknown', state, 'USD'
from clean_marketplace
union all
select order_id, 'TikTok', order_date_utc, product_id, product_name, quantity,
  case when quantity is null or quantity = 0 then null else cast(gross_sales as double) / quantity end,
  gross_sales, seller_discount, cast(0 as decimal(18,2)), cast(0 as decimal(18,2)), settlement_amount,
  'completed', 'unknown', 'unknown', 'USD'
from clean_social""")

step("fact_financials", ("clean_storefront", "clean_marketplace", "clean_social", "settlement_wide", "xw"), """
select order_id, 'Shopify' as platform, order_date_utc, product_id, gross_sales as gross_revenue,
  cast(0 as decimal(18,2)) as platform_fee, cast(0 as decimal(18,2)) as fulfillment_fee,
  cast(0 as decimal(18,2)) as affiliate_commission, gross_sales as net_revenue
from clean_storefront
union all
select w.order_id, 'Amazon', m.order_date_utc, x.product_id, w.item_revenue, w.referral_fee, w.fba_fee,
  cast(0 as decimal(18,2)),
  cast(w.item_revenue + w.shipping_revenue + w.referral_fee + w.fba_fee as decimal(18,2))
from settlement_wide w
left join (select sku, product_id from xw where platform = 'Amazon') x on w.sku = x.sku
left join clean_marketplace m on w.order_id = m.order_id
union all
select order_id, 'TikTok', order_date_utc, product_id, net_sales,
  cast(transaction_fee + referral_fee as decimal(18,2)), cast(0 as decimal(18,2)), affiliate_commission,
  settlement_amount
from clean_social""")

STOREFRONT_COLS = ("order_id, order_date_utc, product_id, customer_email, order_status, quantity, product_name, "
                   "unit_price, gross_sales, discount_amount, shipping, tax, total, state, billing_name, "
                   "billing_city, billing_zip")
SOCIAL_COLS = ("order_id, order_date_utc, product_id, product_name, quantity, currency, original_currency, "
               "gross_sales, seller_discount, net_sales, transaction_fee, referral_fee, affiliate_creator, "
               "affiliate_commission, settlement_amount")

CLEAN_STOREFRONT = with_steps(f"select {STOREFRONT_COLS} from clean_storefront", "clean_storefront")
CLEAN_MARKETPLACE = with_steps("select * from clean_marketplace", "clean_marketplace")
CLEAN_SOCIAL = with_steps(f"select {SOCIAL_COLS} from clean_social", "clean_social")
SETTLEMENT_WIDE = with_steps("""
select *, cast(item_revenue + shipping_revenue + referral_fee + fba_fee as decimal(18,2)) as net_revenue
from settlement_wide""", "settlement_wide")
SKU_CROSSWALK = with_steps("select * from xw", "xw")
DIM_PRODUCTS = """
select product_id, product_name, category, storefront_sku, marketplace_sku, social_sku,
  cast(base_price_usd as decimal(18,2)) as base_price_usd, weight_oz from product_catalog"""
DIM_CUSTOMERS = with_steps("""
select customer_email, billing_name as customer_name, billing_city as city, state, billing_zip as zip_code
from clean_storefront where customer_email <> 'unknown'
qualify row_number() over (partition by customer_email order by order_date_utc asc nulls last,
  order_id asc nulls last, billing_zip asc nulls last, billing_name asc nulls last,
  billing_city asc nulls last, state asc nulls last) = 1""", "clean_storefront")
FACT_ORDERS = with_steps("select * from fact_orders", "fact_orders")
FACT_FINANCIALS = with_steps("select * from fact_financials", "fact_financials")
FACT_ORDER_ITEMS = with_steps("""
select order_id, platform, cast(row_number() over (partition by platform, order_id order by
  product_id asc nulls last, product_name asc nulls last, quantity asc nulls last, gross_sales asc nulls last,
  total asc nulls last, order_date_utc asc nulls last, unit_price asc nulls last,
  discount_amount asc nulls last, shipping asc nulls last, tax asc nulls last, order_status asc nulls last,
  customer_email asc nulls last, state asc nulls last, currency asc nulls last) as integer) as line_number,
  order_date_utc, product_id, product_name, quantity, unit_price, gross_sales, discount_amount, shipping, tax,
  total, order_status, customer_email, state, currency
from fact_orders""", "fact_orders")

DAILY_SALES_SUMMARY = with_steps(f"""
select strftime(order_date_utc, '%Y-%m-%d') as order_date, platform, count(*) as order_count,
  count(distinct order_id) as unique_orders, cast(sum(gross_sales) as decimal(18,2)) as gmv,
  cast(sum(discount_amount) as decimal(18,2)) as total_discounts,
  cast(sum(total) as decimal(18,2)) as total_revenue, {mean('gross_sales')} as avg_order_value,
  cast(sum(quantity) as bigint) as units_sold, strftime(order_date_utc, '%Y-%m') as order_month
from fact_orders where order_date_utc is not null group by all""", "fact_orders")

PRODUCT_PERFORMANCE = with_steps(f"""
select g.product_id, g.platform, g.order_month, g.order_count, g.units_sold, g.gmv, g.avg_selling_price,
  c.product_name, c.category, cast(c.base_price_usd as decimal(18,2)) as base_price_usd,
  g.refund_count, {pct('g.refund_count', 'g.order_count')} as refund_rate
from (select * replace (case when order_month is null then 0 else refund_count end as refund_count) from (
  select product_id, platform, strftime(order_date_utc, '%Y-%m') as order_month, count(*) as order_count,
    cast(sum(quantity) as bigint) as units_sold, cast(sum(gross_sales) as decimal(18,2)) as gmv,
    {mean('gross_sales')} as avg_selling_price,
    count(*) filter (where order_status in ('refunded', 'Cancelled')) as refund_count
  from fact_orders where product_id is not null group by all)
) g left join product_catalog c on g.product_id = c.product_id""", "fact_orders")

PRODUCT_REFUND_RATE_NULL_SAFE = with_steps(f"""
select *, {pct('refund_count', 'order_count')} as refund_rate from (
  select product_id, platform, strftime(order_date_utc, '%Y-%m') as order_month, count(*) as order_count,
    count(*) filter (where order_status in ('refunded', 'Cancelled')) as refund_count
  from fact_orders where product_id is not null group by all)""", "fact_orders")

step("channel_analysis", ("fact_financials",), """
select platform, strftime(order_date_utc, '%Y-%m') as order_month, count(*) as order_count,
  cast(sum(gross_revenue) as decimal(18,2)) as gross_revenue, cast(sum(platform_fee) as decimal(18,2)) as platform_fees,
  cast(sum(fulfillment_fee) as decimal(18,2)) as fulfillment_fees,
  cast(sum(affiliate_commission) as decimal(18,2)) as affiliate_costs,
  cast(sum(net_revenue) as decimal(18,2)) as net_revenue
from fact_financials where order_date_utc is not null group by all""")

step("channel_analysis_mart", ("channel_analysis",), f"""
select *, {pct('abs(total_fees)', 'gross_revenue')} as fee_ratio_pct,
  {pct('net_revenue', 'gross_revenue')} as net_margin_pct
from (select *, cast(platform_fees + fulfillment_fees + affiliate_costs as decimal(18,2)) as total_fees
      from channel_analysis)""")

CHANNEL_ANALYSIS = with_steps("select * from channel_analysis_mart", "channel_analysis_mart")

step("customer_lines", ("fact_orders",), """
select customer_email, order_id, order_date_utc, gross_sales,
  year(order_date_utc) * 12 + month(order_date_utc) - 1 as month_idx
from fact_orders where platform = 'Shopify' and customer_email <> 'unknown' and order_date_utc is not null""")

step("customer_cohort", ("customer_lines",), f"""
select *, {pct('active_customers', 'cohort_size')} as retention_rate_pct from (
  select printf('%04d-%02d', c.cohort_idx // 12, c.cohort_idx % 12 + 1) as cohort_month,
    cast(l.month_idx - c.cohort_idx as integer) as months_since_first,
    count(distinct l.customer_email) as active_customers, count(*) as order_count,
    cast(sum(l.gross_sales) as decimal(18,2)) as cohort_revenue,
    max(s.cohort_size) as cohort_size
  from customer_lines l
  join (select customer_email, min(month_idx) as cohort_idx from customer_lines group by 1) c
    on l.customer_email = c.customer_email
  join (select cohort_idx, count(*) as cohort_size from
          (select customer_email, min(month_idx) as cohort_idx from customer_lines group by 1) group by 1) s
    on s.cohort_idx = c.cohort_idx
  group by c.cohort_idx, l.month_idx)""")

CUSTOMER_COHORT = with_steps("select * from customer_cohort", "customer_cohort")

CUSTOMER_FIRST_PURCHASE = with_steps("""
select customer_email, min(order_date_utc) as first_order_utc,
  arg_min(order_id, (order_date_utc, order_id)) as first_order_id,
  strftime(min(order_date_utc), '%Y-%m') as cohort_month, count(distinct order_id) as order_count,
  count(*) as line_count, cast(sum(gross_sales) as decimal(18,2)) as lifetime_gross
from customer_lines group by customer_email""", "customer_lines")

# audits and reports

ROWS_REMOVED = """
select 'voided' as step, count(*) as rows_before,
  count(*) filter (where financial_status is not null and financial_status <> 'voided') as rows_after,
  count(*) - count(*) filter (where financial_status is not null and financial_status <> 'voided') as rows_removed
from storefront_orders
union all
select 'duplicate', count(*), count(distinct order_id), count(*) - count(distinct order_id) from marketplace_orders"""

step("social_checks", ("xw",), f"""
select o.*,
  ({mdy('o.order_date')}) is null as bad_date,
  coalesce(o.currency = 'CAD', false) as is_cad,
  (o.currency is null or o.currency not in ('USD', 'CAD')) as unknown_currency,
  x.product_id is null as unmapped_sku,
  coalesce(o.gross_sales < 0 or o.net_sales < 0, false) as negative_amount
from social_orders o left join (select sku, product_id from xw where platform = 'TikTok') x on o.sku_id = x.sku""")

SOCIAL_FEED_AUDIT = with_steps("""
select count(*) as total_rows, count(*) filter (where bad_date) as date_failures,
  count(*) filter (where is_cad) as cad_rows, count(*) filter (where unknown_currency) as unconverted_rows,
  count(*) filter (where unmapped_sku) as unmapped_skus
from social_checks""", "social_checks")

ROWS_BY_PLATFORM = with_steps("""
select 'fact_orders' as table_name, platform, count(*) as row_count from fact_orders group by platform
union all
select 'fact_financials', platform, count(*) from fact_financials group by platform""", "fact_orders", "fact_financials")

NULL_PRODUCT_COUNT = with_steps("""
select 'fact_orders' as table_name, platform, count(*) as total_rows,
  count(*) filter (where product_id is null) as null_product_rows from fact_orders group by platform
union all
select 'fact_financials', platform, count(*), count(*) filter (where product_id is null)
from fact_financials group by platform""", "fact_orders", "fact_financials")

PLATFORM_ORDER_SUMMARY = with_steps(f"""
select platform, count(*) as order_lines, cast(sum(gross_sales) as decimal(18,2)) as gmv,
  {mean('gross_sales')} as avg_line_value
from fact_orders group by platform""", "fact_orders")

DATE_RANGE_BY_PLATFORM = with_steps("""
select platform, min(order_date_utc) as first_order_utc, max(order_date_utc) as last_order_utc,
  count(*) filter (where order_date_utc is null) as undated_rows
from fact_orders group by platform""", "fact_orders")

PLATFORM_FINANCIAL_SUMMARY = with_steps("""
select platform, count(*) as row_count, cast(sum(gross_revenue) as decimal(18,2)) as gross_revenue,
  cast(sum(platform_fee) as decimal(18,2)) as platform_fees,
  cast(sum(fulfillment_fee) as decimal(18,2)) as fulfillment_fees,
  cast(sum(affiliate_commission) as decimal(18,2)) as affiliate_costs,
  cast(sum(net_revenue) as decimal(18,2)) as net_revenue
from fact_financials group by platform""", "fact_financials")

SILVER_VALIDATION_REPORT = with_steps("""
select o.platform, o.order_rows, f.financial_rows, o.orders_without_product, f.financials_without_product,
  o.first_order_utc, o.last_order_utc, o.gmv, f.net_revenue
from (select platform, count(*) as order_rows, count(*) filter (where product_id is null) as orders_without_product,
        min(order_date_utc) as first_order_utc, max(order_date_utc) as last_order_utc,
        cast(sum(gross_sales) as decimal(18,2)) as gmv from fact_orders group by platform) o
join (select platform, count(*) as financial_rows, count(*) filter (where product_id is null) as financials_without_product,
        cast(sum(net_revenue) as decimal(18,2)) as net_revenue from fact_financials group by platform) f
  on o.platform = f.platform""", "fact_orders", "fact_financials")

UNMAPPED_SKUS = with_steps("""
select platform, raw_sku, count(*) as line_count, cast(sum(quantity) as bigint) as units,
  cast(sum(gross_sales) as decimal(18,2)) as gross_sales
from (
  select 'Shopify' as platform, raw_sku, quantity, gross_sales from clean_storefront where product_id is null
  union all select 'Amazon', sku, quantity, item_price from clean_marketplace where product_id is null
  union all select 'TikTok', raw_sku, quantity, gross_sales from clean_social where product_id is null
) group by platform, raw_sku""", "clean_storefront", "clean_marketplace", "clean_social")

SETTLEMENT_ORPHANS = """
select order_id, count(*) as ledger_rows, count(distinct settlement_id) as batches,
  cast(sum(cast(amount as decimal(18,2))) as decimal(18,2)) as total_amount,
  cast(coalesce(sum(case when amount_description = 'Principal' then cast(amount as decimal(18,2)) end), 0)
    as decimal(18,2)) as principal
from settlement_ledger where order_id not in (select order_id from marketplace_orders where order_id is not null)
group by order_id"""

SETTLEMENT_RECONCILIATION = with_steps("""
select m.order_id, m.item_price as expected_principal,
  cast(coalesce(l.principal, 0) as decimal(18,2)) as settled_principal,
  coalesce(l.ledger_rows, 0) as ledger_rows,
  cast(coalesce(l.principal, 0) - m.item_price as decimal(18,2)) as difference,
  case when coalesce(l.ledger_rows, 0) = 0 then 'missing'
       when coalesce(l.principal, 0) - m.item_price = 0 then 'matched' else 'mismatch' end as status
from clean_marketplace m
left join (select order_id, count(*) as ledger_rows,
             sum(case when amount_description = 'Principal' then cast(amount as decimal(18,2)) end) as principal
           from settlement_ledger group by order_id) l on m.order_id = l.order_id
where m.order_status = 'Shipped'""", "clean_marketplace")

DATA_QUALITY_RULES = with_steps("""
select 'email_missing' as rule, 'storefront_orders' as table_name, count(*) as rows_checked,
  count(*) filter (where email is null or email = '') as violations from storefront_orders
union all select 'status_invalid', 'storefront_orders', count(*),
  count(*) filter (where financial_status is null or financial_status not in ('paid', 'refunded', 'partially_refunded', 'voided'))
  from storefront_orders
union all select 'line_repeated', 'storefront_orders', count(*), count(*) - (select count(*) from (select distinct * from storefront_orders))
  from storefront_orders
union all select 'order_id_reused', 'marketplace_orders', count(*), count(*) - count(distinct order_id) from marketplace_orders
union all select 'ledger_row_repeated', 'settlement_ledger', count(*), count(*) - (select count(*) from (select distinct * from settlement_ledger))
  from settlement_ledger
union all select 'ledger_order_unknown', 'settlement_ledger', count(*),
  count(*) filter (where order_id is null or order_id not in (select order_id from marketplace_orders where order_id is not null))
  from settlement_ledger
union all select 'date_unreadable', 'social_orders', count(*), count(*) filter (where bad_date) from social_checks
union all select 'sku_unmapped', 'social_orders', count(*), count(*) filter (where unmapped_sku) from social_checks
union all select 'currency_unknown', 'social_orders', count(*), count(*) filter (where unknown_currency) from social_checks
union all select 'adjustment_order_unknown', 'social_adjustments', count(*),
  count(*) filter (where related_order_id is null or related_order_id not in (select order_id from social_orders where order_id is not null))
  from social_adjustments
union all select 'adjustment_repeated', 'social_adjustments', count(*), count(*) - (select count(*) from (select distinct * from social_adjustments))
  from social_adjustments
union all select 'catalog_sku_repeated', 'product_catalog', (select count(*) from product_catalog),
  (select coalesce(sum(n - 1), 0) from (select platform, sku, count(*) as n from (
     select 'Shopify' as platform, storefront_sku as sku from product_catalog
     union all select 'Amazon', marketplace_sku from product_catalog
     union all select 'TikTok', social_sku from product_catalog) where sku is not null group by all))
""", "social_checks")

SOCIAL_QUARANTINE = with_steps("""
select order_id, order_date, sku_id, currency, gross_sales,
  concat_ws(',', case when bad_date then 'bad_date' end, case when unknown_currency then 'unknown_currency' end,
    case when unmapped_sku then 'unmapped_sku' end, case when negative_amount then 'negative_amount' end) as reasons
from social_checks where bad_date or unknown_currency or unmapped_sku or negative_amount""", "social_checks")

MONTHLY_GMV = with_steps("""
select strftime(order_date_utc, '%Y-%m') as order_month, platform, cast(sum(gross_sales) as decimal(18,2)) as gmv
from fact_orders where order_date_utc is not null group by all""", "fact_orders")

step("product_performance", ("fact_orders",), PRODUCT_PERFORMANCE[PRODUCT_PERFORMANCE.index("\nselect g.product_id"):])

TOP_PRODUCTS_BY_NAME = with_steps("""
select cast(row_number() over (order by total_gmv desc nulls last, product_name asc nulls last) as integer) as rank,
  product_name, total_gmv, total_units
from (select product_name, cast(sum(gmv) as decimal(18,2)) as total_gmv, cast(sum(units_sold) as bigint) as total_units
      from product_performance group by product_name)
order by total_gmv desc nulls last, product_name asc nulls last limit 5""", "product_performance")

CHANNEL_MARGIN_SUMMARY = with_steps(f"""
select platform, cast(sum(gross_revenue) as decimal(18,2)) as total_gross,
  cast(sum(net_revenue) as decimal(18,2)) as total_net,
  cast({mean('cast(fee_ratio_pct as decimal(18,2))')} as double) as avg_fee_ratio_pct,
  cast({mean('cast(net_margin_pct as decimal(18,2))')} as double) as avg_net_margin_pct
from channel_analysis_mart group by platform""", "channel_analysis_mart")

EARLY_RETENTION = with_steps("select * from customer_cohort where months_since_first between 0 and 3",
                             "customer_cohort")

RETENTION_MATRIX = with_steps("select cohort_month, max(cohort_size) as cohort_size, " + ", ".join(
    f"max(case when months_since_first = {i} then retention_rate_pct end) as m{i}" for i in range(13))
    + " from customer_cohort group by cohort_month", "customer_cohort")

# KPIs and dashboard datasets

EXECUTIVE_SUMMARY = with_steps(f"""
select o.gmv, o.orders, {half_up('o.total', 'o.orders')} as aov, f.net_revenue
from (select cast(sum(gross_sales) as decimal(18,2)) as gmv, count(distinct (platform, order_id)) as orders,
        sum(total) as total from fact_orders) o,
     (select cast(sum(net_revenue) as decimal(18,2)) as net_revenue from fact_financials) f""",
    "fact_orders", "fact_financials")

CATEGORY_REVENUE = with_steps("""
select c.category, o.platform, cast(sum(o.gross_sales) as decimal(18,2)) as gmv,
  cast(sum(o.quantity) as bigint) as units, count(*) as lines
from fact_orders o left join product_catalog c on o.product_id = c.product_id
where o.product_id is not null group by all""", "fact_orders")

REPORTING_WINDOW = with_steps("""
select * from fact_orders
where order_date_utc >= timestamp '2025-01-01 00:00:00' and order_date_utc < timestamp '2026-01-01 00:00:00'""",
    "fact_orders")

GMV_BY_GRAIN = with_steps("""
select 'day' as grain, strftime(order_date_utc, '%Y-%m-%d') as grain_value,
  cast(sum(gross_sales) as decimal(18,2)) as gmv, count(*) as lines
from fact_orders where order_date_utc is not null group by 2
union all select 'month', strftime(order_date_utc, '%Y-%m'), cast(sum(gross_sales) as decimal(18,2)), count(*)
from fact_orders where order_date_utc is not null group by 2
union all select 'platform', platform, cast(sum(gross_sales) as decimal(18,2)), count(*) from fact_orders group by 2""",
    "fact_orders")

step("apply_adjustments", ("clean_social",), f"""
select s.order_id, s.order_date_utc, s.settlement_amount, coalesce(a.n, 0) as adjustment_count,
  cast(coalesce(a.refund_total, 0) as decimal(18,2)) as refund_total,
  cast(coalesce(a.correction_total, 0) as decimal(18,2)) as correction_total,
  coalesce(a.refunded, false) as refunded,
  cast(s.settlement_amount + coalesce(a.refund_total, 0) + coalesce(a.correction_total, 0) as decimal(18,2))
    as adjusted_settlement
from clean_social s left join (
  select related_order_id, count(*) as n,
    sum(case when adjustment_type = 'Refund' then {usd('adjustment_amount')} end) as refund_total,
    sum(case when adjustment_type = 'Correction' then {usd('adjustment_amount')} end) as correction_total,
    bool_or(adjustment_type = 'Refund') as refunded
  from (select distinct * from social_adjustments) group by related_order_id
) a on s.order_id = a.related_order_id""")

APPLY_ADJUSTMENTS = with_steps("select * from apply_adjustments", "apply_adjustments")

def _net_revenue(fmt: str, name: str) -> str:
    """KPI net revenue per platform and period (``fmt`` formats the UTC time into the period key)."""
    return with_steps(f"""
select platform, {name}, gmv, fees, refunds, adjustment_refunds,
  cast(gmv + fees - refunds - adjustment_refunds as decimal(18,2)) as net_revenue
from (
  select platform, {name}, cast(coalesce(sum(gmv), 0) as decimal(18,2)) as gmv,
    cast(coalesce(sum(fees), 0) as decimal(18,2)) as fees, cast(coalesce(sum(refunds), 0) as decimal(18,2)) as refunds,
    cast(-coalesce(sum(adj), 0) as decimal(18,2)) as adjustment_refunds
  from (
    select platform, strftime(order_date_utc, '{fmt}') as {name}, gross_sales as gmv, null as fees,
      case when order_status in ('refunded', 'Cancelled') then gross_sales end as refunds, null as adj from fact_orders
    union all select platform, strftime(order_date_utc, '{fmt}'), null, platform_fee + fulfillment_fee + affiliate_commission,
      null, null from fact_financials
    union all select 'TikTok', strftime(order_date_utc, '{fmt}'), null, null, null, refund_total from apply_adjustments
  ) group by platform, {name})""", "fact_orders", "fact_financials", "apply_adjustments")


NET_REVENUE_KPI = _net_revenue("%Y-%m", "order_month")
NET_REVENUE_DAILY = _net_revenue("%Y-%m-%d", "order_date")

step("monthly", ("fact_orders",), """
select platform, strftime(order_date_utc, '%Y-%m') as order_month,
  year(order_date_utc) * 12 + month(order_date_utc) - 1 as month_idx,
  cast(sum(gross_sales) as decimal(18,2)) as gmv
from fact_orders where order_date_utc is not null group by all""")

MOM_GROWTH = with_steps(f"""
select m.platform, m.order_month, m.gmv, p.gmv as prev_gmv, {pct('m.gmv - p.gmv', 'p.gmv')} as mom_growth_pct
from monthly m left join monthly p on m.platform = p.platform and p.month_idx = m.month_idx - 1""", "monthly")

TRUE_AOV = with_steps(f"""
select *, {half_up('revenue', 'orders')} as aov from (
  select platform, strftime(order_date_utc, '%Y-%m') as order_month, count(distinct order_id) as orders,
    cast(sum(total) as decimal(18,2)) as revenue
  from fact_orders where order_date_utc is not null group by all)""", "fact_orders")

DISCOUNT_RATE_KPI = with_steps(f"""
select platform, order_month, gmv, discounts, {pct('discounts', 'gmv')} as discount_rate_pct,
  orders, discounted_orders, {pct('discounted_orders', 'orders')} as discounted_order_share_pct from (
  select platform, order_month, cast(sum(gross) as decimal(18,2)) as gmv, cast(sum(disc) as decimal(18,2)) as discounts,
    count(*) as orders, count(*) filter (where discounted) as discounted_orders
  from (select platform, strftime(order_date_utc, '%Y-%m') as order_month, order_id, sum(gross_sales) as gross,
          sum(discount_amount) as disc, bool_or(discount_amount > 0) as discounted
        from fact_orders where order_date_utc is not null group by all)
  group by all)""", "fact_orders")

SALES_BY_STATE = with_steps("""
select platform, strftime(order_date_utc, '%Y-%m') as order_month, state, count(*) as lines,
  count(distinct order_id) as orders, cast(sum(quantity) as bigint) as units, cast(sum(gross_sales) as decimal(18,2)) as gmv
from fact_orders where order_date_utc is not null group by all""", "fact_orders")

TOP_SKUS_BY_PERIOD = with_steps("""
select r.order_month, r.rank, r.product_id, c.product_name, r.revenue, r.units from (
  select *, cast(row_number() over (partition by order_month order by revenue desc nulls last, product_id) as integer) as rank
  from (select strftime(order_date_utc, '%Y-%m') as order_month, product_id,
          cast(sum(gross_sales) as decimal(18,2)) as revenue, cast(sum(quantity) as bigint) as units
        from fact_orders where product_id is not null and order_date_utc is not null group by all)
) r left join product_catalog c on r.product_id = c.product_id where r.rank <= 10""", "fact_orders")

REFUND_RATE_KPI = with_steps(f"""
select platform, orders, refunded_orders, {pct('refunded_orders', 'orders')} as refund_rate_pct from (
  select o.platform, count(*) as orders,
    count(*) filter (where o.refund or (o.platform = 'TikTok' and a.order_id is not null)) as refunded_orders
  from (select platform, order_id, bool_or(order_status in ('refunded', 'Cancelled')) as refund
        from fact_orders group by all) o
  left join (select distinct related_order_id as order_id from social_adjustments where adjustment_type = 'Refund') a
    on o.order_id = a.order_id
  group by o.platform)""", "fact_orders")

FEE_RATIO_KPI = with_steps(f"""
select platform, order_month, gmv, fees, case when n > 0 then {pct('fees', 'gmv')} end as fee_ratio_pct from (
  select platform, order_month, cast(sum(gmv) as decimal(18,2)) as gmv,
    cast(abs(coalesce(sum(fees), 0)) as decimal(18,2)) as fees, sum(n) as n
  from (
    select platform, strftime(order_date_utc, '%Y-%m') as order_month, gross_sales as gmv, null as fees, 1 as n
    from fact_orders where order_date_utc is not null
    union all select platform, strftime(order_date_utc, '%Y-%m'), null,
      platform_fee + fulfillment_fee + affiliate_commission, 0
    from fact_financials where order_date_utc is not null
  ) group by platform, order_month)""", "fact_orders", "fact_financials")

CHANNEL_MIX = with_steps(f"""
select order_month, platform, gmv, month_gmv, {pct('gmv', 'month_gmv')} as share_pct from (
  select order_month, platform, gmv, cast(sum(gmv) over (partition by order_month) as decimal(18,2)) as month_gmv
  from monthly)""", "monthly")

REPEAT_PURCHASE_RATE = with_steps(f"""
select quarter, customers, repeat_customers, {pct('repeat_customers', 'customers')} as repeat_rate_pct from (
  select quarter, count(*) as customers, count(*) filter (where n >= 2) as repeat_customers from (
    select year(order_date_utc) || '-Q' || quarter(order_date_utc) as quarter, customer_email,
      count(distinct order_id) as n
    from customer_lines group by all) group by quarter)""", "customer_lines")

CREATOR_ROI = with_steps(f"""
select *, cast({half_up('creator_gmv', 'commission')} as double) as roi from (
  select lower(regexp_replace(affiliate_creator, '^\\s+|\\s+$', '', 'g')) as creator,
    strftime(order_date_utc, '%Y-%m') as order_month, count(*) as orders,
    cast(sum(gross_sales) as decimal(18,2)) as creator_gmv,
    cast(abs(sum(affiliate_commission)) as decimal(18,2)) as commission
  from clean_social
  where lower(regexp_replace(affiliate_creator, '^\\s+|\\s+$', '', 'g')) <> ''
  group by all)""", "clean_social")

step("weekly", ("fact_orders",), """
select platform, cast(date_trunc('week', order_date_utc) as date) as week_start,
  cast(sum(gross_sales) as decimal(18,2)) as gmv
from fact_orders where order_date_utc is not null group by all""")

PERIOD_OVER_PERIOD = with_steps(f"""
select w.platform, w.week_start, w.gmv, p.gmv as prev_week_gmv, y.gmv as prev_year_gmv,
  {pct('w.gmv - p.gmv', 'p.gmv')} as wow_pct, {pct('w.gmv - y.gmv', 'y.gmv')} as yoy_pct
from weekly w
left join weekly p on p.platform = w.platform and p.week_start = w.week_start - 7
left join weekly y on y.platform = w.platform and y.week_start = w.week_start - 364""", "weekly")


STOREFRONT_PROCESSING_FEE = with_steps("""
select order_id, lines, order_total, processing_fee, cast(order_total + processing_fee as decimal(18,2)) as net_after_fee
from (select order_id, count(*) as lines, cast(sum(total) as decimal(18,2)) as order_total,
        cast(-round(cast(sum(total) as decimal(18,2)) * 0.029 + 0.30, 2) as decimal(18,2)) as processing_fee
      from clean_storefront where order_status = 'paid' group by order_id)""", "clean_storefront")

CONVERT_CURRENCY_DATED = f"""
select o.order_id, cast(o.d as date) as order_date, o.currency,
  case when o.currency = 'USD' then null else r.rate_date end as rate_date,
  case when o.currency = 'USD' then 1.0 else r.usd_per_unit end as rate,
  cast(round(cast(o.gross_sales as decimal(18,2)) * cast(case when o.currency = 'USD' then 1.0 else r.usd_per_unit end as decimal(18,8)), 2) as decimal(18,2)) as gross_usd,
  cast(round(cast(o.net_sales as decimal(18,2)) * cast(case when o.currency = 'USD' then 1.0 else r.usd_per_unit end as decimal(18,8)), 2) as decimal(18,2)) as net_usd,
  cast(round(cast(o.settlement_amount as decimal(18,2)) * cast(case when o.currency = 'USD' then 1.0 else r.usd_per_unit end as decimal(18,8)), 2) as decimal(18,2)) as settlement_usd
from (select *, {mdy('order_date')} as d from social_orders) o
left join lateral (
  select rate_date, usd_per_unit from (select distinct * from fx_rates) f
  where f.currency_code = o.currency and f.rate_date <= cast(o.d as date)
  order by rate_date desc limit 1) r on true
where o.d is not null"""

MARKETPLACE_DEDUP_LATEST = with_steps(f"""
select order_id, order_date_utc, order_status, sku, quantity, cast(item_price as decimal(18,2)) as item_price,
  count(*) over (partition by order_id) as duplicate_rows
from mp_typed
qualify row_number() over (partition by order_id order by {MARKETPLACE_ORDER_LATEST}) = 1""", "mp_typed")

# layered builds: row counts of the tables each layer writes

RAW_LANDING = "\nunion all\n".join(
    f"select '{n}' as table_name, count(*) as row_count from {n}" for n in
    ("storefront_orders", "marketplace_orders", "settlement_ledger", "social_orders", "social_adjustments"))

step("dim_customers", ("clean_storefront",), DIM_CUSTOMERS[DIM_CUSTOMERS.index("\nselect customer_email"):])
step("daily_sales_summary", ("fact_orders",), DAILY_SALES_SUMMARY[DAILY_SALES_SUMMARY.index("\nselect strftime"):])

SILVER_BUILD = with_steps("""
select 'dim_products' as table_name, count(*) as row_count from product_catalog
union all select 'dim_customers', count(*) from dim_customers
union all select 'fact_orders', count(*) from fact_orders
union all select 'fact_financials', count(*) from fact_financials""", "dim_customers", "fact_orders", "fact_financials")

GOLD_BUILD = with_steps("""
select 'daily_sales_summary' as table_name, count(*) as row_count from daily_sales_summary
union all select 'product_performance', count(*) from product_performance
union all select 'channel_analysis', count(*) from channel_analysis
union all select 'customer_cohort', count(*) from customer_cohort""",
    "daily_sales_summary", "product_performance", "channel_analysis", "customer_cohort")

WEEKLY_REFRESH = with_steps(
    "select 'raw' as layer, * from (" + RAW_LANDING + ")\nunion all select 'silver', * from (" +
    SILVER_BUILD[SILVER_BUILD.index("\nselect 'dim_products'"):] + ")\nunion all select 'gold', * from (" +
    GOLD_BUILD[GOLD_BUILD.index("\nselect 'daily_sales_summary'"):] + ")",
    "dim_customers", "fact_orders", "fact_financials", "daily_sales_summary", "product_performance",
    "channel_analysis", "customer_cohort")

TOP_SKUS_BY_QUARTER = with_steps("""
select r.order_quarter, r.rank, r.product_id, c.product_name, r.revenue, r.units from (
  select *, cast(row_number() over (partition by order_quarter order by revenue desc nulls last, product_id) as integer) as rank
  from (select year(order_date_utc) || '-Q' || quarter(order_date_utc) as order_quarter, product_id,
          cast(sum(gross_sales) as decimal(18,2)) as revenue, cast(sum(quantity) as bigint) as units
        from fact_orders where product_id is not null and order_date_utc is not null group by all)
) r left join product_catalog c on r.product_id = c.product_id where r.rank <= 10""", "fact_orders")

REFUND_RATE_BY_PRODUCT = with_steps(f"""
select platform, product_id, orders, refunded_orders, {pct('refunded_orders', 'orders')} as refund_rate_pct from (
  select o.platform, o.product_id, count(*) as orders,
    count(*) filter (where o.refund or (o.platform = 'TikTok' and a.order_id is not null)) as refunded_orders
  from (select platform, product_id, order_id, bool_or(order_status in ('refunded', 'Cancelled')) as refund
        from fact_orders where product_id is not null group by all) o
  left join (select distinct related_order_id as order_id from social_adjustments where adjustment_type = 'Refund') a
    on o.order_id = a.order_id
  group by o.platform, o.product_id)""", "fact_orders")

REFUND_RATE_BY_MONTH = with_steps(f"""
select platform, order_month, orders, refunded_orders, {pct('refunded_orders', 'orders')} as refund_rate_pct from (
  select o.platform, o.order_month, count(*) as orders,
    count(*) filter (where o.refund or (o.platform = 'TikTok' and a.order_id is not null)) as refunded_orders
  from (select platform, strftime(order_date_utc, '%Y-%m') as order_month, order_id,
          bool_or(order_status in ('refunded', 'Cancelled')) as refund
        from fact_orders group by all) o
  left join (select distinct related_order_id as order_id from social_adjustments where adjustment_type = 'Refund') a
    on o.order_id = a.order_id
  group by o.platform, o.order_month)""", "fact_orders")

CREATOR_MONTHLY_LEADERBOARD = with_steps(f"""
select order_month, rank, creator, orders, creator_gmv, social_orders, social_gmv,
  {pct('creator_gmv', 'social_gmv')} as share_pct
from (
  select *, cast(row_number() over (partition by order_month order by creator_gmv desc nulls last, creator) as integer) as rank
  from (
    select order_month, creator, count(*) as orders, cast(sum(gross_sales) as decimal(18,2)) as creator_gmv,
      cast(sum(count(*)) over (partition by order_month) as bigint) as social_orders,
      cast(sum(sum(gross_sales)) over (partition by order_month) as decimal(18,2)) as social_gmv
    from (select strftime(order_date_utc, '%Y-%m') as order_month, gross_sales,
            nullif(lower(regexp_replace(affiliate_creator, '^\\s+|\\s+$', '', 'g')), '') as creator
          from clean_social where order_date_utc is not null)
    group by order_month, creator)
  where creator is not null)
where rank <= 10""", "clean_social")

DASHBOARD_CUBE = f"""
with fact_orders as ({FACT_ORDERS}),
lines as (
  select strftime(o.order_date_utc, '%Y-%m') as month, o.platform, coalesce(p.category, 'unmapped') as category, o.order_id,
    nullif(o.customer_email, 'unknown') as customer_email, o.quantity, o.gross_sales
  from fact_orders o left join product_catalog p on o.product_id = p.product_id
  where o.order_date_utc is not null),
levels as (
  select unnest([month, month[:4] || '-Q' || cast(ceil(cast(month[6:] as integer) / 3) as integer), month[:4], 'all']) as period, *
  from lines)
select period, p as platform, c as category, count(*) as lines, count(distinct (platform, order_id)) as orders,
  count(distinct customer_email) as customers, cast(sum(quantity) as bigint) as units, cast(sum(gross_sales) as decimal(18,2)) as gmv
from (select *, unnest([platform, 'all']) as p from levels) a, lateral (select unnest([a.category, 'all']) as c) b
group by 1, 2, 3
"""

PRODUCT_EARNINGS = with_steps("""
select platform, product_id, cast(sum(revenue) as decimal(18,2)) as revenue, sum(fees) as fees,
  cast(sum(refunds) as decimal(18,2)) as refunds, cast(sum(revenue) - sum(refunds) as double) + sum(fees) as earnings,
  100 * (cast(sum(revenue) - sum(refunds) as double) + sum(fees)) / nullif(cast(sum(revenue) as double), 0) as earnings_pct
from (
  select 'Shopify' as platform, product_id, revenue, case when order_status = 'refunded' then revenue else 0 end as refunds,
    case when order_status <> 'paid' then 0
      when paid = 0 then fee / lines else fee * cast(total as double) / cast(paid as double) end as fees
  from (
    select *, gross_sales - discount_amount + shipping as revenue,
      count(*) filter (where order_status = 'paid') over (partition by order_id) as lines,
      sum(total) filter (where order_status = 'paid') over (partition by order_id) as paid,
      -cast(round(cast(sum(total) filter (where order_status = 'paid') over (partition by order_id) as decimal(18,2)) * 0.029 + 0.30, 2)
        as double) as fee
    from clean_storefront)
  union all
  select 'Amazon', x.product_id, w.item_revenue + w.shipping_revenue, 0, cast(w.referral_fee + w.fba_fee as double)
  from settlement_wide w left join xw x on x.platform = 'Amazon' and x.sku = w.sku
  union all
  select 'TikTok', s.product_id, coalesce(s.net_sales, 0), -coalesce(a.refunds, 0),
    cast(coalesce(s.transaction_fee, 0) + coalesce(s.referral_fee, 0) + coalesce(s.affiliate_commission, 0) as double)
  from clean_social s left join (
    select order_id, max(refund_total + correction_total) as refunds from apply_adjustments group by order_id) a on a.order_id = s.order_id
) group by platform, product_id""", "xw", "clean_storefront", "settlement_wide", "clean_social", "apply_adjustments")

FEE_OVERCHARGES = with_steps("""
select *, cast(charged - allowed as decimal(18,2)) as excess from (
  select 'Amazon' as platform, order_id, 'referral' as fee,
    cast(-coalesce(sum(cast(amount as decimal(18,2))) filter (where amount_description = 'Commission'), 0) as decimal(18,2)) as charged,
    cast(round(coalesce(sum(cast(amount as decimal(18,2))) filter (where amount_description = 'Principal'), 0) * 0.15, 2)
      as decimal(18,2)) as allowed
  from settlement_ledger group by order_id
  union all
  select 'Amazon', l.order_id, 'fulfillment', l.charged, cast(m.units * 6.50 as decimal(18,2))
  from (select order_id, cast(-sum(cast(amount as decimal(18,2))) as decimal(18,2)) as charged from settlement_ledger
        where amount_description = 'FBAPerUnitFulfillmentFee' group by order_id) l
  join (select order_id, sum(quantity) as units from marketplace_orders group by order_id) m on m.order_id = l.order_id
  union all select 'TikTok', order_id, 'transaction', -transaction_fee, cast(round(net_sales * 0.02, 2) as decimal(18,2)) from clean_social
  union all select 'TikTok', order_id, 'referral', -referral_fee, cast(round(net_sales * 0.05, 2) as decimal(18,2)) from clean_social
  union all select 'TikTok', order_id, 'creator', -affiliate_commission, cast(round(net_sales * 0.20, 2) as decimal(18,2)) from clean_social
) where charged - allowed > 0.01""", "clean_social")

SKU_MAPPING_PROPOSALS = with_steps(f"""
select platform, raw_sku, proposed_product_id, count(*) as line_count, cast(sum(gross_sales) as decimal(18,2)) as gross_sales,
  {half_up("100 * count(*)", "any_value(all_lines)", out="double")} as share_pct
from (
  select *, count(*) over (partition by platform, raw_sku) as all_lines, (
    select arg_min(c.product_id, (-length(c.product_name), c.product_id)) from product_catalog c
    where contains(lower(lines.product_name), lower(c.product_name))) as proposed_product_id
  from (
    select 'Shopify' as platform, raw_sku, product_name, gross_sales from clean_storefront where product_id is null
    union all select 'Amazon', sku, product_name, item_price from clean_marketplace where product_id is null
    union all select 'TikTok', raw_sku, product_name, gross_sales from clean_social where product_id is null) lines
) group by platform, raw_sku, proposed_product_id""", "clean_storefront", "clean_marketplace", "clean_social")
