"""Runnable jobs: each takes a Spark session and the folder holding the shop's tables.

``Shop`` wires the plans together once per job, so a derived table used in
several places (the transaction master, the campaign calendar) is one
DataFrame and Spark reuses its exchanges within a plan. Every job function
has the signature ``(spark, tables_dir) -> DataFrame``. Jobs that make a master
table also publish it in the session's catalog, under the job's name unless
they say otherwise, and return the published rows.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.plans import (
    attribution,
    baskets,
    books,
    campaigns,
    customers,
    effects,
    extracts,
    forecasts,
    orders,
    prices,
    products,
    promotions,
    quality,
    recommendations,
    refunds,
    timeseries,
    upsert,
)
from shoplytics.sources.schemas import ADDRESS_COLUMNS
from shoplytics.sources.sinks import fresh_folder, publish_table, write_table
from shoplytics.sources.tables import ShopTables

# Fixed parameters of the standard reports.
OVERLAP_RANGE = ("2022-06-01", "2022-08-31")
REFERENCE_BASELINE_DAYS = 8
UPSERT_CUT = "2023-07-01 00:00:00"
MISSED = ("2022-06-01 00:00:00", "2022-09-01 00:00:00")
FORECAST_FROM = dt.date(2023, 12, 3)
REPEAT_FROM = dt.date(2023, 9, 30)
HOME_CURRENCY = "USD"


class Shop:
    """Derived tables of one shop, built lazily from its input tables.

    With ``store_tm``, the transaction master is written once to a fresh
    folder under the session's checkpoint folder and read back. Jobs that
    read it several times (with different column sets, so Spark cannot reuse
    one exchange) then scan a stored table instead of re-shuffling the
    export for every use, and a lost executor re-reads files instead of
    recomputing the export's window. With ``store_lines``, the same is done
    with the current order lines: what was bought, the addresses and the
    order's header.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, store_tm: bool = False, store_lines: bool = False):
        self.spark = spark
        self.tables = ShopTables(spark, tables_dir)
        self.store_tm = store_tm
        self.store_lines = store_lines

    def _stored(self, df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_folder(self.spark, purpose)
        write_table(df, path)
        return self.spark.read.parquet(path)

    # --- orders -------------------------------------------------------
    @cached_property
    def hot(self) -> DataFrame | None:
        return orders.hot_orders(self.tables.order_lines)

    @cached_property
    def current(self) -> DataFrame:
        return self.fields if self.store_lines else orders.current_order_lines(self.tables.order_lines, self.hot)

    @cached_property
    def fields(self) -> DataFrame:
        if not self.store_lines:
            return orders.order_fields(self.current, self.hot)
        lines = orders.order_fields(orders.current_order_lines(self.tables.order_lines, self.hot), self.hot)
        return self._stored(lines.select(*orders.LINE_COLUMNS, *ADDRESS_COLUMNS, "_h", "_order_gross"), "current-lines")

    @cached_property
    def headers(self) -> DataFrame:
        return orders.order_headers(self.fields)

    @cached_property
    def allocated(self) -> DataFrame:
        return orders.allocate(self.fields, self.tables.staff_rules)

    @cached_property
    def tm(self) -> DataFrame:
        tm = orders.transaction_master_from(self.allocated)
        return self._stored(tm, "transaction-master") if self.store_tm else tm

    # --- products -----------------------------------------------------
    # Dimension tables are plain plans over the current files; Spark chooses
    # how to join them from their real sizes.
    @cached_property
    def products(self) -> DataFrame:
        return products.product_master(self.current)

    # --- campaigns ----------------------------------------------------
    @cached_property
    def schedule(self) -> DataFrame:
        return campaigns.campaign_schedule(self.tables.campaigns)

    @cached_property
    def days(self) -> DataFrame:
        return campaigns.campaign_days(self.schedule)

    @cached_property
    def audience(self) -> DataFrame:
        return campaigns.campaign_audience_long(self.tables.campaign_audience)

    @cached_property
    def scope(self) -> DataFrame:
        return campaigns.campaign_scope(self.tables.campaign_products, self.products)

    @cached_property
    def calendar(self) -> DataFrame:
        return campaigns.campaign_calendar(self.schedule, self.days, self.scope, self.audience)

    @cached_property
    def day_campaigns(self) -> DataFrame:
        return campaigns.sku_day_campaigns(self.calendar)

    @cached_property
    def tagged(self) -> DataFrame:
        return attribution.tag_sales(self.tm, self.day_campaigns)

    @cached_property
    def conversions_pairs(self) -> DataFrame:
        return attribution.converting_lines(self.tm, self.calendar, self.audience)

    @cached_property
    def conversions(self) -> DataFrame:
        return attribution.campaign_conversions(self.conversions_pairs)

    @cached_property
    def converted(self) -> DataFrame:
        return attribution.converted_lines(self.conversions_pairs)

    @cached_property
    def sku_daily(self) -> DataFrame:
        return promotions.sku_daily_sales(self.tm)

    def period_sales(self, days: int = promotions.BASELINE_DAYS, discount_scope: str = "period") -> DataFrame:
        return promotions.period_sales(self.calendar, self.schedule, self.tm, self.day_campaigns, days, discount_scope)

    # --- customers ----------------------------------------------------
    @cached_property
    def stats(self) -> DataFrame:
        return customers.customer_stats(self.tm, self.products)

    @cached_property
    def customer_master(self) -> DataFrame:
        return customers.customer_master(self.current, self.tm, self.stats, self.headers)

    # --- baskets ------------------------------------------------------
    @cached_property
    def rules(self) -> DataFrame:
        return baskets.basket_rules(self.tm, self.products, "h1")

    @cached_property
    def gaps(self) -> DataFrame:
        return baskets.cross_sell_gaps(
            baskets.strong_rules(self.rules), self.tm, self.products, self.stats, self.customer_master
        )


# --- order jobs -----------------------------------------------------------
def order_export_ingest(spark, tables_dir):
    """Each order's latest export, each distinct row once, all 43 columns; published as ``current_order_lines``."""
    return publish_table(Shop(spark, tables_dir).current, "current_order_lines")


def order_headers(spark, tables_dir):
    """One header per order with the default code, shipping method and discount."""
    return Shop(spark, tables_dir).headers


def line_allocations(spark, tables_dir):
    """Discount, tax and shipping shared over order lines, before customer filters."""
    return orders.line_allocations(Shop(spark, tables_dir).allocated)


def staff_lines(spark, tables_dir):
    """Order lines of internal and test accounts with the matching rule."""
    return orders.staff_lines(Shop(spark, tables_dir).allocated)


def transaction_master(spark, tables_dir):
    """The transaction master."""
    return publish_table(Shop(spark, tables_dir).tm, "transaction_master")


def headerless_orders(spark, tables_dir):
    """Orders whose latest export has no header row."""
    return orders.headerless_orders(Shop(spark, tables_dir).current)


def sku_net_revenue(spark, tables_dir):
    """Net revenue per SKU."""
    return orders.sku_net_revenue(Shop(spark, tables_dir).tm)


def export_quality_report(spark, tables_dir):
    """Data-quality problem counts of the export."""
    return quality.export_quality_report(Shop(spark, tables_dir).tables.order_lines)


def export_batch_summary(spark, tables_dir):
    """Rows, orders, new and re-exported orders and late rows per export batch."""
    return quality.export_batch_summary(Shop(spark, tables_dir).tables.order_lines)


def transaction_master_upsert(spark, tables_dir, cut: str = UPSERT_CUT):
    """The transaction master of the exports before ``cut``, into which the later ones are merged.

    They are merged twice, as happens when a nightly load is repeated; the second time changes nothing.
    """
    tables = ShopTables(spark, tables_dir)
    late = F.col("exported_at") >= F.lit(cut).cast("timestamp_ntz")
    master = upsert.StoredMaster(spark, fresh_folder(spark, "transaction-master-upsert"), tables.staff_rules)
    master.merge(tables.order_lines.where(~late))
    master.merge(tables.order_lines.where(late))
    master.merge(tables.order_lines.where(late))
    return master.read()


def missed_batch_backfill(spark, tables_dir, since: str = MISSED[0], until: str = MISSED[1]):
    """The transaction master after the exports from ``since`` to before ``until`` were merged later than all others."""
    tables = ShopTables(spark, tables_dir)
    missed = (F.col("exported_at") >= F.lit(since).cast("timestamp_ntz")) & (F.col("exported_at") < F.lit(until).cast("timestamp_ntz"))
    master = upsert.StoredMaster(spark, fresh_folder(spark, "missed-batch-backfill"), tables.staff_rules)
    master.merge(tables.order_lines.where(~missed))
    master.merge(tables.order_lines.where(missed))
    return master.read()


# --- product jobs ---------------------------------------------------------
def line_name_categories(spark, tables_dir):
    """Category and family of every product title."""
    return products.line_name_categories(Shop(spark, tables_dir).tables.order_lines)


def product_master(spark, tables_dir):
    """The product master."""
    return publish_table(Shop(spark, tables_dir).products, "product_master")


def sku_name_conflicts(spark, tables_dir):
    """SKUs sold under more than one title."""
    return products.sku_name_conflicts(Shop(spark, tables_dir).current)


# --- campaign jobs --------------------------------------------------------
def campaign_workbook_ingest(spark, tables_dir):
    """Rows of the campaign workbook that the campaign jobs reject or repair."""
    t = Shop(spark, tables_dir).tables
    return campaigns.workbook_findings(t.campaigns, t.campaign_audience, t.campaign_products)


def campaign_schedule(spark, tables_dir):
    """One clean row per campaign."""
    return Shop(spark, tables_dir).schedule


def campaign_days(spark, tables_dir):
    """Live days of each campaign."""
    return Shop(spark, tables_dir).days


def campaign_audience_long(spark, tables_dir):
    """One row per campaign and recipient."""
    return Shop(spark, tables_dir).audience


def campaign_scope(spark, tables_dir):
    """Campaign x SKU pairs promoted."""
    return Shop(spark, tables_dir).scope


def campaign_targets(spark, tables_dir):
    """The verbose campaign master: day x recipient x SKU."""
    shop = Shop(spark, tables_dir)
    return publish_table(campaigns.campaign_targets(shop.schedule, shop.days, shop.scope, shop.audience), "campaign_targets")


def campaign_calendar(spark, tables_dir):
    """The concise campaign master: day x SKU with recipient count."""
    return publish_table(Shop(spark, tables_dir).calendar, "campaign_calendar")


def sku_day_campaigns(spark, tables_dir):
    """Sorted campaigns live per SKU and day."""
    return Shop(spark, tables_dir).day_campaigns


def overlapping_campaigns(spark, tables_dir, lo: str = OVERLAP_RANGE[0], hi: str = OVERLAP_RANGE[1], sku=None):
    """Campaigns live on any day of a date range."""
    return campaigns.overlapping_campaigns(Shop(spark, tables_dir).calendar, lo, hi, sku)


def campaign_overlaps(spark, tables_dir):
    """Pairs of campaigns promoting the same SKU on the same day."""
    return campaigns.campaign_overlaps(Shop(spark, tables_dir).day_campaigns)


# --- attribution jobs -----------------------------------------------------
def tag_sales(spark, tables_dir):
    """Every sale tagged with its live campaigns."""
    return publish_table(Shop(spark, tables_dir).tagged, "tag_sales")


def campaign_conversions(spark, tables_dir):
    """Units bought by recipients per campaign, code and SKU."""
    return publish_table(Shop(spark, tables_dir).conversions, "campaign_conversions")


def converted_lines(spark, tables_dir):
    """Sales converting for at least one campaign."""
    return Shop(spark, tables_dir).converted


def campaign_scorecard(spark, tables_dir):
    """One line per campaign with reach and conversions."""
    shop = Shop(spark, tables_dir, store_tm=True)
    return attribution.campaign_scorecard(shop.schedule, shop.calendar, shop.audience, shop.conversions, shop.converted)


def campaign_response_rates(spark, tables_dir):
    """Share of recipients who bought."""
    shop = Shop(spark, tables_dir)
    return attribution.campaign_response_rates(shop.calendar, shop.audience, shop.converted)


def campaign_live_sales(spark, tables_dir):
    """Daily sales of promoted SKUs over each campaign's live days."""
    shop = Shop(spark, tables_dir)
    return attribution.campaign_live_sales(shop.calendar, shop.sku_daily)


def recipient_uplift(spark, tables_dir):
    """Purchase rate of recipients versus other customers."""
    shop = Shop(spark, tables_dir, store_tm=True)
    return attribution.recipient_uplift(shop.tm, shop.calendar, shop.audience)


def code_redemptions(spark, tables_dir):
    """Promo code use inside and outside each campaign."""
    shop = Shop(spark, tables_dir)
    return attribution.code_redemptions(shop.headers, shop.schedule)


# --- promotion jobs -------------------------------------------------------
def date_spine(spark, tables_dir):
    """Every day of the sales period."""
    return timeseries.sales_date_spine(Shop(spark, tables_dir).tm)


def period_bounds(spark, tables_dir):
    """PRE, DURING and POST periods of each campaign."""
    return promotions.period_bounds(Shop(spark, tables_dir).schedule)


def period_sales(spark, tables_dir):
    """Sales, discount depth and overlaps per campaign, SKU and period."""
    return Shop(spark, tables_dir, store_tm=True).period_sales()


def discount_depth(spark, tables_dir):
    """Exact 90th-percentile discount depth per SKU."""
    return promotions.discount_depth(Shop(spark, tables_dir, store_tm=True).tm)


def approx_discount_depth(spark, tables_dir):
    """Approximate 90th-percentile discount depth per SKU."""
    return promotions.approx_discount_depth(Shop(spark, tables_dir).tm)


def sku_daily_sales(spark, tables_dir):
    """Units and revenue per SKU and day."""
    return Shop(spark, tables_dir).sku_daily


def promo_lift(spark, tables_dir):
    """Promotion lift per campaign and SKU."""
    shop = Shop(spark, tables_dir, store_tm=True)
    return publish_table(promotions.promo_lift(shop.period_sales(), shop.schedule), "promo_lift")


def promo_lift_reference(spark, tables_dir):
    """Promotion lift with eight-day baselines over seven and whole-history discount depth."""
    shop = Shop(spark, tables_dir, store_tm=True)
    ps = shop.period_sales(days=REFERENCE_BASELINE_DAYS, discount_scope="history")
    return promotions.promo_lift(ps, shop.schedule, baseline_divisor=promotions.BASELINE_DAYS)


def promo_lift_by_category(spark, tables_dir):
    """Promotion lift per campaign and category."""
    shop = Shop(spark, tables_dir, store_tm=True)
    return promotions.promo_lift_by_category(shop.period_sales(), shop.products, shop.schedule)


# --- customer jobs --------------------------------------------------------
def customer_stats(spark, tables_dir):
    """Orders, last purchase and orders per category per customer."""
    return Shop(spark, tables_dir).stats


def customer_master(spark, tables_dir):
    """The customer master."""
    return publish_table(Shop(spark, tables_dir, store_lines=True).customer_master, "customer_master")


def identity_conflicts(spark, tables_dir):
    """Emails with several billing names."""
    return customers.identity_conflicts(Shop(spark, tables_dir).current)


def shared_billing_names(spark, tables_dir):
    """Billing names with several emails."""
    return customers.shared_billing_names(Shop(spark, tables_dir).current)


def identity_clusters(spark, tables_dir):
    """Emails grouped into people."""
    return customers.identity_clusters(Shop(spark, tables_dir).current)


# --- basket jobs ----------------------------------------------------------
def basket_rules(spark, tables_dir):
    """Co-purchase rules between categories."""
    return publish_table(Shop(spark, tables_dir).rules, "basket_rules")


def basket_rules_family(spark, tables_dir):
    """Co-purchase rules between families."""
    shop = Shop(spark, tables_dir)
    return baskets.basket_rules(shop.tm, shop.products, "h0")


def basket_rules_sku(spark, tables_dir):
    """Co-purchase rules between SKUs."""
    shop = Shop(spark, tables_dir)
    return baskets.basket_rules(shop.tm, shop.products, "sku")


def strong_rules(spark, tables_dir):
    """Category rules strong enough to drive offers."""
    return baskets.strong_rules(Shop(spark, tables_dir).rules)


def cross_sell_gaps(spark, tables_dir):
    """Cross-sell offers; the category rules behind them are published as ``basket_rules``."""
    shop = Shop(spark, tables_dir, store_tm=True, store_lines=True)
    shop.rules = publish_table(shop.rules, "basket_rules")
    return publish_table(shop.gaps, "cross_sell_gaps")


def offers_by_province(spark, tables_dir):
    """Cross-sell offers per province and offered category."""
    return baskets.offers_by_province(Shop(spark, tables_dir, store_tm=True, store_lines=True).gaps)


def frequent_category_sets(spark, tables_dir):
    """Category sets bought together in at least one percent of retail orders."""
    shop = Shop(spark, tables_dir)
    return baskets.frequent_category_sets(shop.tm, shop.products)


# --- series jobs ----------------------------------------------------------
def daily_sales_series(spark, tables_dir):
    """Gap-free daily revenue with live campaign counts."""
    return publish_table(timeseries.daily_sales_series(Shop(spark, tables_dir, store_tm=True).tagged), "daily_sales_series")


def tagged_revenue_share(spark, tables_dir):
    """Daily revenue with and without a live campaign."""
    return timeseries.tagged_revenue_share(Shop(spark, tables_dir).tagged)


def approx_daily_buyers(spark, tables_dir):
    """Approximate distinct buyers per day."""
    return timeseries.approx_daily_buyers(Shop(spark, tables_dir).tm)


def monthly_category_revenue(spark, tables_dir):
    """Monthly sales per family and category."""
    shop = Shop(spark, tables_dir)
    return timeseries.monthly_category_revenue(shop.tm, shop.products)


# --- master tables --------------------------------------------------------
def master_tables_refresh(spark, tables_dir):
    """Publish the transaction master, concise calendar, tagged sales and conversions.

    Each replaces its earlier version. Returns one row per table with its row
    count, read back from what was written.
    """
    from shoplytics.plans.refresh import refresh_master_tables

    shop = Shop(spark, tables_dir, store_tm=True)
    tables = {
        "transaction_master": shop.tm,
        "campaign_calendar": shop.calendar,
        "tag_sales": shop.tagged,
        "campaign_conversions": shop.conversions,
    }
    return refresh_master_tables(spark, tables)


def customer_cohorts(spark, tables_dir):
    """Monthly retention of customers grouped by the month of their first order."""
    return customers.customer_cohorts(Shop(spark, tables_dir).tm)


def order_status_history(spark, tables_dir):
    """When each order's payment and fulfilment status changed."""
    return orders.order_status_history(ShopTables(spark, tables_dir).order_lines)


def staff_rule_impact(spark, tables_dir):
    """Lines, orders and revenue that each staff rule takes out."""
    shop = Shop(spark, tables_dir)
    path = fresh_folder(spark, "lines")
    write_table(orders.allocate(shop.fields).select("order_name", "line_no", "email", "h_shipping_street", "revenue"), path)
    return orders.staff_rule_impact(spark.read.parquet(path), shop.tables.staff_rules)


def sales_after_refunds(spark, tables_dir):
    """Sales net of refunds; refunds of no known sale are published as ``refunds_without_sale``."""
    shop = Shop(spark, tables_dir, store_tm=True)
    publish_table(refunds.refunds_without_sale(shop.tm, shop.tables.refunds), "refunds_without_sale")
    return refunds.sales_after_refunds(shop.tm, shop.tables.refunds)


def sku_price_changes(spark, tables_dir):
    """Sales in the week before and after each list price change."""
    shop = Shop(spark, tables_dir)
    return prices.sku_price_changes(shop.tables.price_list, shop.sku_daily, shop.day_campaigns)


def campaign_code_leakage(spark, tables_dir):
    """Orders that use a campaign's code without being on its recipient list."""
    shop = Shop(spark, tables_dir)
    return attribution.campaign_code_leakage(shop.headers, orders.header_emails(shop.fields), shop.schedule, shop.audience)


def campaign_return_on_spend(spark, tables_dir):
    """Revenue that each campaign brought for what it cost."""
    shop = Shop(spark, tables_dir, store_tm=True)
    lift = promotions.promo_lift(shop.period_sales(), shop.schedule)
    return attribution.campaign_return_on_spend(shop.tables.campaign_costs, shop.schedule, shop.converted, lift)


# --- forecasts --------------------------------------------------------------
def sku_demand_forecast(spark, tables_dir, cutoff: dt.date = FORECAST_FROM):
    """Expected and actual daily units per SKU over the four weeks after ``cutoff``."""
    shop = Shop(spark, tables_dir, store_tm=True)
    return forecasts.sku_demand_forecast(shop.tm, shop.days, shop.scope, cutoff)


def repeat_purchase_scores(spark, tables_dir, cutoff: dt.date = REPEAT_FROM):
    """Each customer's likelihood of another order in the 90 days after ``cutoff``, and whether there was one."""
    by_order = forecasts.customer_orders(Shop(spark, tables_dir).tm)
    path = fresh_folder(spark, "customer-orders")
    write_table(by_order, path)
    return forecasts.repeat_purchase_scores(spark.read.parquet(path), cutoff)


def sku_recommendations(spark, tables_dir, cutoff: dt.date = REPEAT_FROM):
    """Five products for each customer to buy next, and which of them they bought in the 90 days after ``cutoff``."""
    shop = Shop(spark, tables_dir)
    return recommendations.sku_recommendations(shop._stored(recommendations.customer_skus(shop.tm), "customer-skus"), cutoff)


def campaign_effects(spark, tables_dir):
    """Units that each campaign added to a SKU's sales per live day, apart from season and overlapping campaigns."""
    shop = Shop(spark, tables_dir, store_tm=True)
    return effects.campaign_effects(shop.tm, shop.calendar)


# --- books, prices and extracts ---------------------------------------------
def daily_cash_book(spark, tables_dir):
    """The cash book; what doesn't fit it is published as ``unbalanced_orders`` and ``refunds_of_unknown_orders``."""
    shop = Shop(spark, tables_dir)
    amounts = shop._stored(books.order_amounts(shop.current), "order-amounts")
    publish_table(books.unbalanced_orders(amounts), "unbalanced_orders")
    publish_table(books.refunds_of_unknown_orders(amounts, shop.tables.refunds), "refunds_of_unknown_orders")
    return books.daily_cash_book(amounts, shop.tables.refunds)


def realised_prices(spark, tables_dir, currency: str = HOME_CURRENCY):
    """What each list price brought; sales that had none are published as ``sales_without_list_price``."""
    shop = Shop(spark, tables_dir, store_tm=True)
    refunded = refunds.sales_after_refunds(shop.tm, shop.tables.refunds).select(*refunds.LINE, "refunded_amount")
    sales = shop.tm.where(F.col("currency") == currency).join(refunded, refunds.LINE)
    periods = prices.price_periods(shop.tables.price_list)
    publish_table(prices.sales_without_list_price(sales, periods), "sales_without_list_price")
    return prices.realised_prices(sales, periods)


def agency_sales_extract(spark, tables_dir, secret: bytes | None = None):
    """Tagged sales without anything that names a customer, published under the job's name.

    Keep the ``secret`` to give customers the same pseudonyms next time. Without
    one, each run makes up its own.
    """
    shop = Shop(spark, tables_dir, store_tm=True)
    extract = extracts.agency_sales_extract(shop.tagged, shop.current, secret or secrets.token_bytes(32))
    return publish_table(extract, "agency_sales_extract")
