"""DuckDB statements of the campaign reports, the workbook findings and the table jobs."""

from shoplytics.plans.campaigns_sql import (
    CONVERSION_CTE,
    FULL_BASE,
    PARSE_DATE,
    PROMO_BASE,
    _period_sales_cte,
)
from shoplytics.plans.customers_sql import TAGGED_CTE
from shoplytics.plans.orders_sql import TRANSACTION_MASTER_SQL, with_ctes

CONVERTED_CTE = """
converted AS (
    SELECT order_name, line_no, email, sku, quantity, revenue, day, list_sort(list(DISTINCT campaign)) AS campaigns
    FROM conv GROUP BY order_name, line_no, email, sku, quantity, revenue, day
)"""

CAMPAIGN_SCORECARD_SQL = with_ctes(
    FULL_BASE + [CONVERSION_CTE, CONVERTED_CTE],
    """SELECT s.campaign, s.start_date, s.end_date, s.live_days,
              CAST(coalesce((SELECT count(DISTINCT sku) FROM calendar c WHERE c.campaign = s.campaign), 0) AS BIGINT) AS skus,
              CAST(coalesce((SELECT count(*) FROM audience a WHERE a.campaign = s.campaign), 0) AS BIGINT) AS recipients,
              CAST(coalesce((SELECT sum(quantity) FROM conv v WHERE v.campaign = s.campaign), 0) AS BIGINT) AS converted_units,
              CAST(coalesce((SELECT count(DISTINCT trim(email)) FROM converted x WHERE list_contains(x.campaigns, s.campaign)), 0) AS BIGINT) AS converted_buyers
       FROM schedule s""",
)

CAMPAIGN_RESPONSE_RATES_SQL = (
    "WITH "
    + ",".join(FULL_BASE + [CONVERSION_CTE, CONVERTED_CTE])
    + """,
responders AS (SELECT DISTINCT u.c AS campaign, trim(x.email) AS email FROM converted x, LATERAL unnest(x.campaigns) AS u(c))
SELECT a.campaign, count(*) AS recipients, count(r.email) AS responders,
       CAST(count(r.email) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate
FROM audience a LEFT JOIN responders r USING (campaign, email)
WHERE a.campaign IN (SELECT campaign FROM calendar)
GROUP BY a.campaign"""
)

CAMPAIGN_LIVE_SALES_SQL = (
    "WITH "
    + ",".join(PROMO_BASE)
    + """
SELECT c.campaign, c.day, c.day_index, CAST(coalesce(sum(s.units), 0) AS BIGINT) AS units,
       coalesce(sum(s.revenue), 0.0) AS revenue
FROM calendar c LEFT JOIN sku_daily s ON s.sku = c.sku AND s.day = c.day
GROUP BY c.campaign, c.day, c.day_index"""
)

RECIPIENT_UPLIFT_SQL = (
    "WITH "
    + ",".join(FULL_BASE)
    + """,
customers AS (SELECT DISTINCT trim(email) AS email FROM tm WHERE email IS NOT NULL),
camps AS (SELECT DISTINCT campaign FROM calendar),
buyers AS (
    SELECT DISTINCT c.campaign, trim(t.email) AS email
    FROM tm t JOIN (SELECT DISTINCT campaign, sku, day FROM calendar) c
      ON c.sku = t.sku AND c.day = CAST(t.created_at AS DATE)
    WHERE t.email IS NOT NULL
),
listed AS (SELECT a.campaign, a.email FROM audience a JOIN customers USING (email)),
per AS (
    SELECT k.campaign,
           (SELECT count(*) FROM listed l WHERE l.campaign = k.campaign) AS recipients,
           (SELECT count(*) FROM buyers b WHERE b.campaign = k.campaign
               AND EXISTS (SELECT 1 FROM listed l WHERE l.campaign = b.campaign AND l.email = b.email)) AS recipient_buyers,
           (SELECT count(*) FROM buyers b WHERE b.campaign = k.campaign) AS all_buyers
    FROM camps k
)
SELECT campaign, CAST(recipients AS BIGINT) AS recipients, CAST(recipient_buyers AS BIGINT) AS recipient_buyers,
       CASE WHEN recipients <> 0 THEN CAST(recipient_buyers AS DOUBLE) / CAST(recipients AS DOUBLE) END AS recipient_rate,
       CAST((SELECT count(*) FROM customers) - recipients AS BIGINT) AS others,
       CAST(all_buyers - recipient_buyers AS BIGINT) AS other_buyers,
       CASE WHEN (SELECT count(*) FROM customers) - recipients <> 0
            THEN CAST(all_buyers - recipient_buyers AS DOUBLE) / CAST((SELECT count(*) FROM customers) - recipients AS DOUBLE) END AS other_rate
FROM per"""
)

PROMO_LIFT_BY_CATEGORY_SQL = (
    "WITH "
    + ",".join(PROMO_BASE + [_period_sales_cte(7, False)])
    + """,
pooled AS (
    SELECT ps.campaign, p.h1, count(DISTINCT ps.sku) AS skus,
           coalesce(sum(units) FILTER (WHERE period = 'PRE'), 0) AS pre_u,
           coalesce(sum(units) FILTER (WHERE period = 'DURING'), 0) AS dur_u,
           coalesce(sum(units) FILTER (WHERE period = 'POST'), 0) AS post_u,
           coalesce(sum(revenue) FILTER (WHERE period = 'PRE'), 0.0) AS pre_r,
           coalesce(sum(revenue) FILTER (WHERE period = 'DURING'), 0.0) AS dur_r,
           coalesce(sum(revenue) FILTER (WHERE period = 'POST'), 0.0) AS post_r
    FROM period_sales ps JOIN products p USING (sku) GROUP BY ps.campaign, p.h1
),
daily AS (
    SELECT campaign, h1, skus,
           CAST(pre_u AS DOUBLE) / 7.0 AS pre_daily_qty, CAST(dur_u AS DOUBLE) / CAST(s.live_days AS DOUBLE) AS during_daily_qty,
           CAST(post_u AS DOUBLE) / 7.0 AS post_daily_qty,
           pre_r / 7.0 AS pre_daily_rev, dur_r / CAST(s.live_days AS DOUBLE) AS during_daily_rev, post_r / 7.0 AS post_daily_rev
    FROM pooled JOIN schedule s USING (campaign)
)
SELECT campaign, h1, CAST(skus AS BIGINT) AS skus, pre_daily_qty, during_daily_qty, post_daily_qty,
       CASE WHEN pre_daily_qty + post_daily_qty <= 0 THEN 0.0
            ELSE during_daily_qty / ((pre_daily_qty + post_daily_qty) / 2.0) - 1.0 END AS qty_lift,
       pre_daily_rev, during_daily_rev, post_daily_rev,
       CASE WHEN pre_daily_qty + post_daily_qty <= 0 THEN 0.0
            WHEN pre_daily_rev + post_daily_rev = 0 THEN NULL
            ELSE during_daily_rev / ((pre_daily_rev + post_daily_rev) / 2.0) - 1.0 END AS rev_lift
FROM daily"""
)

CAMPAIGN_WORKBOOK_INGEST_SQL = f"""
WITH parsed AS (
    SELECT event, trim(event) AS campaign, {PARSE_DATE.format(c='start_date')} AS s, {PARSE_DATE.format(c='end_date')} AS e
    FROM campaigns
),
known AS (SELECT DISTINCT campaign FROM parsed WHERE campaign IS NOT NULL),
findings AS (
    SELECT 'campaigns' AS sheet, event AS item, 'no_start' AS problem FROM parsed WHERE s IS NULL
    UNION ALL SELECT 'campaigns', event, 'end_defaulted' FROM parsed WHERE s IS NOT NULL AND e IS NULL
    UNION ALL SELECT 'campaigns', event, 'reversed' FROM parsed WHERE e < s
    UNION ALL SELECT 'campaigns', event, 'repeated_name' FROM parsed
        WHERE campaign IN (SELECT campaign FROM parsed WHERE campaign IS NOT NULL GROUP BY campaign HAVING count(*) > 1)
    UNION ALL SELECT 'campaign_audience', list_name, 'list_without_campaign' FROM campaign_audience
        WHERE trim(list_name) IS NULL OR trim(list_name) NOT IN (SELECT campaign FROM known)
    UNION ALL SELECT 'campaign_products', coalesce(event_name, ''), 'blank_sku' FROM campaign_products
        WHERE product_sku IS NULL OR trim(product_sku) = ''
    UNION ALL SELECT 'campaign_products', coalesce(event_name, ''), 'unknown_campaign' FROM campaign_products
        WHERE event_name IS NULL OR trim(event_name) = '' OR trim(event_name) NOT IN (SELECT campaign FROM known)
)
SELECT DISTINCT sheet, item, problem FROM findings"""

MASTER_TABLES_REFRESH_SQL = (
    "WITH "
    + ",".join(FULL_BASE + [CONVERSION_CTE, TAGGED_CTE])
    + """
SELECT 'transaction_master' AS table_name, count(*) AS row_count FROM tm
UNION ALL SELECT 'campaign_calendar', count(*) FROM calendar
UNION ALL SELECT 'tag_sales', count(*) FROM tagged
UNION ALL SELECT 'campaign_conversions', count(*) FROM (SELECT DISTINCT campaign, code, sku FROM conv)"""
)

ORACLE_SQL = {
    "campaign_scorecard": CAMPAIGN_SCORECARD_SQL,
    "campaign_response_rates": CAMPAIGN_RESPONSE_RATES_SQL,
    "campaign_live_sales": CAMPAIGN_LIVE_SALES_SQL,
    "recipient_uplift": RECIPIENT_UPLIFT_SQL,
    "promo_lift_by_category": PROMO_LIFT_BY_CATEGORY_SQL,
    "campaign_workbook_ingest": CAMPAIGN_WORKBOOK_INGEST_SQL,
    "transaction_master_upsert": TRANSACTION_MASTER_SQL,
    "master_tables_refresh": MASTER_TABLES_REFRESH_SQL,
}
