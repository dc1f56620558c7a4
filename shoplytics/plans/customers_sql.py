"""DuckDB statements of what the customer, basket and series jobs return."""

from shoplytics.functions.categories import CATEGORIES
from shoplytics.plans.campaigns_sql import FULL_BASE
from shoplytics.plans.orders_sql import CURRENT_LINES_CTE, PRODUCTS_CTE, TM_BASE, with_ctes
from shoplytics.sources.schemas import ADDRESS_COLUMNS

BASE = TM_BASE + [PRODUCTS_CTE]

STATS_CTE = (
    """
stats AS (
    SELECT email, count(DISTINCT order_name) AS orders, max(created_at) AS last_purchase, """
    + ", ".join(
        f"count(DISTINCT order_name) FILTER (WHERE h1 = '{c}') AS orders_{c.lower()}" for c in CATEGORIES
    )
    + """
    FROM tm JOIN products USING (sku) GROUP BY email
)"""
)

RETAIL_CTE = """
retail AS (SELECT DISTINCT order_name FROM tm WHERE wholesale = 0 AND free = 0)"""

MASTER_CTE = (
    """
retail_rows AS (
    SELECT * FROM current_lines WHERE email IS NOT NULL AND order_name IN (SELECT order_name FROM retail)
),
profile AS (
    SELECT email, """
    + ", ".join(
        f"arg_min({c}, (created_at, order_name, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in ADDRESS_COLUMNS
    )
    + """
    FROM retail_rows GROUP BY email
),
spend AS (
    SELECT o.email, CAST(sum(h.subtotal) AS DECIMAL(38,2)) AS total_spend
    FROM (SELECT DISTINCT email, order_name FROM retail_rows) o LEFT JOIN headers h USING (order_name)
    GROUP BY o.email
),
master AS (
    SELECT p.email, """
    + ", ".join(f"p.{c}" for c in ADDRESS_COLUMNS)
    + ", s.orders, s.last_purchase, "
    + ", ".join(f"s.orders_{c.lower()}" for c in CATEGORIES)
    + """, sp.total_spend
    FROM profile p LEFT JOIN stats s USING (email) LEFT JOIN spend sp USING (email)
)"""
)


def _rules_cte(level: str) -> str:
    return f"""
baskets AS (
    SELECT DISTINCT t.order_name, p.{level} AS item
    FROM tm t JOIN products p USING (sku) WHERE t.wholesale = 0 AND t.free = 0
),
singles AS (SELECT item, count(*) AS ind_count FROM baskets GROUP BY item),
pairs AS (
    SELECT a.item AS ind_item, b.item AS dep_item, count(*) AS cross_count
    FROM baskets a JOIN baskets b USING (order_name) GROUP BY a.item, b.item
),
rules AS (
    SELECT p.ind_item, s.ind_count, p.dep_item, p.cross_count,
           CAST(p.cross_count AS DOUBLE) / CAST(s.ind_count AS DOUBLE) AS confidence
    FROM pairs p JOIN singles s ON s.item = p.ind_item
)"""


STRONG_CTE = """
strong AS (SELECT * FROM rules WHERE cross_count > 5 AND confidence > 0.5 AND ind_item <> dep_item)"""

GAPS_CTE = """
owned AS (SELECT DISTINCT t.email, p.h1 AS item FROM tm t JOIN products p USING (sku)),
gaps AS (
    SELECT o.email, r.ind_item, r.ind_count, r.dep_item, r.cross_count, r.confidence, s.orders, s.last_purchase,
           m.billing_province
    FROM owned o JOIN strong r ON r.ind_item = o.item
    JOIN stats s ON s.email = o.email
    JOIN master m ON m.email = o.email
    WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.email = o.email AND x.item = r.dep_item)
)"""

CUSTOMER_STATS_SQL = with_ctes(BASE + [STATS_CTE], "SELECT * FROM stats")
CUSTOMER_MASTER_SQL = with_ctes(BASE + [STATS_CTE, RETAIL_CTE, MASTER_CTE], "SELECT * FROM master")

IDENTITY_CONFLICTS_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """,
pairs AS (
    SELECT email, billing_name, count(*) AS n FROM current_lines
    WHERE email IS NOT NULL AND billing_name IS NOT NULL GROUP BY email, billing_name
)
SELECT email, billing_name, count(*) OVER (PARTITION BY email) AS name_count,
       CAST(sum(n) OVER (PARTITION BY email) AS BIGINT) AS row_count
FROM pairs QUALIFY count(*) OVER (PARTITION BY email) > 1"""
)
SHARED_BILLING_NAMES_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """,
pairs AS (
    SELECT billing_name, email, count(*) AS n FROM current_lines
    WHERE email IS NOT NULL AND billing_name IS NOT NULL GROUP BY billing_name, email
)
SELECT billing_name, email, count(*) OVER (PARTITION BY billing_name) AS email_count,
       CAST(sum(n) OVER (PARTITION BY billing_name) AS BIGINT) AS row_count
FROM pairs QUALIFY count(*) OVER (PARTITION BY billing_name) > 1"""
)

BASKET_RULES_SQL = with_ctes(BASE + [_rules_cte("h1")], "SELECT * FROM rules")
BASKET_RULES_FAMILY_SQL = with_ctes(BASE + [_rules_cte("h0")], "SELECT * FROM rules")
BASKET_RULES_SKU_SQL = with_ctes(BASE + [_rules_cte("sku")], "SELECT * FROM rules")
STRONG_RULES_SQL = with_ctes(BASE + [_rules_cte("h1"), STRONG_CTE], "SELECT * FROM strong")
CROSS_SELL_GAPS_SQL = with_ctes(
    BASE + [STATS_CTE, RETAIL_CTE, MASTER_CTE, _rules_cte("h1"), STRONG_CTE, GAPS_CTE], "SELECT * FROM gaps"
)
OFFERS_BY_PROVINCE_SQL = with_ctes(
    BASE + [STATS_CTE, RETAIL_CTE, MASTER_CTE, _rules_cte("h1"), STRONG_CTE, GAPS_CTE],
    """SELECT billing_province, dep_item, count(DISTINCT email) AS customers, count(*) AS offers
       FROM gaps GROUP BY billing_province, dep_item""",
)

MONTHLY_CATEGORY_REVENUE_SQL = with_ctes(
    BASE,
    """SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, p.h0, p.h1, count(*) AS lines,
              count(DISTINCT order_name) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
              CAST(coalesce(sum(gross), 0) AS DECIMAL(38,2)) AS gross, coalesce(sum(discount), 0.0) AS discount,
              coalesce(sum(shipping_cost), 0.0) AS shipping_cost, coalesce(sum(revenue), 0.0) AS revenue
       FROM tm JOIN products p USING (sku) GROUP BY ALL""",
)

DATE_SPINE_SQL = with_ctes(
    TM_BASE,
    """SELECT CAST(d AS DATE) AS day FROM (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM tm),
       LATERAL unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS t(d) WHERE lo IS NOT NULL""",
)

TAGGED_CTE = """
tagged AS (
    SELECT t.order_name, t.line_no, t.email, t.sku, t.quantity, t.revenue, CAST(t.created_at AS DATE) AS day,
           coalesce(dc.campaigns, []::VARCHAR[]) AS campaigns, coalesce(dc.num_campaigns, 0) AS num_campaigns
    FROM tm t LEFT JOIN day_campaigns dc ON dc.sku = t.sku AND dc.day = CAST(t.created_at AS DATE)
)"""

DAILY_SALES_SERIES_SQL = with_ctes(
    FULL_BASE + [TAGGED_CTE],
    """SELECT CAST(d AS DATE) AS day,
              coalesce((SELECT sum(revenue) FROM tagged x WHERE x.day = CAST(d AS DATE)), 0.0) AS revenue,
              CAST(coalesce((SELECT count(DISTINCT c) FROM tagged x, LATERAL unnest(x.campaigns) AS u(c) WHERE x.day = CAST(d AS DATE)), 0) AS BIGINT) AS campaigns
       FROM (SELECT min(day) AS lo, max(day) AS hi FROM tagged),
       LATERAL unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS t(d) WHERE lo IS NOT NULL""",
)

TAGGED_REVENUE_SHARE_SQL = with_ctes(
    FULL_BASE + [TAGGED_CTE],
    """SELECT day, tagged_revenue, untagged_revenue,
              CASE WHEN tagged_revenue + untagged_revenue <> 0 THEN tagged_revenue / (tagged_revenue + untagged_revenue) END AS tagged_share
       FROM (SELECT day, coalesce(sum(revenue) FILTER (WHERE num_campaigns > 0), 0.0) AS tagged_revenue,
                    coalesce(sum(revenue) FILTER (WHERE num_campaigns = 0), 0.0) AS untagged_revenue
             FROM tagged GROUP BY day)""",
)

ORACLE_SQL = {
    "customer_stats": CUSTOMER_STATS_SQL,
    "customer_master": CUSTOMER_MASTER_SQL,
    "identity_conflicts": IDENTITY_CONFLICTS_SQL,
    "shared_billing_names": SHARED_BILLING_NAMES_SQL,
    "basket_rules": BASKET_RULES_SQL,
    "basket_rules_family": BASKET_RULES_FAMILY_SQL,
    "basket_rules_sku": BASKET_RULES_SKU_SQL,
    "strong_rules": STRONG_RULES_SQL,
    "cross_sell_gaps": CROSS_SELL_GAPS_SQL,
    "offers_by_province": OFFERS_BY_PROVINCE_SQL,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
    "date_spine": DATE_SPINE_SQL,
    "daily_sales_series": DAILY_SALES_SERIES_SQL,
    "tagged_revenue_share": TAGGED_REVENUE_SHARE_SQL,
}

CUSTOMER_COHORTS_SQL = (
    "WITH "
    + ",".join(TM_BASE)
    + """,
per_order AS (
    SELECT email, CAST(date_trunc('month', min(created_at)) AS DATE) AS month
    FROM tm WHERE email IS NOT NULL GROUP BY email, order_name
),
active AS (SELECT DISTINCT email, month FROM per_order),
firsts AS (SELECT email, min(month) AS cohort_month FROM active GROUP BY email),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size,
       CAST(count(*) AS DOUBLE) / CAST(any_value(s.cohort_size) AS DOUBLE) AS retention
FROM active a JOIN firsts f USING (email) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since"""
)
ORACLE_SQL["customer_cohorts"] = CUSTOMER_COHORTS_SQL
