"""DuckDB statements of what the campaign, attribution and promotion jobs return."""

from shoplytics.plans.orders_sql import CURRENT_LINES_CTE, HEADERS_CTE, PRODUCTS_CTE, TM_BASE, with_ctes

PARSE_DATE = """coalesce(
        try_strptime(regexp_extract(trim({c}), '^(\\S+)(?: [0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\\.[0-9]+)?)?)?$', 1), '%Y-%m-%d'),
        try_strptime(regexp_extract(trim({c}), '^(\\S+)(?: [0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\\.[0-9]+)?)?)?$', 1), '%m/%d/%Y'),
        try_strptime(regexp_extract(trim({c}), '^(\\S+)(?: [0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\\.[0-9]+)?)?)?$', 1), '%Y/%m/%d'),
        try_strptime(regexp_extract(trim({c}), '^(\\S+)(?: [0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\\.[0-9]+)?)?)?$', 1), '%d-%b-%Y'))::DATE"""

SCHEDULE_CTE = f"""
sched_parsed AS (
    SELECT trim(event) AS campaign, {PARSE_DATE.format(c='start_date')} AS s, {PARSE_DATE.format(c='end_date')} AS e,
           code, content, audience_size
    FROM campaigns
),
sched_rows AS (
    SELECT campaign, s AS start_date, coalesce(e, s + 7) AS end_date, code, content,
           CASE WHEN regexp_full_match(trim(audience_size), '[0-9]+') THEN try_cast(trim(audience_size) AS BIGINT) END AS _aud
    FROM sched_parsed WHERE s IS NOT NULL
),
schedule AS (
    SELECT campaign, start_date, end_date, coalesce(code, 'UNKNOWN') AS code, coalesce(content, 'UNKNOWN') AS content,
           coalesce(_aud, -1) AS audience_size,
           CAST(end_date - start_date AS INTEGER) AS span_days,
           CAST(CASE WHEN end_date >= start_date THEN end_date - start_date + 1 ELSE 0 END AS INTEGER) AS live_days
    FROM (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY start_date, end_date, code NULLS LAST) AS _rn
          FROM sched_rows)
    WHERE _rn = 1
)"""

DAYS_CTE = """
cdays AS (
    SELECT campaign, CAST(d AS DATE) AS day, CAST(CAST(d AS DATE) - start_date AS INTEGER) AS day_index
    FROM schedule, LATERAL unnest(generate_series(start_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY)) AS t(d)
    WHERE start_date <= end_date
)"""

AUDIENCE_CTE = """
audience AS (
    SELECT DISTINCT trim(list_name) AS campaign, trim(e) AS email
    FROM campaign_audience, LATERAL unnest(emails) AS t(e)
    WHERE e IS NOT NULL AND trim(e) <> '' AND list_name IS NOT NULL
)"""

SCOPE_CTE = """
scope_rows AS (
    SELECT DISTINCT trim(event_name) AS campaign, trim(product_sku) AS sku FROM campaign_products
    WHERE trim(event_name) IS NOT NULL AND trim(event_name) <> '' AND trim(product_sku) IS NOT NULL AND trim(product_sku) <> ''
),
scope AS (
    SELECT campaign, sku FROM scope_rows WHERE sku <> 'All'
    UNION
    SELECT r.campaign, p.sku FROM scope_rows r, products p WHERE r.sku = 'All'
)"""

CALENDAR_CTE = """
calendar AS (
    SELECT d.campaign, d.day, d.day_index, s.sku, coalesce(a.recipients, 0) AS recipients,
           sc.start_date, sc.end_date, sc.code, sc.content, sc.audience_size, sc.span_days, sc.live_days
    FROM cdays d JOIN scope s USING (campaign) JOIN schedule sc USING (campaign)
    LEFT JOIN (SELECT campaign, count(*) AS recipients FROM audience GROUP BY campaign) a USING (campaign)
),
day_campaigns AS (
    SELECT sku, day, list_sort(list(DISTINCT campaign)) AS campaigns, CAST(count(DISTINCT campaign) AS INTEGER) AS num_campaigns
    FROM calendar GROUP BY sku, day
)"""

CAMPAIGN_BASE = [CURRENT_LINES_CTE, PRODUCTS_CTE, SCHEDULE_CTE, DAYS_CTE, AUDIENCE_CTE, SCOPE_CTE, CALENDAR_CTE]
FULL_BASE = TM_BASE + [PRODUCTS_CTE, SCHEDULE_CTE, DAYS_CTE, AUDIENCE_CTE, SCOPE_CTE, CALENDAR_CTE]

CONVERSION_CTE = """
conv AS (
    SELECT t.order_name, t.line_no, t.email, t.sku, t.quantity, t.revenue, CAST(t.created_at AS DATE) AS day,
           c.campaign, c.code
    FROM tm t
    JOIN (SELECT DISTINCT campaign, sku, day, code FROM calendar) c ON c.sku = t.sku AND c.day = CAST(t.created_at AS DATE)
    WHERE EXISTS (SELECT 1 FROM audience a WHERE a.campaign = c.campaign AND a.email = trim(t.email))
)"""

CAMPAIGN_SCHEDULE_SQL = with_ctes([SCHEDULE_CTE], "SELECT * FROM schedule")
CAMPAIGN_DAYS_SQL = with_ctes([SCHEDULE_CTE, DAYS_CTE], "SELECT * FROM cdays")
CAMPAIGN_AUDIENCE_LONG_SQL = with_ctes([AUDIENCE_CTE], "SELECT * FROM audience")
CAMPAIGN_SCOPE_SQL = with_ctes([CURRENT_LINES_CTE, PRODUCTS_CTE, SCOPE_CTE], "SELECT * FROM scope")
CAMPAIGN_CALENDAR_SQL = with_ctes(CAMPAIGN_BASE, "SELECT * FROM calendar")
SKU_DAY_CAMPAIGNS_SQL = with_ctes(CAMPAIGN_BASE, "SELECT * FROM day_campaigns")
OVERLAPPING_CAMPAIGNS_SQL = with_ctes(
    CAMPAIGN_BASE, "SELECT DISTINCT campaign FROM calendar WHERE day BETWEEN DATE '2022-06-01' AND DATE '2022-08-31'"
)
CAMPAIGN_TARGETS_SQL = with_ctes(
    CAMPAIGN_BASE,
    """SELECT d.campaign, d.day, d.day_index, a.email, s.sku, sc.code, sc.content
       FROM cdays d JOIN scope s USING (campaign) JOIN schedule sc USING (campaign)
       LEFT JOIN audience a USING (campaign)""",
)
CAMPAIGN_OVERLAPS_SQL = with_ctes(
    CAMPAIGN_BASE,
    """SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(DISTINCT a.day) AS shared_days,
              count(DISTINCT a.sku) AS shared_skus, count(*) AS shared_sku_days
       FROM (SELECT DISTINCT campaign, sku, day FROM calendar) a
       JOIN (SELECT DISTINCT campaign, sku, day FROM calendar) b ON a.sku = b.sku AND a.day = b.day AND a.campaign < b.campaign
       GROUP BY a.campaign, b.campaign""",
)
TAG_SALES_SQL = with_ctes(
    FULL_BASE,
    """SELECT t.order_name, t.line_no, t.email, t.sku, t.quantity, t.revenue, CAST(t.created_at AS DATE) AS day,
              coalesce(dc.campaigns, []::VARCHAR[]) AS campaigns, CAST(coalesce(dc.num_campaigns, 0) AS INTEGER) AS num_campaigns
       FROM tm t LEFT JOIN day_campaigns dc ON dc.sku = t.sku AND dc.day = CAST(t.created_at AS DATE)""",
)
CAMPAIGN_CONVERSIONS_SQL = with_ctes(
    FULL_BASE + [CONVERSION_CTE],
    "SELECT campaign, code, sku, CAST(sum(quantity) AS BIGINT) AS units FROM conv GROUP BY campaign, code, sku",
)
CONVERTED_LINES_SQL = with_ctes(
    FULL_BASE + [CONVERSION_CTE],
    """SELECT order_name, line_no, email, sku, quantity, revenue, day, list_sort(list(DISTINCT campaign)) AS campaigns
       FROM conv GROUP BY order_name, line_no, email, sku, quantity, revenue, day""",
)
CODE_REDEMPTIONS_SQL = with_ctes(
    [CURRENT_LINES_CTE, HEADERS_CTE, SCHEDULE_CTE],
    """SELECT s.campaign, s.code,
              CAST(count(h.order_name) FILTER (WHERE CAST(h.created_at AS DATE) BETWEEN s.start_date AND s.end_date) AS BIGINT) AS orders_live,
              CAST(count(h.order_name) FILTER (WHERE NOT (CAST(h.created_at AS DATE) BETWEEN s.start_date AND s.end_date)) AS BIGINT) AS orders_outside,
              CAST(coalesce(sum(h.discount_amount) FILTER (WHERE CAST(h.created_at AS DATE) BETWEEN s.start_date AND s.end_date), 0) AS DECIMAL(38,2)) AS discount_live,
              CAST(coalesce(sum(h.discount_amount) FILTER (WHERE NOT (CAST(h.created_at AS DATE) BETWEEN s.start_date AND s.end_date)), 0) AS DECIMAL(38,2)) AS discount_outside
       FROM schedule s LEFT JOIN headers h ON upper(trim(h.discount_code)) = upper(trim(s.code))
       WHERE s.code <> 'UNKNOWN'
       GROUP BY s.campaign, s.code""",
)

SKU_DAILY_CTE = """
sku_daily AS (
    SELECT sku, CAST(created_at AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS units,
           coalesce(sum(revenue), 0.0) AS revenue, count(*) AS lines
    FROM tm WHERE sku IS NOT NULL GROUP BY sku, CAST(created_at AS DATE)
)"""


def _period_bounds_cte(days: int) -> str:
    return f"""
bounds AS (
    SELECT campaign, 'PRE' AS period, start_date - {days} AS lo, start_date - 1 AS hi FROM schedule WHERE live_days > 0
    UNION ALL SELECT campaign, 'DURING', start_date, end_date FROM schedule WHERE live_days > 0
    UNION ALL SELECT campaign, 'POST', end_date + 1, end_date + {days} FROM schedule WHERE live_days > 0
)"""


def _quantile(col: str) -> str:
    return f"CAST(trunc(round(coalesce(quantile_cont({col}, 0.9), 0), 6)) AS INTEGER)"


def _period_sales_cte(days: int, history: bool) -> str:
    pct = (
        """depth AS (
    SELECT sku, {n} AS nominal_p90, {a} AS actual_p90 FROM tm
    WHERE free = 0 AND nominal_pct IS NOT NULL AND actual_pct IS NOT NULL AND sku IS NOT NULL GROUP BY sku
),""".format(n=_quantile("nominal_pct"), a=_quantile("actual_pct"))
        if history
        else ""
    )
    pct_cols = (
        "coalesce(dp.nominal_p90, 0) AS nominal_p90, coalesce(dp.actual_p90, 0) AS actual_p90"
        if history
        else f"""(SELECT {_quantile('t.nominal_pct')} FROM tm t WHERE t.sku = p.sku AND t.free = 0
                    AND t.nominal_pct IS NOT NULL AND t.actual_pct IS NOT NULL
                    AND CAST(t.created_at AS DATE) BETWEEN p.lo AND p.hi) AS nominal_p90,
                 (SELECT {_quantile('t.actual_pct')} FROM tm t WHERE t.sku = p.sku AND t.free = 0
                    AND t.nominal_pct IS NOT NULL AND t.actual_pct IS NOT NULL
                    AND CAST(t.created_at AS DATE) BETWEEN p.lo AND p.hi) AS actual_p90"""
    )
    depth_join = "LEFT JOIN depth dp ON dp.sku = p.sku" if history else ""
    return (
        _period_bounds_cte(days)
        + ",\n"
        + pct
        + f"""
periods AS (
    SELECT DISTINCT c.campaign, c.sku, b.period, b.lo, b.hi FROM calendar c JOIN bounds b USING (campaign)
),
period_sales AS (
    SELECT p.campaign, p.sku, p.period, p.lo, p.hi,
           CAST(coalesce((SELECT sum(units) FROM sku_daily s WHERE s.sku = p.sku AND s.day BETWEEN p.lo AND p.hi), 0) AS BIGINT) AS units,
           coalesce((SELECT sum(revenue) FROM sku_daily s WHERE s.sku = p.sku AND s.day BETWEEN p.lo AND p.hi), 0.0) AS revenue,
           {pct_cols},
           coalesce((SELECT list_sort(list(DISTINCT c.campaign)) FROM calendar c WHERE c.sku = p.sku AND c.day BETWEEN p.lo AND p.hi),
                    []::VARCHAR[]) AS overlapping
    FROM periods p {depth_join}
)"""
    )


def _promo_lift_select(divisor: int) -> str:
    def pick(period, col):
        return f"max({col}) FILTER (WHERE period = '{period}')"

    return f"""
, wide AS (
    SELECT campaign, sku,
           {pick('PRE', 'units')} AS pre_units, {pick('DURING', 'units')} AS during_units, {pick('POST', 'units')} AS post_units,
           {pick('PRE', 'revenue')} AS pre_rev, {pick('DURING', 'revenue')} AS during_rev, {pick('POST', 'revenue')} AS post_rev,
           {pick('PRE', 'nominal_p90')} AS pre_n, {pick('DURING', 'nominal_p90')} AS during_n, {pick('POST', 'nominal_p90')} AS post_n,
           {pick('PRE', 'actual_p90')} AS pre_a, {pick('DURING', 'actual_p90')} AS during_a, {pick('POST', 'actual_p90')} AS post_a,
           {pick('PRE', 'overlapping')} AS pre_campaigns, {pick('DURING', 'overlapping')} AS during_campaigns,
           {pick('POST', 'overlapping')} AS post_campaigns
    FROM period_sales GROUP BY campaign, sku
), daily AS (
    SELECT w.*, s.start_date, s.end_date, s.live_days, s.code, s.content, s.audience_size,
           CAST(pre_units AS DOUBLE) / {divisor}.0 AS pre_daily_qty,
           CAST(during_units AS DOUBLE) / CAST(s.live_days AS DOUBLE) AS during_daily_qty,
           CAST(post_units AS DOUBLE) / {divisor}.0 AS post_daily_qty,
           pre_rev / {divisor}.0 AS pre_daily_rev, during_rev / CAST(s.live_days AS DOUBLE) AS during_daily_rev,
           post_rev / {divisor}.0 AS post_daily_rev
    FROM wide w JOIN schedule s USING (campaign)
)
SELECT campaign, sku, start_date, end_date, live_days, code, content, audience_size,
       during_n AS during_nominal_discount, during_a AS during_actual_discount,
       pre_n AS pre_nominal_discount, pre_a AS pre_actual_discount,
       post_n AS post_nominal_discount, post_a AS post_actual_discount,
       pre_daily_qty, during_daily_qty, post_daily_qty, pre_daily_rev, during_daily_rev, post_daily_rev,
       CASE WHEN pre_daily_qty + post_daily_qty <= 0 THEN 0.0
            ELSE during_daily_qty / ((pre_daily_qty + post_daily_qty) / 2.0) - 1.0 END AS qty_lift,
       CASE WHEN pre_daily_qty + post_daily_qty <= 0 THEN 0.0
            WHEN pre_daily_rev + post_daily_rev = 0 THEN NULL
            ELSE during_daily_rev / ((pre_daily_rev + post_daily_rev) / 2.0) - 1.0 END AS rev_lift,
       pre_campaigns, during_campaigns, post_campaigns
FROM daily"""


PROMO_BASE = FULL_BASE + [SKU_DAILY_CTE]

SKU_DAILY_SALES_SQL = with_ctes(TM_BASE + [SKU_DAILY_CTE], "SELECT * FROM sku_daily")
PERIOD_BOUNDS_SQL = with_ctes(
    [SCHEDULE_CTE, _period_bounds_cte(7)],
    "SELECT campaign, period, lo, hi, CAST(hi - lo + 1 AS INTEGER) AS days_in_period FROM bounds",
)
DISCOUNT_DEPTH_SQL = with_ctes(
    TM_BASE,
    f"""SELECT sku, count(*) FILTER (WHERE free = 0 AND nominal_pct IS NOT NULL AND actual_pct IS NOT NULL) AS lines,
              CAST(trunc(round(coalesce(quantile_cont(nominal_pct, 0.9) FILTER (WHERE free = 0 AND nominal_pct IS NOT NULL AND actual_pct IS NOT NULL), 0), 6)) AS INTEGER) AS nominal_p90,
              CAST(trunc(round(coalesce(quantile_cont(actual_pct, 0.9) FILTER (WHERE free = 0 AND nominal_pct IS NOT NULL AND actual_pct IS NOT NULL), 0), 6)) AS INTEGER) AS actual_p90
       FROM tm WHERE sku IS NOT NULL GROUP BY sku""",
)
PERIOD_SALES_SQL = with_ctes(PROMO_BASE + [_period_sales_cte(7, False)], "SELECT * FROM period_sales")
PROMO_LIFT_SQL = "WITH " + ",".join(PROMO_BASE + [_period_sales_cte(7, False)]) + _promo_lift_select(7)
PROMO_LIFT_REFERENCE_SQL = "WITH " + ",".join(PROMO_BASE + [_period_sales_cte(8, True)]) + _promo_lift_select(7)

ORACLE_SQL = {
    "campaign_schedule": CAMPAIGN_SCHEDULE_SQL,
    "campaign_days": CAMPAIGN_DAYS_SQL,
    "campaign_audience_long": CAMPAIGN_AUDIENCE_LONG_SQL,
    "campaign_scope": CAMPAIGN_SCOPE_SQL,
    "campaign_calendar": CAMPAIGN_CALENDAR_SQL,
    "sku_day_campaigns": SKU_DAY_CAMPAIGNS_SQL,
    "overlapping_campaigns": OVERLAPPING_CAMPAIGNS_SQL,
    "campaign_targets": CAMPAIGN_TARGETS_SQL,
    "campaign_overlaps": CAMPAIGN_OVERLAPS_SQL,
    "tag_sales": TAG_SALES_SQL,
    "campaign_conversions": CAMPAIGN_CONVERSIONS_SQL,
    "converted_lines": CONVERTED_LINES_SQL,
    "code_redemptions": CODE_REDEMPTIONS_SQL,
    "sku_daily_sales": SKU_DAILY_SALES_SQL,
    "period_bounds": PERIOD_BOUNDS_SQL,
    "discount_depth": DISCOUNT_DEPTH_SQL,
    "period_sales": PERIOD_SALES_SQL,
    "promo_lift": PROMO_LIFT_SQL,
    "promo_lift_reference": PROMO_LIFT_REFERENCE_SQL,
}
