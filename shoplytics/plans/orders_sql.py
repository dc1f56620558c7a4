"""DuckDB statements of what the order, product and quality jobs return.

They read the input tables as views named after them and are used by the
tests to check the Spark plans row by row. Shared steps are common table
expressions, composed into one statement per job.
"""

CURRENT_LINES_CTE = """
current_lines AS (
    SELECT DISTINCT ON (order_name, line_no) * EXCLUDE (_newest)
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY order_name) AS _newest FROM order_lines)
    WHERE exported_at = _newest
)"""

HEADERS_CTE = """
headers AS (
    SELECT order_name, order_id, created_at, financial_status, paid_at, fulfillment_status, currency,
           subtotal, taxes, source, shipping_street,
           coalesce(discount_code, 'NONE') AS discount_code,
           coalesce(shipping_method, 'UNKNOWN') AS shipping_method,
           CAST(coalesce(discount_amount, 0) AS DECIMAL(18,2)) AS discount_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY order_name ORDER BY line_no) AS _rn
          FROM current_lines WHERE subtotal > 0)
    WHERE _rn = 1
)"""

ALLOCATED_CTE = """
alloc_base AS (
    SELECT l.order_name, l.line_no, l.email, l.created_at,
           l.lineitem_quantity AS quantity, l.lineitem_price AS base_price,
           l.lineitem_sku AS sku, l.lineitem_name AS name,
           CAST(l.lineitem_quantity * l.lineitem_price AS DECIMAL(38,2)) AS gross,
           h.subtotal AS h_subtotal, h.discount_amount AS h_discount, h.taxes AS h_taxes,
           h.shipping_method AS h_method, h.shipping_street AS h_street,
           h.financial_status, h.paid_at, h.fulfillment_status, h.currency, h.discount_code, h.source,
           h.shipping_method
    FROM current_lines l LEFT JOIN headers h USING (order_name)
    WHERE l.lineitem_price >= 0
),
alloc_sum AS (
    SELECT *, sum(gross) OVER (PARTITION BY order_name) AS order_gross,
           coalesce(h_method = 'Free Shipping', false) AS _free_ship
    FROM alloc_base
),
alloc_share AS (
    SELECT *,
           CASE WHEN order_gross <> 0 THEN CAST(gross AS DOUBLE) / CAST(order_gross AS DOUBLE) END AS share,
           100 * CAST(round(h_discount * 100) AS BIGINT) AS _nom_num,
           100 * (CAST(round(h_discount * 100) AS BIGINT) + CASE WHEN _free_ship THEN 1000 ELSE 0 END) AS _act_num,
           CAST(round(order_gross * 100) AS BIGINT) AS _den
    FROM alloc_sum
),
alloc_round AS (
    SELECT *,
           abs(_nom_num) // abs(_den) AS _nq, abs(_nom_num) % abs(_den) AS _nr,
           abs(_act_num) // abs(_den) AS _aq, abs(_act_num) % abs(_den) AS _ar
    FROM alloc_share WHERE _den <> 0
    UNION ALL BY NAME
    SELECT *, NULL AS _nq, NULL AS _nr, NULL AS _aq, NULL AS _ar FROM alloc_share WHERE _den = 0 OR _den IS NULL
),
allocated AS (
    SELECT *,
           CASE WHEN gross = 0 THEN 0.0 WHEN h_subtotal IS NOT NULL THEN CAST(h_discount AS DOUBLE) * share END AS discount,
           CASE WHEN gross = 0 THEN 0.0 WHEN h_subtotal IS NOT NULL THEN CAST(h_taxes AS DOUBLE) * share END AS tax,
           CASE WHEN gross <> 0 AND _free_ship THEN 10.0 * share ELSE 0.0 END AS shipping_cost,
           CASE WHEN gross = 0 THEN 0
                WHEN h_subtotal IS NOT NULL AND _den <> 0 THEN
                    (CASE WHEN (_nom_num < 0) <> (_den < 0) THEN -1 ELSE 1 END) *
                    (_nq + CASE WHEN 2 * _nr > abs(_den) OR (2 * _nr = abs(_den) AND _nq % 2 = 1) THEN 1 ELSE 0 END)
           END AS nominal_pct,
           CASE WHEN gross = 0 THEN 0
                WHEN h_subtotal IS NOT NULL AND _den <> 0 THEN
                    (CASE WHEN (_act_num < 0) <> (_den < 0) THEN -1 ELSE 1 END) *
                    (_aq + CASE WHEN 2 * _ar > abs(_den) OR (2 * _ar = abs(_den) AND _aq % 2 = 1) THEN 1 ELSE 0 END)
           END AS actual_pct,
           CASE WHEN contains(lower(name), 'wholesale') THEN 1 ELSE 0 END AS wholesale,
           CASE WHEN base_price >= 0 AND base_price < 0.01 THEN 1 ELSE 0 END AS free
    FROM alloc_round
),
allocated_rev AS (
    SELECT *, CAST(gross AS DOUBLE) - discount - shipping_cost AS revenue FROM allocated
)"""

STAFF_CTE = """
staff_hits AS (
    SELECT a.order_name, a.line_no, a.email, r.rule_id
    FROM allocated_rev a JOIN staff_rules r ON
        (r.rule_kind = 'email_fragment' AND contains(lower(trim(a.email)), lower(trim(r.value))))
        OR (r.rule_kind = 'email' AND lower(trim(a.email)) = lower(trim(r.value)))
        OR (r.rule_kind = 'shipping_street' AND lower(trim(a.h_street)) = lower(trim(r.value)))
),
staff AS (
    SELECT order_name, line_no, any_value(email) AS email, min(rule_id) AS rule_id
    FROM staff_hits GROUP BY order_name, line_no
)"""

TM_CTE = """
tm AS (
    SELECT order_name, line_no, email, created_at, quantity, base_price, sku, wholesale, free, gross,
           discount, tax, shipping_cost, revenue, CAST(nominal_pct AS INTEGER) AS nominal_pct,
           CAST(actual_pct AS INTEGER) AS actual_pct,
           financial_status, paid_at, fulfillment_status, currency, discount_code, source, shipping_method
    FROM allocated_rev a
    WHERE email IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.order_name = a.order_name AND s.line_no = a.line_no)
)"""

CATEGORY_CASE = """CASE
        WHEN contains(lower({n}), 'bundle') THEN 'BUNDLE'
        WHEN contains(lower({n}), 'lip') THEN 'BALM'
        WHEN contains(lower({n}), 'scrub') THEN 'SCRUB'
        WHEN contains(lower({n}), 'clean') THEN 'CLEANSER'
        WHEN contains(lower({n}), 'wash') THEN 'BODYWASH'
        WHEN contains(lower({n}), 'cooling') OR contains(lower({n}), 'lotion') THEN 'LOTION'
        WHEN contains(lower({n}), 'moist') THEN 'MOISTURIZER'
        WHEN contains(lower({n}), 'sunscreen') THEN 'SUNSCREEN'
        ELSE 'OTHER' END"""

FAMILY_CASE = """CASE {c}
        WHEN 'SUNSCREEN' THEN 'SUNPROTECTION' WHEN 'MOISTURIZER' THEN 'DRYNESS' WHEN 'LOTION' THEN 'DRYNESS'
        WHEN 'BODYWASH' THEN 'CLEANSING' WHEN 'CLEANSER' THEN 'CLEANSING' WHEN 'SCRUB' THEN 'CLEANSING'
        WHEN 'BUNDLE' THEN 'BUNDLE' ELSE 'OTHER' END"""

PRODUCTS_CTE = f"""
products_named AS (
    SELECT lineitem_sku AS sku,
           arg_min(lineitem_name, (created_at, order_name, line_no)) FILTER (WHERE lineitem_name IS NOT NULL) AS name
    FROM current_lines WHERE lineitem_sku IS NOT NULL AND lineitem_sku <> ''
    GROUP BY lineitem_sku
),
products AS (
    SELECT sku, name, h1, {FAMILY_CASE.format(c='h1')} AS h0
    FROM (SELECT sku, name, {CATEGORY_CASE.format(n='name')} AS h1 FROM products_named)
)"""

ORDER_BASE = [CURRENT_LINES_CTE, HEADERS_CTE]
TM_BASE = [CURRENT_LINES_CTE, HEADERS_CTE, ALLOCATED_CTE, STAFF_CTE, TM_CTE]


def with_ctes(ctes, select: str) -> str:
    """One statement: ``WITH`` the given CTEs, then ``select``."""
    return "WITH " + ",".join(ctes) + "\n" + select


ORDER_EXPORT_INGEST_SQL = with_ctes([CURRENT_LINES_CTE], "SELECT * FROM current_lines")

ORDER_HEADERS_SQL = with_ctes(ORDER_BASE, "SELECT * FROM headers")

LINE_ALLOCATIONS_SQL = with_ctes(
    [CURRENT_LINES_CTE, HEADERS_CTE, ALLOCATED_CTE],
    """SELECT order_name, line_no, email, created_at, quantity, base_price, sku, name, wholesale, free, gross,
              share, discount, tax, shipping_cost, revenue, CAST(nominal_pct AS INTEGER) AS nominal_pct,
              CAST(actual_pct AS INTEGER) AS actual_pct
       FROM allocated_rev""",
)

STAFF_LINES_SQL = with_ctes(
    [CURRENT_LINES_CTE, HEADERS_CTE, ALLOCATED_CTE, STAFF_CTE], "SELECT order_name, line_no, email, rule_id FROM staff"
)

TRANSACTION_MASTER_SQL = with_ctes(TM_BASE, "SELECT * FROM tm")

HEADERLESS_ORDERS_SQL = with_ctes(
    [CURRENT_LINES_CTE],
    """SELECT order_name, count(*) AS lines,
              CAST(coalesce(sum(lineitem_quantity * lineitem_price) FILTER (WHERE lineitem_price >= 0), 0) AS DECIMAL(38,2)) AS gross,
              min(created_at) AS created_at, arg_min_null(email, line_no) AS email
       FROM current_lines GROUP BY order_name
       HAVING NOT bool_or(coalesce(subtotal > 0, false))""",
)

SKU_NET_REVENUE_SQL = with_ctes(
    TM_BASE,
    """SELECT sku, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(gross) AS DECIMAL(38,2)) AS gross,
              coalesce(sum(discount), 0.0) AS discount, coalesce(sum(shipping_cost), 0.0) AS shipping_cost,
              coalesce(sum(revenue), 0.0) AS revenue
       FROM tm WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku""",
)

EXPORT_QUALITY_REPORT_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """,
checks AS (
    SELECT 'rows' AS check_name, count(*) AS row_count FROM order_lines
    UNION ALL SELECT 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
    UNION ALL SELECT 'superseded_rows', count(*) FROM (
        SELECT exported_at < max(exported_at) OVER (PARTITION BY order_name) AS old FROM order_lines) WHERE old
    UNION ALL SELECT 'late_rows', count(*) FROM order_lines WHERE exported_at > created_at + INTERVAL 48 HOURS
    UNION ALL SELECT 'headerless_orders', count(*) FROM (
        SELECT order_name FROM current_lines GROUP BY order_name HAVING NOT bool_or(coalesce(subtotal > 0, false)))
    UNION ALL SELECT 'negative_price_lines', count(*) FROM current_lines WHERE lineitem_price < 0
    UNION ALL SELECT 'blank_sku_lines', count(*) FROM current_lines WHERE lineitem_sku IS NULL OR trim(lineitem_sku) = ''
    UNION ALL SELECT 'missing_email_lines', count(*) FROM current_lines WHERE email IS NULL
)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count FROM checks"""
)

EXPORT_BATCH_SUMMARY_SQL = """
WITH firsts AS (SELECT order_name, min(exported_at) AS first_at FROM order_lines GROUP BY order_name),
per_batch AS (
    SELECT exported_at, count(*) AS row_count, count(DISTINCT order_name) AS orders,
           count(*) FILTER (WHERE exported_at > created_at + INTERVAL 48 HOURS) AS late_rows
    FROM order_lines GROUP BY exported_at
),
news AS (SELECT first_at AS exported_at, count(*) AS new_orders FROM firsts GROUP BY first_at)
SELECT p.exported_at, CAST(row_count AS BIGINT) AS row_count, CAST(orders AS BIGINT) AS orders,
       CAST(coalesce(new_orders, 0) AS BIGINT) AS new_orders,
       CAST(orders - coalesce(new_orders, 0) AS BIGINT) AS reexported_orders, CAST(late_rows AS BIGINT) AS late_rows
FROM per_batch p LEFT JOIN news n USING (exported_at)"""

LINE_NAME_CATEGORIES_SQL = f"""
SELECT name, h1, {FAMILY_CASE.format(c='h1')} AS h0
FROM (SELECT DISTINCT lineitem_name AS name FROM order_lines WHERE lineitem_name IS NOT NULL),
     LATERAL (SELECT {CATEGORY_CASE.format(n='name')} AS h1)"""

PRODUCT_MASTER_SQL = with_ctes([CURRENT_LINES_CTE, PRODUCTS_CTE], "SELECT sku, name, h1, h0 FROM products")

SKU_NAME_CONFLICTS_SQL = with_ctes(
    [CURRENT_LINES_CTE],
    """SELECT sku, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS name_count, count(*) AS lines
       FROM (SELECT lineitem_sku AS sku, lineitem_name AS name FROM current_lines
             WHERE lineitem_sku IS NOT NULL AND lineitem_sku <> '' AND lineitem_name IS NOT NULL)
       GROUP BY sku HAVING count(DISTINCT name) > 1""",
)

ORACLE_SQL = {
    "order_export_ingest": ORDER_EXPORT_INGEST_SQL,
    "order_headers": ORDER_HEADERS_SQL,
    "line_allocations": LINE_ALLOCATIONS_SQL,
    "staff_lines": STAFF_LINES_SQL,
    "transaction_master": TRANSACTION_MASTER_SQL,
    "headerless_orders": HEADERLESS_ORDERS_SQL,
    "sku_net_revenue": SKU_NET_REVENUE_SQL,
    "export_quality_report": EXPORT_QUALITY_REPORT_SQL,
    "export_batch_summary": EXPORT_BATCH_SUMMARY_SQL,
    "line_name_categories": LINE_NAME_CATEGORIES_SQL,
    "product_master": PRODUCT_MASTER_SQL,
    "sku_name_conflicts": SKU_NAME_CONFLICTS_SQL,
}
