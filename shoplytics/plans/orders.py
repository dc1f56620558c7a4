"""From the raw order export to the transaction master.

The export carries every order again whenever it changes, some batches twice,
and order-level fields only on an order's top line. The steps are:

1. ``current_order_lines``: each order's latest export, each distinct row once.
2. ``order_headers``: the top line's order-level fields, with defaults.
3. ``allocate``: order discount, tax and free-shipping cost shared over the
   lines by line value; revenue, discount depth and the staff-rule match.
4. ``staff_lines``: lines of internal and test accounts.
5. ``transaction_master``: allocations of known, non-staff customers.

Everything is one pass over the export, shuffled once by ``order_name``: a
window ordered by (export time descending, line) finds each order's latest
export and drops copies, and a second window on the same partitioning and
sort order attaches the header and the order's gross to every line, so no
join is needed. The staff rules are a short list that every task gets whole.

Orders with more rows than ``HOT_ORDER_ROWS`` would put all their rows in
one window task; ``hot_orders`` finds them with a partial aggregate, and they
take an aggregate-and-broadcast path that spreads their rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.categories import sql_literal
from shoplytics.functions.exact import half_even_ratio_sql
from shoplytics.operators.latest import latest_version

# Fee the shop pays per order shipped with the free-shipping method, and that method's label.
FREE_SHIPPING_FEE = 10
FREE_SHIPPING_METHOD = "Free Shipping"
# Defaults for an order header without a discount code or shipping method.
NO_CODE = "NONE"
NO_METHOD = "UNKNOWN"
# Export rows above which an order is processed by aggregation instead of a window.
HOT_ORDER_ROWS = 1_000_000

HEADER_COLUMNS = (
    "order_name",
    "order_id",
    "created_at",
    "financial_status",
    "paid_at",
    "fulfillment_status",
    "currency",
    "subtotal",
    "taxes",
    "source",
    "shipping_street",
    "discount_code",
    "shipping_method",
    "discount_amount",
)
# Export columns that every line has for itself.
LINE_COLUMNS = (
    "order_name",
    "line_no",
    "created_at",
    "email",
    "lineitem_quantity",
    "lineitem_price",
    "lineitem_sku",
    "lineitem_name",
)
# Export columns from which the transaction master is made.
SALE_COLUMNS = ("exported_at", *dict.fromkeys(LINE_COLUMNS + HEADER_COLUMNS))
# Header fields carried to every line (prefixed h_ there).
_CARRIED = tuple(c for c in HEADER_COLUMNS if c not in ("order_name", "created_at"))

ALLOCATION_COLUMNS = (
    "order_name",
    "line_no",
    "email",
    "created_at",
    "quantity",
    "base_price",
    "sku",
    "name",
    "wholesale",
    "free",
    "gross",
    "share",
    "discount",
    "tax",
    "shipping_cost",
    "revenue",
    "nominal_pct",
    "actual_pct",
)

TRANSACTION_COLUMNS = (
    "order_name",
    "line_no",
    "email",
    "created_at",
    "quantity",
    "base_price",
    "sku",
    "wholesale",
    "free",
    "gross",
    "discount",
    "tax",
    "shipping_cost",
    "revenue",
    "nominal_pct",
    "actual_pct",
    "financial_status",
    "paid_at",
    "fulfillment_status",
    "currency",
    "discount_code",
    "source",
    "shipping_method",
)


def is_header(subtotal: Column) -> Column:
    """A row is an order header when its subtotal is positive; null is not."""
    return F.coalesce(subtotal > 0, F.lit(False))


def hot_orders(order_lines: DataFrame, min_rows: int = HOT_ORDER_ROWS) -> DataFrame | None:
    """Orders with more than ``min_rows`` export rows, broadcast; None when there are none.

    Windows by order put all of an order's rows in one task. An order that
    holds a large share of the export would make that task the whole job, so
    such orders are found with a partial aggregate over the order column and
    processed by aggregation instead (``current_order_lines``,
    ``order_fields``). There are at most rows / ``min_rows`` of them, so the
    set is small by construction.
    """
    sizes = order_lines.groupBy("order_name").agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > min_rows).select("order_name")
    return None if hot.isEmpty() else F.broadcast(hot)


def current_order_lines(order_lines: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Rows of each order's latest export, each distinct row once.

    Rows of older exports are superseded even when the newer export has fewer
    lines. Within one export, rows equal in (order_name, line_no) are copies.
    Orders in ``hot`` (see ``hot_orders``) go through a partial aggregate of
    their newest export time, a broadcast join and a de-duplication keyed by
    (order, line), which spreads each hot order over many tasks.
    """
    if hot is None:
        return latest_version(order_lines, "order_name", "exported_at", "line_no")
    normal = latest_version(order_lines.join(hot, "order_name", "left_anti"), "order_name", "exported_at", "line_no")
    rows = order_lines.join(hot, "order_name", "left_semi")
    newest = rows.groupBy("order_name").agg(F.max("exported_at").alias("_newest"))
    big = (
        rows.join(F.broadcast(newest), "order_name")
        .where("exported_at = _newest")
        .drop("_newest")
        .dropDuplicates(["order_name", "line_no"])
    )
    return normal.unionByName(big)


_HEADER_STRUCT = "named_struct(" + ", ".join(f"'{c}', `{c}`" for c in ("line_no", *HEADER_COLUMNS[1:])) + ")"
_HEADER_AGG = f"min_by({_HEADER_STRUCT}, CASE WHEN coalesce(subtotal > 0, false) THEN line_no END)"
_GROSS_AGG = "sum(CASE WHEN lineitem_price >= 0 THEN CAST(lineitem_quantity * lineitem_price AS DECIMAL(38,2)) END)"


def order_fields(current: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Current rows with the order's header (``_h``) and gross over priced lines.

    Both are whole-order window aggregates on the partitioning and sort order
    that ``current_order_lines`` produced, so they need no shuffle or sort.
    Orders in ``hot`` take the same figures from a partial aggregate joined
    back by broadcast.
    """
    if "_h" in current.columns:
        return current

    def windowed(df: DataFrame) -> DataFrame:
        w = "OVER (PARTITION BY order_name)"
        return df.selectExpr("*", f"{_HEADER_AGG} {w} AS _h", f"{_GROSS_AGG} {w} AS _order_gross")

    if hot is None:
        return windowed(current)
    normal = windowed(current.join(hot, "order_name", "left_anti"))
    rows = current.join(hot, "order_name", "left_semi")
    summary = rows.groupBy("order_name").agg(F.expr(_HEADER_AGG).alias("_h"), F.expr(_GROSS_AGG).alias("_order_gross"))
    return normal.unionByName(rows.join(F.broadcast(summary), "order_name").select(*normal.columns))



# Defaults for header fields of orders that have a header; orders without one keep nulls.
_HEADER_DEFAULTS = {
    "discount_code": sql_literal(NO_CODE),
    "shipping_method": sql_literal(NO_METHOD),
    "discount_amount": "CAST(0 AS DECIMAL(18,2))",
}


def _header_sql(c: str) -> str:
    if c in _HEADER_DEFAULTS:
        return f"CASE WHEN _h IS NOT NULL THEN coalesce(_h.`{c}`, {_HEADER_DEFAULTS[c]}) END"
    return f"_h.`{c}`"


def order_headers(current: DataFrame) -> DataFrame:
    """One header per order: order-level fields of its lowest header line.

    A missing discount code becomes ``NONE``, a missing shipping method
    ``UNKNOWN`` and a missing discount 0; taxes keep their nulls. Orders
    without a header row give no row.
    """
    top = order_fields(current).where("line_no = _h.line_no")
    return top.selectExpr("order_name", *[f"{_header_sql(c)} AS `{c}`" for c in HEADER_COLUMNS[1:]])


# 1 when the product title mentions wholesale in any case, else 0.
WHOLESALE_SQL = "CASE WHEN coalesce(contains(lower(lineitem_name), 'wholesale'), false) THEN 1 ELSE 0 END"
# 1 for a gift line priced at less than a cent, else 0.
FREE_SQL = "CASE WHEN lineitem_price >= 0 AND lineitem_price < 0.01 THEN 1 ELSE 0 END"


def _compared(text: str, case_sensitive: bool) -> str:
    """SQL for a text as staff rules compare it: trimmed and, unless case matters, lower-cased."""
    return f"trim({text})" if case_sensitive else f"lower(trim({text}))"


def with_staff_rule(lines: DataFrame, rules: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """``lines`` with ``staff_rule``: the smallest rule_id of the rules a line matches, null if none.

    ``email_fragment``: the trimmed, lower-cased email contains the value;
    ``email``: equals it; ``shipping_street``: the order's trimmed,
    lower-cased shipping street equals it. Null text matches nothing. The rules
    are a subquery that runs once and reaches each task as one list.
    """
    listed = rules.selectExpr("bigint(rule_id) AS id", "rule_kind AS kind", f"{_compared('value', case_sensitive)} AS value").where("value IS NOT NULL")
    hit = (
        "CASE r.kind WHEN 'email_fragment' THEN contains(_email, r.value) "
        "WHEN 'email' THEN _email = r.value WHEN 'shipping_street' THEN _street = r.value END"
    )
    return (
        lines.withColumns(
            {
                "_rules": listed.agg(F.collect_list(F.struct("id", "kind", "value"))).scalar(),
                "_email": F.expr(_compared("email", case_sensitive)),
                "_street": F.expr(_compared("h_shipping_street", case_sensitive)),
            }
        )
        .withColumn("staff_rule", F.expr(f"array_min(transform(filter(_rules, r -> {hit}), r -> r.id))"))
        .drop("_rules", "_email", "_street")
    )


def allocate(
    current: DataFrame,
    rules: DataFrame | None = None,
    shipping_fee: int = FREE_SHIPPING_FEE,
    free_method: str = FREE_SHIPPING_METHOD,
    case_sensitive: bool = False,
) -> DataFrame:
    """Lines priced at zero or more with their order's header fields and allocations.

    ``gross`` = quantity x price and ``share`` = gross over the order's gross.
    Discount, tax and the free-shipping fee are shared by ``share``; lines with
    no gross get 0; lines of orders without a header get null discount and tax.
    ``revenue`` = gross - discount - shipping cost. ``nominal_pct`` and
    ``actual_pct`` are the discount (and discount plus shipping) as a percent
    of gross, computed exactly from cents and rounded half to even.

    Returns the allocation columns, the header's fields prefixed ``h_`` and,
    with ``rules``, ``staff_rule``: the smallest staff rule the line matches,
    with ``case_sensitive`` only where case agrees, too.
    Columns are SQL expressions projected in two steps that Catalyst
    collapses into one.
    """
    fields = order_fields(current).where("lineitem_price >= 0")
    base = fields.selectExpr(
        "order_name",
        "line_no",
        "email",
        "created_at",
        "lineitem_quantity AS quantity",
        "lineitem_price AS base_price",
        "lineitem_sku AS sku",
        "lineitem_name AS name",
        f"{WHOLESALE_SQL} AS wholesale",
        f"{FREE_SQL} AS free",
        "CAST(lineitem_quantity * lineitem_price AS DECIMAL(38,2)) AS gross",
        "CASE WHEN _order_gross <> 0 THEN CAST(lineitem_quantity * lineitem_price AS DOUBLE) "
        "/ CAST(_order_gross AS DOUBLE) END AS share",
        "_h IS NOT NULL AS _has_header",
        f"CAST(_order_gross * 100 AS BIGINT) AS _order_cents",
        *[f"{_header_sql(c)} AS h_{c}" for c in _CARRIED],
    )
    free_method_sql = f"coalesce(h_shipping_method = {sql_literal(free_method)}, false)"
    discount = "CASE WHEN gross = 0 THEN 0.0D WHEN _has_header THEN CAST(h_discount_amount AS DOUBLE) * share END"
    shipping = f"CASE WHEN gross <> 0 AND {free_method_sql} THEN {float(shipping_fee)}D * share ELSE 0.0D END"
    discount_cents = "CAST(h_discount_amount * 100 AS BIGINT)"
    shipping_cents = f"CASE WHEN {free_method_sql} THEN {int(shipping_fee) * 100} ELSE 0 END"
    nominal = half_even_ratio_sql(f"({discount_cents}) * 100", "_order_cents")
    actual = half_even_ratio_sql(f"(({discount_cents}) + ({shipping_cents})) * 100", "_order_cents")
    known = f"({discount}) IS NOT NULL"
    columns = [
        *ALLOCATION_COLUMNS[:11],
        "share",
        f"{discount} AS discount",
        "CASE WHEN gross = 0 THEN 0.0D WHEN _has_header THEN CAST(h_taxes AS DOUBLE) * share END AS tax",
        f"{shipping} AS shipping_cost",
        f"CAST(gross AS DOUBLE) - ({discount}) - ({shipping}) AS revenue",
        f"CAST(CASE WHEN gross = 0 THEN 0 WHEN {known} THEN {nominal} END AS INT) AS nominal_pct",
        f"CAST(CASE WHEN gross = 0 THEN 0 WHEN {known} THEN {actual} END AS INT) AS actual_pct",
        *[f"h_{c}" for c in _CARRIED],
    ]
    out = base.selectExpr(*columns)
    return out if rules is None else with_staff_rule(out, rules, case_sensitive)


def staff_matches(allocated: DataFrame, rules: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Every (order_name, line_no, rule_id) where a line matches a staff rule.

    Texts are trimmed and, unless ``case_sensitive``, lower-cased. Exact email
    and street rules join on the text. Fragments join every substring of each
    distinct email whose length is a fragment length, so the work is bounded by
    email length, not by the number of rules.
    """
    text = F.trim if case_sensitive else lambda c: F.lower(F.trim(c))
    norm = rules.select("rule_id", "rule_kind", text("value").alias("_rv")).where("_rv IS NOT NULL")
    keyed = allocated.select("order_name", "line_no", text("email").alias("_em"), text("h_shipping_street").alias("_st"))
    hit = ["order_name", "line_no", "rule_id"]
    exact = keyed.join(norm.where("rule_kind = 'email'"), F.col("_em") == F.col("_rv")).select(*hit)
    streets = keyed.join(norm.where("rule_kind = 'shipping_street'"), F.col("_st") == F.col("_rv")).select(*hit)
    frags = norm.where("rule_kind = 'email_fragment'").withColumn("_len", F.length("_rv"))
    subs = (
        keyed.select("_em")
        .distinct()
        .join(frags.select("_len").distinct(), F.length("_em") >= F.col("_len"))
        .withColumn("_pos", F.explode(F.sequence(F.lit(1), F.length("_em") - F.col("_len") + 1)))
        .selectExpr("_em", "substring(_em, _pos, _len) AS _rv")
    )
    email_rules = subs.join(frags.select("_rv", "rule_id"), "_rv").select("_em", "rule_id").distinct()
    return exact.unionByName(streets).unionByName(keyed.join(email_rules, "_em").select(*hit))


def staff_rule_impact(allocated: DataFrame, rules: DataFrame) -> DataFrame:
    """What each staff rule takes out of the customer figures, also if that is nothing.

    A line counts for every rule that it matches. ``only_lines`` would return
    without the rule; ``exact_case_lines`` match when case matters.
    """
    lines = allocated.where("email IS NOT NULL")
    hits = staff_matches(lines, rules)
    taken = (
        hits.join(lines.select("order_name", "line_no", "revenue"), ["order_name", "line_no"])
        .groupBy("rule_id", "order_name")
        .agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
        .groupBy("rule_id")
        .agg(F.sum("n").alias("lines"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    alone = hits.groupBy("order_name", "line_no").agg(F.count("*").alias("n"), F.min("rule_id").alias("rule_id")).where("n = 1")
    only = alone.groupBy("rule_id").agg(F.count("*").alias("only_lines"))
    exact = staff_matches(lines, rules, case_sensitive=True).groupBy("rule_id").agg(F.count("*").alias("exact_case_lines"))
    found = rules.select("rule_id", "rule_kind", "value")
    for part in (taken, only, exact):
        found = found.join(part, "rule_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(
        "rule_id", "rule_kind", "value", count("lines"), count("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"), count("only_lines"), count("exact_case_lines")
    )


def line_allocations(allocated: DataFrame) -> DataFrame:
    """The allocation columns of ``allocate`` output, before customer filters."""
    return allocated.select(*ALLOCATION_COLUMNS)


def staff_lines(allocated: DataFrame) -> DataFrame:
    """Lines of internal or test accounts, each with its smallest matching rule."""
    return allocated.where(F.col("staff_rule").isNotNull()).select(
        "order_name", "line_no", "email", F.col("staff_rule").alias("rule_id")
    )


def transaction_master_from(allocated: DataFrame) -> DataFrame:
    """Allocated lines of known, non-staff customers with their header fields.

    Both filters come after allocation, so shares still use the whole order.
    """
    kept = allocated.where("email IS NOT NULL AND staff_rule IS NULL")
    header = ("financial_status", "paid_at", "fulfillment_status", "currency", "discount_code", "source", "shipping_method")
    return kept.selectExpr(
        *[c if c not in header else f"h_{c} AS {c}" for c in TRANSACTION_COLUMNS]
    )


def transaction_master_of_current(current: DataFrame, staff_rules: DataFrame) -> DataFrame:
    """The transaction master from already-current export rows."""
    return transaction_master_from(allocate(order_fields(current, hot_orders(current)), staff_rules))


def transaction_master(order_lines: DataFrame, staff_rules: DataFrame, hot_rows: int = HOT_ORDER_ROWS) -> DataFrame:
    """The transaction master from the raw export and the staff rules."""
    hot = hot_orders(order_lines, hot_rows)
    current = current_order_lines(order_lines, hot)
    return transaction_master_from(allocate(order_fields(current, hot), staff_rules))


def headerless_orders(current: DataFrame) -> DataFrame:
    """Orders whose latest export has no header row, so their lines carry null revenue."""
    priced = F.col("lineitem_price") >= 0
    g = current.groupBy("order_name").agg(
        F.max(is_header(F.col("subtotal"))).alias("_has_header"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(priced, F.col("lineitem_quantity") * F.col("lineitem_price"))).alias("_gross"),
        F.min("created_at").alias("created_at"),
        F.min_by("email", "line_no").alias("email"),
    )
    return g.where(~F.col("_has_header")).select(
        "order_name",
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("_gross"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
        "created_at",
        "email",
    )


def sku_net_revenue(tm: DataFrame) -> DataFrame:
    """Net revenue per SKU after prorated discounts and free shipping."""
    return (
        tm.where(F.col("sku").isNotNull() & (F.col("sku") != ""))
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("gross").cast("decimal(38,2)").alias("gross"),
            F.coalesce(F.sum("discount"), F.lit(0.0)).alias("discount"),
            F.coalesce(F.sum("shipping_cost"), F.lit(0.0)).alias("shipping_cost"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def header_emails(fields: DataFrame) -> DataFrame:
    """The email on each order's header row."""
    return fields.where("line_no = _h.line_no").select("order_name", "email")


def order_status_history(order_lines: DataFrame) -> DataFrame:
    """Periods of unchanged payment and fulfilment status per order, over all its exports.

    The lowest line of an export carries the order's status. A status that comes
    back later starts a new period; the last one has no end.
    """
    exports = order_lines.groupBy("order_name", "exported_at").agg(
        F.min_by(F.struct("financial_status", "fulfillment_status"), "line_no").alias("state")
    )
    in_time = Window.partitionBy("order_name").orderBy("exported_at")
    changed = F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    periods = (
        exports.withColumn("starts", F.when(changed, 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(in_time))
        .groupBy("order_name", "period")
        .agg(F.min("exported_at").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("exports"))
    )
    ends = F.lead("valid_from").over(Window.partitionBy("order_name").orderBy("valid_from"))
    return periods.select("order_name", "valid_from", ends.alias("valid_to"), "state.financial_status", "state.fulfillment_status", "exports")
