"""Declared schemas of the shop's inputs.

Every input is read with one of these schemas instead of inferring types, so a
changed export fails loudly and columns keep their meaning across loads.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The address block repeated for billing and shipping, in export order.
ADDRESS_FIELDS = (
    "name",
    "street",
    "address1",
    "address2",
    "company",
    "city",
    "zip",
    "province",
    "country",
    "phone",
)
BILLING_FIELDS = tuple(f"billing_{f}" for f in ADDRESS_FIELDS)
SHIPPING_FIELDS = tuple(f"shipping_{f}" for f in ADDRESS_FIELDS)
ADDRESS_COLUMNS = BILLING_FIELDS + SHIPPING_FIELDS


def _field(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


# The order export: one row per order line per export batch.
ORDER_LINES_SCHEMA = T.StructType(
    [
        _field("order_name", T.StringType()),
        _field("order_id", T.LongType()),
        _field("line_no", T.IntegerType()),
        _field("email", T.StringType()),
        _field("financial_status", T.StringType()),
        _field("paid_at", T.TimestampNTZType()),
        _field("fulfillment_status", T.StringType()),
        _field("currency", T.StringType()),
        _field("subtotal", MONEY),
        _field("shipping", MONEY),
        _field("taxes", MONEY),
        _field("total", MONEY),
        _field("discount_code", T.StringType()),
        _field("discount_amount", MONEY),
        _field("shipping_method", T.StringType()),
        _field("created_at", T.TimestampNTZType()),
        _field("lineitem_quantity", T.LongType()),
        _field("lineitem_name", T.StringType()),
        _field("lineitem_price", MONEY),
        _field("lineitem_sku", T.StringType()),
    ]
    + [_field(c, T.StringType()) for c in ADDRESS_COLUMNS]
    + [
        _field("source", T.StringType()),
        _field("notes", T.StringType()),
        _field("exported_at", T.TimestampNTZType()),
    ]
)

# The campaign sheet: one row per entered campaign, dates and sizes as typed.
CAMPAIGNS_SCHEMA = T.StructType(
    [
        _field("event", T.StringType()),
        _field("start_date", T.StringType()),
        _field("end_date", T.StringType()),
        _field("code", T.StringType()),
        _field("content", T.StringType()),
        _field("audience_size", T.StringType()),
        _field("owner", T.StringType()),
        _field("notes", T.StringType()),
    ]
)

# The recipient sheet in long-list form: one row per sheet column.
CAMPAIGN_AUDIENCE_SCHEMA = T.StructType(
    [
        _field("list_name", T.StringType()),
        _field("emails", T.ArrayType(T.StringType(), True)),
    ]
)

# The product-list sheet: which SKUs a campaign promotes ("All" for every SKU).
CAMPAIGN_PRODUCTS_SCHEMA = T.StructType(
    [
        _field("event_name", T.StringType()),
        _field("product_sku", T.StringType()),
    ]
)

# Internal and test accounts to leave out of customer figures.
STAFF_RULES_SCHEMA = T.StructType(
    [
        _field("rule_id", T.LongType()),
        _field("rule_kind", T.StringType()),
        _field("value", T.StringType()),
        _field("note", T.StringType()),
    ]
)

# The refund export: one row per refund of an order line.
REFUNDS_SCHEMA = T.StructType(
    [
        _field("refund_id", T.LongType()),
        _field("order_name", T.StringType()),
        _field("line_no", T.IntegerType()),
        _field("quantity", T.LongType()),
        _field("amount", T.DecimalType(18, 2)),
        _field("refunded_at", T.TimestampNTZType()),
        _field("reason", T.StringType()),
    ]
)

# Booked marketing costs in the shop's home currency.
CAMPAIGN_COSTS_SCHEMA = T.StructType(
    [
        _field("cost_id", T.LongType()),
        _field("campaign", T.StringType()),
        _field("booked_on", T.DateType()),
        _field("kind", T.StringType()),
        _field("amount", T.DecimalType(18, 2)),
    ]
)

# List prices: each holds from its first day until the SKU's next one.
PRICE_LIST_SCHEMA = T.StructType(
    [
        _field("sku", T.StringType()),
        _field("valid_from", T.DateType()),
        _field("unit_price", T.DecimalType(18, 2)),
        _field("entered_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "campaign_audience": CAMPAIGN_AUDIENCE_SCHEMA,
    "campaign_products": CAMPAIGN_PRODUCTS_SCHEMA,
    "staff_rules": STAFF_RULES_SCHEMA,
    "refunds": REFUNDS_SCHEMA,
    "campaign_costs": CAMPAIGN_COSTS_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
}
