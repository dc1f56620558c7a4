"""Small hand-made inputs for tests. All names, emails and addresses are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplytics.sources.schemas import (
    CAMPAIGN_AUDIENCE_SCHEMA,
    CAMPAIGN_PRODUCTS_SCHEMA,
    CAMPAIGNS_SCHEMA,
    ORDER_LINES_SCHEMA,
    STAFF_RULES_SCHEMA,
)

EXPORT_AT = dt.datetime(2023, 3, 2, 2, 0, 0)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def order_line(order_name, line_no, qty, price, sku="SKU-1", name="Thing", created=None, exported=None, **fields):
    """One export row with defaults; header fields only when passed."""
    row = {f.name: None for f in ORDER_LINES_SCHEMA.fields}
    row.update(
        order_name=order_name,
        line_no=line_no,
        email=fields.pop("email", f"buyer-{order_name.strip('#')}@example.test"),
        created_at=created or dt.datetime(2023, 3, 1, 10, 0, 0),
        exported_at=exported or EXPORT_AT,
        lineitem_quantity=qty,
        lineitem_price=money(price),
        lineitem_sku=sku,
        lineitem_name=name,
    )
    for k, v in fields.items():
        row[k] = money(v) if k in ("subtotal", "shipping", "taxes", "total", "discount_amount") else v
    return row


def lines_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINES_SCHEMA.fields) for r in rows], ORDER_LINES_SCHEMA)


def staff_df(spark, rules=()):
    return spark.createDataFrame([(i, k, v, None) for i, k, v in rules], STAFF_RULES_SCHEMA)


def campaigns_df(spark, rows):
    return spark.createDataFrame(
        [(e, s, en, code, content, aud, None, None) for e, s, en, code, content, aud in rows], CAMPAIGNS_SCHEMA
    )


def audience_df(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_AUDIENCE_SCHEMA)


def products_sheet_df(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_PRODUCTS_SCHEMA)
