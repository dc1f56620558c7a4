"""Cash book, realised prices, agency extract, campaign effects and recommendations."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shoplytics.jobs import Shop
from shoplytics.plans import books, effects, extracts, prices, recommendations
from tests.builders import lines_df, order_line

D = Decimal
REFUNDS = "refund_id long, order_name string, line_no int, quantity long, amount decimal(18,2), refunded_at timestamp_ntz, reason string"


def test_cash_book_worked_by_hand(spark):
    paid = lambda day: dict(paid_at=dt.datetime(2023, 3, day, 9), currency="USD")
    rows = [
        order_line("#1", 1, 2, 10.00, subtotal=15, discount_amount=5, shipping=4, taxes=1, total=20, **paid(1)),
        order_line("#2", 2, 1, -1.00), order_line("#2", 1, 1, 8.00, subtotal=7, total=7, **paid(1)),
        order_line("#3", 1, 1, 9.00, subtotal=9, total=10, **paid(1)),  # doesn't add up
        order_line("#4", 1, 1, 9.00, subtotal=9, total=9),  # not paid, no currency
    ]
    back = [(1, "#1", 1, 1, D(3), dt.datetime(2023, 3, 2), None), (1, "#1", 1, 1, D(3), dt.datetime(2023, 3, 2), None), (2, "#4", 1, 1, D(2), dt.datetime(2023, 3, 2), None), (3, "#9", 1, 1, D(1), dt.datetime(2023, 3, 2), None)]
    refunds = spark.createDataFrame(back, REFUNDS)
    amounts = books.order_amounts(lines_df(spark, rows))
    found = {(r.day.day, r.currency): tuple(r)[2:] for r in books.daily_cash_book(amounts, refunds).collect()}
    assert found == {
        (1, "USD"): (2, D(27), D(5), D(4), D(1), D(27), D(0), D(27)),
        (2, "USD"): (0, D(0), D(0), D(0), D(0), D(0), D(3), D(-3)),
        (2, None): (0, D(0), D(0), D(0), D(0), D(0), D(2), D(-2)),
    }
    assert [r.order_name for r in books.unbalanced_orders(amounts).collect()] == ["#3"]
    assert [r.refund_id for r in books.refunds_of_unknown_orders(amounts, refunds).collect()] == [3]


def test_realised_prices_worked_by_hand(spark):
    day, entry = lambda d: dt.date(2023, 3, d), lambda d: dt.datetime(2023, 1, d)
    listed = [("A", day(1), D(99), entry(1)), ("A", day(1), D(10), entry(2)), ("A", day(5), D(10), entry(3)), ("A", day(9), D(12), entry(4)), ("B", day(3), D(5), entry(1))]
    periods = prices.price_periods(spark.createDataFrame(listed, "sku string, valid_from date, unit_price decimal(18,2), entered_at timestamp_ntz"))
    at = lambda d: dt.datetime(2023, 3, d, 23)
    sold = [("A", at(1), 1, D(9), 1.0, 0.5, D(0)), ("A", at(8), 2, D(20), None, 0.0, D(4)), ("A", at(9), 1, D(15), 0.0, 0.0, D(0)), ("B", at(2), 1, D(5), 0.0, 0.0, D(0)), (None, at(9), 1, D(5), 0.0, 0.0, D(0))]
    sales = spark.createDataFrame(sold, "sku string, created_at timestamp_ntz, quantity long, gross decimal(38,2), discount double, shipping_cost double, refunded_amount decimal(38,2)")
    found = {(r.sku, r.valid_from.day): tuple(r)[2:] for r in prices.realised_prices(sales, periods).collect()}
    assert found == {
        ("A", 1): (day(8), D(10), 3, D(30), D(1), 1.0, 0.5, D(4), 23.5, 0.7833),
        ("A", 9): (None, D(12), 1, D(12), D(-3), 0.0, 0.0, D(0), 15.0, 1.25),
        ("B", 3): (None, D(5), 0, D(0), D(0), 0.0, 0.0, D(0), 0.0, None),
    }
    assert sorted(str(r.sku) for r in prices.sales_without_list_price(sales, periods).collect()) == ["B", "None"]


def test_pseudonyms_are_keyed(spark):
    emails = spark.createDataFrame([("ann@example.test",), ("bøb@example.test",)], "email string")
    for secret in (b"short", b"long" * 40):
        for r in emails.select("email", extracts.pseudonym(F.col("email"), secret).alias("p")).collect():
            assert r.p == hmac.new(secret, r.email.encode(), hashlib.sha256).hexdigest()


def test_extract_shows_only_shared_areas(spark, tables_dir):
    shop = Shop(spark, tables_dir, store_tm=True)
    extract = extracts.agency_sales_extract(shop.tagged, shop.current, b"made-up secret", min_customers=3).toPandas()
    assert len(extract) == shop.tm.count() and extract.zip_area.notna().any() and extract.province.isna().any()
    assert extract.customer.nunique() == shop.tm.select(F.lower(F.trim("email"))).distinct().count()
    areas = extract.dropna(subset=["zip_area"]).groupby(["province", "zip_area"]).customer.nunique()
    coarse = extract[extract.zip_area.isna()].groupby("province").customer.nunique()
    assert areas.min() >= 3 and coarse.min() >= 3
    assert set(extract) == {"customer", "day", "sku", "quantity", "revenue", "campaigns", "province", "zip_area"}


def test_effects_equal_least_squares_over_all_values_at_once(spark):
    rng = np.random.default_rng(4)
    first = dt.date(2023, 1, 20)
    days = [first + dt.timedelta(days=k) for k in range(70)]
    live = {"one": range(10, 20), "two": range(15, 31), "same": range(15, 31), "long": range(0, 70), "late": range(60, 80)}
    units = {s: rng.poisson(3, 70) + 4 * np.isin(range(70), live["one"]) for s in ("A", "B")}
    sales = [(s, dt.datetime.combine(d, dt.time(5)), int(n)) for s, of in units.items() for d, n in zip(days, of) if n or d in (days[0], days[-1])]
    calendar = [(c, s, first + dt.timedelta(days=k)) for c, of in live.items() for s in ("A", "never sold") for k in of]
    found = effects.campaign_effects(
        spark.createDataFrame(sales, "sku string, created_at timestamp_ntz, quantity long"), spark.createDataFrame(calendar, "campaign string, sku string, day date")
    ).collect()
    kinds = [[d.month == m for m in (1, 2, 3)] + [d.weekday() == w for w in range(7)] + [k in of for of in live.values()] for k, d in enumerate(days)]
    held = np.hstack([np.zeros((len(live), 10)), np.eye(len(live))])
    solved = np.linalg.lstsq(np.vstack([np.array(kinds, float), held]), np.concatenate([units["A"], np.zeros(len(live))]), rcond=None)[0][10:]
    assert {r.campaign: r.live_days for r in found if r.sku == "A"} == {"one": 10, "two": 16, "same": 16, "long": 70, "late": 10}
    assert all(abs(r.daily_effect - dict(zip(live, solved))[r.campaign]) < 1e-3 for r in found if r.sku == "A")
    assert [r.daily_effect for r in found if r.sku == "never sold"] == [0.0] * 5


def test_recommendations_are_new_and_sell_as_well_as_the_most_popular(spark, tables_dir):
    cutoff = dt.date(2023, 9, 30)
    path = Shop(spark, tables_dir)
    bought = path._stored(recommendations.customer_skus(path.tm), "customer-skus")
    found = recommendations.sku_recommendations(bought, cutoff).toPandas()
    sales = bought.toPandas()
    old, new = sales[sales.day <= cutoff], sales[(sales.day > cutoff) & (sales.day <= cutoff + dt.timedelta(days=90))]
    owned = old.groupby("email").sku.agg(set)
    later = new.groupby("email").sku.agg(set)
    counts = old.drop_duplicates(["email", "sku"]).sku.value_counts()
    popular = sorted(counts.index, key=lambda s: (-counts[s], s))
    offers = found.sort_values("rank").groupby("email").sku.agg(list)
    assert set(offers.index) == set(owned.index)
    assert all(len(set(v)) == 5 and not owned[c] & set(v) for c, v in offers.items())
    hits = lambda c, skus: len(later.get(c, set()) & set(skus))
    assert found.bought.sum() == sum(hits(c, v) for c, v in offers.items())
    baseline = sum(hits(c, [s for s in popular if s not in owned[c]][:5]) for c in owned.index)
    assert found.bought.sum() >= 0.9 * baseline > 0
    known = recommendations.sku_recommendations(bought.where(F.col("day") <= F.lit(cutoff)), cutoff).toPandas()
    columns = ["email", "rank", "sku"]
    assert known.sort_values(columns)[columns].values.tolist() == found.sort_values(columns)[columns].values.tolist()


def test_recommendations_for_buyers_of_nearly_everything(spark):
    rows = [("all", s, dt.date(2023, 1, 1)) for s in "abcdefg"] + [("most", s, dt.date(2023, 1, 1)) for s in "abcde"] + [("one", "a", dt.date(2023, 1, 1)), ("new", "a", dt.date(2024, 1, 1))]
    bought = spark.createDataFrame(rows, "email string, sku string, day date")
    found = [(r.email, r["rank"], r.sku) for r in recommendations.sku_recommendations(bought, dt.date(2023, 9, 30)).collect()]
    assert sorted(found) == [("most", 1, "f"), ("most", 2, "g"), *[("one", n + 1, s) for n, s in enumerate("bcdef")]]
    assert recommendations.sku_recommendations(bought.limit(0), dt.date(2023, 9, 30)).count() == 0


def test_recommendations_leave_out_owned_products_without_another_join(spark):
    # made-up sales
    sales = spark.createDataFrame([("ann", "a", dt.date(2023, 1, 1)), ("bob", "b", dt.date(2023, 1, 1))], "email string, sku string, day date")
    found = recommendations.sku_recommendations(sales, dt.date(2023, 9, 30))
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.email, r.sku) for r in found.collect()) == [("ann", "b"), ("bob", "a")]
