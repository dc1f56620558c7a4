"""Column functions: categories, lenient dates, exact rounding and percentiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplytics.functions import category_of, family_of, half_even_ratio, lenient_date
from shoplytics.operators.percentiles import exact_percentile


def test_categories_hand_worked(spark):
    names = ["Lip Sunscreen", "Moisturizing Lotion", "Scrub Bundle", "Hat", "COOLING gel", "Face Wash", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select("name", category_of("name").alias("h1")).select("name", "h1", family_of("h1").alias("h0"))
    result = {r["name"]: (r["h1"], r["h0"]) for r in got.collect()}
    assert result["Lip Sunscreen"] == ("BALM", "OTHER")
    assert result["Moisturizing Lotion"] == ("LOTION", "DRYNESS")
    assert result["Scrub Bundle"] == ("BUNDLE", "BUNDLE")
    assert result["Hat"] == ("OTHER", "OTHER")
    assert result["COOLING gel"] == ("LOTION", "DRYNESS")
    assert result["Face Wash"] == ("BODYWASH", "CLEANSING")
    assert result[None] == ("OTHER", "OTHER")


def test_lenient_dates(spark):
    texts = ["2021-03-01", "3/1/2021", "2021/03/01", "01-Mar-2021", "01-MAR-2021", " 2021-03-01 00:00:00 ", "TBD", None, "ongoing"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(lenient_date(F.col("t")).alias("d")).collect()]
    march = dt.date(2021, 3, 1)
    assert got == [march] * 6 + [None, None, None]


def test_half_even_ratio(spark):
    pairs = [(25, 2), (35, 2), (-25, 2), (228, 10), (7, 0), (1, 3)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r["r"] for r in df.select(half_even_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [12, 18, -12, 23, None, 0]


def test_exact_percentile_hand_worked(spark):
    hist = spark.createDataFrame([("a", 0, 1), ("a", 10, 1), ("a", 26, 1), ("b", 5, 4)], "k string, v int, n bigint")
    got = {r["k"]: (r["p"], r["p_n"]) for r in exact_percentile(hist, ["k"], "v", "n", q="0.9").collect()}
    assert got["a"] == (22, 3)
    assert got["b"] == (5, 4)


def test_exact_percentile_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    groups = {g: [rng.randint(-5, 60) for _ in range(rng.randint(1, 40))] for g in range(25)}
    rows = []
    for g, vals in groups.items():
        for v in set(vals):
            rows.append((g, v, vals.count(v)))
    hist = spark.createDataFrame(rows, "k int, v int, n bigint")
    got = {r["k"]: r["p"] for r in exact_percentile(hist, ["k"], "v", "n", q="0.9").collect()}
    from fractions import Fraction
    import math

    for g, vals in groups.items():
        s = sorted(vals)
        pos = Fraction(9, 10) * (len(s) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        exact = s[lo] + (pos - lo) * (s[hi] - s[lo])
        assert got[g] == int(exact), (g, s)
