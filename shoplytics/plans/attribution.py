"""Sales attributed to campaigns: tagging, conversions and campaign scorecards.

A sale is *tagged* with every campaign live for its SKU on its day, and
*converts* for a campaign when, in addition, its buyer is on the campaign's
recipient list. Campaign-side tables (calendar, SKU-day lists) are bounded by
campaigns x days x SKUs; Spark broadcasts them where their real size allows, and
the transaction master then needs no shuffle. The recipient lists grow with
the customer base and are joined by shuffle on (campaign, email).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def with_day(tm: DataFrame) -> DataFrame:
    """Transaction lines with ``day``, the wall-clock calendar date of created_at."""
    return tm.withColumn("day", F.to_date(F.col("created_at")))


def tag_sales(tm: DataFrame, day_campaigns: DataFrame) -> DataFrame:
    """Every transaction line with the campaigns live for its SKU on its day.

    Tagging never adds or removes rows: the SKU-day lists hold one row per
    (sku, day). Lines without a live campaign get an empty list.
    """
    lines = with_day(tm).select("order_name", "line_no", "email", "sku", "quantity", "revenue", "day")
    lists = day_campaigns.select("sku", "day", "campaigns")
    tagged = lines.join(lists, ["sku", "day"], "left")
    campaigns = F.coalesce(F.col("campaigns"), F.array().cast("array<string>"))
    return tagged.select(
        "order_name",
        "line_no",
        "email",
        "sku",
        "quantity",
        "revenue",
        "day",
        campaigns.alias("campaigns"),
        F.size(campaigns).cast("int").alias("num_campaigns"),
    )


def live_line_campaigns(tm: DataFrame, calendar: DataFrame) -> DataFrame:
    """(line, campaign) for every campaign live for the line's SKU on its day."""
    cal = calendar.select("campaign", "sku", "day", "code").distinct()
    lines = with_day(tm).select("order_name", "line_no", "email", "sku", "quantity", "revenue", "day")
    return lines.join(cal, ["sku", "day"])


def converting_lines(tm: DataFrame, calendar: DataFrame, audience_long: DataFrame) -> DataFrame:
    """(line, campaign) pairs where the buyer's trimmed email is a recipient.

    The discount code is not required, and a line converting for several
    campaigns counts for each.
    """
    live = live_line_campaigns(tm, calendar).withColumn("_buyer", F.trim(F.col("email")))
    recipients = audience_long.select("campaign", F.col("email").alias("_buyer"))
    return live.join(recipients, ["campaign", "_buyer"], "left_semi")


def campaign_conversions(conv: DataFrame) -> DataFrame:
    """Units bought by recipients, per campaign, code and promoted SKU."""
    return conv.groupBy("campaign", "code", "sku").agg(F.sum("quantity").cast("bigint").alias("units"))


def converted_lines(conv: DataFrame) -> DataFrame:
    """Each converting line with the sorted campaigns it converts for."""
    return conv.groupBy("order_name", "line_no", "email", "sku", "quantity", "revenue", "day").agg(
        F.array_sort(F.collect_set("campaign")).alias("campaigns")
    )


def campaign_scorecard(
    schedule: DataFrame,
    calendar: DataFrame,
    audience_long: DataFrame,
    conversions: DataFrame,
    conv_lines: DataFrame,
) -> DataFrame:
    """One line per campaign: live days, SKUs, recipients, converted units and buyers."""
    skus = calendar.groupBy("campaign").agg(F.countDistinct("sku").alias("skus"))
    people = audience_long.groupBy("campaign").agg(F.count(F.lit(1)).alias("recipients"))
    units = conversions.groupBy("campaign").agg(F.sum("units").alias("converted_units"))
    buyers = (
        conv_lines.select(F.explode("campaigns").alias("campaign"), F.trim(F.col("email")).alias("_buyer"))
        .groupBy("campaign")
        .agg(F.countDistinct("_buyer").alias("converted_buyers"))
    )
    out = schedule.select("campaign", "start_date", "end_date", "live_days")
    for part in (skus, people, units, buyers):
        out = out.join(part, "campaign", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaign",
        "start_date",
        "end_date",
        "live_days",
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ("skus", "recipients", "converted_units", "converted_buyers")
        ],
    )


def campaign_response_rates(calendar: DataFrame, audience_long: DataFrame, conv_lines: DataFrame) -> DataFrame:
    """Share of each campaign's recipients who bought a promoted SKU on a live day."""
    with_calendar = calendar.select("campaign").distinct()
    recipients = audience_long.join(with_calendar, "campaign", "left_semi")
    responders = conv_lines.select(F.explode("campaigns").alias("campaign"), F.trim(F.col("email")).alias("email"))
    flagged = recipients.join(
        responders.distinct().withColumn("_hit", F.lit(1)), ["campaign", "email"], "left"
    )
    g = flagged.groupBy("campaign").agg(
        F.count(F.lit(1)).cast("bigint").alias("recipients"),
        F.count("_hit").cast("bigint").alias("responders"),
    )
    return g.select(
        "campaign",
        "recipients",
        "responders",
        (F.col("responders").cast("double") / F.col("recipients").cast("double")).alias("rate"),
    )


def campaign_live_sales(calendar: DataFrame, sku_daily: DataFrame) -> DataFrame:
    """Daily units and revenue of each campaign's promoted SKUs over its live days."""
    sales = calendar.select("campaign", "day", "day_index", "sku").join(
        sku_daily.select("sku", "day", "units", "revenue"), ["sku", "day"], "left"
    )
    return sales.groupBy("campaign", "day", "day_index").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def recipient_uplift(tm: DataFrame, calendar: DataFrame, audience_long: DataFrame) -> DataFrame:
    """Purchase rates of a campaign's recipients versus customers not on its list.

    Customers are the distinct trimmed emails of the transaction master. A
    customer bought for a campaign when one of their lines has a (SKU, day) of
    the campaign's calendar.
    """
    customers = tm.where(F.col("email").isNotNull()).select(F.trim(F.col("email")).alias("email")).distinct()
    n_customers = customers.count()
    campaigns = calendar.select("campaign").distinct()
    buyers = (
        live_line_campaigns(tm.where(F.col("email").isNotNull()), calendar)
        .select("campaign", F.trim(F.col("email")).alias("email"))
        .distinct()
    )
    listed = audience_long.join(customers, "email", "left_semi").join(campaigns, "campaign", "left_semi")
    rec = listed.groupBy("campaign").agg(F.count(F.lit(1)).alias("recipients"))
    b = buyers.join(listed.withColumn("_listed", F.lit(1)), ["campaign", "email"], "left").groupBy("campaign").agg(
        F.count(F.lit(1)).alias("_buyers"), F.count("_listed").alias("recipient_buyers")
    )
    out = campaigns.join(rec, "campaign", "left").join(b, "campaign", "left")
    zero = F.lit(0).cast("bigint")
    recipients = F.coalesce(F.col("recipients").cast("bigint"), zero)
    rb = F.coalesce(F.col("recipient_buyers").cast("bigint"), zero)
    all_buyers = F.coalesce(F.col("_buyers").cast("bigint"), zero)
    others = F.lit(n_customers).cast("bigint") - recipients
    ob = all_buyers - rb
    return out.select(
        "campaign",
        recipients.alias("recipients"),
        rb.alias("recipient_buyers"),
        F.when(recipients != 0, rb.cast("double") / recipients.cast("double")).alias("recipient_rate"),
        others.alias("others"),
        ob.alias("other_buyers"),
        F.when(others != 0, ob.cast("double") / others.cast("double")).alias("other_rate"),
    )


def code_redemptions(headers: DataFrame, schedule: DataFrame) -> DataFrame:
    """Orders using each campaign's promo code inside and outside its live days.

    Codes match trimmed and upper-cased. A campaign without a name is reported too.
    """
    coded = schedule.where(F.col("code") != "UNKNOWN").select(
        "campaign", "code", "start_date", "end_date", F.upper(F.trim(F.col("code"))).alias("_code")
    )
    orders = headers.select(
        "order_name",
        F.to_date(F.col("created_at")).alias("_day"),
        "discount_amount",
        F.upper(F.trim(F.col("discount_code"))).alias("_code"),
    )
    used = orders.join(coded, "_code")
    live = (F.col("_day") >= F.col("start_date")) & (F.col("_day") <= F.col("end_date"))
    live = F.coalesce(live, F.lit(False))
    g = used.groupBy(F.col("campaign").alias("_of")).agg(
        F.sum(F.when(live, 1).otherwise(0)).alias("orders_live"),
        F.sum(F.when(live, 0).otherwise(1)).alias("orders_outside"),
        F.sum(F.when(live, F.col("discount_amount"))).alias("discount_live"),
        F.sum(F.when(~live, F.col("discount_amount"))).alias("discount_outside"),
    )
    out = coded.select("campaign", "code").join(g, F.col("campaign").eqNullSafe(F.col("_of")), "left")
    zero_money = F.lit(0).cast("decimal(38,2)")
    return out.select(
        "campaign",
        "code",
        F.coalesce(F.col("orders_live"), F.lit(0)).cast("bigint").alias("orders_live"),
        F.coalesce(F.col("orders_outside"), F.lit(0)).cast("bigint").alias("orders_outside"),
        F.coalesce(F.col("discount_live").cast("decimal(38,2)"), zero_money).alias("discount_live"),
        F.coalesce(F.col("discount_outside").cast("decimal(38,2)"), zero_money).alias("discount_outside"),
    )


def campaign_code_leakage(headers: DataFrame, emails: DataFrame, schedule: DataFrame, audience_long: DataFrame) -> DataFrame:
    """Orders that use a campaign's code from accounts that are not on its recipient list.

    ``emails`` has the email on each order's header row. Emails are compared
    trimmed and lower-cased, codes trimmed and upper-cased. Campaigns without a
    code or without recipients have no row.
    """
    recipients = audience_long.select("campaign", F.lower(F.trim("email")).alias("account"), F.lit(True).alias("listed")).distinct()
    coded = schedule.where("code <> 'UNKNOWN'").select("campaign", "code").join(recipients.select("campaign"), "campaign", "left_semi")
    accounts = emails.select("order_name", F.expr("nullif(lower(trim(email)), '')").alias("account"))
    orders = headers.select("order_name", "discount_amount", F.upper(F.trim("discount_code")).alias("used")).join(accounts, "order_name")
    used = orders.join(coded.withColumn("used", F.upper(F.trim("code"))), "used").join(recipients, ["campaign", "account"], "left")
    leaked = F.expr("account IS NOT NULL AND listed IS NULL")
    per_account = used.groupBy("campaign", "account").agg(
        F.count("*").alias("n"),
        F.count_if(leaked).alias("leaked"),
        F.sum(F.when(leaked, F.col("discount_amount"))).alias("discount"),
    )
    found = per_account.groupBy("campaign").agg(
        F.sum("n").alias("orders"),
        F.sum(F.when(F.col("account").isNull(), F.col("n"))).alias("guest_orders"),
        F.sum("leaked").alias("leaked_orders"),
        F.count_if(F.col("leaked") > 0).alias("leaked_accounts"),
        F.sum("discount").alias("leaked_discount"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "guest_orders", "leaked_orders", "leaked_accounts")]
    discount = F.coalesce("leaked_discount", F.lit(0)).cast("decimal(38,2)").alias("leaked_discount")
    return coded.join(found, "campaign", "left").select("campaign", "code", *counts, discount)


def campaign_return_on_spend(costs: DataFrame, schedule: DataFrame, conv_lines: DataFrame, lift: DataFrame) -> DataFrame:
    """What each campaign cost, and the revenue of its recipients' purchases and of its promotion for each unit spent.

    Campaigns without costs and costs without a known campaign are listed, too.
    Returns are null where nothing was spent. A line that converts for several
    campaigns counts fully for each.
    """
    spent = costs.groupBy(F.trim("campaign").alias("campaign")).agg(F.sum("amount").alias("spend"))
    names = spent.select("campaign").union(schedule.select(F.trim("campaign"))).where("campaign IS NOT NULL").distinct()
    converted = (
        conv_lines.select(F.explode("campaigns").alias("campaign"), "revenue").groupBy("campaign").agg(F.sum("revenue").alias("converted_revenue"))
    )
    added = (
        lift.select("campaign", F.expr("during_daily_rev - (pre_daily_rev + post_daily_rev) / 2").alias("a_day"))
        .join(schedule.select("campaign", "live_days"), "campaign")
        .groupBy("campaign")
        .agg(F.sum(F.col("live_days") * F.col("a_day")).alias("added_revenue"))
    )
    found = names
    for part in (spent, converted, added):
        found = found.join(part, "campaign", "left")
    found = found.select(
        "campaign",
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("converted_revenue", "added_revenue")],
    )
    on_spend = lambda revenue: F.when(F.col("spend") > 0, F.col(revenue) / F.col("spend").cast("double"))
    return found.select("*", on_spend("converted_revenue").alias("conversion_return"), on_spend("added_revenue").alias("lift_return"))
