"""The campaign workbook as tables: schedule, live days, audience, scope, calendar.

The workbook has three sheets: campaigns (typed by hand), recipient lists
(one list per campaign) and product lists (SKUs or the ``All`` wildcard).
The campaign and product sheets are small and of fixed size; recipient lists
grow with the customer base. The verbose campaign master (days x recipients
x SKUs) is only built on request: every other job works from the concise
calendar (days x SKUs) and the long recipient table separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import lenient_date
from shoplytics.operators.intervals import explode_days

# Default campaign length when the end date is missing or unreadable: start + 7 days.
DEFAULT_EXTRA_DAYS = 7
# Placeholder for a missing code or channel.
UNKNOWN = "UNKNOWN"
# The product-list value that stands for every SKU (this exact case).
ALL_SKUS = "All"

SCHEDULE_COLUMNS = (
    "campaign",
    "start_date",
    "end_date",
    "code",
    "content",
    "audience_size",
    "span_days",
    "live_days",
)


def _parsed_campaigns(campaigns: DataFrame, default_days: int = DEFAULT_EXTRA_DAYS) -> DataFrame:
    start = lenient_date(F.col("start_date"))
    end = lenient_date(F.col("end_date"))
    return campaigns.select(
        F.trim(F.col("event")).alias("campaign"),
        F.col("event"),
        start.alias("_start"),
        end.alias("_end"),
        F.col("code"),
        F.col("content"),
        F.col("audience_size"),
    ).withColumn("_end_final", F.coalesce(F.col("_end"), F.date_add(F.col("_start"), default_days)))


def campaign_schedule(campaigns: DataFrame, default_days: int = DEFAULT_EXTRA_DAYS) -> DataFrame:
    """One clean row per campaign: parsed dates, length, code, channel and audience.

    Rows whose start does not parse are dropped; a missing or unreadable end
    is start + ``default_days``. A name entered twice keeps the row with the
    smallest (start, end, code), nulls last; campaigns without a name count as
    one name. ``audience_size`` is the trimmed
    text when it is only digits, else -1. ``span_days`` = end - start;
    ``live_days`` = span + 1, or 0 for a reversed range.
    """
    parsed = _parsed_campaigns(campaigns, default_days).where("_start is not null")
    size_text = F.trim(F.col("audience_size"))
    audience = F.when(size_text.rlike("^[0-9]+$"), size_text.try_cast("bigint"))
    rows = parsed.select(
        "campaign",
        F.col("_start").alias("start_date"),
        F.col("_end_final").alias("end_date"),
        "code",
        "content",
        F.coalesce(audience, F.lit(-1).cast("bigint")).alias("audience_size"),
    )
    pick = F.struct(
        F.col("start_date"), F.col("end_date"), F.col("code").isNull().alias("_nocode"), F.col("code")
    )
    chosen = (
        rows.groupBy("campaign")
        .agg(F.min_by(F.struct(*[c for c in rows.columns if c != "campaign"]), pick).alias("r"))
        .select("campaign", "r.*")
    )
    span = F.datediff(F.col("end_date"), F.col("start_date"))
    return chosen.select(
        "campaign",
        "start_date",
        "end_date",
        F.coalesce(F.col("code"), F.lit(UNKNOWN)).alias("code"),
        F.coalesce(F.col("content"), F.lit(UNKNOWN)).alias("content"),
        "audience_size",
        span.cast("int").alias("span_days"),
        F.when(span >= 0, span + 1).otherwise(F.lit(0)).cast("int").alias("live_days"),
    )


def campaign_days(schedule: DataFrame) -> DataFrame:
    """One row per campaign and live day, both ends included, with a 0-based index."""
    return explode_days(
        schedule.select("campaign", "start_date", "end_date"), "start_date", "end_date", "day", "day_index"
    ).select("campaign", "day", "day_index")


def campaign_audience_long(audience: DataFrame) -> DataFrame:
    """One row per distinct (campaign, recipient email), cells trimmed, blanks dropped.

    Case is kept: emails differing only in case are different recipients.
    """
    cells = audience.select(F.trim(F.col("list_name")).alias("campaign"), F.explode("emails").alias("_cell"))
    emails = cells.select("campaign", F.trim(F.col("_cell")).alias("email"))
    return (
        emails.where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("campaign").isNotNull())
        .distinct()
    )


def campaign_scope(products_sheet: DataFrame, product_master: DataFrame) -> DataFrame:
    """Distinct (campaign, sku) pairs promoted, with ``All`` expanded to every SKU.

    Explicit SKUs are kept as written even when no sale carries them; only the
    exact value ``All`` is the wildcard. The wildcard is expanded by an
    equi-join on the wildcard token, so the product master is
    scanned once.
    """
    rows = products_sheet.select(
        F.trim(F.col("event_name")).alias("campaign"), F.trim(F.col("product_sku")).alias("sku")
    ).where(
        F.col("campaign").isNotNull() & (F.col("campaign") != "") & F.col("sku").isNotNull() & (F.col("sku") != "")
    ).distinct()
    explicit = rows.where(F.col("sku") != ALL_SKUS)
    wildcard = rows.where(F.col("sku") == ALL_SKUS).select("campaign", F.col("sku").alias("_token"))
    every_sku = product_master.select("sku", F.lit(ALL_SKUS).alias("_token"))
    expanded = every_sku.join(wildcard, "_token").select("campaign", "sku")
    return explicit.unionByName(expanded).distinct()


def recipient_counts(audience_long: DataFrame) -> DataFrame:
    """Distinct recipients per campaign."""
    return audience_long.groupBy("campaign").agg(F.count(F.lit(1)).cast("bigint").alias("recipients"))


def campaign_calendar(
    schedule: DataFrame, days: DataFrame, scope: DataFrame, audience_long: DataFrame
) -> DataFrame:
    """Campaign x live day x SKU with recipient count, length and attributes.

    Recipients are counted per campaign, never expanded, so the calendar's size
    is bounded by campaigns x live days x SKUs.
    """
    counts = recipient_counts(audience_long)
    day_sku = days.join(scope, "campaign")
    out = (
        day_sku.join(schedule, "campaign")
        .join(counts, "campaign", "left")
        .select(
            "campaign",
            "day",
            "day_index",
            "sku",
            F.coalesce(F.col("recipients"), F.lit(0).cast("bigint")).alias("recipients"),
            *[c for c in SCHEDULE_COLUMNS if c != "campaign"],
        )
    )
    return out


def campaign_targets(
    schedule: DataFrame, days: DataFrame, scope: DataFrame, audience_long: DataFrame
) -> DataFrame:
    """The verbose campaign master: live day x recipient x promoted SKU.

    Recipients are few bytes but become hundreds of rows each, so they are dealt
    over all shuffle partitions first; sized by their bytes, one task would write
    the whole table. There they meet their campaign's days and SKUs, two lists
    bounded by the campaign sheets and the catalogue that every task gets whole.
    Campaigns without recipients get one row per day and SKU with a null email.
    """
    columns = ["campaign", "day", "day_index", "email", "sku", "code", "content"]
    live = days.join(schedule.select("campaign", "code", "content"), "campaign")
    tasks = int(audience_long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    people = audience_long.repartition(tasks, "email")
    with_people = people.join(F.broadcast(live), "campaign").join(F.broadcast(scope), "campaign").select(*columns)
    unlisted = live.join(audience_long.select("campaign").distinct(), "campaign", "left_anti")
    nobody = unlisted.join(scope, "campaign").withColumn("email", F.lit(None).cast("string")).select(*columns)
    return with_people.unionByName(nobody)


def sku_day_campaigns(calendar: DataFrame) -> DataFrame:
    """For each SKU and day with a live campaign, the sorted campaigns promoting it."""
    return calendar.groupBy("sku", "day").agg(
        F.array_sort(F.collect_set("campaign")).alias("campaigns")
    ).select("sku", "day", "campaigns", F.size("campaigns").cast("int").alias("num_campaigns"))


def overlapping_campaigns(calendar: DataFrame, lo, hi, sku: str | None = None) -> DataFrame:
    """Distinct campaigns live on any day of [lo, hi], optionally for one SKU."""
    cond = (F.col("day") >= F.lit(lo).cast("date")) & (F.col("day") <= F.lit(hi).cast("date"))
    if sku is not None:
        cond = cond & (F.col("sku") == F.lit(sku))
    return calendar.where(cond).select("campaign").distinct()


def campaign_overlaps(day_campaigns: DataFrame) -> DataFrame:
    """Unordered pairs of campaigns sharing a (SKU, day), with shared counts.

    Pairs are generated from each (SKU, day)'s sorted campaign list, which is
    bounded by the number of campaigns in the sheet.
    """
    pairs = day_campaigns.where(F.col("num_campaigns") > 1).select(
        "sku",
        "day",
        F.explode(
            F.expr(
                "flatten(transform(campaigns, (x, i) -> "
                "transform(slice(campaigns, i + 2, size(campaigns) - i - 1), "
                "y -> named_struct('a', x, 'b', y))))"
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("campaign_a"), F.col("p.b").alias("campaign_b")).agg(
        F.countDistinct("day").cast("bigint").alias("shared_days"),
        F.countDistinct("sku").cast("bigint").alias("shared_skus"),
        F.count(F.lit(1)).cast("bigint").alias("shared_sku_days"),
    )


def workbook_findings(
    campaigns: DataFrame, audience: DataFrame, products_sheet: DataFrame, default_days: int = DEFAULT_EXTRA_DAYS
) -> DataFrame:
    """Every row the campaign jobs reject or repair, as (sheet, item, problem)."""
    parsed = _parsed_campaigns(campaigns, default_days)
    item = F.col("event")
    no_start = parsed.where(F.col("_start").isNull()).select(item.alias("item"), F.lit("no_start").alias("problem"))
    end_default = parsed.where(F.col("_start").isNotNull() & F.col("_end").isNull()).select(
        item.alias("item"), F.lit("end_defaulted").alias("problem")
    )
    reversed_ = parsed.where(F.col("_end") < F.col("_start")).select(
        item.alias("item"), F.lit("reversed").alias("problem")
    )
    names = parsed.where(F.col("campaign").isNotNull()).groupBy("campaign").agg(F.count(F.lit(1)).alias("_n"))
    repeated = (
        parsed.join(names.where(F.col("_n") > 1), "campaign")
        .select(item.alias("item"), F.lit("repeated_name").alias("problem"))
    )
    campaign_rows = no_start.unionByName(end_default).unionByName(reversed_).unionByName(repeated).select(
        F.lit("campaigns").alias("sheet"), "item", "problem"
    )
    known = parsed.select("campaign").where(F.col("campaign").isNotNull()).distinct()
    lists = audience.select("list_name", F.trim(F.col("list_name")).alias("campaign"))
    orphan_lists = lists.join(known, "campaign", "left_anti").select(
        F.lit("campaign_audience").alias("sheet"),
        F.coalesce(F.col("list_name"), F.lit("")).alias("item"),
        F.lit("list_without_campaign").alias("problem"),
    )
    prod = products_sheet.select(
        F.coalesce(F.col("event_name"), F.lit("")).alias("item"),
        F.trim(F.col("event_name")).alias("campaign"),
        F.trim(F.col("product_sku")).alias("_sku"),
    )
    blank = prod.where(F.col("_sku").isNull() | (F.col("_sku") == "")).select(
        F.lit("campaign_products").alias("sheet"), "item", F.lit("blank_sku").alias("problem")
    )
    unknown = prod.join(known.where(F.col("campaign") != ""), "campaign", "left_anti").select(
        F.lit("campaign_products").alias("sheet"), "item", F.lit("unknown_campaign").alias("problem")
    )
    return campaign_rows.unionByName(orphan_lists).unionByName(blank).unionByName(unknown).distinct()
