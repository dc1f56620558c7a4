"""Product hierarchy: a category (H1) from the product title, a family (H0) from the category.

The rules are written as SQL ``CASE`` expressions, so a job adds each as one
expression, parsed and optimised on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title keywords and the category they give, highest priority first. A title is
# lower-cased and takes the category of the first keyword it contains anywhere,
# also inside a word; titles matching no keyword are OTHER.
CATEGORY_RULES = (
    ("bundle", "BUNDLE"),
    ("lip", "BALM"),
    ("scrub", "SCRUB"),
    ("clean", "CLEANSER"),
    ("wash", "BODYWASH"),
    ("cooling", "LOTION"),
    ("lotion", "LOTION"),
    ("moist", "MOISTURIZER"),
    ("sunscreen", "SUNSCREEN"),
)
DEFAULT_CATEGORY = "OTHER"

# Family of each category; a category not listed here (BALM, OTHER) is OTHER.
FAMILY_OF_CATEGORY = {
    "SUNSCREEN": "SUNPROTECTION",
    "MOISTURIZER": "DRYNESS",
    "LOTION": "DRYNESS",
    "BODYWASH": "CLEANSING",
    "CLEANSER": "CLEANSING",
    "SCRUB": "CLEANSING",
    "BUNDLE": "BUNDLE",
}
DEFAULT_FAMILY = "OTHER"

# Every category, in rule order, with OTHER last; customer and pivot columns use this order.
CATEGORIES = ("BUNDLE", "BALM", "SCRUB", "CLEANSER", "BODYWASH", "LOTION", "MOISTURIZER", "SUNSCREEN", "OTHER")


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def category_sql(title: str, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> str:
    """SQL for the H1 category of the title in column ``title``; null titles are ``default``."""
    lowered = f"lower(`{title}`)"
    arms = " ".join(
        f"WHEN coalesce(contains({lowered}, {sql_literal(k)}), false) THEN {sql_literal(c)}" for k, c in rules
    )
    return f"CASE {arms} ELSE {sql_literal(default)} END"


def family_sql(category: str, families=None, default: str = DEFAULT_FAMILY) -> str:
    """SQL for the H0 family of the category in column ``category``."""
    families = FAMILY_OF_CATEGORY if families is None else families
    if not families:
        return sql_literal(default)
    arms = " ".join(f"WHEN {sql_literal(c)} THEN {sql_literal(f)}" for c, f in families.items())
    return f"CASE `{category}` {arms} ELSE {sql_literal(default)} END"


def category_of(title: str, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """H1 category of the product title in column ``title``."""
    return F.expr(category_sql(title, rules, default))


def family_of(category: str, families=None, default: str = DEFAULT_FAMILY) -> Column:
    """H0 family of the H1 category in column ``category``."""
    return F.expr(family_sql(category, families, default))
