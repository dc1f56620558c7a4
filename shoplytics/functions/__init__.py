"""Column expressions used across the shop's jobs."""

from shoplytics.functions.categories import (
    CATEGORIES,
    CATEGORY_RULES,
    FAMILY_OF_CATEGORY,
    category_of,
    family_of,
)
from shoplytics.functions.dates import DATE_FORMATS, lenient_date
from shoplytics.functions.exact import cents, half_even_ratio, int_div, truncated_ratio

__all__ = [
    "CATEGORIES",
    "CATEGORY_RULES",
    "FAMILY_OF_CATEGORY",
    "category_of",
    "family_of",
    "DATE_FORMATS",
    "lenient_date",
    "cents",
    "half_even_ratio",
    "int_div",
    "truncated_ratio",
]
