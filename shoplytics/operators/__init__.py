"""Reusable DataFrame operators that the shop's jobs are built from."""

from shoplytics.operators.components import connected_components
from shoplytics.operators.cooccurrence import association_rules, basket_sets, pair_counts
from shoplytics.operators.firsts import first_non_null_by
from shoplytics.operators.intervals import date_spine, explode_days
from shoplytics.operators.itemsets import frequent_itemsets
from shoplytics.operators.latest import latest_version
from shoplytics.operators.percentiles import exact_percentile, value_histogram

__all__ = [
    "association_rules",
    "basket_sets",
    "connected_components",
    "date_spine",
    "exact_percentile",
    "explode_days",
    "first_non_null_by",
    "frequent_itemsets",
    "latest_version",
    "pair_counts",
    "value_histogram",
]
