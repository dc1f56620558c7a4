"""Commerce analytics for an online shop, written as Spark DataFrame jobs.

The package turns nightly order exports and the marketing team's campaign
workbook into master tables (transactions, products, customers, campaigns)
and answers the shop's recurring questions from them: net revenue per order
line, campaign conversions, promotion lift, daily sales series, customer
purchase histories, basket affinities and cross-sell gaps.

Subpackages:

* ``sources``   - declared input schemas, table readers and writers.
* ``functions`` - column expressions (categories, lenient dates, exact rounding).
* ``operators`` - reusable DataFrame operators (latest export, first non-null,
  interval explosion, exact percentiles, co-occurrence counts, itemsets,
  connected components).
* ``plans``     - the business jobs, one module per subject area.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
