"""The shop's business jobs as DataFrame plans, one module per subject area.

* ``orders``      - latest export, headers, allocations, staff lines, transaction master.
* ``quality``     - data-quality checks and export batch summaries.
* ``upsert``      - merging a new export batch into a stored transaction master.
* ``products``    - the product master and title categories.
* ``campaigns``   - schedule, live days, audience, scope and calendars.
* ``attribution`` - tagged sales, conversions and campaign scorecards.
* ``promotions``  - periods, period sales, discount depth and promotion lift.
* ``customers``   - customer statistics, customer master and identity checks.
* ``baskets``     - co-purchase rules, frequent category sets and cross-sell gaps.
* ``timeseries``  - daily and monthly sales series.
* ``forecasts``   - expected demand per SKU and repeat purchases.
* ``effects``     - what each campaign itself added to a SKU's sales.
* ``recommendations`` - products that a customer may buy next.
* ``books``, ``refunds``, ``prices`` - cash book, refunds and list prices.
* ``extracts``    - sales data without customers, for outsiders.
* ``refresh``     - writing the master tables.
"""
