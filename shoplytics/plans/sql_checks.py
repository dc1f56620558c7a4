"""All DuckDB statements of the jobs, by job name."""

from shoplytics.plans import campaigns_sql, customers_sql, orders_sql, reports_sql

ORACLE_SQL: dict[str, str] = {
    **orders_sql.ORACLE_SQL,
    **campaigns_sql.ORACLE_SQL,
    **customers_sql.ORACLE_SQL,
    **reports_sql.ORACLE_SQL,
}
